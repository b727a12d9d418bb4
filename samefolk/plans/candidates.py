"""Jobs that generate candidate pairs, measure blocking costs and compute agreement levels."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.functions.text import ascii_lower, digits
from samefolk.operators import block_statistics
from samefolk.operators.blocking import (
    BlockingRule,
    any_rule_met,
    block_join,
    block_on,
    build_self_join_rules,
)
from samefolk.operators.comparison import (
    Comparison,
    gamma_columns,
    add_agreement_levels,
)
from samefolk.operators.frames import add_columns
from samefolk.operators.linking import PAIR_KEYS
from samefolk.operators.patterns import count_patterns_for_rules
from samefolk.operators.platforms import Platforms
from samefolk.operators.similar_names import BAND_WIDTH, MISS_RATE, similar_name_pairs
from samefolk.settings import DEDUPE_SETTINGS, STANDARD_SETTINGS, LinkSettings
from samefolk.sources.inputs import DataFolder

# Alternative to the standard settings: block on a longer, case-insensitive email prefix and on zipcode plus initial.
NARROW_BLOCK_SETTINGS = LinkSettings(
    blocking_rules=(
        BlockingRule(
            "email_start",
            f"left({ascii_lower('l.email')}, 8) = left({ascii_lower('r.email')}, 8)",
        ),
        BlockingRule(
            "zipcode_and_initial",
            "l.zipcode = r.zipcode AND left(l.name, 1) = left(r.name, 1)",
        ),
    ),
    comparisons=(
        Comparison("email", "levenshtein", (1, 3, 8)),
        Comparison("address", "levenshtein", (6,)),
    ),
    training_columns=("email", "address"),
)


def candidate_pairs(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """List the distinct shop and billing pairs that satisfy any blocking rule, each with its first matching rule."""
    return block_join(
        *_load_platforms(spark, data_dir, settings), settings.blocking_rules
    ).select(*PAIR_KEYS, "match_key")


def dedupe_candidates(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = DEDUPE_SETTINGS
) -> DataFrame:
    """List candidate duplicate accounts within each platform, which cross-platform linking does not compare."""
    records = _load_platforms(spark, data_dir, settings).stacked()
    rules = build_self_join_rules(
        [rule.only_where("l.platform = r.platform") for rule in settings.blocking_rules]
    )
    return block_join(records, records, rules).selectExpr(
        *PAIR_KEYS, "platform_l AS platform", "match_key"
    )


def phone_digit_candidates(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Block on digits-only phone numbers and flag the pairs that the blocking rules miss."""
    platforms = _load_platforms(spark, data_dir, settings).each(
        lambda records: add_columns(
            records, phone_digits=f"nullif({digits('phone')}, '')"
        )
    )
    is_new = f"NOT {any_rule_met(settings.blocking_rules)} AS is_new"
    return block_join(
        *platforms, [block_on("phone_digits")], extra=[is_new]
    ).selectExpr(
        *PAIR_KEYS,
        "phone_digits_l AS phone_digits",
        "phone_l = phone_r AS raw_equal",
        "is_new",
    )


def fuzzy_name_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.6,
    band_width: int = BAND_WIDTH,
    miss_rate: float = MISS_RATE,
    settings: LinkSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Pair records with similar names to find customers that blocking misses because all other fields changed.

    ``miss_rate`` is the probability of missing a pair at exactly ``min_similarity``. Increase ``band_width`` by one
    for every factor of 14 beyond a million names, to limit collisions between unrelated names.
    """
    platforms = _load_platforms(spark, data_dir, settings)
    return similar_name_pairs(
        platforms, min_similarity, settings.blocking_rules, band_width, miss_rate
    )


def blocking_rule_costs(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Count the comparisons that each blocking rule would generate, without running them."""
    return block_statistics.compute_rule_costs(
        _load_platforms(spark, data_dir, settings), settings.blocking_rules
    )


def largest_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    per_rule: int = 10,
    settings: LinkSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Find the blocking key values that generate the most comparisons for each rule."""
    return block_statistics.find_largest_blocks(
        _load_platforms(spark, data_dir, settings), settings.blocking_rules, per_rule
    )


def blocking_recall(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Measure each blocking rule's recall of true pairs, individually and cumulatively."""
    return block_statistics.compute_rule_recall(
        _load_platforms(spark, data_dir, settings), settings.blocking_rules
    )


def comparison_vectors(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Compute the agreement level of each compared field for every candidate pair."""
    return configured_comparisons(spark, data_dir, settings=settings).drop("match_key")


def configured_comparisons(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LinkSettings = NARROW_BLOCK_SETTINGS,
) -> DataFrame:
    """Apply custom blocking rules and thresholds, returning each pair with its matching rule and agreement levels.

    Raises ``ValueError`` before any processing if the settings reference a missing column.
    """
    vectors = add_agreement_levels(
        block_join(
            *_load_platforms(spark, data_dir, settings), settings.blocking_rules
        ),
        settings.comparisons,
    )
    return vectors.select(*PAIR_KEYS, "match_key", *gamma_columns(settings.comparisons))


def agreement_patterns(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Count the candidate pairs by their combination of agreement levels."""
    patterns = count_patterns_for_rules(
        _load_platforms(spark, data_dir, settings),
        settings.blocking_rules,
        settings.comparisons,
    )
    # The unpartitioned window runs over patterns, not pairs, so its size is bounded by the comparison levels.
    return add_columns(patterns, pair_share="pairs / sum(pairs) OVER ()")


def _load_platforms(
    spark: SparkSession, data_dir: str, settings: LinkSettings
) -> Platforms:
    return (
        DataFolder(spark, data_dir).platforms().without_fillers(settings.filler_values)
    )
