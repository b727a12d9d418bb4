"""Evaluate matches against the ``true_customer_id`` labels.

Most functions take labelled pairs: pairs with the ``true_customer_id`` and ``platform`` of both sides. Newly
computed matches already have these columns; ``with_labels`` adds them to saved matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from samefolk.functions.sql import safe_divide
from samefolk.operators.blocking import BlockingRule, any_rule_met, block_join, block_on
from samefolk.operators.confidence import aggregate_by_threshold
from samefolk.operators.frames import add_columns, combine_summaries, summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.linking import PAIR_KEYS, with_records
from samefolk.operators.matches import (
    UNORDERED_PAIR_KEYS,
    get_best_scores,
    with_unordered_keys,
)
from samefolk.operators.platforms import RECORDS_PER_PLATFORM, Platforms
from samefolk.settings import Thresholds

# Evaluates to null, and therefore not true, if either label is missing.
SAME_CUSTOMER = "true_customer_id_l = true_customer_id_r"

# The only record-derived flags that ``summarize_errors`` needs for a pair.
PAIR_KINDS = {
    "same_customer": SAME_CUSTOMER,
    "same_platform": "platform_l = platform_r",
}


def with_labels(pairs: DataFrame, platforms: Platforms) -> DataFrame:
    """Add each side's label and platform. Both are null for an id that is in neither table."""
    labels = platforms.stacked().select("unique_id", "true_customer_id", "platform")
    return with_records(pairs, labels, labels, how="left")


def get_cross_platform_labels(platforms: Platforms) -> DataFrame:
    """Return the labels that occur on both platforms, with their record count on each."""
    labelled = platforms.stacked().filter("true_customer_id IS NOT NULL")
    counts = summarize(labelled, "true_customer_id", **RECORDS_PER_PLATFORM)
    return counts.filter("shop_records > 0 AND billing_records > 0")


def true_pairs(platforms: Platforms, rules: Sequence[BlockingRule]) -> DataFrame:
    """Return all shop and billing pairs that share a label; ``is_candidate`` flags those that meet a blocking rule."""
    return block_join(
        *platforms,
        [block_on("true_customer_id")],
        extra=[f"{any_rule_met(rules)} AS is_candidate"],
    )


def with_saved_score(pairs: DataFrame, saved_matches: DataFrame) -> DataFrame:
    """Add the highest ``match_probability`` saved for each pair in either order; null if it was never saved."""
    return lookup_join(
        with_unordered_keys(pairs), get_best_scores(saved_matches), *UNORDERED_PAIR_KEYS
    )


def compute_accuracy(
    labelled_pairs: DataFrame, platforms: Platforms, thresholds: Thresholds
) -> DataFrame:
    """Return a single row of precision and recall metrics.

    A pair with a missing label counts as a false positive, except in ``labelled_precision``, which excludes it.
    Recall divides pairs by customers, so it can exceed 1 when customers have multiple records.
    """
    counts = summarize(
        labelled_pairs,
        total_predictions="count(*)",
        true_positives=f"count_if({SAME_CUSTOMER})",
        labelled=f"count({SAME_CUSTOMER})",
        merged=f"count_if({thresholds.merges()})",
        rightly_merged=f"count_if({thresholds.merges()} AND {SAME_CUSTOMER})",
    )
    return combine_summaries(counts, _count_true_customers(platforms)).selectExpr(
        "total_predictions",
        "true_positives",
        "total_predictions - true_positives AS false_positives",
        "total_true_pairs",
        f"{safe_divide('true_positives', 'total_predictions')} AS overall_precision",
        f"{safe_divide('true_positives', 'total_true_pairs')} AS overall_recall",
        f"{safe_divide('rightly_merged', 'merged')} AS auto_merge_precision",
        f"{safe_divide('true_positives', 'labelled')} AS labelled_precision",
    )


def compute_accuracy_by_threshold(
    labelled_pairs: DataFrame, platforms: Platforms
) -> DataFrame:
    """Compute precision and recall, as defined in ``compute_accuracy``, at each confidence slider threshold."""
    counts = aggregate_by_threshold(
        labelled_pairs,
        predictions="count(*)",
        true_positives=f"count_if({SAME_CUSTOMER})",
    )
    return add_columns(
        counts.withColumn("customers", _count_true_customers(platforms).scalar()),
        match_precision=safe_divide("true_positives", "predictions"),
        match_recall=safe_divide("true_positives", "customers"),
    ).drop("customers")


def false_positives(labelled_pairs: DataFrame) -> DataFrame:
    """Return the pairs that ``compute_accuracy`` counts as false positives, each with a ``reason``."""
    return labelled_pairs.filter(f"({SAME_CUSTOMER}) IS NOT TRUE").selectExpr(
        *PAIR_KEYS,
        "match_probability",
        "true_customer_id_l AS label_l",
        "true_customer_id_r AS label_r",
        f"""CASE WHEN platform_l IS NULL OR platform_r IS NULL THEN 'unknown_record'
                 WHEN ({SAME_CUSTOMER}) IS NULL THEN 'unlabelled'
                 ELSE 'different_customer' END AS reason""",
    )


def find_false_negatives(
    saved_matches: DataFrame,
    platforms: Platforms,
    rules: Sequence[BlockingRule],
    thresholds: Thresholds,
) -> DataFrame:
    """Return the true pairs with no saved match in any confidence tier; ``lost_at`` is the stage that dropped them."""
    scored = with_saved_score(true_pairs(platforms, rules), saved_matches)
    return scored.filter(f"({thresholds.keeps()}) IS NOT TRUE").selectExpr(
        "unique_id_l AS shop_uid",
        "unique_id_r AS billing_uid",
        "true_customer_id_l AS true_customer_id",
        "match_probability AS best_probability",
        "IF(is_candidate, 'scoring', 'blocking') AS lost_at",
    )


def summarize_errors(labelled_pairs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return a single row of false positive counts within and across platforms, counting unlabelled pairs separately.

    Also accepts input pre-aggregated by ``PAIR_KINDS``, with the counts in a ``pairs`` column.
    """
    if "pairs" not in labelled_pairs.columns:
        labelled_pairs = add_columns(labelled_pairs, pairs="1", **PAIR_KINDS)

    def count_pairs_if(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, pairs, 0)), 0)"

    labelled_merges = count_pairs_if(
        f"{thresholds.merges()} AND same_customer IS NOT NULL"
    )
    return summarize(
        labelled_pairs,
        predictions=count_pairs_if("true"),
        true_positives=count_pairs_if("same_customer"),
        unlabelled=count_pairs_if("same_customer IS NULL"),
        false_same_platform=count_pairs_if("NOT same_customer AND same_platform"),
        false_cross_platform=count_pairs_if("NOT same_customer AND NOT same_platform"),
        auto_merge_precision=safe_divide(
            count_pairs_if(f"{thresholds.merges()} AND same_customer"), labelled_merges
        ),
    )


def _count_true_customers(platforms: Platforms) -> DataFrame:
    return summarize(get_cross_platform_labels(platforms), total_true_pairs="count(*)")
