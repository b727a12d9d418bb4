"""The review queue and analyst verdicts. The latest verdict for a pair supersedes all earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefolk.functions.similarity import jaro_winkler
from samefolk.functions.sql import text
from samefolk.operators.comparison import Comparison, add_agreement_levels
from samefolk.operators.frames import add_columns, keep_first, keep_last, summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.matches import (
    UNORDERED_PAIR_KEYS,
    filter_cross_platform,
    get_best_scores,
    with_unordered_keys,
)
from samefolk.operators.platforms import Platforms
from samefolk.operators.ranking import number_rows
from samefolk.settings import AUTO_MERGE, NEEDS_REVIEW, LinkSettings

STATUS = "CASE decision WHEN 'accept' THEN 'accepted' WHEN 'reject' THEN 'rejected' ELSE 'pending' END"

# Fields that distinguish members of a household, who share an address, a zipcode and often a phone.
PERSONAL_FIELDS = ("name", "email")

_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000
_DISTANCE_FIELDS = ("email", "phone", "address")
_AGREEMENT = {
    "equal": "{level} = {top}",
    "close": "{level} > 0 AND {level} < {top}",
    "different": "{level} = 0",
    "missing": "{level} < 0",
}


def latest_verdicts(decisions: DataFrame) -> DataFrame:
    """Return the latest verdict for each unordered pair. Supports streaming DataFrames."""
    verdicts = with_unordered_keys(decisions).select(
        *UNORDERED_PAIR_KEYS, "decision_id", "decided_at", "analyst", "decision"
    )
    return keep_last(verdicts, UNORDERED_PAIR_KEYS, ["decided_at", "decision_id"])


def get_approved_links(verdicts: DataFrame, review_matches: DataFrame) -> DataFrame:
    """Filter the output of ``latest_verdicts`` to accepted pairs that exist in the review queue."""
    return lookup_join(
        verdicts.filter("decision = 'accept'"),
        get_best_scores(review_matches),
        *UNORDERED_PAIR_KEYS,
        how="left_semi",
    )


def get_ever_approved_links(
    decisions: DataFrame, review_matches: DataFrame
) -> DataFrame:
    """Return the queued pairs that were ever accepted, even if the verdict was later superseded."""
    return get_approved_links(
        with_unordered_keys(decisions)
        .select(*UNORDERED_PAIR_KEYS, "decision")
        .distinct(),
        review_matches,
    )


def exclude_rejected_links(links: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the distinct unordered ``links``, excluding those rejected in the output of ``latest_verdicts``."""
    join_keys = list(UNORDERED_PAIR_KEYS)
    return (
        links.select(join_keys)
        .distinct()
        .join(verdicts.filter("decision = 'reject'"), join_keys, "left_anti")
    )


def review_status(review_matches: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each queued pair with its ``status``, latest analyst and decision time, and verdict count."""
    counts = summarize(
        with_unordered_keys(decisions),
        *UNORDERED_PAIR_KEYS,
        verdicts="count(DISTINCT decision_id)",
    )
    join_keys = list(UNORDERED_PAIR_KEYS)
    pairs_with_verdicts = (
        get_best_scores(review_matches)
        .join(latest_verdicts(decisions), join_keys, "left")
        .join(counts, join_keys, "left")
    )
    return pairs_with_verdicts.selectExpr(
        *join_keys,
        "match_probability",
        f"{STATUS} AS status",
        "analyst",
        "decided_at",
        "coalesce(verdicts, 0) AS verdicts",
    )


def build_pending_queue(
    review_matches: DataFrame,
    auto_matches: DataFrame,
    decisions: DataFrame,
    platforms: Platforms,
) -> DataFrame:
    """Return the pending cross-platform pairs with similarity metrics, ordered by descending ``value_at_stake``."""
    join_keys = list(UNORDERED_PAIR_KEYS)
    decided_pairs = latest_verdicts(decisions).filter(f"{STATUS} != 'pending'")
    undecided_pairs = get_best_scores(review_matches).join(
        decided_pairs, join_keys, "left_anti"
    )
    pending_pairs = filter_cross_platform(
        undecided_pairs.join(get_best_scores(auto_matches), join_keys, "left_anti"),
        platforms,
    ).selectExpr(
        "unique_id_l AS shop_uid",
        "unique_id_r AS billing_uid",
        "match_probability",
        "coalesce(total_spent_l, 0) + coalesce(lifetime_value_r, 0) AS value_at_stake",
        *(f"{field}_{side}" for field in ("name", *_DISTANCE_FIELDS) for side in "lr"),
    )
    queue = number_rows(
        pending_pairs,
        [F.desc("value_at_stake"), "shop_uid", "billing_uid"],
        "queue_position",
        start=1,
    )
    return queue.rows.selectExpr(
        "shop_uid",
        "billing_uid",
        "queue_position",
        "match_probability",
        "value_at_stake",
        f"{jaro_winkler('name_l', 'name_r')} AS name_similarity",
        *(
            f"levenshtein({field}_l, {field}_r) AS {field}_distance"
            for field in _DISTANCE_FIELDS
        ),
    )


def count_verdicts_by_pattern(
    review_matches: DataFrame,
    decisions: DataFrame,
    platforms: Platforms,
    comparisons: Sequence[Comparison],
) -> DataFrame:
    """Count queued cross-platform pairs per status, grouped by which fields are equal, close, different or missing."""
    queue = lookup_join(
        get_best_scores(review_matches),
        latest_verdicts(decisions),
        *UNORDERED_PAIR_KEYS,
    )
    compared_pairs = add_agreement_levels(
        filter_cross_platform(queue, platforms), comparisons
    )

    def build_field_list_expr(agreement: str) -> str:
        conditions = (
            (c.column, _AGREEMENT[agreement].format(level=c.gamma, top=c.top_level))
            for c in comparisons
        )
        name_exprs = ", ".join(
            f"IF({condition}, '{column}', NULL)" for column, condition in conditions
        )
        return f"concat_ws(', ', {name_exprs}) AS {agreement}_fields"

    counts = summarize(
        compared_pairs,
        *map(build_field_list_expr, _AGREEMENT),
        pairs="count(*)",
        **{
            status: f"count_if({STATUS} = '{status}')"
            for status in ("accepted", "rejected", "pending")
        },
    )
    return add_columns(counts, accept_rate="try_divide(accepted, accepted + rejected)")


def flag_household_matches(match_files: DataFrame, settings: LinkSettings) -> DataFrame:
    """Deduplicate the saved pairs and add their ``tier`` and a ``held_back`` flag.

    An auto-merge pair is held back for review if none of its personal fields is equal or close; nulls and placeholders
    count as neither. Field values come from the match files, so no join to the records is needed. Among duplicates,
    including reversed pairs, the auto-merge file takes precedence over the review file, then the earliest row is kept.
    """
    personal_comparisons = [
        comparison
        for comparison in settings.comparisons
        if comparison.column in PERSONAL_FIELDS
    ]
    if not personal_comparisons:
        raise ValueError(
            f"The settings must compare at least one of {PERSONAL_FIELDS}."
        )
    pairs = keep_first(
        with_unordered_keys(match_files), UNORDERED_PAIR_KEYS, ["source_file", "row_id"]
    )
    personal_values = pairs.selectExpr(
        "struct(*) AS saved",
        *(f"{c.column}_{side}" for c in personal_comparisons for side in "lr"),
    )
    for column in (comparison.column for comparison in personal_comparisons):
        for placeholder in settings.filler_values.get(column, ()):
            personal_values = add_columns(
                personal_values,
                **{
                    f"{column}_{s}": f"nullif({column}_{s}, {text(placeholder)})"
                    for s in "lr"
                },
            )
    no_agreement_expr = " AND ".join(
        f"{comparison.gamma} <= 0" for comparison in personal_comparisons
    )
    flagged_pairs = add_agreement_levels(
        personal_values, personal_comparisons
    ).selectExpr(
        "saved.*", f"saved.source_file = 'auto' AND {no_agreement_expr} AS held_back"
    )
    tier_expr = (
        f"IF(source_file = 'auto' AND NOT held_back, '{AUTO_MERGE}', '{NEEDS_REVIEW}')"
    )
    return add_columns(flagged_pairs, tier=tier_expr).drop(
        "row_id", "source_file", *UNORDERED_PAIR_KEYS
    )


def compute_daily_throughput(decisions: DataFrame) -> DataFrame:
    """Count verdicts per UTC day and analyst, regardless of the session time zone. Supports streaming DataFrames."""
    microseconds = "unix_micros(decided_at)"
    return summarize(
        decisions.dropDuplicates(["decision_id"]),
        f"timestamp_micros({microseconds} - pmod({microseconds}, {_MICROSECONDS_PER_DAY})) AS day_start",
        "coalesce(analyst, 'unknown') AS analyst",
        verdicts="count(*)",
        accepted=f"count_if({STATUS} = 'accepted')",
        rejected=f"count_if({STATUS} = 'rejected')",
        undecided=f"count_if({STATUS} = 'pending')",
    )
