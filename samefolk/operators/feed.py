"""Incremental updates to records and their links from the change feed.

Each stored record tracks the event that last changed it, and deleted records are kept as tombstones, so that
stale, late-arriving events can be detected and ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefolk.functions.sql import array
from samefolk.operators.blocking import probe_join
from samefolk.operators.comparison import (
    Comparison,
    gamma_columns,
    add_agreement_levels,
)
from samefolk.operators.frames import keep_last, summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.linking import PAIR_KEYS, get_skew_join_options
from samefolk.operators.model import LinkageModel
from samefolk.operators.platforms import CONTACT_FIELDS, Platforms, nullify_placeholders
from samefolk.operators.scoring import filter_and_assign_tiers, score
from samefolk.settings import LinkSettings, Thresholds

RECORD_DETAILS = (*CONTACT_FIELDS, "amount")


def build_initial_records(platforms: Platforms) -> DataFrame:
    """Convert both customer tables to the stored record schema, with no events applied."""
    return platforms.stacked().selectExpr(
        "unique_id",
        "bigint(NULL) AS event_id",
        "timestamp(NULL) AS changed_at",
        "source_platform",
        "false AS deleted",
        *CONTACT_FIELDS,
        "coalesce(total_spent, lifetime_value) AS amount",
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest state of each changed record, in the stored record schema. Also works on streams."""
    changes = feed.selectExpr(
        "unique_id",
        "event_id",
        "changed_at",
        "source_platform",
        "change_type = 'delete' AS deleted",
        *(
            f"IF(change_type = 'delete', NULL, {column}) AS {column}"
            for column in RECORD_DETAILS
        ),
    )
    return keep_last(changes, ["unique_id"], ["changed_at", "event_id"])


def drop_stale_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop changes that the stored records already reflect or supersede."""
    is_stale = F.expr(
        """
        stored.unique_id = change.unique_id
        AND (stored.changed_at, stored.event_id) >= (change.changed_at, change.event_id)"""
    )
    return changes.alias("change").join(
        stored.filter("event_id IS NOT NULL").alias("stored"), is_stale, "left_anti"
    )


def get_linkable_records(
    records: DataFrame, settings: LinkSettings, *extra_columns: str
) -> DataFrame:
    """Return non-deleted records with their comparison fields. ``touched`` flags those changed by an event."""
    columns = (
        "unique_id",
        "source_platform",
        "event_id IS NOT NULL AS touched",
        *CONTACT_FIELDS,
        *extra_columns,
    )
    return nullify_placeholders(
        records.filter("NOT deleted").selectExpr(*columns), settings.filler_values
    )


def count_terms(records: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Count records (``holders``) per ``term`` for term frequencies: '<column>:<value>', or '<column>' for any value."""
    columns = [
        comparison.column for comparison in comparisons if comparison.term_frequency
    ]
    terms = array(
        term
        for name in columns
        for term in (f"'{name}:' || {name}", f"nvl2({name}, '{name}', NULL)")
    )
    exploded = records.selectExpr(f"explode(CAST({terms} AS ARRAY<STRING>)) AS term")
    return summarize(exploded.filter("term IS NOT NULL"), "term", holders="count(*)")


def levels_schema(comparisons: Sequence[Comparison]) -> str:
    """Return the output schema of ``compute_candidate_levels`` as a DDL string."""
    string_columns = [
        *PAIR_KEYS,
        "touched",
        *(f"term_{c.column}" for c in comparisons if c.term_frequency),
    ]
    return ", ".join(
        [
            *(f"{name} STRING" for name in string_columns),
            *(f"{name} INT" for name in gamma_columns(comparisons)),
        ]
    )


def compute_candidate_levels(
    new_records: DataFrame, candidates: DataFrame, settings: LinkSettings
) -> DataFrame:
    """Pair ``new_records`` with ``candidates`` (from ``get_linkable_records``) by the blocking rules, for scoring.

    Each pair includes the side that changed (``touched``), the terms both records share, and its agreement levels.
    """
    pairs = probe_join(
        Platforms.split(new_records),
        Platforms.split(candidates),
        settings.blocking_rules,
        narrowed=True,
    )
    shared_terms = (
        f"IF({c.gamma} = {c.top_level}, '{c.column}:' || {c.column}_l, NULL) AS term_{c.column}"
        for c in settings.comparisons
        if c.term_frequency
    )
    changed_side = "CASE WHEN touched_l AND touched_r THEN 'both' WHEN touched_l THEN 'shop' ELSE 'billing' END AS touched"
    columns = (
        *PAIR_KEYS,
        changed_side,
        *shared_terms,
        *gamma_columns(settings.comparisons),
    )
    return (
        add_agreement_levels(pairs, settings.comparisons)
        .selectExpr(*columns)
        .distinct()
    )


def score_matches(
    levels: DataFrame,
    terms: DataFrame,
    model: LinkageModel,
    comparisons: Sequence[Comparison],
    thresholds: Thresholds,
) -> DataFrame:
    """Score pairs from ``compute_candidate_levels`` using counts from ``count_terms``, keeping those that reach a tier."""
    skew_options = get_skew_join_options(levels)
    for column in (
        comparison.column for comparison in comparisons if comparison.term_frequency
    ):
        non_null_count = summarize(
            terms.filter(f"term = '{column}'"), holders="nullif(max(holders), 0)"
        ).scalar()
        with_counts = lookup_join(
            levels,
            terms.withColumnRenamed("term", f"term_{column}"),
            f"term_{column}",
            **skew_options,
        )
        levels = with_counts.withColumn(
            f"tf_{column}_r", F.col("holders") / non_null_count
        ).drop("holders")
    return filter_and_assign_tiers(score(levels, model, comparisons), thresholds)
