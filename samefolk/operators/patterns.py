"""Pair counts by agreement pattern (combination of agreement levels).

The number of patterns is bounded by the levels regardless of data size: 1,875 for the standard comparisons. These
counts are sufficient statistics for training (Enamorado, Fifield and Imai 2019).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from samefolk.functions.sql import inline
from samefolk.operators.blocking import BlockingRule, block_join
from samefolk.operators.comparison import (
    Comparison,
    gamma_columns,
    add_agreement_levels,
)
from samefolk.operators.frames import create_literal_df, summarize, fill_missing_groups
from samefolk.operators.platforms import Platforms


def count_patterns(
    compared_pairs: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Count ``pairs`` per agreement pattern. The input must already have agreement levels."""
    return summarize(compared_pairs, *gamma_columns(comparisons), pairs="count(*)")


def count_patterns_for_rules(
    platforms: Platforms,
    rules: Sequence[BlockingRule],
    comparisons: Sequence[Comparison],
) -> DataFrame:
    """Count ``pairs`` per agreement pattern among the cross-platform pairs that satisfy any blocking rule.

    Records are deduplicated on the comparison and blocking columns and weighted by their count, so two groups of
    duplicates cost one comparison instead of the product of their sizes.
    """
    compared_columns = {comparison.column for comparison in comparisons}

    def deduplicate_with_counts(records: DataFrame) -> DataFrame:
        columns = [
            name
            for name in records.columns
            if name in compared_columns or any(rule.mentions(name) for rule in rules)
        ]
        return summarize(records, *columns, copies="count(*)").selectExpr(
            "*", "xxhash64(*) AS content"
        )

    compared_pairs = add_agreement_levels(
        block_join(*platforms.each(deduplicate_with_counts), rules, row_id="content"),
        comparisons,
    )
    return summarize(
        compared_pairs, *gamma_columns(comparisons), pairs="sum(copies_l * copies_r)"
    )


def count_levels(patterns: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Count ``pairs`` per comparison and level, including empty levels. Pairs with a null value are excluded."""
    unpivot_expr = inline(
        {"comparison": f"'{c.column}'", "gamma": c.gamma} for c in comparisons
    )
    counts = summarize(
        patterns.selectExpr("pairs", unpivot_expr),
        "comparison",
        "gamma",
        pairs="sum(pairs)",
    )
    levels = [
        (comparison.column, level)
        for comparison in comparisons
        for level in comparison.levels
    ]
    return fill_missing_groups(
        counts,
        create_literal_df(
            patterns.sparkSession, levels, "comparison STRING, gamma INT"
        ),
    )
