"""Convert agreement levels to match probabilities (Fellegi and Sunter 1969).

A pair's match weight is the base-2 logarithm of its odds: the prior weight plus one weight per evidence term.
"""

from collections.abc import Mapping, Sequence
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefolk.functions.sql import array, double, inline
from samefolk.operators.comparison import (
    NULL_LEVEL,
    Comparison,
    gamma_columns,
    add_agreement_levels,
    require_compared_columns,
)
from samefolk.operators.frames import add_columns, summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.model import LinkageModel
from samefolk.settings import Thresholds


class _Evidence(NamedTuple):
    """A named evidence term, with SQL expressions for its agreement level, Bayes factor and weight."""

    term: str
    gamma: str
    bayes_factor: str
    weight: str


def compute_term_frequencies(records: DataFrame, column: str) -> DataFrame:
    """Compute each value's count (``records``) and relative frequency (``tf``) in ``column``, ignoring nulls."""
    value_counts = summarize(
        records.filter(f"{column} IS NOT NULL"), column, records="count(*)"
    )
    return value_counts.withColumn(
        "tf", F.col("records") / _count_non_null(records, column)
    )


def with_term_frequencies(
    records: DataFrame,
    population: DataFrame,
    comparisons: Sequence[Comparison],
    spread_by: str | None = "unique_id",
) -> DataFrame:
    """Add ``tf_<column>``, the value's relative frequency in ``population``, for each term frequency comparison.

    Term frequencies apply only when both values are equal, so only the right-hand records need them. Adding them
    before blocking is cheaper than after, since pairs outnumber records. Most values occur only once and are
    omitted from the lookup table. ``spread_by`` is passed to ``lookup_join``.
    """
    for column in (
        comparison.column for comparison in comparisons if comparison.term_frequency
    ):
        repeated_values = (
            compute_term_frequencies(population, column)
            .filter("records > 1")
            .selectExpr(column, "records AS _holders")
        )
        frequency = F.expr("coalesce(_holders, 1)") / _count_non_null(
            population, column
        )
        records_with_counts = lookup_join(
            records, repeated_values, column, spread_by=spread_by
        )
        records = records_with_counts.withColumn(f"tf_{column}", frequency).drop(
            "_holders"
        )
    return records


def get_frequency_columns(
    comparisons: Sequence[Comparison], side: str = "r"
) -> list[str]:
    """Return the term frequency column names for one side of a pair. Scoring uses the right side."""
    return [
        f"tf_{comparison.column}_{side}"
        for comparison in comparisons
        if comparison.term_frequency
    ]


def score(
    compared_pairs: DataFrame, model: LinkageModel, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Add ``weight_<term>`` for each evidence term, the total ``match_weight``, and ``match_probability``."""
    return add_columns(compared_pairs, **_build_score_expressions(model, comparisons))


def predict(
    candidates: DataFrame,
    model: LinkageModel,
    comparisons: Sequence[Comparison],
    thresholds: Thresholds,
) -> DataFrame:
    """Compare and score candidate pairs, keeping those that meet a tier threshold. Requires no shuffle.

    Candidates are first pruned by an upper-bound score that assumes the best case for each slow comparison. This
    drops most non-matches before the slow comparisons run, and gives the same result as comparing every pair.
    """
    require_compared_columns(candidates, comparisons)
    slow_comparisons = [comparison for comparison in comparisons if comparison.is_slow]
    best_case_levels = {
        c.gamma: c.level_sql(if_unequal=model.best_unequal_level(c))
        for c in slow_comparisons
    }
    best_case_pairs = add_columns(
        add_agreement_levels(candidates, [c for c in comparisons if not c.is_slow]),
        **best_case_levels,
    )
    prefiltered_pairs = best_case_pairs.filter(
        thresholds.keeps(
            _build_score_expressions(model, comparisons)["match_probability"]
        )
    )
    return filter_and_assign_tiers(
        score(
            add_agreement_levels(
                prefiltered_pairs.drop(*best_case_levels), slow_comparisons
            ),
            model,
            comparisons,
        ),
        thresholds,
    )


def count_predictions(
    candidates: DataFrame,
    population: DataFrame,
    model: LinkageModel,
    comparisons: Sequence[Comparison],
    thresholds: Thresholds,
    group_by: Mapping[str, str],
) -> DataFrame:
    """Count the ``pairs`` that ``predict`` would return, grouped by their evidence and the ``group_by`` expressions.

    The candidates have no term frequency columns. They are first filtered using the lowest possible frequency in
    ``population``, which drops no matches. The actual frequencies are then joined to the aggregated counts, which
    avoids shuffling records or individual pairs for the lookup.
    """
    tf_comparisons = [
        comparison for comparison in comparisons if comparison.term_frequency
    ]
    min_frequencies = {
        name: 1 / _count_non_null(population, c.column)
        for name, c in zip(get_frequency_columns(tf_comparisons), tf_comparisons)
    }
    prefiltered_pairs = predict(
        candidates.withColumns(min_frequencies), model, comparisons, thresholds
    )
    counts = summarize(
        prefiltered_pairs,
        *(f"{expression} AS {name}" for name, expression in group_by.items()),
        *(
            f"IF({c.gamma} = {c.top_level}, {c.column}_r, NULL) AS {c.column}"
            for c in tf_comparisons
        ),
        *gamma_columns(comparisons),
        pairs="count(*)",
    )
    # Rows per join key are bounded by the levels, so skew arises only if another term frequency column multiplies them.
    spread_by = ", ".join(counts.columns) if len(tf_comparisons) > 1 else None
    counts = _add_right_frequency_suffix(
        with_term_frequencies(counts, population, comparisons, spread_by), comparisons
    )
    return filter_and_assign_tiers(score(counts, model, comparisons), thresholds)


def score_self_matches(
    records: DataFrame, model: LinkageModel, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Score each record against an exact copy of itself, giving the highest score its fields can support."""
    levels = {
        c.gamma: f"IF({c.column} IS NULL, {NULL_LEVEL}, {c.top_level})"
        for c in comparisons
    }
    with_frequencies = _add_right_frequency_suffix(
        with_term_frequencies(records, records, comparisons), comparisons
    )
    return score(add_columns(with_frequencies, **levels), model, comparisons)


def filter_and_assign_tiers(
    scored_pairs: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Keep the scored pairs that meet the auto-merge or review threshold, and add their ``tier``."""
    return add_columns(scored_pairs.filter(thresholds.keeps()), tier=thresholds.tier())


def build_waterfall(
    compared_pairs: DataFrame, model: LinkageModel, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Return one row per pair and evidence term, with a running total from the prior to the final match weight."""
    evidence_terms = _build_evidence(model, comparisons)
    weighted_pairs = add_columns(
        compared_pairs,
        **{
            f"_weight_{step}": evidence.weight
            for step, evidence in enumerate(evidence_terms)
        },
    )
    steps = (
        {
            "step_no": step,
            "term": f"'{evidence.term}'",
            "gamma": evidence.gamma,
            "bayes_factor": evidence.bayes_factor,
            "weight": f"_weight_{step}",
            "running_weight": " + ".join(f"_weight_{i}" for i in range(step + 1)),
        }
        for step, evidence in enumerate(evidence_terms)
    )
    return weighted_pairs.selectExpr("unique_id_l", "unique_id_r", inline(steps))


def _add_right_frequency_suffix(
    df: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    return df.withColumnsRenamed(
        {name.removesuffix("_r"): name for name in get_frequency_columns(comparisons)}
    )


def _count_non_null(records: DataFrame, column: str) -> Column:
    return summarize(records, filled=f"nullif(count({column}), 0)").scalar()


def _build_score_expressions(
    model: LinkageModel, comparisons: Sequence[Comparison]
) -> dict[str, str]:
    prior, *evidence_terms = _build_evidence(model, comparisons)
    weights = {
        f"weight_{evidence.term}": evidence.weight for evidence in evidence_terms
    }
    total = " + ".join([prior.weight, *weights.values()])
    # Unlike odds / (1 + odds), this form does not produce NaN when the odds overflow.
    return {
        **weights,
        "match_weight": total,
        "match_probability": f"1 / (1 + pow(2, -({total})))",
    }


def _build_evidence(
    model: LinkageModel, comparisons: Sequence[Comparison]
) -> list[_Evidence]:
    """Build evidence terms for the prior, then each comparison. Parameters are inlined as literals to avoid a join."""
    evidence_terms = [
        _Evidence(
            "prior",
            "int(NULL)",
            double(model.prior_odds),
            double(log2(model.prior_odds)),
        )
    ]
    for comparison in comparisons:
        column, gamma, top_level = (
            comparison.column,
            comparison.gamma,
            comparison.top_level,
        )
        factors = [
            model.bayes_factor(column, level)
            for level in (NULL_LEVEL, *comparison.levels)
        ]
        lookup_exprs = (
            f"{array(map(double, values))}[{gamma} + 1]"
            for values in (factors, map(log2, factors))
        )
        evidence_terms.append(_Evidence(column, gamma, *lookup_exprs))
        if comparison.term_frequency:
            # Multiplying m / u by u / tf replaces the average frequency with the value's own.
            tf_condition = (
                f"{gamma} = {top_level}" if (column, top_level) in model.u else "false"
            )
            tf_factor = f"{double(model.u.get((column, top_level), 1))} / tf_{column}_r"
            adjustment = (
                f"IF({tf_condition}, {tf_factor}, 1D)",
                f"IF({tf_condition}, log2({tf_factor}), 0D)",
            )
            evidence_terms.append(_Evidence(f"{column}_tf", "int(NULL)", *adjustment))
    return evidence_terms
