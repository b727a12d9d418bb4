"""Evaluate how well edit distance and Jaro-Winkler similarity separate matches from non-matches for each field."""

from itertools import product

from pyspark.sql import DataFrame

from samefolk.functions.batch_jaro import batch_jaro
from samefolk.functions.similarity import (
    BOOST_THRESHOLD,
    TESTED_DECIMALS,
    with_winkler_bonus,
)
from samefolk.functions.sql import double, inline, text
from samefolk.operators.frames import add_columns, create_literal_df, summarize
from samefolk.operators.validation import SAME_CUSTOMER

FIELDS = ("name", "email", "phone", "address")

# Rounding is slow, and most non-matches can be ruled out for the Winkler bonus without it.
_JARO_WINKLER = f"IF(jaro <= {double(BOOST_THRESHOLD)}, jaro, {with_winkler_bonus('jaro', 'one', 'other')})"

# Each comparator expressed as a distance: lower means more similar.
_DISTANCES = {
    "levenshtein": "double(IF(one = other, 0, levenshtein(one, other)))",
    "jaro_winkler": f"-IF(one = other AND one != '', 1D, round({_JARO_WINKLER}, {TESTED_DECIMALS}))",
}
_CURVE_KEYS = ["field_name", "comparator"]


def evaluate_comparators(labelled_pairs: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and the threshold that maximizes the Youden index for each field and comparator.

    Distances are computed map-side, and only the counts per distance are shuffled. The ROC curves are built from
    those counts, so their size is bounded by the string lengths rather than the number of pairs.
    """
    unpivot_fields = inline(
        {"field_name": text(field), "one": f"{field}_l", "other": f"{field}_r"}
        for field in FIELDS
    )
    value_pairs = labelled_pairs.selectExpr(
        f"{SAME_CUSTOMER} AS is_true", unpivot_fields
    ).dropna()
    label_filters = {"trues": "is_true", "falses": "NOT is_true"}
    unpivot_distances = inline(
        {"comparator": text(name), "distance": sql} for name, sql in _DISTANCES.items()
    )
    # Truncate equal values to their first character, which gives the same distance with less work.
    truncated = add_columns(
        value_pairs,
        **{
            side: f"IF(one = other, left({side}, 1), {side})"
            for side in ("one", "other")
        },
    )
    distances = truncated.withColumn("jaro", batch_jaro("one", "other")).selectExpr(
        "*", unpivot_distances
    )
    count_exprs = {
        label: f"CAST(count_if({condition}) AS DECIMAL(16, 0))"
        for label, condition in label_filters.items()
    }

    window_spec = "PARTITION BY field_name, comparator"
    roc_points = add_columns(
        summarize(distances, *_CURVE_KEYS, "distance", **count_exprs),
        **{
            f"all_{label}": f"sum({label}) OVER ({window_spec})"
            for label in count_exprs
        },
        **{
            f"admitted_{label}": f"sum({label}) OVER ({window_spec} ORDER BY distance)"
            for label in count_exprs
        },
    )
    youden_loss = "admitted_falses * all_trues - admitted_trues * all_falses"
    best_point = (
        f"min(struct({youden_loss}, distance, admitted_trues, admitted_falses))"
    )
    metrics = summarize(
        roc_points,
        *_CURVE_KEYS,
        true_pairs="bigint(max(all_trues))",
        false_pairs="bigint(max(all_falses))",
        wins="double(sum(falses * (2 * admitted_trues - trues))) / 2",
        best=f"{best_point} FILTER (WHERE all_trues > 0 AND all_falses > 0)",
    )
    all_combinations = create_literal_df(
        value_pairs.sparkSession,
        product(FIELDS, _DISTANCES),
        "field_name STRING, comparator STRING",
    )
    return all_combinations.join(metrics, _CURVE_KEYS, "left").selectExpr(
        *_CURVE_KEYS,
        "coalesce(true_pairs, 0) AS true_pairs",
        "coalesce(false_pairs, 0) AS false_pairs",
        "try_divide(wins, double(true_pairs) * false_pairs) AS auc",
        "abs(best.distance) AS best_bound",
        "try_divide(double(best.admitted_trues), true_pairs) AS true_share",
        "try_divide(double(best.admitted_falses), false_pairs) AS false_share",
    )
