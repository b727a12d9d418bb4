"""Distribution statistics for match probabilities."""

from itertools import pairwise

from pyspark.sql import DataFrame

from samefolk.functions.sql import double
from samefolk.operators.frames import (
    add_columns,
    create_literal_df,
    summarize,
    fill_missing_groups,
)
from samefolk.operators.ranking import number_rows

# The edges of the published confidence bands.
BAND_EDGES = (0.75, 0.80, 0.85, 0.90, 0.95, 0.975, 0.99, 1.0)

# Histogram bins are defined in integer millionths so that bin edges do not depend on floating-point division.
BIN_WIDTH_MILLIONTHS = 5_000

# The thresholds available on the confidence slider, in percent.
THRESHOLD_PERCENTS = range(75, 101)


def compute_histogram(pairs: DataFrame) -> DataFrame:
    """Count pairs per bin of width 0.005. Bin 1 starts at the minimum probability; empty bins are omitted."""
    score_counts = summarize(
        pairs,
        "bigint(round(round(match_probability, 6) * 1e6)) AS millionths",
        pairs="count(*)",
    )
    with_min_score = score_counts.withColumn(
        "lowest", summarize(score_counts, lowest="min(millionths)").scalar()
    )
    binned = add_columns(
        with_min_score,
        bin_no=f"int(1 + (millionths - lowest) DIV {BIN_WIDTH_MILLIONTHS})",
    )
    bin_start = f"(lowest + {BIN_WIDTH_MILLIONTHS} * (bin_no - 1)) / 1e6 AS bin_start"
    return summarize(binned, "bin_no", bin_start, pairs="sum(pairs)")


def count_by_band(pairs: DataFrame) -> DataFrame:
    """Count pairs per confidence band. Each band includes its lower edge; the last also includes its upper edge."""
    band_no = " + ".join(
        f"int(match_probability >= {double(edge)})" for edge in BAND_EDGES[:-1]
    )
    in_range = pairs.filter(f"match_probability <= {double(BAND_EDGES[-1])}")
    bands = [
        (i, lower, upper)
        for i, (lower, upper) in enumerate(pairwise(BAND_EDGES), start=1)
    ]
    return fill_missing_groups(
        summarize(in_range, f"{band_no} AS band_no", pairs="count(*)"),
        create_literal_df(
            pairs.sparkSession,
            bands,
            "band_no INT, lower_edge DOUBLE, upper_edge DOUBLE",
        ),
    )


def summarize_probabilities(pairs: DataFrame) -> DataFrame:
    """Return a single row with the pair count and the mean, exact median and minimum probability.

    Spark's ``median`` collects every distinct value in one task. Numbering the sorted rows finds the middle values
    while keeping the data distributed.
    """
    scores = pairs.selectExpr(
        "match_probability", "hash(unique_id_l, unique_id_r) AS spread"
    )
    ranked, total = number_rows(scores, ["match_probability", "spread"], "position")
    return summarize(
        ranked,
        pairs="count(*)",
        mean_confidence="avg(match_probability)",
        median_confidence=f"avg(match_probability) FILTER (WHERE position IN ({(total - 1) // 2}, {total // 2}))",
        min_confidence="min(match_probability)",
    )


def slider_floor(pairs: DataFrame) -> float | None:
    """Return the slider's lower bound: the minimum probability rounded to two decimals, or None if there are no pairs."""
    return summarize(pairs, floor="bround(min(match_probability), 2)").first().floor


def aggregate_by_threshold(pairs: DataFrame, **agg_exprs: str) -> DataFrame:
    """Compute additive aggregates over the pairs at or above each slider threshold, ``threshold_pct``.

    Each pair is aggregated once, under the highest threshold it meets. Only those few subtotals are then exploded
    across the lower thresholds.
    """
    min_pct = THRESHOLD_PERCENTS[0]
    max_pct = THRESHOLD_PERCENTS[-1]
    rounded_pct = "round(match_probability * 100)"
    max_threshold_met = f"int(least({rounded_pct} - int(match_probability < {rounded_pct} / 100), {max_pct})) AS reached"
    subtotals = summarize(
        pairs.filter(f"match_probability >= {double(min_pct / 100)}"),
        max_threshold_met,
        **agg_exprs,
    )
    exploded = subtotals.selectExpr(
        f"explode(sequence({min_pct}, reached)) AS threshold_pct", *agg_exprs
    )
    return fill_missing_groups(
        summarize(
            exploded, "threshold_pct", **{name: f"sum({name})" for name in agg_exprs}
        ),
        create_literal_df(
            pairs.sparkSession,
            [(percent,) for percent in THRESHOLD_PERCENTS],
            "threshold_pct INT",
        ),
    )
