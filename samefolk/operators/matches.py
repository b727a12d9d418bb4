"""Operations on saved match files, which may contain duplicate pairs, reversed pairs or orphaned ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefolk.functions.sql import inline, safe_divide
from samefolk.operators.frames import add_columns, keep_first, union_by_name, summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.linking import PAIR_KEYS, get_skew_join_options, with_records
from samefolk.operators.platforms import Platforms
from samefolk.settings import TIERS, Thresholds

UNORDERED_PAIR_KEYS = ("id_low", "id_high")


def deduplicate_matches(match_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ordered pair, including ``extra_columns``. The auto file takes precedence over the review
    file, and within a file the earliest row is kept."""
    precedence = ["source_file", "row_id"]
    return keep_first(
        match_files.select(
            *PAIR_KEYS, *precedence, "match_probability", *extra_columns
        ),
        PAIR_KEYS,
        precedence,
    )


def with_unordered_keys(pairs: DataFrame) -> DataFrame:
    """Add ``id_low`` and ``id_high``, which identify a pair regardless of left/right order."""
    return add_columns(
        pairs,
        id_low="least(unique_id_l, unique_id_r)",
        id_high="greatest(unique_id_l, unique_id_r)",
    )


def get_best_scores(matches: DataFrame) -> DataFrame:
    """Return the highest ``match_probability`` for each unordered pair."""
    return summarize(
        with_unordered_keys(matches),
        *UNORDERED_PAIR_KEYS,
        match_probability="max(match_probability)",
    )


def filter_cross_platform(pairs: DataFrame, platforms: Platforms) -> DataFrame:
    """Keep the unordered pairs that link an existing shop record (``_l``) to an existing billing record (``_r``)."""
    both_directions = inline(
        [
            dict(zip(PAIR_KEYS, UNORDERED_PAIR_KEYS)),
            dict(zip(PAIR_KEYS, reversed(UNORDERED_PAIR_KEYS))),
        ]
    )
    return with_records(pairs.selectExpr("*", both_directions), *platforms)


def exclude_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Drop the pairs in which either side's ``unique_id`` appears in ``records``."""
    skew_options = get_skew_join_options(pairs)
    for join_key in PAIR_KEYS:
        pairs = lookup_join(
            pairs,
            records.selectExpr(f"unique_id AS {join_key}"),
            join_key,
            how="left_anti",
            **skew_options,
        )
    return pairs


def count_by_tier(pairs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the pair count, distinct record count and share of all pairs for each tier, including empty tiers."""
    endpoints = pairs.selectExpr(
        f"{thresholds.tier()} AS tier",
        "explode(array(unique_id_l, unique_id_r)) AS record",
    )
    totals = summarize(
        summarize(endpoints, "tier", "record", ends="count(*)"),
        **{
            f"{tier}_pairs": f"coalesce(sum(IF(tier = '{tier}', ends, 0)), 0) DIV 2"
            for tier in TIERS
        },
        **{f"{tier}_records": f"count_if(tier = '{tier}')" for tier in TIERS},
    )
    total_pairs_expr = " + ".join(f"{tier}_pairs" for tier in TIERS)
    report_rows = (
        {
            "tier": f"'{tier}'",
            "pairs": f"{tier}_pairs",
            "records": f"{tier}_records",
            "pair_share": safe_divide(f"{tier}_pairs", total_pairs_expr),
        }
        for tier in TIERS
    )
    return totals.selectExpr(inline(report_rows))


def get_first_rows(match_files: DataFrame, rows_per_file: int) -> DataFrame:
    """Return the first rows of each file, with the file's total row count in ``file_rows``."""
    file_dfs = (
        match_files.filter(F.col("source_file") == name) for name in ("auto", "review")
    )
    return union_by_name(
        *(
            df.orderBy("row_id")
            .limit(rows_per_file)
            .withColumn("file_rows", summarize(df, n="count(*)").scalar())
            for df in file_dfs
        )
    )


def find_mutual_best_matches(pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs in which each record is the other's best match. ``rivals`` counts competing pairs.

    Selects the top-scoring pair per record, then keeps the pairs selected for both records. This takes two
    aggregations and no join, and partial aggregation reduces records with many matches before the shuffle.
    """
    endpoints = pairs.selectExpr(
        *PAIR_KEYS,
        "match_probability",
        "explode(array(unique_id_l, unique_id_r)) AS record",
    )
    best_pair_expr = (
        "min(struct(-match_probability, unique_id_l, unique_id_r, match_probability))"
    )
    best_per_record = summarize(
        endpoints, "record", best=best_pair_expr, partners="count(*)"
    ).select("best.*", "partners")
    best_pairs = summarize(
        best_per_record,
        *PAIR_KEYS,
        "match_probability",
        votes="count(*)",
        rivals="sum(partners - 1)",
    )
    return best_pairs.filter("votes = 2").drop("votes")
