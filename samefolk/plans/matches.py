"""Jobs that analyze saved match files from a data folder or a linking job's output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefolk.operators import confidence, matches
from samefolk.operators.assignment import match_one_to_one
from samefolk.operators.linking import PAIR_KEYS
from samefolk.session import checkpoint
from samefolk.settings import STANDARD_THRESHOLDS, Thresholds
from samefolk.sources.inputs import DataFolder
from samefolk.sources.outputs import OutputFolder


def all_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Union and deduplicate both match files, assign each pair a tier by score, and publish the tiers."""
    pairs = matches.deduplicate_matches(
        DataFolder(spark, data_dir).match_files(), "name_l", "email_l"
    )
    tiered_pairs = checkpoint(
        pairs.selectExpr(
            *PAIR_KEYS,
            "source_file",
            "match_probability",
            "name_l",
            "email_l",
            f"{thresholds.tier()} AS tier",
        )
    )
    with OutputFolder(spark, output_dir, "all_matches").publish() as output:
        output.tiers(tiered_pairs)
    return tiered_pairs


def tier_counts(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = STANDARD_THRESHOLDS
) -> DataFrame:
    """Count the saved pairs per tier, to size the merge and review workloads."""
    return matches.count_by_tier(_load_distinct_pairs(spark, data_dir), thresholds)


def sample_pairs(spark: SparkSession, data_dir: str, *, per_file: int = 3) -> DataFrame:
    """Return the first pairs of each match file with the file's row count, as a sanity check."""
    return matches.get_first_rows(
        DataFolder(spark, data_dir).match_files(), per_file
    ).select(
        "source_file",
        "row_id",
        *PAIR_KEYS,
        "match_probability",
        "name_l",
        "name_r",
        "email_l",
        "email_r",
        "file_rows",
    )


def mutual_best_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    matches_dir: str | None = None,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Filter the saved matches to one-to-one links in which each record is the other's highest-scoring match."""
    saved_matches = matches.get_best_scores(
        DataFolder(spark, matches_dir or data_dir)
        .match_files()
        .filter(thresholds.keeps())
    )
    links = matches.find_mutual_best_matches(
        matches.filter_cross_platform(
            saved_matches, DataFolder(spark, data_dir).platforms()
        )
    )
    return links.withColumnsRenamed(
        {"unique_id_l": "shop_uid", "unique_id_r": "billing_uid"}
    )


def one_to_one_links(
    spark: SparkSession,
    data_dir: str,
    *,
    matches_dir: str | None = None,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Greedily match records one-to-one by descending score, falling back to the next-best unassigned candidate."""
    saved_matches = matches.get_best_scores(
        DataFolder(spark, matches_dir or data_dir)
        .match_files()
        .filter(thresholds.keeps())
    )
    links = match_one_to_one(
        matches.filter_cross_platform(
            saved_matches, DataFolder(spark, data_dir).platforms()
        )
    )
    return links.toDF(
        "shop_uid", "billing_uid", "match_probability", "shop_choice", "billing_choice"
    )


def confidence_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = STANDARD_THRESHOLDS.auto_merge,
) -> DataFrame:
    """Compute a histogram of the match probabilities at or above the threshold."""
    return confidence.compute_histogram(
        _load_distinct_pairs(spark, data_dir).filter(
            F.col("match_probability") >= threshold
        )
    )


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches of both tiers in the seven published confidence bands."""
    return confidence.count_by_band(_load_distinct_pairs(spark, data_dir))


def confidence_stats(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = STANDARD_THRESHOLDS
) -> DataFrame:
    """Return the slider's lower bound and default threshold, with mean, median and min confidence at that threshold."""
    pairs = checkpoint(
        _load_distinct_pairs(spark, data_dir).select(*PAIR_KEYS, "match_probability")
    )
    slider_floor = confidence.slider_floor(pairs)
    default_threshold = max(slider_floor or 0.0, thresholds.auto_merge)
    return confidence.summarize_probabilities(
        pairs.filter(F.col("match_probability") >= default_threshold)
    ).select(
        F.lit(slider_floor).cast("double").alias("slider_floor"),
        F.lit(default_threshold).alias("default_threshold"),
        "*",
    )


def _load_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.deduplicate_matches(DataFolder(spark, data_dir).match_files())
