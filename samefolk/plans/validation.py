"""Jobs that evaluate saved matches against the ground-truth customer labels."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators import hard_cases, validation
from samefolk.operators.blocking import block_join
from samefolk.operators.comparators import evaluate_comparators
from samefolk.operators.matches import deduplicate_matches
from samefolk.operators.platforms import Platforms
from samefolk.session import checkpoint
from samefolk.settings import (
    STANDARD_SETTINGS,
    STANDARD_THRESHOLDS,
    LinkSettings,
    Thresholds,
)
from samefolk.sources.inputs import DataFolder
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.schemas import GROUND_TRUTH
from samefolk.sources.states import save_state


def validate_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Compute precision and recall over the auto-merge and review tiers, and publish them as one JSON object."""
    platforms, matches_df = _load_inputs(spark, data_dir, matches_dir)
    labelled_df = validation.with_labels(
        deduplicate_matches(matches_df).filter(thresholds.keeps()), platforms
    )
    metrics_df = checkpoint(
        validation.compute_accuracy(labelled_df, platforms, thresholds).drop(
            "labelled_precision"
        )
    )
    metrics = metrics_df.first().asDict()
    folder = OutputFolder(spark, output_dir, "validate_matches")
    with folder.publish() as output:
        output.json("validation_metrics", metrics)
    save_state(spark, folder.root, "validation", metrics)
    return metrics_df


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Compute precision and recall at each threshold from 75% to 100%, for tuning the two tier thresholds."""
    platforms, matches_df = _load_inputs(spark, data_dir, matches_dir)
    return validation.compute_accuracy_by_threshold(
        validation.with_labels(deduplicate_matches(matches_df), platforms), platforms
    )


def comparator_tradeoff(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Measure per field how well Levenshtein and Jaro-Winkler separate matches from non-matches, and at what cutoff."""
    platforms = (
        DataFolder(spark, data_dir).platforms().without_fillers(settings.filler_values)
    )
    labelled_platforms = platforms.each(
        lambda df: df.filter("true_customer_id IS NOT NULL")
    )
    return evaluate_comparators(
        block_join(*labelled_platforms, settings.blocking_rules)
    )


def false_positive_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    matches_dir: str | None = None,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """List false positive matches with a reason: unknown record, missing label, or different customers."""
    platforms, matches_df = _load_inputs(spark, data_dir, matches_dir)
    return validation.false_positives(
        validation.with_labels(
            deduplicate_matches(matches_df).filter(thresholds.keeps()), platforms
        )
    )


def missed_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    matches_dir: str | None = None,
    settings: LinkSettings = STANDARD_SETTINGS,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """List false negative pairs and the stage that dropped each one: blocking or scoring."""
    platforms, matches_df = _load_inputs(spark, data_dir, matches_dir)
    platforms = platforms.without_fillers(settings.filler_values)
    return validation.find_false_negatives(
        matches_df, platforms, settings.blocking_rules, thresholds
    )


def true_cross_platform_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labelled customers present on both platforms, which form the denominator for recall."""
    folder = DataFolder(spark, data_dir)
    ground_truth_df = (
        folder.read(GROUND_TRUTH)
        .select("true_customer_id")
        .distinct()
        .selectExpr("*", "true AS known")
    )
    return (
        validation.get_cross_platform_labels(folder.platforms())
        .join(ground_truth_df, "true_customer_id", "left")
        .selectExpr(
            "*",
            "shop_records * billing_records AS record_pairs",
            "known IS NOT NULL AS in_ground_truth",
        )
        .drop("known")
    )


def hard_case_report(
    spark: SparkSession,
    data_dir: str,
    *,
    matches_dir: str | None = None,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Count hard cases by outcome: auto-merged, queued for review or missed."""
    platforms, matches_df = _load_inputs(spark, data_dir, matches_dir)
    labelled_df = validation.with_labels(
        deduplicate_matches(matches_df).filter(thresholds.keeps()),
        platforms.only_hard_cases(),
    )
    return hard_cases.summarize_hard_cases(labelled_df, platforms, thresholds)


def hard_case_scenario_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    matches_dir: str | None = None,
    settings: LinkSettings = STANDARD_SETTINGS,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Report hard-case recall by scenario: address change (A), name change (B), or name-only match (C)."""
    platforms, matches_df = _load_inputs(spark, data_dir, matches_dir)
    platforms = platforms.without_fillers(settings.filler_values)
    return hard_cases.compute_recall_by_scenario(
        matches_df, platforms, settings.blocking_rules, thresholds
    )


def _load_inputs(
    spark: SparkSession, data_dir: str, matches_dir: str | None
) -> tuple[Platforms, DataFrame]:
    return (
        DataFolder(spark, data_dir).platforms(),
        DataFolder(spark, matches_dir or data_dir).match_files(),
    )
