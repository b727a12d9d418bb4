"""Jobs that profile the customer tables before an expensive linkage run."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators import profiling
from samefolk.operators.scoring import compute_term_frequencies
from samefolk.sources.inputs import DataFolder
from samefolk.sources.schemas import GROUND_TRUTH


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each contact field per platform."""
    return profiling.profile_completeness(DataFolder(spark, data_dir).platforms())


def field_noise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far raw contact values deviate from the ground truth, per platform and field."""
    data = DataFolder(spark, data_dir)
    return profiling.profile_noise(data.platforms(), data.read(GROUND_TRUTH))


def expected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match count as records minus ground-truth identities, and report how reliable the estimate is."""
    data = DataFolder(spark, data_dir)
    return profiling.reconcile_with_ground_truth(
        data.platforms(), data.read(GROUND_TRUTH)
    )


def email_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute email term frequencies across both platforms; shared mailboxes are weak evidence of a match."""
    return compute_term_frequencies(
        DataFolder(spark, data_dir).platforms().stacked(), "email"
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.003
) -> DataFrame:
    """Find placeholder and shared values that would skew blocking, as candidates for the ``filler_values`` setting."""
    return profiling.find_hot_keys(DataFolder(spark, data_dir).platforms(), min_share)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's blocking key cardinality and the cross-platform overlap in a single scan."""
    return profiling.estimate_key_overlap(DataFolder(spark, data_dir).platforms())
