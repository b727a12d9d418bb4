"""Labelled synthetic test data for the matcher, generated from the ground truth."""

import logging

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators import synthetic
from samefolk.operators.frames import summarize
from samefolk.operators.platforms import CONTACT_FIELDS, Platforms
from samefolk.session import checkpoint
from samefolk.sources.inputs import DataFolder
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.schemas import GROUND_TRUTH

logger = logging.getLogger(__name__)


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seven common variants of each canonical name."""
    return synthetic.generate_field_variants(
        DataFolder(spark, data_dir).read(GROUND_TRUTH), "name"
    )


def email_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five common variants of each well-formed canonical email."""
    return synthetic.generate_field_variants(
        DataFolder(spark, data_dir).read(GROUND_TRUTH), "email"
    )


def phone_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate common formats and a typo variant of each canonical phone number."""
    return synthetic.generate_field_variants(
        DataFolder(spark, data_dir).read(GROUND_TRUTH), "phone"
    )


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate abbreviated, expanded and typo variants of each canonical address."""
    return synthetic.generate_field_variants(
        DataFolder(spark, data_dir).read(GROUND_TRUTH), "address"
    )


def noisy_platform_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    overlap: float = 0.7,
    intensity: float = synthetic.NOISE_INTENSITIES["medium"],
    seed: int = 42,
) -> DataFrame:
    """Generate two overlapping, noisy, labelled platform datasets from the ground truth, published as a data folder.

    ``intensity`` is the probability of applying noise to a name or phone: 0.3 is low, 0.6 medium and 0.8 high.
    """
    ground_truth = DataFolder(spark, data_dir).read(GROUND_TRUTH)
    records = checkpoint(
        synthetic.generate_noisy_records(ground_truth, overlap, intensity, seed)
    )
    with OutputFolder(spark, output_dir, "noisy_platform_records").publish() as output:
        output.platforms(Platforms.split(records))
        output.table(GROUND_TRUTH.name, ground_truth)
    variant_columns = [f"{field}_variant" for field in synthetic.RELATIVE_NOISE]
    return records.select(
        "true_customer_id", "source_platform", *CONTACT_FIELDS, *variant_columns
    )


def hard_case_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Generate hard-to-link record pairs from the ground truth, and publish the inputs with them appended.

    Generates one pair per complete identity, up to ``limit`` if set. Returns the new records.
    """
    data = DataFolder(spark, data_dir)
    platforms = data.platforms()
    ground_truth = data.read(GROUND_TRUTH)
    hard_cases = checkpoint(
        synthetic.generate_hard_case_pairs(ground_truth, platforms, seed, limit)
    )
    extended_platforms, extended_truth = synthetic.append_hard_cases(
        platforms, ground_truth, hard_cases
    )
    with OutputFolder(spark, output_dir, "hard_case_records").publish() as output:
        output.platforms(extended_platforms)
        output.table(GROUND_TRUTH.name, extended_truth)
    scenario_counts = summarize(
        hard_cases, "scenario", pairs="count(*) DIV 2"
    ).collect()
    logger.info("Hard cases added per scenario: %s", dict(sorted(scenario_counts)))
    return hard_cases.select(
        "true_customer_id", "source_platform", "scenario", *CONTACT_FIELDS
    )
