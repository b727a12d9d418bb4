"""Jobs that ingest raw customer exports into typed platform tables with unique record ids."""

import logging

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators import value
from samefolk.operators.frames import (
    cast_money_to_double,
    combine_summaries,
    union_by_name,
    summarize,
)
from samefolk.operators.ingest import IngestResult, ingest
from samefolk.operators.linking import link, get_match_file_columns
from samefolk.operators.platforms import CONTACT_FIELDS, standardize
from samefolk.session import checkpoint
from samefolk.settings import (
    NEEDS_REVIEW,
    STANDARD_SETTINGS,
    STANDARD_THRESHOLDS,
    POS_AWARE_SETTINGS,
    LinkSettings,
    Thresholds,
)
from samefolk.sources.inputs import DataFolder
from samefolk.sources.outputs import OutputFolder, RunOutput
from samefolk.sources.schemas import CUSTOMER_TABLES, LINKAGE_COLUMNS

logger = logging.getLogger(__name__)

# Maximum number of rejected files to log. The full list is written to a table.
MAX_LOGGED_FILES = 100


def ingest_customer_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV exports into one typed table per platform, assigning each record a platform-prefixed id.

    Files whose header lacks a required column are rejected, and malformed lines are quarantined; both are written
    alongside the customer tables. Returns the loaded records with their source file and line number.
    """
    ingest_result = ingest(DataFolder(spark, data_dir).export_lines())
    with OutputFolder(spark, output_dir, "ingest_customer_exports").publish() as output:
        _write_ingest_result(ingest_result, output)
    return cast_money_to_double(union_by_name(*ingest_result.platforms))


def exports_to_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: LinkSettings = STANDARD_SETTINGS,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Ingest raw CSV exports, link them with the saved model and compute KPIs in a single run.

    Records, quarantined lines, match files and KPIs are published atomically, so readers never see matches and
    records from different runs, and an interrupted run is safe to retry.
    """
    model = DataFolder(spark, model_dir or data_dir).model(settings.comparisons)
    ingest_result = ingest(DataFolder(spark, data_dir).export_lines())
    ingest_result.sizes.require_records()
    with OutputFolder(spark, output_dir, "exports_to_kpis").publish() as output:
        _write_ingest_result(ingest_result, output)
        matches = link(ingest_result.platforms, model, settings, thresholds)
        columns = get_match_file_columns(matches, settings.comparisons)
        matches = checkpoint(
            matches.select(*columns, "total_spent_l", "lifetime_value_r")
        )
        output.tiers(matches.select(columns))
        metrics = checkpoint(_compute_run_metrics(ingest_result, matches, thresholds))
        output.json("kpi_snapshot", metrics.first().asDict())
    return metrics


def combined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both platforms and union their linkage columns, unchanged, into one lookup table."""
    platforms = DataFolder(spark, data_dir).platforms(
        needs=("source_platform", "source_customer_id")
    )
    logger.info(
        "Prepared %d shop and %d billing records", *platforms.sizes().require_records()
    )
    return platforms.stacked().select(*LINKAGE_COLUMNS)


def standardize_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: LinkSettings = POS_AWARE_SETTINGS,
) -> DataFrame:
    """Standardize the contact fields of both platforms and publish the result as an input folder for linking.

    Linking compares raw text, so a reformatted phone number or an email alias removes a pair's strongest evidence.
    Ids and monetary columns are unchanged, and matches found in the standardized folder also apply to the original.
    """
    platforms = DataFolder(spark, data_dir).platforms()
    with OutputFolder(spark, output_dir, "standardize_customers").publish() as output:
        output.platforms(
            platforms.each(lambda df: standardize(df, settings.filler_values))
        )
    return union_by_name(
        *(output.stored(table.name) for table in CUSTOMER_TABLES)
    ).select("unique_id", *CONTACT_FIELDS)


def _compute_run_metrics(
    ingest_result: IngestResult, matches: DataFrame, thresholds: Thresholds
) -> DataFrame:
    auto_matches = value.with_total_value(
        matches.filter(thresholds.merges()), "total_spent_l", "lifetime_value_r"
    )
    metrics = combine_summaries(
        value.compute_kpis(auto_matches, ingest_result.platforms),
        summarize(ingest_result.quarantine, quarantined_lines="count(*)"),
        summarize(matches, review_pairs=f"count_if(tier = '{NEEDS_REVIEW}')"),
    )
    return cast_money_to_double(metrics).select(
        "total_records",
        "quarantined_lines",
        "duplicates_found",
        "review_pairs",
        "unique_customers",
        "hidden_value",
    )


def _write_ingest_result(ingest_result: IngestResult, output: RunOutput) -> None:
    output.platforms(ingest_result.platforms)
    output.table("quarantine", ingest_result.quarantine)
    output.table("refused_files", ingest_result.refused_files)
    for file_name, missing_columns in ingest_result.refused_files.orderBy(
        "file_name"
    ).take(MAX_LOGGED_FILES):
        logger.warning("Refused %s: missing columns %s", file_name, missing_columns)
    logger.info("Loaded %d shop and %d billing records", *ingest_result.sizes)
