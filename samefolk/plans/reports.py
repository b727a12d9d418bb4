"""Business reports: KPIs, value breakdowns and exports for matched customers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefolk.functions.sql import array, double
from samefolk.operators import confidence, history, value
from samefolk.operators.frames import cast_money_to_double, union_by_name, summarize
from samefolk.operators.linking import PAIR_KEYS
from samefolk.operators.matches import deduplicate_matches, exclude_records
from samefolk.operators.platforms import Platforms
from samefolk.operators.ranking import number_rows
from samefolk.session import checkpoint
from samefolk.settings import STANDARD_THRESHOLDS
from samefolk.sources.inputs import MONEY_COLUMNS, DataFolder
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.schemas import AUTO_MATCHES
from samefolk.sources.states import read_states, save_state

logger = logging.getLogger(__name__)

# Number of top customers by value shown in the report log and on the dashboard.
REPORT_TOP = 5
DASHBOARD_TOP = 10

# Snapshots are comparable only at the standard threshold, so they are saved only within this tolerance of it.
SNAPSHOT_TOLERANCE = 0.001

QUANTILE_PERCENTS = (10, 25, 50, 75, 90, 95, 99)

_SHOWN = list(value.DISPLAY_LABELS)


def kpi_report(
    spark: SparkSession,
    data_dir: str,
    *,
    matches_dir: str | None = None,
    include_hard_cases: bool = True,
) -> DataFrame:
    """Report duplicates, unique customers and combined value for auto-merged pairs, and log the top customers.

    With ``include_hard_cases=False``, hard-case records and all pairs containing them are excluded.
    """
    platforms = DataFolder(spark, data_dir).platforms(needs=MONEY_COLUMNS)
    auto_matches = DataFolder(spark, matches_dir or data_dir).read(AUTO_MATCHES)
    if not include_hard_cases:
        auto_matches = exclude_records(
            auto_matches, platforms.only_hard_cases().stacked()
        )
        platforms = platforms.without_hard_cases()
    values = value.with_values(auto_matches, platforms)
    top_ranked = value.get_top_customers(
        value.get_matched_customers(values), REPORT_TOP
    )
    for row in top_ranked.select(
        "value_rank", "name", "total_value", "shop_spent", "billing_value"
    ).collect():
        logger.info("Most valuable no. %d: %s with $%s (shop $%s, billing $%s)", *row)
    return cast_money_to_double(value.compute_kpis(values, platforms))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
    states_dir: str | None = None,
    threshold: float = STANDARD_THRESHOLDS.auto_merge,
    customer_type: str = "all",
) -> DataFrame:
    """Rebuild the dashboard tables and return the KPIs with their deltas since the last run.

    ``customer_type`` filters the customer tables but not the KPIs. Previous snapshots are read from ``states_dir``
    and the new one is written to ``output_dir``; use the same directory for both to compare consecutive runs.
    """
    platforms, values = _load_match_values(spark, data_dir, matches_dir, threshold)
    values = checkpoint(values)
    customers = value.get_matched_customers(values, customer_type)
    states = read_states(spark, states_dir or data_dir)
    kpis = checkpoint(
        cast_money_to_double(
            history.compare_with_last_run(value.compute_kpis(values, platforms), states)
        )
    )

    folder = OutputFolder(spark, output_dir, "dashboard_refresh")
    with folder.publish() as output:
        output.table("headline", kpis)
        output.table(
            "top_customers",
            value.get_top_customers(customers, DASHBOARD_TOP).select(
                "value_rank", *_SHOWN
            ),
        )
        output.table("revenue_split", value.revenue_split(customers))
        output.table("value_distribution", value.compute_value_distribution(customers))
        output.table("insight_counts", value.count_audience_segments(customers))
        output.table("confidence_histogram", confidence.compute_histogram(values))
        output.table("confidence_summary", confidence.summarize_probabilities(values))
    if abs(threshold - STANDARD_THRESHOLDS.auto_merge) < SNAPSHOT_TOLERANCE:
        snapshot = kpis.withColumnRenamed("match_precision", "precision").select(
            *history.SNAPSHOT_KEYS
        )
        save_state(spark, folder.root, "kpi", snapshot.first().asDict())
    return kpis


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI history from saved snapshots, with run-over-run deltas."""
    return history.build_snapshot_history(read_states(spark, data_dir))


def kpis_by_threshold(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Precompute the KPIs for every threshold on the confidence slider."""
    platforms, values = _load_match_values(spark, data_dir, matches_dir, threshold=0.0)
    aggregations = {
        name: value.VALUE_TOTALS[name]
        for name in ("duplicates_found", "hidden_value", "vip_count")
    }
    record_count = summarize(platforms.stacked(), records="count(*)").scalar()
    return cast_money_to_double(
        confidence.aggregate_by_threshold(values, **aggregations)
        .withColumn("unique_customers", record_count - F.col("duplicates_found"))
        .select(
            "threshold_pct",
            "duplicates_found",
            "unique_customers",
            "hidden_value",
            "vip_count",
        )
    )


def cross_platform_value(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Return the shop spend, billing value and combined value of each auto-merged pair."""
    pairs = _load_merged_customers(spark, data_dir, matches_dir).selectExpr(
        "row_id",
        "shop_uid",
        "billing_uid",
        "name_l AS name",
        "email",
        "match_probability AS match_confidence",
        "shop_spent",
        "billing_value",
        "total_value",
    )
    return cast_money_to_double(pairs)


def top_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
    threshold: float | None = None,
    customer_type: str = "all",
    count: int = DASHBOARD_TOP,
) -> DataFrame:
    """List and export the most valuable cross-platform customers.

    Uses the auto-merged pairs by default. If ``threshold`` is set, uses pairs at or above it from both match files.
    """
    customers = _load_customer_listing(
        spark, data_dir, matches_dir, threshold, customer_type
    )
    top_ranked = checkpoint(
        value.get_top_customers(customers, count).select(
            "value_rank", *customers.columns
        )
    )
    return _export_customers(
        top_ranked, OutputFolder(spark, output_dir, "top_customers")
    )


def all_customers_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
    threshold: float | None = None,
    customer_type: str = "all",
) -> DataFrame:
    """Rank and export every cross-platform customer by combined value, filtered as in ``top_customers``."""
    customers = _load_customer_listing(
        spark, data_dir, matches_dir, threshold, customer_type
    )
    ranked = number_rows(
        customers, value.get_value_sort_order(customers), "value_rank", start=1
    ).rows
    folder = OutputFolder(spark, output_dir, "all_customers_export")
    return _export_customers(
        ranked.select(
            *value.get_file_position_columns(customers), "value_rank", *_SHOWN
        ),
        folder,
    )


def search_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
    threshold: float | None = None,
    customer_type: str = "all",
    pattern: str = "n [dt]|[+]shop@",
    literal: bool = False,
    unicode_case: bool = False,
) -> DataFrame:
    """Find and export customers whose name or email matches a regex, or contains a substring if ``literal`` is set.

    Matching is case-insensitive for ASCII, or for all letters with ``unicode_case``. See ``top_customers`` for filters.
    """
    customers = _load_customer_listing(
        spark, data_dir, matches_dir, threshold, customer_type
    )
    hits = value.search(customers, pattern, literal, unicode_case)
    return _export_customers(
        checkpoint(hits.orderBy(value.get_value_sort_order(hits))),
        OutputFolder(spark, output_dir, "search_customers"),
    )


def bin_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
    threshold: float | None = None,
    customer_type: str = "all",
    value_range: str = "$2K-3K",
) -> DataFrame:
    """Rank and export the customers in one bin of the value distribution, filtered as in ``top_customers``."""
    customers = _load_customer_listing(
        spark, data_dir, matches_dir, threshold, customer_type
    )
    ranked, total = number_rows(
        value.filter_by_value_range(customers, value_range),
        value.get_value_sort_order(customers),
        "bin_rank",
        1,
    )
    listing = ranked.selectExpr(
        *value.get_file_position_columns(customers),
        "bin_rank",
        f"{total}L AS bin_customers",
        *_SHOWN,
    )
    return _export_customers(listing, OutputFolder(spark, output_dir, "bin_drilldown"))


def dashboard_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
    threshold: float = 0.85,
    customer_type: str = "billing_primary",
    pattern: str = "[ÄéÍØÜÑ]|[+]DEAL",
    value_range: str = "$3K-5K",
) -> DataFrame:
    """Export the four filtered dashboard lists: all customers, the top ten, search results, and one value range.

    The search is case-insensitive for all Unicode letters. Each list is a separate CSV; all are published together.
    """
    _, values = _load_match_values(spark, data_dir, matches_dir, threshold)
    customers = value.get_matched_customers(values, customer_type).select(
        *PAIR_KEYS, *value.get_file_position_columns(values), *_SHOWN
    )
    ranked = number_rows(
        customers, value.get_value_sort_order(customers), "list_rank", start=1
    )
    by_rank = ranked.rows.withColumnRenamed("list_rank", "value_rank")
    exports = {
        "all": ranked,
        "top": (
            ranked.rows.filter(f"list_rank <= {DASHBOARD_TOP}"),
            min(ranked.total, DASHBOARD_TOP),
        ),
        "search": number_rows(
            value.search(by_rank, pattern, unicode_case=True),
            ["value_rank"],
            "list_rank",
            start=1,
        ),
        "range": number_rows(
            value.filter_by_value_range(by_rank, value_range),
            ["value_rank"],
            "list_rank",
            start=1,
        ),
    }
    listings = []
    with OutputFolder(spark, output_dir, "dashboard_downloads").publish() as output:
        for name, (df, row_count) in exports.items():
            output.csv(name, _with_display_labels(df))
            columns = (
                f"'{name}' AS list_name",
                *PAIR_KEYS,
                "list_rank",
                f"{row_count}L AS list_size",
                *_SHOWN,
            )
            listings.append(df.selectExpr(*columns))
    return cast_money_to_double(union_by_name(*listings))


def filtered_customer_view(
    spark: SparkSession,
    data_dir: str,
    *,
    matches_dir: str | None = None,
    threshold: float = 0.85,
    customer_type: str = "billing_primary",
) -> DataFrame:
    """List customers from both match files, filtered by confidence threshold and customer type."""
    _, values = _load_match_values(spark, data_dir, matches_dir, threshold)
    return cast_money_to_double(
        value.get_matched_customers(values, customer_type).select(*PAIR_KEYS, *_SHOWN)
    )


def primary_platform_split(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Split the combined revenue by platform, overall and by the customer's primary (higher-spend) platform."""
    return cast_money_to_double(
        value.revenue_split(_load_merged_customers(spark, data_dir, matches_dir))
    )


def value_distribution(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Count the cross-platform customers in each combined-value bin."""
    return value.compute_value_distribution(
        _load_merged_customers(spark, data_dir, matches_dir)
    )


def insight_counts(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Count the customers in the VIP retargeting and cross-sell segments."""
    return value.count_audience_segments(
        _load_merged_customers(spark, data_dir, matches_dir)
    )


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Estimate combined-value quantiles within 0.01% rank error, for choosing value bins and the VIP threshold."""
    fractions = array(double(percent / 100) for percent in QUANTILE_PERCENTS)
    quantiles_expr = f"percentile_approx(double(total_value), {fractions}, 10000)"
    return (
        summarize(
            _load_merged_customers(spark, data_dir, matches_dir),
            quantiles=quantiles_expr,
        )
        .selectExpr("posexplode(quantiles) AS (position, quantile_value)")
        .selectExpr(
            f"{array(QUANTILE_PERCENTS)}[position] AS quantile_pct", "quantile_value"
        )
    )


def _load_merged_customers(
    spark: SparkSession,
    data_dir: str,
    matches_dir: str | None,
    customer_type: str = "all",
) -> DataFrame:
    platforms = DataFolder(spark, data_dir).platforms(needs=MONEY_COLUMNS)
    auto_matches = DataFolder(spark, matches_dir or data_dir).read(AUTO_MATCHES)
    return value.get_matched_customers(
        value.with_values(auto_matches, platforms), customer_type
    )


def _load_customer_listing(
    spark: SparkSession,
    data_dir: str,
    matches_dir: str | None,
    threshold: float | None,
    customer_type: str,
) -> DataFrame:
    if threshold is None:
        customers = _load_merged_customers(spark, data_dir, matches_dir, customer_type)
    else:
        _, values = _load_match_values(spark, data_dir, matches_dir, threshold)
        customers = value.get_matched_customers(values, customer_type)
    return customers.select(*value.get_file_position_columns(customers), *_SHOWN)


def _load_match_values(
    spark: SparkSession, data_dir: str, matches_dir: str | None, threshold: float
) -> tuple[Platforms, DataFrame]:
    platforms = DataFolder(spark, data_dir).platforms(needs=MONEY_COLUMNS)
    pairs = deduplicate_matches(
        DataFolder(spark, matches_dir or data_dir).match_files(), "name_l", "email_l"
    )
    return platforms, value.with_values(
        pairs.filter(F.col("match_probability") >= threshold), platforms
    )


def _export_customers(sorted_customers: DataFrame, folder: OutputFolder) -> DataFrame:
    with folder.publish() as output:
        output.csv("customers", _with_display_labels(sorted_customers))
    return cast_money_to_double(sorted_customers)


def _with_display_labels(customers: DataFrame) -> DataFrame:
    return customers.select(_SHOWN).toDF(*value.DISPLAY_LABELS.values())
