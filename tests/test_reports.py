"""Tests for report outputs and parameters."""

import csv
import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from samefolk.cli import JOBS
from samefolk.plans import matches, reports, validation
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    get_published_dir,
    read_records,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def minimal_data(tmp_path) -> str:
    """Write customers and auto-merge matches, without a review file or saved state."""
    tables = generate_edge_case_tables(seed=1)
    required_tables = {
        name: tables[name]
        for name in ("shop_customers", "billing_customers", "auto_matches")
    }
    return write_tables(tmp_path / "data", **required_tables)


@pytest.mark.parametrize(
    "name",
    ["top_customers", "all_customers_export", "search_customers", "bin_drilldown"],
)
def test_exports_are_standard_csv_with_headers_and_sorted_rows(
    spark, odd_data, output_dir, name
):
    result_rows = JOBS[name](spark, odd_data, output_dir).collect()
    exported_rows = []
    for part_path in sorted(
        (get_published_dir(spark, output_dir, name) / "customers.csv").glob("part-*")
    ):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            exported_rows += csv.DictReader(csv_file)
    assert list(exported_rows[0]) == [
        "Name",
        "Email",
        "Shop Spent",
        "Billing Value",
        "Total Value",
        "Confidence",
    ]
    assert [
        (row["Name"], row["Email"], float(row["Total Value"])) for row in exported_rows
    ] == [
        (row.name or "", row.email or "", row.total_value)
        for row in sorted(result_rows, key=lambda row: (-row.total_value, row.row_id))
    ]


def test_retiered_match_files_round_trip(spark, odd_data, output_dir):
    combined_df = matches.all_matches(spark, odd_data, output_dir).filter(
        "tier != 'discarded'"
    )
    reloaded_df = matches.all_matches(spark, f"{output_dir}/all_matches")
    assert collect_sorted_rows(reloaded_df.drop("source_file")) == collect_sorted_rows(
        combined_df.drop("source_file")
    )


def test_match_file_without_required_columns_fails(spark, minimal_data):
    path = f"{minimal_data}/auto_matches.parquet"
    pq.write_table(
        pq.read_table(path).drop_columns(["name_l", "match_probability", "phone_r"]),
        path,
    )
    with pytest.raises(ValueError, match=r"\['match_probability', 'name_l'\]"):
        matches.all_matches(spark, minimal_data)


def test_literal_search_treats_regex_metacharacters_as_text(spark, odd_data):
    hits = reports.search_customers(
        spark, odd_data, pattern="N+SHOP@", literal=True
    ).collect()
    assert {row.email for row in hits} == {"ann.dunn+shop@x.test"}
    assert reports.search_customers(
        spark, odd_data, pattern=r"\E.*'", literal=True
    ).isEmpty()


def test_unknown_filter_values_are_rejected(spark, odd_data):
    with pytest.raises(ValueError, match="Unknown value range"):
        reports.bin_drilldown(spark, odd_data, value_range="$1M+")
    with pytest.raises(ValueError, match="Unknown customer type"):
        reports.filtered_customer_view(spark, odd_data, customer_type="both")


def test_kpi_report_logs_top_customers_and_can_exclude_hard_cases(
    spark, odd_data, caplog
):
    caplog.set_level(logging.INFO, "samefolk")
    report = reports.kpi_report(spark, odd_data, include_hard_cases=False).first()
    records = [
        *read_records(odd_data, "shop_customers"),
        *read_records(odd_data, "billing_customers"),
    ]
    assert report.total_records == sum(
        "CUST_HARD" not in (record["true_customer_id"] or "") for record in records
    )
    assert caplog.text.count("Most valuable") == 5


def test_dashboard_computes_deltas_from_last_run_at_default_threshold(
    spark, minimal_data, output_dir
):
    def refresh(**options):
        return reports.dashboard_refresh(
            spark, minimal_data, output_dir, states_dir=output_dir, **options
        ).first()

    baseline = refresh()
    assert baseline[4:] == (None, None, None, None)
    [snapshot_path] = Path(output_dir, "states").glob("kpi-*.json")
    assert json.loads(snapshot_path.read_text()) == {
        **dict(list(baseline.asDict().items())[:4]),
        "precision": None,
    }

    precision = (
        validation.validate_matches(spark, minimal_data, output_dir)
        .first()
        .overall_precision
    )
    low_threshold_kpis = refresh(threshold=0.8)
    assert (
        low_threshold_kpis.unique_customers_delta
        == baseline.duplicates_found - low_threshold_kpis.duplicates_found
        < 0
    )
    assert (
        low_threshold_kpis.total_records_delta,
        low_threshold_kpis.match_precision,
    ) == (None, precision)

    assert refresh(customer_type="billing_primary") == (
        *baseline[:4],
        precision,
        None,
        None,
        None,
    )
    run_dir = get_published_dir(spark, output_dir, "dashboard_refresh")
    assert all(
        row["billing_value"] > row["shop_spent"]
        for row in read_records(run_dir, "top_customers")
    )
    assert (
        sum(row["pairs"] for row in read_records(run_dir, "confidence_histogram"))
        == baseline.duplicates_found
    )
    assert reports.kpi_history(spark, output_dir).count() == 2


def test_snapshot_write_failure_only_logs_warning(
    spark, minimal_data, tmp_path, caplog
):
    (tmp_path / "states").write_text("a file where the folder should be")
    assert (
        reports.dashboard_refresh(spark, minimal_data, str(tmp_path))
        .first()
        .total_records
        == 130
    )
    assert "kpi state was not saved" in caplog.text
