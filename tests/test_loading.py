"""Tests for record ingestion and standardization. The malformed files and contact details are synthetic."""

import json
from decimal import Decimal

import pytest

from samefolk.functions.standard_forms import STANDARDIZERS
from samefolk.operators import ingest
from samefolk.plans import loading, reports
from tests.odd_tables import EXPORT_FILES, HEADER, generate_edge_case_tables
from tests.support import (
    evaluate,
    get_published_dir,
    read_records,
    collect_sorted_rows,
    write_tables,
)


def write_exports(data_dir, files: dict[str, list[str]]) -> str:
    (data_dir / "exports").mkdir(parents=True)
    for name, lines in files.items():
        (data_dir / "exports" / name).write_text("\n".join(lines) + "\n", "utf-8")
    return write_tables(
        data_dir, model_levels=generate_edge_case_tables(seed=1)["model_levels"]
    )


def test_ingest_parses_fields_strictly_and_preserves_text(spark, odd_data):
    shop_df = loading.ingest_customer_exports(spark, odd_data).filter(
        "source_platform = 'shop'"
    )
    columns = (
        "unique_id",
        "true_customer_id",
        "name",
        "email",
        "address",
        "zipcode",
        "order_count",
        "total_spent",
    )
    assert collect_sorted_rows(shop_df.select(*columns)) == [
        ("SHOP_0", "C3", "Cy", "cy@x.test", "a", "z", None, 40.1),
        (
            "SHOP_1",
            "C1",
            "Ann Dunn",
            "ann.dunn@x.test",
            '1 Oak St, "rear" \\',
            "00417",
            7,
            -12.5,
        ),
        (
            "SHOP_2",
            "C1",
            "Ann Dunn",
            "ann.dunn@x.test",
            '1 Oak St, "rear" \\',
            "00417",
            7,
            -12.5,
        ),
        ("SHOP_3", " C2 ", '5" Bo', None, " ", "0120", None, None),
        ("SHOP_4", "C3", "Cy", "cy@x.test", "a", "z", None, None),
        ("SHOP_5", "C4", "Di", "di@x.test", "b", "y", None, None),
    ]


def test_malformed_lines_and_rejected_files_are_recorded_with_reasons(
    spark, odd_data, output_dir, caplog
):
    loading.ingest_customer_exports(spark, odd_data, output_dir)
    run_dir = get_published_dir(spark, output_dir, "ingest_customer_exports")

    reasons = {
        row["line_no"]: row["reason"] for row in read_records(run_dir, "quarantine")
    }
    assert reasons == {
        7: "unclosed_quote",
        8: "too_few_fields",
        9: "too_many_fields",
        10: "too_few_fields",
    }
    assert {
        row["file_name"]: row["missing_columns"]
        for row in read_records(run_dir, "refused_files")
    } == {
        "billing_miscased.csv": ["address", "email"],
        "shop_headless.csv": sorted(HEADER.split(",")),
    }
    assert (
        "Refused billing_miscased.csv: missing columns ['address', 'email']"
        in caplog.text
    )
    billing = {
        row["unique_id"]: row for row in read_records(run_dir, "billing_customers")
    }
    assert len(billing) == 4 and billing["BILL_0"]["lifetime_value"] == Decimal(
        "100.00"
    )
    assert "total_spent" not in billing["BILL_0"]


def test_ingest_from_csv_files_matches_export_lines_table(spark, odd_data, tmp_path):
    csv_df = loading.ingest_customer_exports(
        spark, write_exports(tmp_path, EXPORT_FILES)
    )
    assert collect_sorted_rows(csv_df) == collect_sorted_rows(
        loading.ingest_customer_exports(spark, odd_data)
    )


def test_ingest_result_is_unchanged_above_broadcast_limit(spark, odd_data, monkeypatch):
    broadcast_rows = collect_sorted_rows(
        loading.ingest_customer_exports(spark, odd_data)
    )
    monkeypatch.setattr(ingest, "MAX_BROADCAST_FILES", 0)
    assert (
        collect_sorted_rows(loading.ingest_customer_exports(spark, odd_data))
        == broadcast_rows
    )


def test_ingest_preserves_large_fields_and_text_after_closing_quote(spark, tmp_path):
    long_address = 'a "b", ' * 40_000
    line = 'C1,"Ann" Dunn,,,"' + long_address.replace('"', '""') + '",'
    record = loading.ingest_customer_exports(
        spark, write_exports(tmp_path, {"shop.csv": [HEADER, line]})
    ).first()
    assert (record.name, record.address) == ("Ann Dunn", long_address)


def test_exports_to_kpis_publishes_consistent_records_matches_and_kpis(
    spark, tiny_data, output_dir
):
    kpis = loading.exports_to_kpis(spark, tiny_data, output_dir).first()
    snapshot = json.loads(
        (
            get_published_dir(spark, output_dir, "exports_to_kpis")
            / "kpi_snapshot.json"
        ).read_text()
    )
    report = reports.kpi_report(spark, f"{output_dir}/exports_to_kpis").first()
    assert snapshot == kpis.asDict()
    for metric in (
        "total_records",
        "duplicates_found",
        "unique_customers",
        "hidden_value",
    ):
        assert report[metric] == kpis[metric]


def test_exports_to_kpis_requires_records_from_both_platforms(spark, tmp_path):
    with pytest.raises(ValueError, match="billing platform is empty"):
        loading.exports_to_kpis(
            spark, write_exports(tmp_path, {"shop_a.csv": EXPORT_FILES["shop_a.csv"]})
        )


@pytest.mark.parametrize(
    ("field", "spellings", "standard"),
    [
        (
            "name",
            [
                "Renée Holt",
                "Holt, Rene\N{COMBINING ACUTE ACCENT}e",
                "ReneeHolt",
                " RENEE  HOLT",
            ],
            "holt renee",
        ),
        (
            "email",
            ["Ann.Dunn@x.test", "anndunn+shop.2@X.test ", "a.n.n.dunn@x.test"],
            "anndunn@x.test",
        ),
        (
            "phone",
            [
                "012-345-6789",
                "+1 (012) 345.6789",
                "0123456789 x12",
                "012 345 6789 ext. 3",
            ],
            "0123456789",
        ),
        (
            "address",
            ["1 Oak Street, Apartment 3", '1 oak st.\n"Apt" 3'],
            "1 oak st apt 3",
        ),
        ("zipcode", ["01200", "1200", " 1200 "], "01200"),
        (
            "zipcode",
            ["012003456", "12003456", "1200-3456", " 01200 3456"],
            "01200-3456",
        ),
    ],
)
def test_field_variants_standardize_to_same_value(spark, field, spellings, standard):
    values = [(value,) for value in (*spellings, standard, None, "", " ")]
    expected = [standard] * (len(spellings) + 1) + [None] * 3
    assert (
        evaluate(spark, STANDARDIZERS[field]("value"), values, "value STRING")
        == expected
    )
