"""Tests against hand-calculated results for nine records with tied scores and values on bin boundaries.

All customer data is synthetic.
"""

from decimal import Decimal

import pytest

from samefolk.cli import JOBS
from samefolk.plans import customers, reports, review
from samefolk.sources.formats import read_csv
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_published_dir,
    read_records,
    collect_sorted_rows,
    build_match_rows,
    write_tables,
)

S1, S2, S3, S4, S5, B1, B2, B3, B4 = (
    *(f"SHOP_{i}" for i in range(1, 6)),
    *(f"BILL_{i}" for i in range(1, 5)),
)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    # Pair totals: 500.00, 2000.00, 500.01, 0 and 10000.01 (auto); 2000.01, 2000.00, 12000.01 and 3700.00 (review).
    auto_matches = build_match_rows(
        (S1, B1, 1.0),
        (B1, S2, 0.95),
        (S3, B4, 0.96),
        (S4, B3, 0.99),
        (S5, "BILL_9", 0.97),
    )
    review_matches = build_match_rows(
        (S3, B2, 0.8), (S4, B2, 0.8), (S5, B2, 0.8), (S2, B2, 0.74)
    )
    review_matches[0]["name_l"] = "RenéeFry"
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        shop_customers=table(
            "unique_id true_customer_id name email total_spent order_count address phone",
            (
                S1,
                "A",
                "Ann Dunn",
                "ann@x.test",
                Decimal("200.00"),
                2,
                "1 Oak St",
                "555-1",
            ),
            (S2, "A", "A. Dunn", "ann2@x.test", Decimal("1700.00"), 1),
            (
                S3,
                "CUST_HARD_B",
                "Renée Fry",
                None,
                Decimal("0.01"),
                None,
                "1 oak st.",
                "(555) 1",
            ),
            (S4, "C", " ", "", None, None, "\t", ""),
            (S5, None, "Di", None, Decimal("10000.01"), None, "1 Oak St", "000-000"),
        ),
        billing_customers=table(
            "unique_id true_customer_id name email lifetime_value subscription_active address phone",
            (B1, "A", "", "ann@x.test", Decimal("300.00"), True),
            (B2, "CUST_HARD_B", "R. Fry", None, Decimal("2000.00"), False),
            (B3, "C", None, None, None, None, "1 Oak St", "000-000"),
            (B4, "D", None, None, Decimal("500.00")),
        ),
        auto_matches=auto_matches,
        review_matches=review_matches,
        review_decisions=table(
            "decision_id unique_id_l unique_id_r decision decided_at",
            (1, B2, S3, "accept", timestamp_at(1)),
            (3, S4, B2, "reject", timestamp_at(2)),
            (2, S4, B2, "accept", timestamp_at(2)),
        ),
        customer_feed=table(
            "event_id changed_at change_type unique_id",
            (1, timestamp_at(1), "delete", B1),
        ),
        model_levels=generate_edge_case_tables(seed=1)["model_levels"],
    )


RANGES = ("$0-500", "$500-1K", "$1K-2K", "$2K-3K", "$3K-5K", "$5K+")
CUSTOMER_MAP = [
    (B1, B1),
    (S1, B1),
    (S2, B1),
    (B2, B2),
    (B4, B2),
    (S3, B2),
    (B3, B3),
    (S4, B3),
    (S5, S5),
]

EXPECTED = {
    "value_distribution": [
        (i, label, int(i <= 3)) for i, label in enumerate(RANGES, start=1)
    ],
    "insight_counts": [(4, 1, 3, 3)],
    "kpi_report": [(9, 5, 4, 500 / 9, 13_000.02, 2_600.004)],
    "confidence_stats": [(0.74, 0.95, 5, 0.974, 0.97, 0.95)],
    "hard_case_report": [(2, 4, 1, 3, -3, 0)],
    "mutual_best_matches": [(S1, B1, 1.0, 1), (S3, B4, 0.96, 1), (S4, B3, 0.99, 1)],
    "one_to_one_links": [
        (S1, B1, 1.0, 1, 1),
        (S3, B4, 0.96, 1, 1),
        (S4, B3, 0.99, 1, 1),
        (S5, B2, 0.8, 1, 3),
    ],
    "overmerged_clusters": [(B1, 2, 1, 2, 0.95, B1, 2, 2)],
    "cluster_accuracy": [(5, 5, 4, 0.8, 0.8, 1, 1)],
    "unified_value_kpis": [(9, 5, 4, 3, 2_700.01, 2_700.01 / 3, 1)],
    "bridge_links": [(B1, S1, B1, 1.0, 2, 1), (B1, S2, B1, 0.95, 2, 1)],
    "household_groups": [(B1, B1, 2, 6), (B2, B1, 2, 6)],
    "relink_after_rejections": [
        *[(B1, B1, None, None), (S1, B1, S1, 1), (S2, B1, S2, 1)],
        *[
            (B2, B2, B2, 3),
            (B4, B2, B2, 3),
            (S3, B2, B2, 3),
            (B3, B2, B3, 2),
            (S4, B2, B3, 2),
        ],
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, data_dir, name):
    assert_same_rows(JOBS[name](spark, data_dir), EXPECTED[name])


def test_unify_customers_merges_records_and_writes_customer_map(
    spark, data_dir, output_dir
):
    assert collect_sorted_rows(
        customers.unify_customers(spark, data_dir, output_dir).drop(
            "phone", "address", "zipcode"
        )
    ) == [
        (B1, 2, 1, 3, 1_900.0, 300.0, True, "Ann Dunn", "ann@x.test"),
        (B2, 1, 2, 0, 0.01, 2_500.0, False, "R. Fry", None),
        (B3, 1, 1, 0, 0.0, 0.0, False, " ", ""),
        (S5, 1, 0, 0, 10_000.01, 0.0, False, "Di", None),
    ]
    saved_rows = read_records(
        get_published_dir(spark, output_dir, "unify_customers"), "customer_map"
    )
    assert sorted(tuple(row.values()) for row in saved_rows) == sorted(CUSTOMER_MAP)


def test_review_queue_ranks_pending_pairs_by_value(spark, data_dir):
    queue_df = review.pending_review_queue(spark, data_dir)
    assert [row[:5] for row in collect_sorted_rows(queue_df)] == [
        (S2, B2, 2, 0.74, 3_700.0),
        (S5, B2, 1, 0.8, 12_000.01),
    ]


def test_suspected_household_pairs_are_routed_to_manual_review(
    spark, data_dir, tmp_path, output_dir
):
    columns = (
        "row_id unique_id_l unique_id_r match_probability name_l name_r email_l email_r"
    )
    auto_matches = table(
        columns,
        (0, S1, B1, 1.0, "Ann Dunn", "", "ann@x.test", "anne@x.test"),
        (1, S3, B2, 0.99, "Renée Fry", "Renee Fry"),
        (2, S2, B4, 0.98, "A. Dunn", "Max Dunn-Holt", "ann2@x.test", "max@y.test"),
        (3, B4, S2, 0.97, "Dunn", "Dunn"),
        (4, S5, B3, 0.96, "Di", None, "walkin@till.example", "walkin@till.example"),
    )
    input_dir = write_tables(
        tmp_path,
        auto_matches=auto_matches,
        review_matches=build_match_rows((B1, S1, 0.8), (S4, B3, 0.8)),
    )
    assert collect_sorted_rows(
        review.household_aware_links(spark, input_dir, output_dir)
    ) == [
        (S1, B1, 1.0, "auto_merge", False),
        (S2, B4, 0.98, "needs_review", True),
        (S3, B2, 0.99, "auto_merge", False),
        (S4, B3, 0.8, "needs_review", False),
        (S5, B3, 0.96, "needs_review", True),
    ]
    queue_df = review.pending_review_queue(
        spark, data_dir, matches_dir=f"{output_dir}/household_aware_links"
    )
    assert [row[:2] for row in collect_sorted_rows(queue_df)] == [
        (S2, B4),
        (S4, B3),
        (S5, B3),
    ]


def test_excluding_hard_cases_also_excludes_their_pairs(spark, data_dir):
    kpi_df = reports.kpi_report(spark, data_dir, include_hard_cases=False)
    assert_same_rows(kpi_df, [(7, 4, 3, 400 / 7, 12_500.01, 3_125.0025)])


def test_customer_reports_apply_threshold_and_customer_type_filters(
    spark, data_dir, output_dir
):
    filters = {"threshold": 0.8, "customer_type": "billing_primary"}

    def collect_totals(job_name: str, **options) -> list[float]:
        return [
            row.total_value
            for row in JOBS[job_name](spark, data_dir, **filters, **options).collect()
        ]

    all_totals = [2_000.01, 2_000.0, 500.01, 500.0]
    assert (
        sorted(collect_totals("filtered_customer_view"), reverse=True)
        == collect_totals("all_customers_export")
        == all_totals
    )
    assert collect_totals("top_customers", count=2) == all_totals[:2]
    assert collect_totals("bin_drilldown", value_range="$1K-2K") == [2_000.0]
    assert collect_totals("search_customers", pattern="RENÉE F") == []
    assert collect_totals("search_customers", pattern="RENÉE F", unicode_case=True) == [
        2_000.01
    ]

    reports.dashboard_downloads(
        spark, data_dir, output_dir, **filters, value_range="$0-500"
    )
    published_dir = get_published_dir(spark, output_dir, "dashboard_downloads")
    for name, expected in {
        "all": all_totals,
        "top": all_totals,
        "search": [2_000.01],
        "range": [500.0],
    }.items():
        assert [
            float(row["Total Value"])
            for row in read_csv(spark, f"{published_dir}/{name}.csv").collect()
        ] == expected
