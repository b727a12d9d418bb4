"""Compare the results of approximate jobs with exact results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from samefolk.operators import joins
from samefolk.operators.platforms import Platforms
from samefolk.operators.profiling import find_hot_keys, estimate_key_overlap
from samefolk.plans import candidates, profiling, reports, review
from samefolk.plans.candidates_sql import ALL_SIMILAR_NAME_PAIRS
from samefolk.plans.profiling_sql import RECORDS_PER_BLOCKING_KEY
from samefolk.plans.reports_sql import CROSS_PLATFORM_VALUE
from samefolk.plans.review_sql import APPLY_DECISIONS
from samefolk.session import configured
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_records,
    collect_sorted_rows,
    run_sql,
    build_match_rows,
    write_tables,
)


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_fuzzy_name_candidates_have_high_recall_and_no_false_positives(spark, data_dir):
    actual = collect_sorted_rows(candidates.fuzzy_name_candidates(spark, data_dir))
    expected = set(collect_sorted_rows(run_sql(data_dir, ALL_SIMILAR_NAME_PAIRS)))
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected) > 0
    assert set(actual) <= expected
    assert all(similarity < 1 for _, _, similarity, _ in expected - set(actual))


def test_skewed_bands_are_not_replicated_and_similarity_uses_full_names(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: many names with the same surname, and long names that differ only in their prefix.
    rng = random.Random(4)
    suffix = (
        "thequickbrownfoxjumpsoveralazydog"
        + "0123456789"
        + "zyxwvutsrqponmlkjihgfedcba"
    )
    tables = {
        table: [
            {"unique_id": f"{table}{i}", "name": name}
            for i, name in enumerate(
                [
                    prefix * 20 + suffix,
                    *(f"{rng.getrandbits(40):x} Dunnet" for _ in range(600)),
                ]
            )
        ]
        for table, prefix in (("shop_customers", "a"), ("billing_customers", "b"))
    }
    extra_row_counts = []

    def spy_copy_to_tiles(df, *args, copy_to_tiles=joins._copy_to_tiles, **kwargs):
        replicated_df = copy_to_tiles(df, *args, **kwargs)
        extra_row_counts.append(replicated_df.count() - df.count())
        return replicated_df

    monkeypatch.setattr(joins, "_copy_to_tiles", spy_copy_to_tiles)
    data_dir = write_tables(tmp_path, **tables)
    actual = collect_sorted_rows(candidates.fuzzy_name_candidates(spark, data_dir))
    assert (
        actual == collect_sorted_rows(run_sql(data_dir, ALL_SIMILAR_NAME_PAIRS)) != []
    )
    assert extra_row_counts and not any(extra_row_counts)


def test_approx_hot_keys_returns_keys_meeting_frequency_threshold(spark, data_dir):
    record_count = sum(
        len(read_records(data_dir, table))
        for table in ("shop_customers", "billing_customers")
    )
    counts = [
        (*key, shop + billing)
        for *key, shop, billing in collect_sorted_rows(
            run_sql(data_dir, RECORDS_PER_BLOCKING_KEY)
        )
    ]
    expected = [row for row in counts if row[-1] >= max(0.003 * record_count, 4)]
    assert (
        collect_sorted_rows(profiling.approx_hot_keys(spark, data_dir))
        == expected
        != []
    )


def test_key_overlap_is_exact_on_small_tables(spark, data_dir):
    counts = collect_sorted_rows(run_sql(data_dir, RECORDS_PER_BLOCKING_KEY))
    for key_name, *estimates in collect_sorted_rows(
        profiling.approx_key_overlap(spark, data_dir)
    ):
        presence = [
            (shop > 0, billing > 0)
            for name, _, shop, billing in counts
            if name == key_name
        ]
        assert estimates == [
            *map(sum, zip(*presence)),
            len(presence),
            sum(map(all, presence)),
        ]


def test_sketches_are_accurate_across_partitions_at_high_cardinality(spark):
    def build_records(start: int, end: int):
        zipcode_expr = "IF(id % 250 = 0, 'barely hot', IF(id % 1000 = 1, 'warm', string(id))) AS zipcode"
        ids_df = spark.range(start, end, numPartitions=8)
        return ids_df.selectExpr(
            "string(id) AS email", "string(NULL) AS phone", zipcode_expr
        )

    platforms = Platforms(build_records(0, 300_000), build_records(200_000, 450_000))
    overlap = {
        name: estimates
        for name, *estimates in estimate_key_overlap(platforms).collect()
    }
    assert overlap["email"][:3] == pytest.approx([300_000, 250_000, 450_000], rel=0.02)
    assert overlap["phone"] == [0, 0, 0, 0]
    assert collect_sorted_rows(find_hot_keys(platforms, 0.003)) == [
        ("zipcode", "barely hot", 2_200)
    ]


def test_value_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = sorted(run_sql(data_dir, CROSS_PLATFORM_VALUE)["total_value"].to_pylist())
    quantiles = collect_sorted_rows(reports.approx_value_quantiles(spark, data_dir))
    assert [percentile for percentile, _ in quantiles] == [10, 25, 50, 75, 90, 95, 99]
    for percentile, value in quantiles:
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert (
            min_rank <= max_rank
            and min_rank - 1 <= len(values) * percentile / 100 <= max_rank + 1
        )


def expected_calibration(data_dir: str) -> list[tuple]:
    statuses = {
        row[:2]: row[3]
        for row in collect_sorted_rows(run_sql(data_dir, APPLY_DECISIONS))
    }
    rows = []
    for match in read_records(data_dir, "review_matches"):
        status = statuses[tuple(sorted([match["unique_id_l"], match["unique_id_r"]]))]
        rows.append(
            (
                match["row_id"],
                match["match_probability"],
                {"accepted": True, "rejected": False}.get(status),
            )
        )
    fit = brute_force.isotonic_fit([row[1:] for row in rows if row[2] is not None])
    return [
        (
            *row,
            (
                fit[max((x for x in fit if x <= row[1]), default=min(fit))]
                if fit
                else None
            ),
        )
        for row in rows
    ]


def test_calibration_matches_isotonic_regression(spark, odd_data):
    assert_same_rows(
        review.calibrate_review_scores(spark, odd_data), expected_calibration(odd_data)
    )


@pytest.mark.parametrize("decided", [0, 1, 150])
def test_calibration_is_correct_across_partitions_and_with_few_decisions(
    spark, tmp_path, decided
):
    rng = random.Random(5)
    queue = build_match_rows(
        *((f"SHOP_{i}", f"BILL_{i}", rng.randrange(50) / 50) for i in range(200))
    )
    decisions = [
        row
        | {
            "decision_id": row["row_id"],
            "decided_at": timestamp_at(0),
            "decision": decision,
        }
        for row in queue[:decided]
        for decision in [
            "accept" if rng.random() < row["match_probability"] else "reject"
        ]
    ]
    data_dir = write_tables(tmp_path, review_matches=queue, review_decisions=decisions)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            review.calibrate_review_scores(spark, data_dir),
            expected_calibration(data_dir),
        )
