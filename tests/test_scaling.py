"""Scalability tests: balanced partitions under key skew, and efficient query plans.

All records in this module are synthetic.
"""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from samefolk.cli import JOBS
from samefolk.operators import joins
from samefolk.operators.blocking import (
    block_join,
    block_on,
    build_self_join_rules,
    probe_join,
)
from samefolk.operators.frames import create_literal_df, summarize
from samefolk.operators.hard_cases import compute_recall_by_scenario
from samefolk.operators.linking import PAIR_KEYS, link
from samefolk.operators.patterns import count_patterns_for_rules
from samefolk.operators.platforms import Platforms
from samefolk.operators.ranking import number_rows
from samefolk.operators.validation import with_labels
from samefolk.session import configured
from samefolk.settings import (
    DEDUPE_SETTINGS,
    STANDARD_COMPARISONS,
    STANDARD_RULES,
    STANDARD_THRESHOLDS,
)
from samefolk.sources.inputs import DataFolder
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tests.test_jobs_against_sql import get_job_sql

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
STATIC_PLANS = NO_BROADCASTS | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def count_rows_per_partition(df) -> list[int]:
    return [
        row.size
        for row in summarize(
            df, "spark_partition_id() AS task", size="count(*)"
        ).collect()
    ]


@pytest.fixture
def small_partitions(spark):
    """Scale the adaptive query execution (AQE) partition sizes down to match the test data."""
    size_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    with configured(
        spark, dict.fromkeys((f"spark.sql.adaptive.{key}" for key in size_keys), "1k")
    ):
        yield


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_shuffled_columns(df, capsys) -> list[set[str]]:
    with configured(df.sparkSession, NO_BROADCASTS):
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize(
    ("hot_lefts", "hot_rights"), [(100_000, 3), (3, 100_000), (800, 800)]
)
def test_block_join_spreads_skewed_block_across_partitions(
    spark, small_partitions, hot_lefts, hot_rights
):
    left, right = (
        spark.range(3 * hot_count).selectExpr(
            "id AS unique_id", f"IF(id < {hot_count}, -1, id) AS zipcode"
        )
        for hot_count in (hot_lefts, hot_rights)
    )
    sizes = count_rows_per_partition(block_join(left, right, [block_on("zipcode")]))
    assert sum(sizes) >= hot_lefts * hot_rights
    assert len(sizes) == 4 and max(sizes) < sum(sizes) / 2


def test_small_block_join_coalesces_shuffle_partitions(spark):
    left, right = (
        spark.range(100).selectExpr("id AS unique_id", "id AS zipcode")
        for _ in range(2)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert count_rows_per_partition(
            block_join(left, right, [block_on("zipcode")])
        ) == [100]


def test_self_join_spreads_skewed_block_across_partitions(spark, small_partitions):
    records = spark.range(2_400).selectExpr(
        "id AS unique_id", "IF(id < 800, -1, id) AS zipcode"
    )
    sizes = count_rows_per_partition(
        block_join(records, records, build_self_join_rules([block_on("zipcode")]))
    )
    assert sum(sizes) == 800 * 799 // 2
    assert len(sizes) == 4 and max(sizes) < sum(sizes) / 2


def test_deduplication_reuses_blocking_shuffle(spark, tiny_data, capsys):
    data = DataFolder(spark, tiny_data)
    matches = link(
        data.platforms(),
        data.model(STANDARD_COMPARISONS),
        DEDUPE_SETTINGS,
        STANDARD_THRESHOLDS,
    )
    matches.collect()
    with configured(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert re.search(
            r"ReusedExchange .* hashpartitioning\(_tile",
            get_query_plan(matches, capsys),
        )


def test_tile_shuffle_excludes_block_hash_column(spark, capsys):
    left, right = (
        spark.range(size).selectExpr("id AS unique_id", "id % 3 AS zipcode")
        for size in (9, 6)
    )
    for other in (left, right):
        shuffles = get_shuffled_columns(
            block_join(left, other, [block_on("zipcode")]), capsys
        )
        assert ["_block" in columns for columns in shuffles if "_tile" in columns] == [
            False,
            False,
        ]


def test_duplicate_groups_are_compared_once_and_all_pairs_counted(spark):
    size = 300_000
    columns = [
        "string(NULL) AS email",
        "'Ann Dunn' AS name",
        "'000' AS phone",
        "'' AS address",
        "'00417' AS zipcode",
    ]
    shop = spark.range(size).selectExpr("id AS unique_id", *columns)
    billing = shop.withColumn(
        "name", F.expr("IF(unique_id % 3 = 0, 'Ann Dunne', 'Bo Fry')")
    )
    patterns = count_patterns_for_rules(
        Platforms(shop, billing), STANDARD_RULES, STANDARD_COMPARISONS
    )
    assert collect_sorted_rows(patterns) == [
        (-1, 0, 3, 3, 1, 2 * size**2 // 3),
        (-1, 2, 3, 3, 1, size**2 // 3),
    ]


def test_large_hard_case_is_counted_without_materializing_pairs(spark):
    size = 100_000
    shop, billing = (
        spark.range(size).selectExpr(
            f"'{prefix}' || id AS unique_id",
            "'CUST_HARD_1' AS true_customer_id",
            f"(id % 2) || '@{prefix}' AS email",
            *(f"string(id) AS {field}" for field in ("phone", "address", "zipcode")),
        )
        for prefix in ("SHOP_", "BILL_")
    )
    matches = [("SHOP_1", "BILL_1", 1.0), ("BILL_3", "SHOP_1", 0.8)]
    matches_df = create_literal_df(
        spark,
        matches,
        "unique_id_l STRING, unique_id_r STRING, match_probability DOUBLE",
    )
    half = size**2 // 2
    assert collect_sorted_rows(
        compute_recall_by_scenario(
            matches_df, Platforms(shop, billing), STANDARD_RULES, STANDARD_THRESHOLDS
        )
    ) == [
        ("A", half - size, 0, 0, 1, half - size - 1),
        ("B", size, size, 1, 0, size - 1),
        ("C", half, 0, 0, 0, half),
    ]


def test_probe_join_spreads_skewed_email_across_partitions(spark):
    events = spark.range(60_000).selectExpr(
        "id AS event_id",
        "'the same record' AS unique_id",
        "IF(id < 2, 'billing', 'shop') AS source_platform",
        "'busy@x.test' AS email",
    )
    new = Platforms.split(events.filter("event_id >= 2"))
    existing = Platforms.split(events.filter("event_id < 2"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sizes = count_rows_per_partition(
            probe_join(new, existing, [block_on("email")], row_id="event_id")
        )
    assert sum(sizes) == 2 * 59_998 and max(sizes) < sum(sizes) / 2


def test_task_retries_do_not_change_pairs_or_row_numbers(spark):
    @F.udf("BIGINT")
    def fail_on_first_attempt(value):
        if value % 50 == 49 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return value

    def collect_numbered_pairs(identity_fn) -> list[tuple]:
        records = spark.range(200).select(
            identity_fn("id").alias("unique_id"), (F.col("id") % 2).alias("zipcode")
        )
        pairs = block_join(records, records, [block_on("zipcode")])
        ids = pairs.select(identity_fn("unique_id_l").alias("left"), "unique_id_r")
        return collect_sorted_rows(number_rows(ids, ids.columns, "position").rows)

    assert collect_numbered_pairs(fail_on_first_attempt) == collect_numbered_pairs(
        F.col
    )


def test_lookup_join_uses_skew_join_between_aggregations(spark, capsys):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "sha1(string(id)) AS load"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with configured(spark, NO_BROADCASTS | skew_conf):
        joined = joins.lookup_join(df, summarize(df, "key", holders="count(*)"), "key")
        result = summarize(
            joined, "key", holders="max(holders)", load="max(load)"
        ).filter("holders > 1")
        assert len(result.collect()) == 1
        assert "skew=true" in get_query_plan(result, capsys)


def test_with_labels_balances_skewed_pairs_without_aqe(spark):
    records = spark.range(30_000).selectExpr(
        "string(id) AS unique_id", "'CUST_HARD_' || id AS true_customer_id"
    )
    platforms = Platforms(records.filter("id < 15000"), records.filter("id >= 15000"))
    pairs = (
        spark.range(60_000)
        .selectExpr("string(id)", "string(IF(id % 3 = 0, 0, id))")
        .toDF(*PAIR_KEYS)
    )
    with configured(spark, STATIC_PLANS):
        labelled = with_labels(pairs, platforms.only_hard_cases())
        sizes = count_rows_per_partition(labelled)
        assert labelled.filter("true_customer_id_r = 'CUST_HARD_0'").count() == 20_000
    assert sum(sizes) == 60_000 and max(sizes) < 60_000 / 8


@pytest.mark.parametrize(
    "name", ["hard_case_report", "kpi_report", "customer_clusters"]
)
def test_skew_handling_does_not_change_results(spark, odd_data, no_broadcasts, name):
    assert_same_rows(JOBS[name](spark, odd_data), run_sql(odd_data, get_job_sql(name)))


def test_lookup_join_preserves_null_keys_without_skew(spark):
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS key")
    with configured(spark, STATIC_PLANS):
        sizes = count_rows_per_partition(
            joins.lookup_join(df, spark.range(100).toDF("key"), "key", spread_by="id")
        )
    assert sum(sizes) == 60_000 and max(sizes) < 60_000 / 8


def test_prefilter_applies_only_within_broadcast_key_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    table = spark.range(100)
    assert joins.prefilter_tables(spark.range(10), ["id"], table)[0].count() == 10
    assert joins.prefilter_tables(spark.range(11), ["id"], table)[0] is table


@pytest.mark.parametrize(("max_words", "most_others"), [(1_000, 1_000), (100, 10_000)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(joins, "MAX_SCREEN_WORDS", max_words)
    filtered_rows = collect_sorted_rows(
        joins.bloom_filter_by_keys(
            spark.range(20_000), spark.range(2_000), "id", batch_rows=2_000
        )
    )
    assert (
        filtered_rows[:2_000] == [(i,) for i in range(2_000)]
        and len(filtered_rows) < 2_000 + most_others
    )


def test_number_rows_orders_across_partitions_with_tied_values(spark):
    df = spark.range(3_000).selectExpr("id", "IF(id % 3 = 0, 0, id * 7 % 100) AS worth")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered, total = number_rows(df, [F.desc("worth"), "id"], "rank", start=1)
    sorted_rows = sorted(collect_sorted_rows(df), key=lambda row: (-row[1], row[0]))
    assert [tuple(row) for row in numbered.collect()] == [
        (*row, rank) for rank, row in enumerate(sorted_rows, start=1)
    ]
    assert total == 3_000 and max(count_rows_per_partition(numbered)) < 1_000


def test_blocking_rules_share_one_join_with_column_pruning(spark, tiny_data, capsys):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(JOBS["candidate_pairs"](spark, tiny_data), capsys)
    assert plan.count("SortMergeJoin") == 1 and "rangepartitioning" not in plan
    columns_read = set(
        re.findall(r"(\w+):string", "".join(re.findall(r"ReadSchema: .*", plan)))
    )
    assert columns_read == {"unique_id", "email", "phone", "zipcode"}


@pytest.mark.parametrize(
    "name",
    ["threshold_sweep", "kpis_by_threshold", "field_noise_profile", "missed_pairs"],
)
def test_plans_have_no_nested_loop_joins_or_python_udfs(spark, tiny_data, capsys, name):
    with configured(spark, NO_BROADCASTS):
        assert not re.search(
            "Cartesian|NestedLoop|Python",
            get_query_plan(JOBS[name](spark, tiny_data), capsys),
        )
