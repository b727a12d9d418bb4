"""Check that incremental jobs match a single full run regardless of batching, replays and interruptions."""

import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from samefolk.cli import JOBS
from samefolk.plans import (
    customers,
    customers_sql,
    feed,
    feed_sql,
    linking_sql,
    review,
    review_sql,
)
from samefolk.session import background
from samefolk.sources import keyed_table
from samefolk.sources.keyed_table import KeyedTable
from samefolk.streaming import feed_sql as feed_streams_sql
from samefolk.streaming import review_sql as review_streams_sql
from samefolk.streaming import value_sql
from samefolk.streaming.runner import Pace
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    run_sql,
    build_match_rows,
    write_tables,
)

STREAMS = {
    "stream_current_records": (
        "customer_feed",
        feed_streams_sql.STREAM_CURRENT_RECORDS,
    ),
    "stream_link_arrivals": ("customer_feed", feed_streams_sql.STREAM_LINK_ARRIVALS),
    "stream_cross_platform_arrivals": (
        "customer_feed",
        feed_streams_sql.STREAM_CROSS_PLATFORM_ARRIVALS,
    ),
    "stream_accepted_links": (
        "review_decisions",
        review_streams_sql.STREAM_ACCEPTED_LINKS,
    ),
    "stream_review_throughput": (
        "review_decisions",
        review_streams_sql.STREAM_REVIEW_THROUGHPUT,
    ),
    "stream_hidden_value": ("auto_matches", value_sql.STREAM_HIDDEN_VALUE),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_after_write_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name
):
    source, reference_sql = STREAMS[name]
    tables = generate_edge_case_tables(seed=2)
    events = tables.pop(source)
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = str(tmp_path / "output")
    source_dir = Path(data_dir, f"{source}.parquet")
    source_dir.mkdir()

    def write_batch(part: int) -> None:
        pq.write_table(
            build_arrow_table(source, events[part::3]), source_dir / f"{part}.parquet"
        )

    def run_stream():
        return JOBS[name](spark, data_dir, output_dir, pace=Pace(files_per_batch=1))

    def merge_then_fail(*args, merge=KeyedTable.merge, **kwargs):
        merge(*args, **kwargs)
        raise RuntimeError("stopped before progress was saved")

    assert not any(value for row in run_stream().collect() for value in row)
    write_batch(0)
    assert_same_rows(run_stream(), run_sql(data_dir, reference_sql))

    write_batch(1)
    write_batch(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        run_stream()
    assert_same_rows(run_stream(), run_sql(data_dir, reference_sql))


def test_running_stream_processes_new_files_after_delete_only_batch(
    spark, tmp_path, output_dir
):
    source_dir = tmp_path / "customer_feed.parquet"
    source_dir.mkdir()
    events = generate_edge_case_tables(seed=2)["customer_feed"]
    deletes = [event for event in events if event["change_type"] == "delete"]

    with background(spark) as submit:
        job = partial(
            JOBS["stream_cross_platform_arrivals"], pace=Pace(interval="1 second")
        )
        future = submit(job, spark, str(tmp_path), output_dir)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for batch_id, batch in enumerate([deletes, events]):
                pq.write_table(
                    build_arrow_table("customer_feed", batch), source_dir / "_incoming"
                )
                (source_dir / "_incoming").rename(source_dir / f"{batch_id}.parquet")
                while query.isActive and not any(
                    Path(output_dir).glob(f"*/progress/commits/{batch_id}")
                ):
                    time.sleep(0.1)
        finally:
            query.stop()
    assert_same_rows(
        future.result(),
        run_sql(str(tmp_path), feed_streams_sql.STREAM_CROSS_PLATFORM_ARRIVALS),
    )


def test_late_events_do_not_overwrite_newer_records_or_undo_deletes(
    spark, odd_data, tmp_path, output_dir
):
    tables = generate_edge_case_tables(seed=1)
    events = sorted(
        tables["customer_feed"],
        key=lambda event: (event["changed_at"], event["event_id"]),
    )
    for batch_id, batch in enumerate([events[60:], events[:60], events[::2]]):
        data_dir = write_tables(
            tmp_path / f"delivery_{batch_id}", **tables | {"customer_feed": batch}
        )
        merged_df = feed.merge_customer_feed(spark, data_dir, output_dir)
    assert_same_rows(merged_df, run_sql(odd_data, feed_sql.MERGE_CUSTOMER_FEED))


def test_relinking_replaces_only_links_of_changed_records(spark, odd_data, output_dir):
    changed_ids = {
        event["unique_id"]
        for event in generate_edge_case_tables(seed=1)["customer_feed"]
    }
    old_links = collect_sorted_rows(
        run_sql(odd_data, linking_sql.LINK_WITH_SAVED_MODEL).drop_columns(
            "match_weight"
        )
    )
    new_links = collect_sorted_rows(
        run_sql(odd_data, feed_sql.INCREMENTAL_RELINK).drop_columns("touched")
    )
    expected = [
        link for link in old_links if changed_ids.isdisjoint(link[:2])
    ] + new_links
    for _ in range(2):
        feed.incremental_relink(spark, odd_data, output_dir)
        links_table = KeyedTable(
            spark,
            f"{output_dir}/incremental_relink/links",
            ["unique_id_l", "unique_id_r"],
        )
        assert_same_rows(links_table.read(), expected)
    blocks_table = KeyedTable(
        spark, f"{output_dir}/incremental_relink/blocks", ["block", "unique_id"]
    )
    assert blocks_table.read().columns == blocks_table.keys


def test_relinking_does_not_reread_newly_computed_results(spark, odd_data, monkeypatch):
    tables_read = []

    def track_reads(method):
        def wrapper(table, *args):
            tables_read.append(Path(table.path).name)
            return method(table, *args)

        return wrapper

    for name in ("read", "rows_for"):
        monkeypatch.setattr(KeyedTable, name, track_reads(getattr(KeyedTable, name)))
    assert_same_rows(
        feed.incremental_relink(spark, odd_data),
        run_sql(odd_data, feed_sql.INCREMENTAL_RELINK),
    )
    assert sorted(tables_read) == ["blocks", "records", "terms"]


def test_relinking_resumes_from_duplicate_records_with_null_attributes(
    spark, tmp_path, output_dir
):
    tables = generate_edge_case_tables(seed=1)
    for platform, unique_id in (("shop", "SHOP_1"), ("billing", "BILL_1")):
        tables[f"{platform}_customers"] = [
            {"unique_id": unique_id, "source_platform": platform}
        ] * 2
    empty_feed_dir = write_tables(tmp_path / "first", **tables | {"customer_feed": []})
    assert feed.incremental_relink(spark, empty_feed_dir, output_dir).isEmpty()
    updated_dir = write_tables(tmp_path / "later", **tables)
    assert_same_rows(
        feed.incremental_relink(spark, updated_dir, output_dir),
        run_sql(updated_dir, feed_sql.INCREMENTAL_RELINK),
    )


def test_apply_decisions_upserts_new_decisions_and_is_idempotent(
    spark, odd_data, tmp_path, output_dir
):
    tables = generate_edge_case_tables(seed=1)
    initial_dir = write_tables(
        tmp_path / "earlier",
        **tables | {"review_decisions": tables["review_decisions"][:40]},
    )
    review.apply_decisions(spark, initial_dir, output_dir)
    for _ in range(2):
        status_df = review.apply_decisions(spark, odd_data, output_dir)
        assert_same_rows(status_df, run_sql(odd_data, review_sql.APPLY_DECISIONS))
    assert (
        pq.read_table(
            max(Path(output_dir).glob("apply_decisions/review_status/*/changes"))
        ).num_rows
        == 0
    )


def test_apply_decisions_deletes_pairs_removed_from_review_queue(
    spark, odd_data, tmp_path, output_dir
):
    tables = generate_edge_case_tables(seed=1)
    updated_dir = write_tables(
        tmp_path / "later", **tables | {"review_matches": tables["review_matches"][:5]}
    )
    review.apply_decisions(spark, odd_data, output_dir)
    assert_same_rows(
        review.apply_decisions(spark, updated_dir, output_dir),
        run_sql(updated_dir, review_sql.APPLY_DECISIONS),
    )


def test_customer_map_reflects_input_changes_after_interruption(
    spark, odd_data, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables(seed=1)
    output_dir = str(tmp_path / "output")
    temporary_links = build_match_rows(
        ("A_GONE", "BILL_1", 1.0), ("BILL_2", "BILL_9", 1.0)
    )
    initial_overrides = {
        "shop_customers": [*tables["shop_customers"][10:], {"unique_id": "A_GONE"}],
        "auto_matches": tables["auto_matches"][::2] + temporary_links,
        "review_decisions": tables["review_decisions"][:40],
    }
    initial_dir = write_tables(tmp_path / "earlier", **tables | initial_overrides)
    customers.incremental_clusters(spark, initial_dir, output_dir)

    def interrupt_after_map_merge(table, *args, merge=KeyedTable.merge, **kwargs):
        merge(table, *args, **kwargs)
        if table.path.endswith("/customer_map"):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "merge", interrupt_after_map_merge)
        customers.incremental_clusters(spark, odd_data, output_dir)
    files_before = sorted(Path(output_dir).rglob("*"))
    retired_df = customers.incremental_clusters(spark, odd_data, output_dir)
    assert_same_rows(retired_df, run_sql(odd_data, customers_sql.INCREMENTAL_CLUSTERS))
    assert sorted(Path(output_dir).rglob("*")) == files_before

    old, new = (
        dict(
            collect_sorted_rows(
                run_sql(d, customers_sql.CUSTOMER_CLUSTERS).select([0, 1])
            )
        )
        for d in (initial_dir, odd_data)
    )
    map_table = KeyedTable(
        spark, f"{output_dir}/incremental_clusters/customer_map", ["unique_id"]
    )
    assert (
        dict(collect_sorted_rows(map_table.read().select("unique_id", "customer_id")))
        == new
    )
    moves_table = KeyedTable(
        spark, f"{map_table.path}_moves", ["unique_id", "old_customer_id"]
    )
    assert set(collect_sorted_rows(moves_table.read())) >= {
        (uid, old[uid], new.get(uid)) for uid in old if old[uid] != new.get(uid)
    }


@pytest.fixture
def buckets_read(monkeypatch) -> list[tuple[int, int]]:
    """Reduce the bucket size and record (buckets read, total buckets) for each table lookup."""
    lookups, rows_for = [], KeyedTable.rows_for

    def spy_rows_for(table, batch):
        df = rows_for(table, batch)
        bucket_dirs = {
            Path(file).parent
            for file in df.inputFiles()
            if f"{table.path}/" in file and "bucket=" in file
        }
        lookups.append(
            (len(bucket_dirs), len(list(Path(table.path).glob("*/snapshot/*bucket=*"))))
        )
        return df

    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 8)
    monkeypatch.setattr(KeyedTable, "rows_for", spy_rows_for)
    return lookups


def test_relinking_prunes_buckets_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch, buckets_read
):
    tables = generate_edge_case_tables(seed=1)
    output_dir = str(tmp_path / "output")
    events = tables["customer_feed"]
    last_event = tables["billing_customers"][3] | {
        "event_id": 10**6,
        "changed_at": timestamp_at(999),
        "change_type": "upsert",
    }
    last_event |= {"unique_id": "SHOP_1", "source_platform": "shop"}

    def write_batch(name: str, batch: list[dict]) -> str:
        return write_tables(tmp_path / name, **tables | {"customer_feed": batch})

    def interrupt_before_links_merge(table, *args, merge=KeyedTable.merge, **kwargs):
        if table.path.endswith("/links") and table.exists():
            raise KeyboardInterrupt
        merge(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "merge", interrupt_before_links_merge)
        feed.incremental_relink(spark, write_batch("first", events[::2]), output_dir)
    feed.incremental_relink(spark, write_batch("second", events[1::2]), output_dir)

    buckets_read.clear()
    feed.incremental_relink(spark, write_batch("third", [last_event]), output_dir)
    assert (
        0
        < sum(scanned for scanned, _ in buckets_read)
        < sum(total for _, total in buckets_read) / 3
    )

    files_before = sorted(Path(output_dir).rglob("*"))
    full_feed_dir = write_batch("all", [*events, last_event])
    links_df = feed.incremental_relink(spark, full_feed_dir, output_dir)
    assert_same_rows(links_df, run_sql(full_feed_dir, feed_sql.INCREMENTAL_RELINK))
    assert sorted(Path(output_dir).rglob("*")) == files_before


@pytest.mark.parametrize(
    "name", ["stream_link_arrivals", "stream_accepted_links", "stream_hidden_value"]
)
def test_small_batch_prunes_index_buckets_and_idle_run_writes_nothing(
    spark, tmp_path, buckets_read, name
):
    tables, (source, reference_sql) = generate_edge_case_tables(seed=2), STREAMS[name]
    batch = [row for row in tables[source] if row.get("change_type") != "delete"][:2]
    data_dir = write_tables(tmp_path / "data", **tables | {source: batch})
    output_dir = tmp_path / "output"
    assert_same_rows(
        JOBS[name](spark, data_dir, str(output_dir)), run_sql(data_dir, reference_sql)
    )
    [(scanned, total)] = buckets_read
    assert 0 < scanned < total / 3

    files_before = sorted(output_dir.rglob("*.parquet"))
    JOBS[name](spark, data_dir, str(output_dir))
    assert sorted(output_dir.rglob("*.parquet")) == files_before


def test_stream_link_arrivals_stores_each_customer_once(
    spark, odd_data, output_dir, no_broadcasts
):
    matches_df = JOBS["stream_link_arrivals"](spark, odd_data, output_dir)
    assert_same_rows(
        matches_df, run_sql(odd_data, feed_streams_sql.STREAM_LINK_ARRIVALS)
    )
    tables = generate_edge_case_tables(seed=1)
    file_metadata = map(pq.read_metadata, Path(output_dir).rglob("*.parquet"))
    customer_row_count = sum(
        metadata.num_rows
        for metadata in file_metadata
        if "address" in metadata.schema.names
    )
    assert customer_row_count == len(tables["shop_customers"]) + len(
        tables["billing_customers"]
    )
