"""Tests for exact deduplication and its fuse filters."""

import hashlib

import numpy as np
import pytest

from samefolk.llm import exact_dedup, jobs
from samefolk.llm.exact_dedup import (
    Snapshot,
    assign_duplicate_classes,
    exact_duplicates,
)
from samefolk.llm.fuse_filter import FuseFilter
from tests.llm.support import ROWS_WITH_IDS, EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def reference_duplicates(rows: list[tuple[int, str]]) -> list[tuple]:
    groups = (
        [other_id for other_id, other_text in rows if other_text == text]
        for _, text in rows
    )
    return sorted(
        (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), group in zip(rows, groups)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1_000, 100_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000), [size]
    )
    fuse_filter = FuseFilter.of(keys)
    assert (
        fuse_filter.may_contain(keys).all()
        and fuse_filter.may_contain(absent_keys).mean() < 1.5 / 256
    )
    assert fuse_filter == FuseFilter.of(np.tile(keys[::-1], 2))
    assert size < 100_000 or 8 * len(fuse_filter.cells) / size < 10


def test_job_matches_reference_sql(spark, small_data):
    assert_same_rows(
        jobs.find_exact_duplicates(spark, small_data),
        run_sql(small_data, jobs.EXACT_DUPLICATES_SQL),
    )


def test_groups_edge_case_rows_across_snapshots(spark):
    assert collect_sorted_rows(
        exact_duplicates(create_documents_df(spark, EDGE_CASE_ROWS), batches=3)
    ) == reference_duplicates(ROWS_WITH_IDS)


def test_hash_collisions_do_not_merge_texts_with_broadcasts_disabled(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(exact_dedup, "DIGEST", "binary(string(length(text) % 2))")
    result_df = exact_duplicates(create_documents_df(spark, EDGE_CASE_ROWS)).drop(
        "text_sha256"
    )
    assert collect_sorted_rows(result_df) == [
        row[:-1] for row in reference_duplicates(ROWS_WITH_IDS)
    ]


def test_persisted_snapshot_prefilters_larger_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 100)
    history_df = spark.range(300).selectExpr("id AS doc_id", "string(id) AS text")
    Snapshot.seal(
        history_df, assign_duplicate_classes(history_df), str(tmp_path / "first")
    )
    snapshot = Snapshot.open(history_df, str(tmp_path / "first"))

    batch_df = spark.range(250, 2_250).selectExpr(
        "id + 1000 AS doc_id", "string(id) AS text"
    )
    classes_df = assign_duplicate_classes(batch_df, [snapshot])
    existing_df = classes_df.filter("NOT is_new").select("doc_id", "class_id")
    assert collect_sorted_rows(existing_df) == [(i + 1_000, i) for i in range(250, 300)]
    assert (
        snapshot.filters.count() == 3 and 50 <= snapshot.screen(classes_df).count() < 70
    )


def test_empty_input_returns_no_duplicates(spark):
    assert exact_duplicates(create_documents_df(spark, [])).isEmpty()
