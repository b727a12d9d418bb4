"""Tests for incremental batch ingestion into a persisted corpus. All texts are synthetic."""

import pytest

from samefolk.llm import jobs
from samefolk.llm.exact_dedup import Snapshot
from samefolk.llm.growing_corpus import add_batch, read_corpus
from samefolk.sources.versions import iter_complete_versions
from tests.llm.support import ROWS_WITH_IDS, EDGE_CASE_ROWS, create_documents_df
from tests.support import collect_sorted_rows


def test_add_batch_deduplicates_and_is_atomic_and_idempotent(
    spark, tmp_path, output_dir, monkeypatch
):
    def fail_seal(*_):
        raise OSError("stopped")

    create_documents_df(spark, EDGE_CASE_ROWS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    initial_df = jobs.add_to_corpus(spark, str(tmp_path), output_dir)
    corpus_dir = f"{output_dir}/add_to_corpus"
    max_ids_per_text = [
        (doc_id,)
        for doc_id in {text: doc_id for doc_id, text in sorted(ROWS_WITH_IDS)}.values()
    ]
    assert collect_sorted_rows(initial_df.select("doc_id")) == sorted(max_ids_per_text)

    batch_df = create_documents_df(
        spark,
        [
            (100, "twice"),
            (101, None),
            (102, "new"),
            (103, "new"),
            (103, "new"),
            (104, "A"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Snapshot, "seal", fail_seal)
        add_batch(batch_df, corpus_dir)
    assert read_corpus(spark, corpus_dir).count() == len(max_ids_per_text)

    added_df = add_batch(batch_df, corpus_dir)
    assert added_df.columns == batch_df.columns and collect_sorted_rows(
        added_df.select("doc_id", "text")
    ) == [(103, "new"), (104, "A")]
    assert (
        add_batch(batch_df, corpus_dir).isEmpty()
        and len(list(iter_complete_versions(spark, corpus_dir))) == 2
    )
    assert collect_sorted_rows(
        read_corpus(spark, corpus_dir).select("doc_id")
    ) == sorted([*max_ids_per_text, (103,), (104,)])


def test_empty_batch_does_not_create_corpus(spark, output_dir):
    assert add_batch(create_documents_df(spark, []), output_dir).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_corpus(spark, output_dir)
