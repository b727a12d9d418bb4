"""Tests for the corpus pipeline and the checksums reported by the jobs."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from samefolk.llm import jobs
from samefolk.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    library_ids,
    reference_clusters,
    reference_simhash,
    prose,
)
from tests.support import get_published_dir, read_records, collect_sorted_rows


def test_each_stage_consumes_previous_stage_output(spark, tiny_data, output_dir):
    pieces = corpus_pipeline.run(spark, tiny_data, output_dir).collect()
    documents = {row["doc_id"]: row for row in read_records(tiny_data, "documents")}
    stage_outputs = [
        read_records(get_published_dir(spark, output_dir, name), name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        row == documents[row["doc_id"]] for rows in stage_outputs for row in rows
    )
    quality_filtered, language_filtered, exact_deduped, near_deduped = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs
    )

    labels = read_records(tiny_data, "labels")
    assert (
        np.mean(
            [(row["doc_id"] in quality_filtered) == row["quality"] for row in labels]
        )
        >= 0.95
    )
    assert language_filtered.keys() <= quality_filtered.keys() and len(
        language_filtered
    ) >= 0.99 * len(quality_filtered)
    assert exact_deduped.keys() == set(
        {text: doc_id for doc_id, text in sorted(language_filtered.items())}.values()
    )
    assert near_deduped.keys() == set(
        reference_clusters(
            {doc_id: reference_simhash(text) for doc_id, text in exact_deduped.items()}
        ).values()
    )

    token_counts = Counter()
    for piece in pieces:
        token_ids = [*library_ids(jobs.BYTE_VOCABULARY, near_deduped[piece.doc_id]), 1]
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(library_ids(jobs.BYTE_VOCABULARY, text)) + 1
        for doc_id, text in near_deduped.items()
    }


def test_resumes_after_failure_and_restarts_when_input_changes(
    spark, tmp_path, output_dir, monkeypatch
):
    calls = []

    def double_ids(spark, docs, sf_dir):
        calls.append("doubled")
        return docs.selectExpr("2 * id AS id")

    def fail_once(spark, docs, sf_dir):
        calls.append("fails_once")
        return (
            docs.selectExpr("IF(id > 0, raise_error('lost'), id) AS id")
            if len(calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", double_ids), ("second", fail_once)]
    )
    for table in ("documents", "labels"):
        spark.range(2).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    ) == [(0,), (2,)]
    assert calls == ["doubled", "fails_once", "fails_once"]

    spark.range(5, 6).write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    ) == [(0,), (2,), (10,)]


def test_filter_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    examples = [
        (doc_id, prose(doc_id, 40).replace(" ", " " if doc_id % 2 else "!! "))
        for doc_id in range(100, 140)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id, _ in examples),
        (4, 0),
        (5, 1),
        (14, 1),
        (0, None),
        (None, 1),
    ]
    create_literal_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    lang_col = F.expr(
        "CASE WHEN doc_id = 3 THEN NULL WHEN doc_id < 100 THEN 'odd' ELSE 'made up' END"
    )
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS + examples).withColumn(
        "lang", lang_col
    )
    stage_id_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, documents_df, str(tmp_path))
        assert result_df.dtypes == documents_df.dtypes
        stage_id_counts.append(
            Counter(row.doc_id for row in result_df.select("doc_id").collect())
        )

    input_id_counts = Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    low_quality_ids, unidentified_ids, duplicate_ids, near_duplicate_ids = (
        set(input_id_counts - id_counts) for id_counts in stage_id_counts
    )
    assert 4 in low_quality_ids and low_quality_ids.isdisjoint({5, 14})
    assert unidentified_ids >= {0, 1, 2, 4} and unidentified_ids.isdisjoint({5, 14})
    assert duplicate_ids == {0, 5, 6, 77} and near_duplicate_ids == {
        1,
        2,
        6,
        7,
        8,
        77,
        2**63 - 1,
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    create_literal_df(
        spark, [], "doc_id BIGINT, text STRING, lang STRING"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(spark, [], "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_reported_checksums_match_reference_tokenizer(spark, tiny_data):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected_encoded = []
    expected_exported = []
    offset = 0
    for doc_id, text in sorted(
        (row["doc_id"], row["text"]) for row in read_records(tiny_data, "documents")
    ):
        token_ids = library_ids(jobs.BYTE_VOCABULARY, text)
        expected_encoded.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(text),
            )
        )
        token_ids = [*library_ids(jobs.WORD_VOCABULARY, text), 2]
        expected_exported.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert (
        collect_sorted_rows(jobs.encode_and_decode(spark, tiny_data))
        == expected_encoded
    )
    assert (
        collect_sorted_rows(jobs.export_tokens(spark, tiny_data)) == expected_exported
    )


def test_jobs_tolerate_invalid_utf8(spark, tmp_path):
    # Synthetic input: 'ab cd' with an invalid UTF-8 byte inserted.
    invalid_utf8_expr = "string(X'6162FF206364')"
    input_df = spark.range(1, 4).selectExpr(
        "id AS doc_id", f"{invalid_utf8_expr} AS text", "'en' AS lang", "1 AS quality"
    )
    input_df = input_df.selectExpr(
        "*", "doc_id AS page_id", "'//a.test' AS url", "text AS html"
    )
    for table in ("documents", "labels", "pages"):
        input_df.write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (
        jobs.extract_page_texts,
        jobs.identify_languages,
        jobs.score_quality,
        jobs.encode_and_decode,
    ):
        assert len(job(spark, str(tmp_path)).collect()) == 3
