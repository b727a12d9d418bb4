"""Tests for token file I/O and PFOR block compression."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from samefolk.llm.jobs import WORD_VOCABULARY
from samefolk.llm.pfor import TokenFile, TokenFileBuilder, pack_blocks
from samefolk.llm.token_files import read_token_files, write_token_files
from samefolk.llm.tokenizing import Vocabulary
from samefolk.session import configured
from tests.llm.support import (
    ROWS_WITH_IDS,
    EDGE_CASE_ROWS,
    create_documents_df,
    library_ids,
    unpack_token_ids,
)
from tests.support import collect_sorted_rows


def build_token_file(ids: np.ndarray, percentile: float = 90) -> bytes:
    builder = TokenFileBuilder(percentile)
    sink = pa.BufferOutputStream()
    for doc_id, chunk in enumerate(np.array_split(ids.astype(np.uint32), 3)):
        builder.add(np.array([doc_id]), np.array([len(chunk)]), chunk)
    builder.write(sink)
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 65_536, 150_000])
@pytest.mark.parametrize("percentile", [0, 90, 100])
def test_range_reads_return_original_ids(size, percentile):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)
    ids[size // 2 : size // 2 + 600] = 2**32 - 1
    token_file = TokenFile(pa.BufferReader(build_token_file(ids, percentile)))
    for start, stop in [
        (0, size),
        (size, size),
        *np.sort(rng.integers(0, size + 1, (5, 2))),
    ]:
        assert np.array_equal(token_file.read(start, stop), ids[start:stop])


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    ids = np.arange(256, dtype=np.uint32) % 8 + 40_000
    ids[[3, 200]] = 40_000 + 8 * 5, 40_000 + 8 * 1_000 + 1
    blocks = pack_blocks(ids)
    assert (blocks.bases.tolist(), blocks.widths.tolist(), blocks.planes.size) == (
        [40_000],
        [3],
        3 * 32,
    )
    assert (blocks.positions.tolist(), blocks.highs.tolist()) == ([3, 200], [5, 1_000])


@pytest.mark.parametrize("damage", [slice(1, None), slice(-1), slice(60), slice(0)])
def test_rejects_corrupt_file(damage):
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(build_token_file(np.arange(1_000))[damage]))


def test_multi_file_round_trip_preserves_order_and_ignores_orphan_files(
    spark, tmp_path
):
    token_dir = tmp_path / "token files"
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with configured(spark, small_batch_conf):
        write_token_files(
            create_documents_df(spark, EDGE_CASE_ROWS),
            str(token_dir),
            Vocabulary.load(WORD_VOCABULARY),
            2,
            90,
            5,
        )
    assert len(list(token_dir.glob("*.pfor"))) > 4
    (token_dir / "part-0000000-00000-lost.pfor").write_bytes(
        build_token_file(np.arange(9))
    )

    expected, offset = [], 0
    for doc_id, text in sorted(ROWS_WITH_IDS):
        ids = [*library_ids(WORD_VOCABULARY, text), 2]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    for id_range in [(-(2**63), 2**63 - 1), (4, 11), (20, 30)]:
        actual = [
            (*row[:3], unpack_token_ids(row[3]))
            for row in collect_sorted_rows(
                read_token_files(spark, str(token_dir), id_range)
            )
        ]
        assert actual == [
            row for row in expected if id_range[0] <= row[0] <= id_range[1]
        ]


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "tokens")
    vocabulary = Vocabulary.load(WORD_VOCABULARY)
    write_token_files(create_documents_df(spark, []), path, vocabulary, 2)
    assert read_token_files(spark, path).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_documents_df(spark, [(1, "text")]), path, vocabulary, 2
        )
