"""Tests for sequence packing."""

from collections import Counter
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefolk.llm.jobs import BYTE_VOCABULARY
from samefolk.llm.packing import (
    AttentionCost,
    Piece,
    bin_pack_documents,
    pack,
    to_sequences,
)
from samefolk.llm.tokenizing import Vocabulary
from samefolk.operators.frames import create_literal_df
from tests.llm.support import (
    ROWS_WITH_IDS,
    EDGE_CASE_ROWS,
    create_documents_df,
    library_ids,
    unpack_token_ids,
)
from tests.support import collect_sorted_rows


def sum_contiguous_spans(spans) -> dict[int, int]:
    """Return the total length per key of (key, start, length) spans, asserting that they are contiguous."""
    totals = Counter()
    for key, start, length in sorted(spans):
        assert start == totals[key] and length > 0
        totals[key] += length
    return totals


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 100)), st.integers(1, 40))
def test_packs_each_token_once_into_fewest_sequences(sizes, capacity):
    pieces = bin_pack_documents(sizes, capacity, AttentionCost())
    assert sum_contiguous_spans(
        (p.document, p.start, p.length) for p in pieces
    ) == dict(enumerate(sizes))
    sequence_lengths = sum_contiguous_spans(
        (p.sequence, p.offset, p.length) for p in pieces
    )
    assert (
        len(sequence_lengths) == ceil(sum(sizes) / capacity)
        and max(sequence_lengths.values(), default=0) <= capacity
    )


@pytest.mark.parametrize(
    ("cost", "sequence"), [(AttentionCost(1, 0), 0), (AttentionCost(0, 1), 1)]
)
def test_assigns_document_to_lowest_cost_sequence_with_capacity(cost, sequence):
    # The first sequence has 7 tokens (quadratic cost 49); the second has 4 + 4 tokens (quadratic cost 32).
    assert bin_pack_documents([7, 4, 4, 2], 10, cost)[-1] == Piece(
        3, 0, 2, sequence, 7 + sequence
    )


def test_packing_edge_case_rows_is_lossless_and_order_independent(spark):
    pieces_df, reversed_pieces_df = (
        pack(
            create_documents_df(spark, rows),
            Vocabulary.load(BYTE_VOCABULARY),
            end_id=1,
            capacity=512,
            pool_bytes=200_000,
        )
        for rows in (EDGE_CASE_ROWS, EDGE_CASE_ROWS[::-1])
    )
    rows = collect_sorted_rows(pieces_df)
    assert rows == collect_sorted_rows(reversed_pieces_df)

    expected = {
        doc_id: [*library_ids(BYTE_VOCABULARY, text), 1]
        for doc_id, text in ROWS_WITH_IDS
    }
    position_counts = Counter()
    for doc_id, start, length, doc_tokens, _, _, token_ids in rows:
        assert unpack_token_ids(token_ids) == expected[doc_id][
            start : start + length
        ] and doc_tokens == len(expected[doc_id])
        position_counts.update(
            (doc_id, position) for position in range(start, start + length)
        )
    assert position_counts == Counter(
        (doc_id, position)
        for doc_id, _ in ROWS_WITH_IDS
        for position in range(len(expected[doc_id]))
    )
    sequence_lengths = sum_contiguous_spans(
        (sequence_id, offset, length)
        for _, _, length, _, sequence_id, offset, _ in rows
    )
    assert (
        max(sequence_lengths.values()) == 512
        and 512 * len(sequence_lengths) - position_counts.total() < 3 * 512
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, 1, [7]), (0, 0, 0, [5, 6]), (1, 0, 0, [5]), (1, 1, 1, [6, 7, 8])]
    rows = [
        (*placement, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for *placement, token_ids in pieces
    ]
    schema = (
        "sequence_id BIGINT, offset BIGINT, doc_id BIGINT, length BIGINT, ids BINARY"
    )
    sequences = collect_sorted_rows(
        to_sequences(create_literal_df(spark, rows, schema), pad_id=300, capacity=6)
    )
    assert [(*row[:3], unpack_token_ids(row[3])) for row in sequences] == [
        (0, [0, 1], [2, 1], [5, 6, 7, 300, 300, 300]),
        (1, [0, 1], [1, 3], [5, 6, 7, 8]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack(
        create_documents_df(spark, []), Vocabulary.load(BYTE_VOCABULARY), end_id=1
    ).isEmpty()
