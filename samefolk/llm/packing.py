"""Pack documents into full training sequences with balanced compute cost.

With attention restricted to each document, a sequence's cost is a linear plus a quadratic term per piece. Pieces are
assigned longest first, each to the lowest-cost sequence with enough free capacity (Graham 1969). Only the minimum
number of sequences is allocated, so a piece that fits in none of them is split to fill the largest gap.

Documents are hash-partitioned into pools of a few megabytes, which mixes the sources and bounds each task's work.
Texts are shuffled once and tokenized within their pool, and each pool needs less than one sequence of padding.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from samefolk.functions.draws import random_int_below
from samefolk.llm.documents import select_valid_texts
from samefolk.llm.tokenizing import Encoder, Vocabulary
from samefolk.llm.workers import binary_array, group_by_bucket, sizes_to_offsets
from samefolk.operators.frames import summarize

SEQUENCE_TOKENS = 2048
POOL_BYTES = 3_000_000

# Per-row overhead counted towards the pool size, so that a pool of empty texts is also bounded.
_ROW_BYTES = 32

_PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens. A layer of width d costs 24 d^2 n + 4 d n^2; the defaults assume d = 1024."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, tokens: int) -> float:
        return self.linear * tokens + self.quadratic * tokens**2


class Piece(NamedTuple):
    """A span of ``length`` tokens from ``start`` in a ``document``, placed at ``offset`` in a ``sequence``."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.

    ``end_id`` is appended to every document and is the only token of a null or empty one. ``ids`` holds little-endian
    32-bit integers. Sequence ids are deterministic but not consecutive. Pieces of equal length are placed in ``doc_id``
    order. Duplicate rows are each packed; rows with a null id are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    texts = select_valid_texts(documents)
    num_pools = max(
        1,
        ceil(
            (
                texts.selectExpr(f"sum(octet_length(text) + {_ROW_BYTES}L)").first()[0]
                or 0
            )
            / pool_bytes
        ),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids = (
            Encoder.shared(vocabulary)
            .encode(pool["text"].combine_chunks())
            .ended_with(end_id)
        )
        sizes = np.diff(token_ids.offsets)
        pieces = Piece(
            *np.array(
                sorted(bin_pack_documents(sizes.tolist(), capacity, cost)), np.int64
            ).T
        )
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(pieces.document),
                "start": pieces.start,
                "length": pieces.length,
                "doc_tokens": sizes[pieces.document],
                "sequence_id": pieces.sequence * num_pools + pool["pool"][0].as_py(),
                "offset": pieces.offset,
                "ids": binary_array(
                    token_ids.values, sizes_to_offsets(pieces.length)
                ).cast(pa.binary()),
            }
        )

    pooled_texts = texts.selectExpr(
        "*", f"int({random_int_below(num_pools, 'doc_id')}) AS pool"
    )
    return group_by_bucket(pooled_texts, "pool", num_pools).applyInArrow(
        pack_pool, _PIECES_SCHEMA
    )


def to_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``doc_ids``, ``lengths`` and ``ids`` in offset order.

    The concatenated ``ids`` are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    concatenated_ids = "reduce(pieces.ids, X'', (head, ids) -> concat(head, ids))"
    padded_bytes = f"4 * int(IF(bit_count(tokens) = 1, tokens, {capacity}))"
    return summarize(
        pieces, "sequence_id", pieces=sorted_pieces, tokens="sum(length)"
    ).selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        f"rpad({concatenated_ids}, {padded_bytes}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
    )


def bin_pack_documents(
    sizes: Sequence[int], capacity: int, cost: AttentionCost
) -> list[Piece]:
    """Pack documents of the given sizes into the fewest sequences. Oversized documents fill whole sequences first."""
    pending = [
        (-min(capacity, size - start), document, start)
        for document, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    heapify(pending)
    # Piece sizes never increase, so a sequence can move from the usage heap to the cost heap as soon as a piece fits.
    usage_heap = [(0, 0.0, sequence) for sequence in range(ceil(sum(sizes) / capacity))]
    cost_heap = []
    pieces = []
    while pending:
        negated_size, document, start = heappop(pending)
        size = -negated_size
        while usage_heap and usage_heap[0][0] + size <= capacity:
            used_tokens, total_cost, sequence = heappop(usage_heap)
            heappush(cost_heap, (total_cost, sequence, used_tokens))
        if cost_heap:
            total_cost, sequence, used_tokens = heappop(cost_heap)
        else:
            used_tokens, total_cost, sequence = heappop(usage_heap)
        length = min(size, capacity - used_tokens)
        pieces.append(Piece(document, start, length, sequence, used_tokens))
        heappush(
            usage_heap, (used_tokens + length, total_cost + cost(length), sequence)
        )
        if length < size:
            heappush(pending, (length - size, document, start + length))
    return pieces
