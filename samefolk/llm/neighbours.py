"""Approximate maximum inner product search using stable random projections (Sun, Wang, Qin, Zhang and Lin 2014).

An extra coordinate maps all vectors onto a sphere, where maximising the inner product minimises the distance. The
vectors are then projected onto a few Gaussian directions and indexed by a kd-tree. A projected squared distance is the
true one times a chi-square variable. Each query therefore retrieves candidates within a growing radius, rescores them
on the original vectors, and stops once any better result would have been found with the requested confidence.

The index is hash-partitioned into shards and the queries into blocks, both of bounded size, so that clustered vectors
do not cause task skew.
"""

import io
from dataclasses import dataclass
from math import ceil, exp, lgamma, log
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from samefolk.functions.draws import random_int_below
from samefolk.llm.kd_tree import KdTree
from samefolk.llm.workers import group_by_bucket
from samefolk.session import checkpoint

_QUERIES_PER_WALK = 256

# Tolerance added to squared distances on the unit sphere, so that rounding error cannot exclude a duplicate vector.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class ProjectionIndex:
    """A sharded kd-tree index. ``trees`` has one row per shard and vector dimension and can be persisted as a table."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, projections: int = 12, shard_size: int = 16_384
    ) -> Self:
        """Build an index from (vec_id, embedding) rows.

        Rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite value, are
        ignored, both here and as queries. Rows are deduplicated by id and dimension, keeping the vector that sorts
        first.
        """

        def index_shard(rows: pa.Table) -> pa.Table:
            return _index_shard(rows, projections)

        vectors, num_shards = _assign_groups(embeddings, "shard", shard_size)
        groups = group_by_bucket(vectors, "shard", num_shards, "length")
        return cls(
            checkpoint(
                groups.applyInArrow(index_shard, "shard INT, length INT, tree BINARY")
            ),
            num_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.95,
        block_size: int = 2_048,
    ) -> DataFrame:
        """Return the top ``k`` results per query (vec_id, embedding): ``query_id``, ``rank``, ``vec_id``, ``score``.

        Candidates are all vectors of the query's dimension, excluding its own id; if there are fewer than ``k``, all
        are returned. The score is the inner product in double precision, and ties go to the smaller id. Each true
        neighbour is found with probability at least ``confidence``.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive, and confidence between 0 and 1.")
        query_blocks, num_blocks = _assign_groups(queries, "block", block_size)
        num_calls = num_blocks * self.shards
        query_blocks = query_blocks.selectExpr(
            "*", f"explode(sequence(block, {num_calls - 1}, {num_blocks})) AS call"
        )
        trees = self.trees.selectExpr(
            "*",
            f"explode(sequence(shard * {num_blocks}, (shard + 1) * {num_blocks} - 1)) AS call",
        )
        query_blocks, trees = (
            group_by_bucket(df, "call", num_calls, "length")
            for df in (query_blocks, trees)
        )

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(query_block, shard, k, confidence)

        candidates = query_blocks.cogroup(trees).applyInArrow(
            search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
            f"rank <= {k}"
        )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            exp(power * log(value / 2) - value / 2 - lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class _Shard(NamedTuple):
    """An index shard, with ids and vectors in kd-tree order. The sphere's ``radius`` is the largest vector norm."""

    ids: np.ndarray
    vectors: np.ndarray
    radius: float
    directions: np.ndarray
    tree: KdTree

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, *self[:-1], *self.tree)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        ids, vectors, radius, directions, *tree_arrays = np.load(
            io.BytesIO(data)
        ).values()
        return cls(ids, vectors, float(radius), directions, KdTree(*tree_arrays))


def _assign_groups(
    embeddings: DataFrame, name: str, group_size: int
) -> tuple[DataFrame, int]:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    num_groups = max(1, ceil(embeddings.count() / group_size))
    return (
        valid.selectExpr(
            "*",
            "size(vector) AS length",
            f"int({random_int_below(num_groups, 'vec_id')}) AS {name}",
        ),
        num_groups,
    )


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = rows["vec_id"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], ids))
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, vectors[order[first_indices]]


def _index_shard(rows: pa.Table, projections: int) -> pa.Table:
    ids, vectors = _as_matrix(rows)
    norms = np.hypot.reduce(vectors, axis=1)
    radius = norms.max()
    unit_vectors = np.column_stack(
        [vectors / radius, np.sqrt(1 - np.square(norms / radius))]
    )
    directions = np.random.default_rng(rows["shard"][0].as_py()).standard_normal(
        (unit_vectors.shape[1], projections)
    )
    tree, order = KdTree.build(unit_vectors @ directions)
    # A query's extra coordinate is zero, so the last row of the projection matrix is not needed.
    shard = _Shard(ids[order], vectors[order], radius, directions[:-1], tree)
    return rows.select(["shard", "length"])[:1].append_column(
        "tree", [[shard.to_bytes()]]
    )


def _search_shard(
    query_block: pa.Table, trees: pa.Table, k: int, confidence: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if query_block.num_rows and trees.num_rows:
        shard = _Shard.from_bytes(trees["tree"][0].as_py())
        stretch = chi_square_quantile(confidence, shard.directions.shape[1])
        ids, queries = _as_matrix(query_block)
        for start in range(0, len(ids), _QUERIES_PER_WALK):
            batch = slice(start, start + _QUERIES_PER_WALK)
            top_k = _search_nearest_neighbours(
                shard, ids[batch], queries[batch], k, stretch
            )
            for query_id, (vec_ids, scores) in zip(ids[batch], top_k):
                results.append((np.full(len(vec_ids), query_id), vec_ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _search_nearest_neighbours(
    shard: _Shard, ids: np.ndarray, queries: np.ndarray, k: int, stretch: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the top ``k`` ids and scores for each query.

    A query stops once its squared search radius reaches ``stretch`` times the squared distance to its k-th result.
    """
    norms = np.hypot.reduce(queries, axis=1)
    projected_queries = (queries / norms[:, None]) @ shard.directions
    top_k = [(shard.ids[:0], np.empty(0))] * len(ids)
    radius_sq = np.zeros(len(ids))
    target_radius_sq = np.full(len(ids), np.inf)
    seen = ids[:, None] == shard.ids
    active = np.arange(len(ids))
    candidate_mask = shard.tree.in_own_leaf(projected_queries)
    while len(active):
        for i, unseen in zip(active, candidate_mask & ~seen[active]):
            top_k[i] = _, scores = _verify(
                shard, np.flatnonzero(unseen), queries[i], *top_k[i], k
            )
            if len(scores) == k:
                target_radius_sq[i] = stretch * (
                    2 - 2 * scores[-1] / norms[i] / shard.radius + _ROUNDING
                )
        seen[active] |= candidate_mask
        active = active[radius_sq[active] < target_radius_sq[active]]
        radius_sq[active] = np.clip(
            2 * radius_sq[active],
            target_radius_sq[active] / 4,
            target_radius_sq[active],
        )
        candidate_mask = shard.tree.within(projected_queries[active], radius_sq[active])
    return top_k


def _verify(
    shard: _Shard,
    places: np.ndarray,
    query: np.ndarray,
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.concatenate([best_ids, shard.ids[places]])
    # Unlike a matrix product, einsum sums every row in the same order, so identical vectors get identical scores.
    scores = np.concatenate(
        [best_scores, np.einsum("ij,j->i", shard.vectors.take(places, axis=0), query)]
    )
    if len(scores) > k:
        top_k_mask = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[top_k_mask], scores[top_k_mask]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
