"""Tests for maximum inner product search."""

from math import inf, nan

import numpy as np
import pytest

from samefolk.llm import jobs, neighbours
from samefolk.llm.kd_tree import KdTree
from samefolk.llm.neighbours import ProjectionIndex, chi_square_quantile
from samefolk.operators.frames import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import read_records, collect_sorted_rows


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


def validate_and_compute_recall(
    results: list[tuple], vectors: np.ndarray, k: int
) -> float:
    """Return recall@k, asserting that each query has k distinct neighbours with exact scores in descending order."""
    hits = []
    for query_id in sorted({row[0] for row in results}):
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -inf
        _, ranks, ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert (
            ranks == tuple(range(1, k + 1))
            and len(set(ids)) == k
            and list(actual_scores) == sorted(actual_scores)[::-1]
        )
        assert actual_scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        hits += np.isin(np.argsort(-exact_scores)[:k], ids).tolist()
    return np.mean(hits)


def test_chi_square_quantiles_match_reference_values():
    quantiles = [chi_square_quantile(0.95, degrees) for degrees in (1, 6, 12)]
    assert quantiles == pytest.approx([3.841, 12.592, 21.026], abs=1e-3)


@pytest.mark.parametrize("size", [1, 129, 3_000])
def test_kd_tree_radius_search_matches_brute_force(size):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(size, 3))
    centres = rng.normal(size=(40, 3))
    squared_radii = rng.uniform(0, 2, 40)
    tree, order = KdTree.build(points)
    squared_distances = np.square(centres[:, None] - points[order]).sum(axis=2)
    assert np.array_equal(
        tree.within(centres, squared_radii), squared_distances <= squared_radii[:, None]
    )
    assert tree.in_own_leaf(tree.points).diagonal().all()


def test_job_recall_is_at_least_90_percent(spark, small_data):
    rows = sorted(read_records(small_data, "embeddings"), key=lambda row: row["vec_id"])
    results = collect_sorted_rows(jobs.find_neighbours(spark, small_data))
    assert {row[0] for row in results} == set(range(0, len(rows), 20))
    assert (
        validate_and_compute_recall(
            results, np.array([row["embedding"] for row in rows]), 20
        )
        >= 0.9
    )


def test_maintains_recall_across_shards_blocks_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2_000, 24)) * rng.lognormal(size=(2_000, 1))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    results = ProjectionIndex.build(embeddings_df, shard_size=700).search(
        embeddings_df.filter("vec_id < 90"), 10, block_size=40
    )
    assert (
        len(results := collect_sorted_rows(results)) == 900
        and validate_and_compute_recall(results, vectors, 10) >= 0.9
    )


def test_search_terminates_early_on_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.05, (4_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard_bytes = (
        ProjectionIndex.build(create_embeddings_df(spark, enumerate(vectors.tolist())))
        .trees.first()
        .tree
    )
    verified_counts = []
    original_verify = neighbours._verify
    monkeypatch.setattr(
        neighbours,
        "_verify",
        lambda *args: verified_counts.append(len(args[1])) or original_verify(*args),
    )
    query_ids = np.arange(0, 4_000, 40)
    results = neighbours._search_nearest_neighbours(
        neighbours._Shard.from_bytes(shard_bytes),
        query_ids,
        vectors[query_ids],
        10,
        stretch=21.0,
    )
    assert all(
        (neighbour_ids // 40 == query_id // 40).all()
        for query_id, (neighbour_ids, _) in zip(query_ids, results)
    )
    assert sum(verified_counts) < 0.1 * len(query_ids) * len(vectors)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_rows = enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [1.0, -inf]], start=10
    )
    tied_rows = [(vec_id, [1.0, 2.0, 3.0]) for vec_id in range(100, 500)]
    rows = [
        (1, [1.0, 0.0]),
        *[(2, [3.0, 1.0])] * 2,
        (3, [-2.0, 5.0]),
        (4, [-7.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = create_embeddings_df(spark, [*rows, *invalid_rows, *tied_rows])
    assert collect_sorted_rows(
        ProjectionIndex.build(embeddings_df).search(
            embeddings_df.filter("vec_id < 100 OR vec_id = 101"), 3
        )
    ) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -2.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -1.0),
        (3, 1, 2, -1.0),
        (3, 2, 1, -2.0),
        (101, 1, 100, 14.0),
        (101, 2, 102, 14.0),
        (101, 3, 103, 14.0),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_duplicate_id_resolves_to_same_vector_regardless_of_row_order(spark, step):
    embeddings_df = create_embeddings_df(
        spark, [(1, [2.0, 9.0]), (1, [2.0, 3.0]), (2, [1.0, 1.0])][::step]
    )
    assert collect_sorted_rows(
        ProjectionIndex.build(embeddings_df).search(embeddings_df, 3)
    ) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        ProjectionIndex.build(create_embeddings_df(spark, []))
        .search(create_embeddings_df(spark, [(1, [1.0])]), 3)
        .isEmpty()
    )
