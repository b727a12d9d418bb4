"""Tests for connected components."""

import random
from itertools import combinations, pairwise

import pytest

from samefolk.operators import components, customers
from samefolk.operators.frames import create_literal_df
from samefolk.operators.platforms import Platforms
from tests import brute_force
from tests.support import collect_sorted_rows

EDGE_SCHEMA = "id_low STRING, id_high STRING"


@pytest.fixture(scope="module")
def awkward_graph() -> list[tuple[str, str]]:
    rng = random.Random(3)
    sorted_chain = list(pairwise(f"a{i:04d}" for i in range(1_500)))
    ring = list(pairwise([*(f"b{i}" for i in range(40)), "b0"]))
    star = [("c_hub", f"c{i}") for i in range(500)]
    clique = list(combinations("défg🙂", 2))
    sparse = [(f"h{rng.randrange(400)}", f"h{rng.randrange(400)}") for _ in range(220)]
    return [
        *sorted_chain,
        *ring,
        *star,
        *clique,
        *sparse,
        ("x", "y"),
        ("y", "x"),
        ("x", "y"),
        ("z", "z"),
        ("", " "),
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_connected_components_match_brute_force(
    spark, awkward_graph, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    components_df = components.connected_components(
        create_literal_df(spark, awkward_graph, EDGE_SCHEMA)
    )
    expected = [
        (node, min(component))
        for component in brute_force.connected_components(awkward_graph)
        for node in sorted(component)[1:]
    ]
    assert collect_sorted_rows(components_df.select("node", "leader")) == sorted(
        expected
    )


def test_empty_graph_has_no_components(spark):
    assert components.connected_components(
        create_literal_df(spark, [], EDGE_SCHEMA)
    ).isEmpty()


def test_each_edge_is_processed_at_most_once_across_thresholds(spark, monkeypatch):
    scored_edges = [
        ("a", "b", 1.0),
        ("c", "d", 0.99),
        ("b", "d", 0.9),
        ("a", "c", 0.8),
        ("e", "f", 0.8),
        ("f", "g", 0.5),
    ]
    links_df = create_literal_df(
        spark, scored_edges, f"{EDGE_SCHEMA}, match_probability DOUBLE"
    )
    platforms = Platforms(
        *(create_literal_df(spark, ids, "unique_id STRING") for ids in ("abcd", "efg"))
    )
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return components.connected_components(edges)

    monkeypatch.setattr(customers, "connected_components", connected_components_spy)
    summary_df = customers.summarize_customers_by_threshold(
        platforms, links_df, [90, 99, 80]
    )
    assert collect_sorted_rows(summary_df) == [
        (80, 4, 2, 1, 4, 3),
        (90, 3, 1, 1, 4, 4),
        (99, 2, 2, 0, 2, 5),
    ]
    assert sum(edge_counts) <= len(scored_edges)
