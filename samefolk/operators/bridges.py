"""Bridge detection: find links whose removal splits a cluster, in O(log n) iterations for a cluster of size n.

Each link outside a spanning forest XORs a random 64-bit label into both endpoints. A forest link is a bridge if the
labels on one side of it XOR to zero, since then no other link leaves that side (Pritchard and Thurimella 2011). Each
side is a contiguous range of the tree's Euler tour, and suffix sums over the tour are computed by pointer doubling
(Tarjan and Vishkin 1985).
"""

from pyspark.sql import DataFrame

from samefolk.functions.sql import inline
from samefolk.operators.components import (
    connected_components,
    sized_for,
    checkpoint_and_coalesce,
    map_to_leaders,
)
from samefolk.operators.frames import keep_first, union_by_name, summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.matches import UNORDERED_PAIR_KEYS
from samefolk.operators.ranking import number_rows
from samefolk.session import checkpoint


def find_bridges(links: DataFrame) -> DataFrame:
    """Return the links that are not part of any cycle, in clusters of three or more records.

    ``links`` must be distinct rows from ``get_valid_links``. Each bridge includes its ``customer_id`` and the sizes
    of the two components that removing it would leave, ``low_records`` and ``high_records``.
    """
    leaders = checkpoint(connected_components(links)).selectExpr(
        "node AS id_high", "leader AS customer_id"
    )
    cluster_sizes = summarize(leaders, "customer_id", size="count(*) + 1").filter(
        "size > 2"
    )
    members = lookup_join(
        leaders, cluster_sizes, "customer_id", how="inner", spread_by="id_high"
    )
    cluster_links = lookup_join(
        links, members, "id_high", how="inner", spread_by="id_low"
    )
    numbered_links, link_count = number_rows(
        cluster_links, list(UNORDERED_PAIR_KEYS), "link"
    )

    tour = _compute_suffix_sums(
        _build_euler_tour(
            numbered_links, _build_spanning_forest(numbered_links, link_count)
        ),
        2 * link_count,
    )
    cuts = summarize(
        tour,
        "arc DIV 2 AS link",
        gap="sum(IF(arc % 2 = 0, steps, -steps))",
        leaving="bit_xor(marks)",
    )
    high_records = "IF(gap > 0, (gap + 1) DIV 2, size - (1 - gap) DIV 2)"
    return numbered_links.join(cuts.filter("leaving = 0"), "link").selectExpr(
        *links.columns,
        "customer_id",
        f"size - {high_records} AS low_records",
        f"{high_records} AS high_records",
    )


def _build_spanning_forest(links: DataFrame, edge_count: int) -> DataFrame:
    """Return a spanning forest's ``link`` ids by repeatedly merging each node with its smallest neighbour."""
    edges = links.select(*UNORDERED_PAIR_KEYS, "link")
    forest_edges = [edges.limit(0)]
    while edge_count:
        forest_edges.append(
            sized_for(
                checkpoint(keep_first(edges, ["id_high"], ["id_low"])), edge_count
            )
        )
        relabelled = map_to_leaders(
            edges,
            connected_components(forest_edges[-1]),
            *UNORDERED_PAIR_KEYS,
            leader_rows=edge_count,
        )
        ordered_keys = (
            "least(id_low, id_high) AS id_low",
            "greatest(id_low, id_high) AS id_high",
        )
        cross_edges = summarize(
            relabelled.filter("id_low != id_high"), *ordered_keys, link="min(link)"
        )
        edges, edge_count = checkpoint_and_coalesce(cross_edges)
    return union_by_name(*forest_edges).select("link")


def _build_euler_tour(links: DataFrame, forest: DataFrame) -> DataFrame:
    """Build each tree's Euler tour as a linked list: one ``arc`` per link and direction, with a ``next`` pointer.

    The tour starts and ends at the smallest node. Even arcs point to ``id_high``. The tour leaves each node by the
    link after the one it arrived on, and a node's XOR label (``marks``) is stored on exactly one incoming arc.
    """
    non_tree_endpoints = links.join(forest, "link", "left_anti").selectExpr(
        "link", "explode(array(id_low, id_high)) AS node"
    )
    xor_labels = summarize(non_tree_endpoints, "node", mark="bit_xor(xxhash64(link))")
    arcs_expr = inline(
        [
            {"arc": "2 * link", "node": "id_high"},
            {"arc": "2 * link + 1", "node": "id_low"},
        ]
    )
    arcs = links.join(forest, "link", "left_semi").selectExpr(
        "customer_id", "size", arcs_expr
    )
    arcs = number_rows(arcs, ["node", "arc"], "place").rows
    nodes = summarize(
        arcs, "node", first_place="min(place)", last_place="max(place)"
    ).join(xor_labels, "node", "left")
    incoming_arcs = lookup_join(arcs, nodes, "node", spread_by="arc").selectExpr(
        "arc",
        "size",
        "IF(place = first_place, coalesce(mark, 0), 0) AS marks",
        "place = last_place AND node = customer_id AS is_last",
        "IF(place = last_place, first_place, place + 1) AS onward",
    )
    outgoing_arcs = arcs.selectExpr("place AS onward", "arc ^ 1 AS way_out")
    tour = incoming_arcs.join(outgoing_arcs, "onward")
    return tour.selectExpr(
        "arc", "size", "IF(is_last, NULL, way_out) AS next", "1L AS steps", "marks"
    )


def _compute_suffix_sums(tour: DataFrame, arc_count: int) -> DataFrame:
    """Sum ``steps`` and XOR ``marks`` from each arc to the end of its tour. Finished trees skip later iterations."""
    tour = sized_for(checkpoint(tour), arc_count)
    finished = []
    stride = 1
    max_tour_length = tour.selectExpr("coalesce(max(2 * size - 2), 0)").first()[0]
    while stride < max_tour_length:
        finished.append(tour.filter(f"2 * size - 2 <= {stride}"))
        tour = tour.filter(f"2 * size - 2 > {stride}")
        successors = tour.selectExpr(
            "arc AS next",
            "next AS after_next",
            "steps AS more_steps",
            "marks AS more_marks",
        )
        doubled = lookup_join(
            tour, successors, "next", spread_by="arc", table_rows=arc_count
        ).selectExpr(
            "arc",
            "size",
            "after_next AS next",
            "steps + coalesce(more_steps, 0) AS steps",
            "marks ^ coalesce(more_marks, 0) AS marks",
        )
        tour, arc_count = checkpoint_and_coalesce(doubled)
        stride *= 2
    return union_by_name(*finished, tour)
