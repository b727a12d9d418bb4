"""Connected components by iterative graph contraction.

Each iteration merges every node into a nearby node, its leader, and rebuilds the graph between the leaders, until no
edges remain. The first iteration picks the smallest neighbour, which is cheap and resolves the pairs and small groups
that make up most of a match graph. Later iterations pick by random rank, eliminating a constant fraction of the nodes
each time. The iteration count is therefore roughly logarithmic in the size of the largest component, regardless of
its diameter (Bögeholz, Brand and Todor 2020), and each iteration processes less data than the last. High-degree nodes
cause no skew, because neighbours are aggregated rather than collected into lists and their edges are split across
tasks.
"""

from pyspark.sql import DataFrame

from samefolk.functions.sql import inline
from samefolk.operators.frames import add_columns, union_by_name, summarize
from samefolk.operators.joins import lookup_join
from samefolk.session import checkpoint, checkpoint_and_count, estimate_task_count

EDGES_PER_TASK = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (id_low, id_high) to its ``leader``, the smallest node in its component.

    Leaders themselves and isolated nodes have no output row. ``edges`` is read multiple times.
    """
    edge_count = edges.count()
    edges = sized_for(edges, edge_count)
    directed_edges = edges.selectExpr(
        "greatest(id_low, id_high) AS node", "least(id_low, id_high) AS other"
    )
    initial_leaders = sized_for(
        checkpoint(
            summarize(
                directed_edges.filter("node != other"), "node", leader="min(other)"
            )
        ),
        edge_count,
    )
    remaining_edges, edge_count = checkpoint_and_coalesce(
        _contract_edges(edges, initial_leaders, edge_count)
    )
    if not edge_count:
        return initial_leaders
    final_leaders = _contract_fully(remaining_edges, edge_count)
    return union_by_name(
        map_to_leaders(
            initial_leaders, final_leaders, "leader", leader_rows=2 * edge_count
        ),
        final_leaders.join(initial_leaders, "node", "left_anti"),
    )


def map_to_leaders(
    df: DataFrame, leaders: DataFrame, *columns: str, leader_rows: int | None = None
) -> DataFrame:
    """Replace the node ids in the given columns with their leaders. Nodes without a leader are unchanged.

    ``leader_rows`` is a known upper bound on the row count of ``leaders``.
    """
    join_options = {
        "spread_by": ", ".join(df.columns),
        "counted_in": df,
        "table_rows": leader_rows,
    }
    for column in columns:
        joined = lookup_join(
            df,
            leaders.selectExpr(f"node AS {column}", "leader AS _leader"),
            column,
            **join_options,
        )
        df = add_columns(joined, **{column: f"coalesce(_leader, {column})"}).drop(
            "_leader"
        )
    return df


def sized_for(df: DataFrame, edge_count: int) -> DataFrame:
    """Coalesce ``df`` to the partitions needed for ``edge_count`` edges, so iterations get cheaper as the graph shrinks.

    Materialize ``df`` first. Directly after a join, each task would allocate sort buffers for every partition it merges.
    """
    return df.coalesce(estimate_task_count(df.sparkSession, edge_count, EDGES_PER_TASK))


def checkpoint_and_coalesce(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df``, coalesce it according to its row count, and return it with that count."""
    checkpointed, row_count = checkpoint_and_count(df)
    return sized_for(checkpointed, row_count), row_count


def _contract_fully(edges: DataFrame, edge_count: int) -> DataFrame:
    iterations = []
    while edge_count:
        max_nodes = 2 * edge_count
        leaders = sized_for(
            checkpoint(_assign_random_leaders(edges, max_nodes, seed=len(iterations))),
            edge_count,
        )
        iterations.append((leaders, max_nodes))
        edges, edge_count = checkpoint_and_coalesce(
            _contract_edges(edges, leaders, max_nodes)
        )

    components, max_nodes = iterations.pop()
    for leaders, prev_max_nodes in reversed(iterations):
        components = map_to_leaders(
            leaders, components, "leader", leader_rows=max_nodes
        )
        max_nodes = prev_max_nodes
    components = checkpoint(components)
    min_node_ids = summarize(components, "leader", smallest="min(node)").toDF(
        "node", "leader"
    )
    return checkpoint(
        map_to_leaders(
            components, min_node_ids, "leader", leader_rows=max_nodes
        ).filter("node != leader")
    )


def _assign_random_leaders(edges: DataFrame, max_nodes: int, seed: int) -> DataFrame:
    """Assign each node a ``leader`` by following the lowest-ranked neighbour for four hops.

    These paths quickly converge to a two-node cycle, so the leader is the lower-ranked of the last two nodes.
    """

    def rank_expr(node: str) -> str:
        # A string seed is not inlined in the generated code, so the code is compiled once for all iterations.
        return f"named_struct('rank', xxhash64('{seed}', {node}), 'id', {node})"

    arcs = edges.selectExpr(
        inline(
            [
                {"node": "id_low", "other": "id_high"},
                {"node": "id_high", "other": "id_low"},
            ]
        )
    )
    one_hop = summarize(arcs, "node", choice=f"min({rank_expr('other')}).id")
    next_hop = one_hop.selectExpr("node AS choice", "choice AS next_choice")
    two_hops = lookup_join(
        one_hop, next_hop, "choice", spread_by="node", table_rows=max_nodes
    )
    midpoints = two_hops.selectExpr("node", "next_choice AS halfway")
    four_hops = lookup_join(
        midpoints,
        two_hops.withColumnRenamed("node", "halfway"),
        "halfway",
        spread_by="node",
        table_rows=max_nodes,
    )
    return four_hops.selectExpr(
        "node", f"least({rank_expr('choice')}, {rank_expr('next_choice')}).id AS leader"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, max_nodes: int) -> DataFrame:
    relabelled = map_to_leaders(
        edges.select("id_low", "id_high"),
        leaders,
        "id_low",
        "id_high",
        leader_rows=max_nodes,
    )
    cross_edges = relabelled.filter("id_low != id_high")
    return cross_edges.selectExpr(
        "least(id_low, id_high) AS id_low", "greatest(id_low, id_high) AS id_high"
    ).distinct()
