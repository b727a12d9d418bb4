"""Compare graph jobs with brute-force searches of the same graphs. All records are synthetic."""

import json
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from samefolk.operators import assignment
from samefolk.operators.frames import create_literal_df
from samefolk.plans import customers, matches
from tests import brute_force
from tests.support import (
    timestamp_at,
    get_published_dir,
    read_records,
    collect_sorted_rows,
    build_match_rows,
    write_tables,
)


def write_graph(data_dir, edges: list[tuple[str, str]]) -> str:
    return write_tables(
        data_dir,
        shop_customers=[
            {"unique_id": node} for node in {node for edge in edges for node in edge}
        ],
        billing_customers=[],
        auto_matches=build_match_rows(*((*edge, 0.99) for edge in edges)),
        review_matches=[],
        review_decisions=[],
    )


def test_long_chain_and_star_graph_each_form_one_cluster(spark, tmp_path):
    chain = random.Random(1).sample([f"a{i}" for i in range(3_000)], 3_000)
    edges = [*pairwise(chain), *((f"b{i}", "hub") for i in range(2_000))]
    actual = collect_sorted_rows(
        customers.customer_clusters(spark, write_graph(tmp_path, edges))
    )
    assert Counter(row[1:] for row in actual) == {
        ("a0", 3_000): 3_000,
        ("b0", 2_001): 2_001,
    }


def test_bridge_links_returns_edges_whose_removal_splits_a_cluster(spark, tmp_path):
    rng = random.Random(2)
    chain = rng.sample([f"a{i}" for i in range(120)], 120)
    edges = [
        *pairwise(chain),
        (chain[10], chain[90]),
        *combinations("wxyz", 2),
        ("z", "tail"),
        ("one", "two"),
    ]
    edges += [
        (f"b{rng.randrange(150)}", f"b{rng.randrange(150)}") for _ in range(140)
    ] + [("tail", "z")]
    links = {tuple(sorted(edge)) for edge in edges if edge[0] != edge[1]}
    expected = []
    for link in links:
        components = brute_force.connected_components(
            [*(links - {link}), *((node, node) for node in link)]
        )
        left, right = (
            next(component for component in components if node in component)
            for node in link
        )
        if left != right and len(left | right) > 2:
            expected.append((*link, min(left | right), 0.99, len(left), len(right)))
    assert collect_sorted_rows(
        customers.bridge_links(spark, write_graph(tmp_path, edges))
    ) == sorted(expected)


def test_bridge_links_does_not_coalesce_joins_or_aggregations(
    spark, tmp_path, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))

    def explain_and_coalesce(df, num_partitions, coalesce=dataframe_cls.coalesce):
        df.explain()
        return coalesce(df, num_partitions)

    monkeypatch.setattr(dataframe_cls, "coalesce", explain_and_coalesce)
    bridges_df = customers.bridge_links(
        spark, write_graph(tmp_path, [("a", "c"), ("b", "c")])
    )
    assert collect_sorted_rows(bridges_df) == [
        ("a", "c", "a", 0.99, 1, 2),
        ("b", "c", "a", 0.99, 1, 2),
    ]
    coalesced_plans = capsys.readouterr().out
    assert "Scan" in coalesced_plans and not re.search(
        "Join|Aggregate", coalesced_plans
    )


@pytest.mark.parametrize("job", [customers.bridge_links, matches.one_to_one_links])
def test_empty_graph_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_graph(tmp_path, [])).isEmpty()


def test_one_to_one_assignment_equals_sequential_greedy_matching(spark, monkeypatch):
    monkeypatch.setattr(assignment, "PAIRS_PER_TURN", 150)
    rng = random.Random(3)
    scores = {(f"s{i // 2}", f"t{(i + 1) // 2}"): 1 - i / 2_000 for i in range(400)}
    scores |= {
        (f"x{rng.randrange(60)}", f"y{rng.randrange(60)}"): rng.choice([0.8, 0.9])
        for _ in range(300)
    }
    pairs = [(*pair, score) for pair, score in scores.items()]
    matched_ids = set()
    candidate_counts = Counter()
    expected = []
    for left, right, score in sorted(pairs, key=lambda pair: (-pair[2], pair)):
        candidate_counts.update([left, right])
        if matched_ids.isdisjoint([left, right]):
            matched_ids.update([left, right])
            expected.append(
                (left, right, score, candidate_counts[left], candidate_counts[right])
            )
    scored_df = create_literal_df(
        spark, pairs, "unique_id_l STRING, unique_id_r STRING, match_probability DOUBLE"
    )
    assert collect_sorted_rows(assignment.match_one_to_one(scored_df)) == sorted(
        expected
    )


def test_resolve_customers_merges_by_links_and_review_decisions(
    spark, odd_data, tmp_path, output_dir
):
    shop, billing = (
        read_records(odd_data, table)
        for table in ("shop_customers", "billing_customers")
    )
    billing += [
        row | {"unique_id": f"BILL_TWIN_{i}", "total_spent": None}
        for i, row in enumerate(shop[:25])
    ]
    *_, probabilities = brute_force.train_and_score(shop, billing)
    decisions = {
        pair: ("accept", "reject", "unsure", None)[i % 4]
        for i, pair in enumerate(probabilities)
        if i % 5
    }
    decision_rows = [
        {
            "decision_id": i,
            "unique_id_l": right,
            "unique_id_r": left,
            "decision": decision,
            "decided_at": timestamp_at(0),
        }
        for i, ((left, right), decision) in enumerate(decisions.items())
    ]
    data_dir = write_tables(
        tmp_path,
        shop_customers=shop,
        billing_customers=billing,
        review_decisions=decision_rows,
    )

    review_pairs = [pair for pair, prob in probabilities.items() if 0.75 <= prob < 0.95]
    links = [
        pair
        for pair, prob in probabilities.items()
        if prob >= 0.95 and decisions.get(pair) != "reject"
    ]
    links += [pair for pair in review_pairs if decisions.get(pair) == "accept"]
    value_by_id = {
        row["unique_id"]: row.get("total_spent") or row.get("lifetime_value") or 0
        for row in shop + billing
    }
    clusters = brute_force.connected_components(
        [*links, *((uid, uid) for uid in value_by_id)]
    )
    expected = [
        (uid, min(cluster), len(cluster), float(sum(map(value_by_id.get, cluster))))
        for cluster in clusters
        for uid in cluster
    ]
    assert collect_sorted_rows(
        customers.resolve_customers(spark, data_dir, output_dir)
    ) == sorted(expected)

    run_dir = get_published_dir(spark, output_dir, "resolve_customers")
    pending = {
        (row["unique_id_l"], row["unique_id_r"])
        for row in read_records(run_dir, "pending_review")
    }
    assert (
        pending
        == {
            pair
            for pair in review_pairs
            if decisions.get(pair) not in ("accept", "reject")
        }
        != set()
    )
    assert json.loads((run_dir / "kpi_snapshot.json").read_text())[
        "unique_customers"
    ] == len(clusters)
