"""Tests for blocking rules and blocking joins."""

import random
from itertools import product

import pytest

from samefolk.operators import blocking, joins
from samefolk.operators.block_statistics import count_candidates, compute_rule_costs
from samefolk.operators.blocking import (
    BlockingRule,
    block_join,
    block_on,
    build_self_join_rules,
    probe_join,
)
from samefolk.operators.comparison import Comparison
from samefolk.operators.frames import create_literal_df
from samefolk.operators.linking import PAIR_KEYS
from samefolk.operators.platforms import Platforms
from samefolk.plans.candidates import configured_comparisons
from samefolk.settings import STANDARD_RULES, STANDARD_SETTINGS, LinkSettings
from tests.support import collect_sorted_rows

SCHEMA = "unique_id STRING, a STRING, b STRING, n INT"
RULES = [
    block_on("a"),
    BlockingRule("swapped", "l.a = r.b AND abs(l.n - r.n) <= 1"),
    block_on("b", "n"),
]


def find_first_matching_rule(left: tuple, right: tuple) -> int | None:
    (_, a, b, n), (_, other_a, other_b, other_n) = left, right
    rule_matches = [
        a is not None and a == other_a,
        a is not None and a == other_b and abs(n - other_n) <= 1,
    ]
    rule_matches.append(b is not None and (b, n) == (other_b, other_n))
    return rule_matches.index(True) if any(rule_matches) else None


def random_records(prefix: str, count: int) -> list[tuple]:
    rng = random.Random(prefix)
    values = [None, "", "hot", "hot", "hot", "x", "y", "z"]
    return [
        (f"{prefix}{i}", rng.choice(values), rng.choice(values), rng.randrange(4))
        for i in range(count)
    ]


@pytest.mark.parametrize(
    ("condition", "left_keys", "right_keys", "keys_only"),
    [
        ("l.a = r.a", ["l.a"], ["r.a"], True),
        (
            "substr(r.a, 1, 6) == substr(l.b, 1, 6)",
            ["substr(l.b, 1, 6)"],
            ["substr(r.a, 1, 6)"],
            True,
        ),
        (
            "(l.a = r.a) and\n((l.b = r.b AND l.n < r.n))",
            ["l.a", "l.b"],
            ["r.a", "r.b"],
            False,
        ),
        ("l.a = r.a AND (l.b = r.b OR l.n = r.n)", ["l.a"], ["r.a"], False),
        ("l.a = r.a AND NOT l.b = r.b AND l.b = 'x OR r.y'", ["l.a"], ["r.a"], False),
        (
            "l.brand_or_name = r.brand_or_name",
            ["l.brand_or_name"],
            ["r.brand_or_name"],
            True,
        ),
    ],
)
def test_extracts_join_keys_from_equality_predicates(
    condition, left_keys, right_keys, keys_only
):
    rule = BlockingRule("rule", condition)
    assert (rule.keys("l"), rule.keys("r"), rule.is_keys_only) == (
        left_keys,
        right_keys,
        keys_only,
    )


@pytest.mark.parametrize(
    "condition",
    ["l.n < r.n", "l.a = r.a OR l.b = r.b", "l.a = l.b", "l.a <=> r.a", "true", ""],
)
def test_rejects_rule_without_equi_join_key(condition):
    with pytest.raises(ValueError, match="needs an equality"):
        BlockingRule("rule", condition)


def pairs_by_brute_force(
    left_rows: list[tuple], right_rows: list[tuple]
) -> list[tuple]:
    return [
        (a[0], b[0], find_first_matching_rule(a, b))
        for a, b in product(left_rows, right_rows)
        if find_first_matching_rule(a, b) is not None
    ]


@pytest.fixture(
    params=[{}, {"PAIRS_PER_TILE": 20}, {"PAIRS_PER_TILE": 20, "MAX_TILED_BLOCKS": 3}]
)
def any_tiling(request, monkeypatch) -> None:
    for name, limit in request.param.items():
        monkeypatch.setattr(joins, name, limit)


def test_emits_each_pair_once_with_first_matching_rule_regardless_of_tiling(
    spark, any_tiling
):
    left_rows = random_records("L", 150)
    right_rows = random_records("R", 90)
    pairs_df = block_join(
        create_literal_df(spark, left_rows, SCHEMA),
        create_literal_df(spark, right_rows, SCHEMA),
        RULES,
    )
    assert collect_sorted_rows(pairs_df.select(*PAIR_KEYS, "match_key")) == sorted(
        pairs_by_brute_force(left_rows, right_rows)
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, joins.MAX_BROADCAST_KEYS])
def test_probe_join_pairs_batch_only_with_existing_records_on_opposite_side(
    spark, monkeypatch, any_tiling, max_broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    batch = random_records("new L", 12), random_records("new R", 7)
    existing = random_records("L", 150), random_records("R", 90)
    pairs_df = probe_join(
        *(
            [create_literal_df(spark, side, SCHEMA) for side in sides]
            for sides in (batch, existing)
        ),
        RULES,
    )
    expected = pairs_by_brute_force(batch[0], existing[1]) + pairs_by_brute_force(
        existing[0], batch[1]
    )
    assert collect_sorted_rows(pairs_df.select(*PAIR_KEYS, "match_key")) == sorted(
        expected
    )


def test_narrowed_probe_join_restricts_existing_records_to_matched_blocks(spark):
    left_rows, right_rows = (
        [(f"{side}1", "x", "p", 0), (f"{side}2", "y", "q", 0)] for side in "LR"
    )
    batch = [create_literal_df(spark, side, SCHEMA) for side in (left_rows, right_rows)]
    existing = [
        create_literal_df(spark, [(side, "x", "q", 0)], SCHEMA) for side in "LR"
    ]
    rules = [block_on("a"), block_on("b")]
    probe_blocks_df = blocking.get_partner_blocks(
        blocking.build_block_entries([side.filter("a = 'y'") for side in batch], rules)
    )
    hit_rows = blocking.hit_blocks(
        blocking.build_block_entries(existing, rules).join(
            probe_blocks_df, "block", "left_semi"
        )
    ).collect()
    hits_df = create_literal_df(
        spark, hit_rows, "unique_id STRING, hit_blocks ARRAY<BIGINT>"
    )
    pairs_df = probe_join(
        batch,
        [side.join(hits_df, "unique_id") for side in existing],
        rules,
        narrowed=True,
    )
    assert collect_sorted_rows(pairs_df.select(*PAIR_KEYS)) == [
        ("L", "R2"),
        ("L2", "R"),
    ]


def test_tiled_self_join_matches_brute_force_with_asymmetric_rule(spark, any_tiling):
    rows = random_records("R", 150)
    records_df = create_literal_df(spark, rows, SCHEMA)
    pairs_df = block_join(records_df, records_df, RULES).select(*PAIR_KEYS, "match_key")
    assert collect_sorted_rows(pairs_df) == sorted(pairs_by_brute_force(rows, rows))


def test_self_join_emits_each_unordered_pair_once(spark):
    records_df = create_literal_df(
        spark, [(f"R{i}", "same", None, 0) for i in range(120)], SCHEMA
    )
    pairs = collect_sorted_rows(
        block_join(records_df, records_df, build_self_join_rules(RULES)).select(
            "unique_id_l", "unique_id_r"
        )
    )
    assert len(set(pairs)) == len(pairs) == 120 * 119 // 2
    assert all(left < right for left, right in pairs)


def test_computes_rule_costs_without_materializing_pairs(spark):
    size = 300_000
    records_df = spark.range(size).selectExpr(
        "string(id) AS email", "string(id % 2) AS phone", "'00417' AS zipcode"
    )
    costs_df = compute_rule_costs(
        Platforms(records_df, records_df), STANDARD_RULES
    ).select("rule_name", "pairs", "new_pairs")
    assert collect_sorted_rows(costs_df) == [
        ("email", size, size),
        ("email_prefix", size, 0),
        ("phone", size**2 // 2, size**2 // 2 - size),
        ("zipcode", size**2, size**2 // 2),
    ]


def test_count_candidates_rejects_non_equality_predicates(spark):
    records_df = create_literal_df(spark, [], SCHEMA)
    with pytest.raises(ValueError, match="equalities alone"):
        count_candidates(Platforms(records_df, records_df), RULES)


def test_rejects_mismatched_join_key_types(spark):
    records_df = create_literal_df(spark, [], SCHEMA)
    with pytest.raises(ValueError, match="compares string with int"):
        block_join(records_df, records_df, [BlockingRule("mixed", "l.a = r.n")])


@pytest.mark.parametrize(
    "changes",
    [
        {"blocking_rules": ["l.shoe_size = r.shoe_size"]},
        {"comparisons": [{"column": "shoe_size"}]},
        {"filler_values": {"shoe_size": ["0"]}},
        {"shoe_size": 42},
    ],
)
def test_rejects_settings_with_unknown_column_or_key(spark, odd_data, changes):
    with pytest.raises(ValueError, match="shoe_size"):
        configured_comparisons(
            spark, odd_data, settings=STANDARD_SETTINGS.updated(changes)
        )


@pytest.mark.parametrize(
    "fields",
    [
        {"link_mode": "both"},
        {"blocking_rules": ()},
        {"comparisons": (Comparison("name"), Comparison("name"))},
    ],
)
def test_rejects_invalid_link_settings(fields):
    with pytest.raises(ValueError):
        LinkSettings(**fields)
