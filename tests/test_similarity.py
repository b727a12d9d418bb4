"""Tests for string similarity and comparison levels."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefolk.functions.batch_jaro import batch_jaro
from samefolk.functions.similarity import (
    jaro,
    jaro_winkler,
    jaro_winkler_bounds_met,
    levenshtein_bounds_met,
)
from samefolk.operators.comparison import Comparison
from samefolk.operators.frames import create_literal_df
from samefolk.plans.validation import comparator_tradeoff
from samefolk.plans.validation_sql import COMPARATOR_TRADEOFF
from tests import brute_force
from tests.support import assert_same_rows, evaluate, run_sql, write_tables
from tests.test_scaling import get_shuffled_columns

TEXT_PAIR_SCHEMA = "a STRING, b STRING"


@pytest.fixture(scope="module")
def near_and_far_pairs() -> list[tuple[str, str]]:
    """Return random strings, each paired with a copy that has up to twelve random edits."""
    rng = random.Random(7)
    pairs = []
    for _ in range(4_000):
        alphabet = rng.choice(
            ["ab", "abcdé🙂 \x00", "abcdefghijklmnopqrstuvwxyz0123456789"]
        )
        original = rng.choices(alphabet, k=rng.choice([0, 1, 2, 3, 5, 8, 13, 21, 70]))
        edited = list(original)
        for _ in range(rng.randrange(13)):
            position = rng.randint(0, len(edited))
            edited[position : position + rng.randrange(3)] = rng.choices(
                alphabet, k=rng.randrange(3)
            )
        pairs.append(("".join(original), "".join(edited)))
    return pairs


def test_jaro_winkler_matches_published_values(spark):
    pairs = [
        ("martha", "marhta"),
        ("dixon", "dicksonx"),
        ("dwayne", "duane"),
        ("abcxyz", "abqrst"),
    ]
    expected = [0.9611, 0.8133, 0.84, 0.5556]
    assert evaluate(
        spark, jaro_winkler("a", "b"), pairs, TEXT_PAIR_SCHEMA
    ) == pytest.approx(expected, abs=1e-4)


def test_jaro_winkler_is_null_for_null_and_zero_for_empty_string(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("", "")]
    assert evaluate(spark, jaro_winkler("a", "b"), pairs, TEXT_PAIR_SCHEMA) == [
        None,
        None,
        0,
        0,
        0,
    ]


def test_jaro_winkler_matches_reference_implementation(spark, near_and_far_pairs):
    expected = [brute_force.jaro_winkler(*pair) for pair in near_and_far_pairs]
    assert evaluate(
        spark, jaro_winkler("a", "b"), near_and_far_pairs, TEXT_PAIR_SCHEMA
    ) == pytest.approx(expected, abs=1e-12)


def test_batch_jaro_matches_sql_expression_exactly(spark, near_and_far_pairs):
    uneven_length_pairs = [
        ("ab🙂" * 400, "ba"),
        ("ba", "ab🙂" * 400),
        ("abc" * 100, "cab" * 90),
    ]
    for pairs in (near_and_far_pairs + uneven_length_pairs, [("", "")]):
        df = create_literal_df(spark, pairs, TEXT_PAIR_SCHEMA).withColumn(
            "batched", batch_jaro("a", "b")
        )
        batch_scores, sql_scores = zip(
            *df.selectExpr("batched", jaro("a", "b")).collect()
        )
        assert batch_scores == sql_scores


def test_comparator_tradeoff_avoids_interpreted_higher_order_functions(
    spark, odd_data, capsys
):
    comparator_tradeoff(spark, odd_data).explain()
    assert "lambdafunction" not in capsys.readouterr().out


def test_comparator_tradeoff_does_not_shuffle_pair_values(spark, odd_data, capsys):
    shuffles = get_shuffled_columns(comparator_tradeoff(spark, odd_data), capsys)
    assert {
        "comparator" in columns for columns in shuffles if "field_name" in columns
    } == {True}
    assert not any({"one", "other"} & columns for columns in shuffles)


def test_comparator_tradeoff_counts_equal_empty_and_duplicate_values_and_skips_nulls(
    spark, tmp_path
):
    # Synthetic records that share a zipcode, each with the same string in every compared field.
    texts = [None, "", " ", "a", "ab", "ab", "🙂b", "🙂c", "abcdefgh", "abcdxfgh"]
    tables = {
        f"{platform}_customers": [
            dict.fromkeys(("name", "email", "phone", "address"), text)
            | {
                "unique_id": f"{platform}{i}",
                "true_customer_id": str(i % 3) if i != 3 else None,
                "zipcode": "1",
            }
            for i, text in enumerate(texts)
        ]
        for platform in ("shop", "billing")
    }
    original_dir = write_tables(tmp_path / "once", **tables)
    duplicated_dir = write_tables(
        tmp_path / "twice", **{name: records * 2 for name, records in tables.items()}
    )
    quadrupled_counts = (
        "* REPLACE (4 * true_pairs AS true_pairs, 4 * false_pairs AS false_pairs)"
    )
    for data_dir, columns in ((original_dir, "*"), (duplicated_dir, quadrupled_counts)):
        expected = run_sql(
            original_dir, f"SELECT {columns} FROM ({COMPARATOR_TRADEOFF})"
        )
        assert_same_rows(comparator_tradeoff(spark, data_dir), expected)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    pairs=st.lists(
        st.tuples(st.text(max_size=8), st.text(max_size=8)), min_size=20, max_size=40
    )
)
def test_jaro_winkler_is_symmetric_for_any_text(spark, pairs):
    swapped_scores = evaluate(spark, jaro_winkler("b", "a"), pairs, TEXT_PAIR_SCHEMA)
    assert swapped_scores == pytest.approx(
        [brute_force.jaro_winkler(*pair) for pair in pairs]
    )


@pytest.mark.parametrize("bounds", [(0.9, 0.8), (0.5,), (1.0,)])
def test_short_circuit_does_not_change_jaro_winkler_levels(
    spark, near_and_far_pairs, bounds
):
    similarities = [
        round(brute_force.jaro_winkler(*pair), 9) for pair in near_and_far_pairs
    ]
    expected = [
        sum(similarity >= bound for bound in bounds) for similarity in similarities
    ]
    assert (
        evaluate(
            spark,
            jaro_winkler_bounds_met("a", "b", bounds),
            near_and_far_pairs,
            TEXT_PAIR_SCHEMA,
        )
        == expected
    )


@pytest.mark.parametrize("bounds", [(1, 2), (5, 10), (1, 3, 8)])
def test_levenshtein_levels_match_unbounded_distance(spark, near_and_far_pairs, bounds):
    distances = [brute_force.levenshtein(*pair) for pair in near_and_far_pairs]
    expected = [sum(distance <= bound for bound in bounds) for distance in distances]
    assert (
        evaluate(
            spark,
            levenshtein_bounds_met("a", "b", bounds),
            near_and_far_pairs,
            TEXT_PAIR_SCHEMA,
        )
        == expected
    )


def test_comparison_has_levels_for_null_exact_match_and_each_bound(spark):
    right_phones = [
        None,
        "012-345-6789",
        "012-345-6700",
        "012-340-0000",
        "999-999-9999",
    ]
    pairs = [("012-345-6789", phone) for phone in right_phones] + [
        ("", ""),
        (None, None),
    ]
    level = Comparison("phone", "levenshtein", (2, 5)).level_sql()
    assert evaluate(spark, level, pairs, "phone_l STRING, phone_r STRING") == [
        -1,
        3,
        2,
        1,
        0,
        3,
        -1,
    ]


@pytest.mark.parametrize(
    ("measure", "bounds"),
    [
        ("soundex", ()),
        ("exact", (1,)),
        ("levenshtein", ()),
        ("levenshtein", (0.5,)),
        ("jaro_winkler", (2,)),
    ],
)
def test_comparison_rejects_invalid_measure_or_bounds(measure, bounds):
    with pytest.raises(ValueError, match=measure):
        Comparison("name", measure, bounds)
