"""End-to-end record linkage tests covering match quality, outputs and input validation."""

import json
import logging
import random
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from samefolk.cli import JOBS
from samefolk.operators.blocking import block_join
from samefolk.operators.comparison import Comparison, add_agreement_levels
from samefolk.operators.frames import create_literal_df
from samefolk.operators.linking import link
from samefolk.operators.model import LinkageModel
from samefolk.operators.scoring import (
    filter_and_assign_tiers,
    predict,
    score,
    with_term_frequencies,
)
from samefolk.operators.validation import PAIR_KINDS, summarize_errors
from samefolk.settings import (
    LINK_MODES,
    STANDARD_COMPARISONS,
    STANDARD_SETTINGS,
    LinkSettings,
    Thresholds,
)
from samefolk.sources.inputs import DataFolder
from tests.odd_tables import generate_edge_case_tables
from tests.support import evaluate, collect_sorted_rows, write_tables

CUSTOMER_TABLES = ("shop_customers", "billing_customers")


@pytest.mark.parametrize("seed", range(3))
def test_candidate_pruning_preserves_all_matches_for_random_models(
    spark, odd_data, seed
):
    rng = random.Random(seed)
    comparisons = [
        *STANDARD_COMPARISONS[2:],
        Comparison("name", "jaro_winkler", (0.9, 0.5), term_frequency=True),
    ]
    levels = [
        (c.column, gamma)
        for c in comparisons
        for gamma in c.levels
        if rng.random() < 0.9
    ]
    model = LinkageModel(
        *({level: rng.uniform(0.01, 1) for level in levels} for _ in "mu"), prior=0.5
    )
    platforms = DataFolder(spark, odd_data).platforms()
    right_df = with_term_frequencies(
        platforms.billing, platforms.stacked(), comparisons
    )
    candidates_df = block_join(
        platforms.shop, right_df, STANDARD_SETTINGS.blocking_rules
    )

    expected_df = filter_and_assign_tiers(
        score(add_agreement_levels(candidates_df, comparisons), model, comparisons),
        Thresholds(),
    )
    actual_df = predict(candidates_df, model, comparisons, Thresholds())
    assert (
        collect_sorted_rows(actual_df.select(expected_df.columns))
        == collect_sorted_rows(expected_df)
        != []
    )


@pytest.mark.parametrize("link_mode", LINK_MODES)
@pytest.mark.parametrize("weighed", [(), ("email",), ("email", "name")])
def test_aggregated_matches_equal_row_level_matches_with_nulls_and_duplicate_ids(
    spark, odd_data, link_mode, weighed
):
    comparisons = tuple(
        replace(c, term_frequency=c.column in weighed) for c in STANDARD_COMPARISONS
    )
    data = DataFolder(spark, odd_data)
    thresholds = Thresholds()
    platforms = data.platforms().each(
        lambda df: df.union(df.filter("unique_id LIKE '%1'"))
    )
    args = (
        platforms,
        data.model(comparisons),
        LinkSettings(comparisons=comparisons, link_mode=link_mode),
    )
    matches_df = link(*args, thresholds)
    counts_df = link(*args, thresholds, counted_by=PAIR_KINDS)

    exploded_df = counts_df.selectExpr(
        *PAIR_KINDS, "explode(array_repeat(match_probability, int(pairs)))"
    )
    expected_df = matches_df.selectExpr(*PAIR_KINDS.values(), "match_probability")
    assert (
        Counter(collect_sorted_rows(exploded_df))
        == Counter(collect_sorted_rows(expected_df))
        != Counter()
    )
    assert collect_sorted_rows(
        summarize_errors(counts_df, thresholds)
    ) == collect_sorted_rows(summarize_errors(matches_df, thresholds))


@pytest.mark.parametrize("name", ["kpi_report", "dashboard_refresh"])
def test_missing_columns_raise_error_with_sorted_names(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=1))
    path = tmp_path / "shop_customers.parquet"
    pq.write_table(
        pq.read_table(path).drop_columns(["zipcode", "address", "name"]), path
    )
    with pytest.raises(ValueError, match=r"\['address', 'name', 'zipcode'\]"):
        JOBS[name](spark, data_dir)


@pytest.mark.parametrize("name", ["stream_link_arrivals"])
def test_scoring_without_a_stored_model_fails(spark, odd_data, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="no stored model"):
        JOBS[name](spark, odd_data, model_dir=str(tmp_path))
    with pytest.raises(ValueError, match="no levels"):
        JOBS[name](spark, odd_data, model_dir=write_tables(tmp_path, model_levels=[]))


def test_score_saturates_for_extreme_weights_and_returns_prior_for_nulls(spark):
    comparisons = STANDARD_COMPARISONS[1:4]
    m = {
        (c.column, gamma): prob
        for c in comparisons
        for gamma, prob in ((0, 1e-300), (3, 1.0))
    }
    u = {
        (c.column, gamma): prob
        for c in comparisons
        for gamma, prob in ((0, 1.0), (3, 1e-300))
    }
    levels = [(3, 3, 3), (0, 0, 0), (-1, -1, 2)]
    levels_df = create_literal_df(
        spark, levels, "gamma_name INT, gamma_phone INT, gamma_address INT"
    )
    scored_rows = score(levels_df, LinkageModel(m, u, prior=0.2), comparisons).collect()
    assert [row.match_probability for row in scored_rows] == pytest.approx([1, 0, 0.2])


def test_both_thresholds_are_inclusive(spark):
    scores = [(0.95,), (0.9499999999999999,), (0.75,), (0.7499999999999999,)]
    tiers = evaluate(spark, Thresholds().tier(), scores, "match_probability DOUBLE")
    assert tiers == ["auto_merge", "needs_review", "needs_review", "discarded"]
    with pytest.raises(ValueError):
        Thresholds(auto_merge=0.7, review=0.8)
