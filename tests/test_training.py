"""Tests for unsupervised and supervised model training."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from samefolk.operators import classifier, training
from samefolk.operators.model import DEFAULT_PRIOR
from samefolk.operators.platforms import Platforms, PlatformSizes
from samefolk.plans import training as jobs
from samefolk.plans import training_sql
from samefolk.plans.candidates_sql import CANDIDATE_PAIRS, COMPARISON_VECTORS
from samefolk.settings import STANDARD_COMPARISONS, STANDARD_SETTINGS
from samefolk.sources.inputs import DataFolder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_published_dir,
    read_records,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

TOP_LEVELS = {
    comparison.column: comparison.top_level for comparison in STANDARD_COMPARISONS
}


def index_by_level(rows, column: str) -> dict[tuple[str, int], float]:
    return {(row["comparison"], row["gamma"]): row[column] for row in rows}


@pytest.fixture
def strangers(tmp_path) -> str:
    """Write two synthetic, unlabelled records that match only on zipcode, and return their directory."""
    return write_tables(
        tmp_path,
        shop_customers=[
            {"unique_id": "SHOP_0", "name": "Ann Dunn", "zipcode": "01200"}
        ],
        billing_customers=[
            {"unique_id": "BILL_0", "name": "Bo Fry", "zipcode": "01200"}
        ],
    )


def test_u_is_exact_when_sample_covers_all_pairs(spark, odd_data):
    exact = index_by_level(
        run_sql(odd_data, training_sql.LEVEL_SHARES_OF_ALL_PAIRS).to_pylist(), "u"
    )
    expected = {
        level: probability or training.UNSEEN_U for level, probability in exact.items()
    }
    assert index_by_level(
        jobs.estimate_u(spark, odd_data).collect(), "u"
    ) == pytest.approx(expected, rel=1e-12)


def test_sampled_u_is_within_tolerance_and_deterministic(spark, tiny_data):
    exact = index_by_level(
        run_sql(tiny_data, training_sql.LEVEL_SHARES_OF_ALL_PAIRS).to_pylist(), "u"
    )
    settings = replace(STANDARD_SETTINGS, random_pairs=25_000)
    first, second = (
        index_by_level(
            jobs.estimate_u(spark, tiny_data, settings=settings).collect(), "u"
        )
        for _ in range(2)
    )
    assert first == second and first != exact
    for level, probability in exact.items():
        standard_error = (
            probability * (1 - probability) / settings.random_pairs
        ) ** 0.5
        assert first[level] == pytest.approx(probability, abs=4 * standard_error + 1e-6)


def test_exact_match_u_has_no_sampling_error(spark, small_data):
    shop, billing = (
        read_records(small_data, table)
        for table in ("shop_customers", "billing_customers")
    )
    assert len(shop) * len(billing) > 5 * STANDARD_SETTINGS.random_pairs
    u = index_by_level(jobs.estimate_u(spark, small_data).collect(), "u")
    for column, top_level in TOP_LEVELS.items():
        left, right = (
            [row[column] for row in rows if row[column] is not None]
            for rows in (shop, billing)
        )
        assert u[column, top_level] == pytest.approx(
            sum(map(right.count, left)) / len(left) / len(right), rel=1e-12
        )


@pytest.mark.parametrize(
    "sizes",
    [
        PlatformSizes(400_000, 300_000),
        PlatformSizes(900_000, 2),
        PlatformSizes(900, 800),
    ],
)
def test_pair_sample_has_requested_size_and_covers_both_platforms_evenly(spark, sizes):
    platforms = Platforms(
        *(
            spark.range(i * 10**7, i * 10**7 + n).toDF("unique_id")
            for i, n in enumerate(sizes)
        )
    )
    pairs = training.random_pairs(platforms, sizes, wanted=150_000, seed=1)
    count, mean_left, mean_right = pairs.selectExpr(
        "count(*)", "avg(unique_id_l)", "avg(unique_id_r - 1e7)"
    ).first()
    assert count == pytest.approx(150_000, rel=0.05)
    assert (mean_left, mean_right) == pytest.approx(
        [(size - 1) / 2 for size in sizes], rel=0.02
    )


@pytest.mark.parametrize("data", ["tiny_data", "odd_data"])
def test_em_on_pattern_counts_matches_em_on_pairs(spark, request, data):
    data_dir = request.getfixturevalue(data)
    vectors = run_sql(data_dir, COMPARISON_VECTORS).to_pylist()
    u = index_by_level(read_records(data_dir, "model_levels"), "u")
    expected = []
    for rule in ("email", "zipcode"):
        blocked_vectors = (
            row for row in vectors if row[f"gamma_{rule}"] == TOP_LEVELS[rule]
        )
        pairs = [
            {column: row[f"gamma_{column}"] for column in TOP_LEVELS if column != rule}
            for row in blocked_vectors
        ]
        m, match_rate, iterations = brute_force.expectation_maximisation(pairs, u)
        expected += [(rule, *level, m[level], match_rate, iterations) for level in m]
    assert_same_rows(jobs.em_sessions(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["tiny_data", "small_data"])
def test_trained_model_is_close_to_label_based_estimates(
    spark, request, data, output_dir
):
    data_dir = request.getfixturevalue(data)
    model_rows = jobs.train_linkage_model(spark, data_dir, output_dir).collect()
    model = DataFolder(spark, f"{output_dir}/train_linkage_model").model(
        STANDARD_COMPARISONS
    )

    assert (model.m, model.u) == (
        index_by_level(model_rows, "m"),
        index_by_level(model_rows, "u"),
    )
    assert model.prior == pytest.approx(
        run_sql(data_dir, training_sql.ESTIMATE_PRIOR)["prior"][0].as_py()
    )
    m_from_labels = index_by_level(
        run_sql(data_dir, training_sql.ESTIMATE_M_FROM_LABELS).to_pylist(), "m"
    )
    assert model.m == pytest.approx(m_from_labels, abs=0.2)
    for column, top_level in TOP_LEVELS.items():
        assert sum(
            model.m[column, gamma] for gamma in range(top_level + 1)
        ) == pytest.approx(1, abs=1e-5)
        assert model.m[column, top_level] > model.u[column, top_level]


def test_training_warns_and_continues_when_prior_and_em_session_fail(
    spark, strangers, caplog
):
    model = jobs.train_linkage_model(spark, strangers).collect()
    assert len(model) == 18 and all(
        row.m > 0 and row.u > 0 and row.prior == DEFAULT_PRIOR for row in model
    )
    assert (
        "using the default" in caplog.text
        and "session on equal email failed" in caplog.text
    )
    assert "equal zipcode failed" not in caplog.text


def test_classifier_is_accurate_on_held_out_customers_and_can_be_reloaded(
    spark, small_data, output_dir
):
    scored = jobs.supervised_pair_classifier(spark, small_data, output_dir)
    records = [
        *read_records(small_data, "shop_customers"),
        *read_records(small_data, "billing_customers"),
    ]
    labels = {record["unique_id"]: record["true_customer_id"] for record in records}
    held_out = scored.filter("data_split = 'test'").collect()
    confusion_matrix = Counter(
        (row.is_match, labels[row.unique_id_l] == labels[row.unique_id_r])
        for row in held_out
    )

    assert all(labels[row.unique_id_l][-1] in "012" for row in held_out)
    assert (
        confusion_matrix[True, True]
        / (confusion_matrix[True, True] + confusion_matrix[True, False])
        >= 0.95
    )
    assert (
        confusion_matrix[True, True]
        / (confusion_matrix[True, True] + confusion_matrix[False, True])
        >= 0.95
    )

    published_dir = get_published_dir(spark, output_dir, "supervised_pair_classifier")
    loaded_model = LogisticRegressionModel.load(str(published_dir / "classifier"))
    rescored = classifier.classify(
        classifier.build_candidate_features(DataFolder(spark, small_data).platforms()),
        loaded_model,
    )
    assert_same_rows(rescored.select(scored.columns), scored)


def test_classifier_scores_all_edge_case_candidates_without_test_label_leakage(
    spark, odd_data, tmp_path
):
    def is_held_out(record: dict) -> bool:
        return (record["true_customer_id"] or "").endswith(("0", "1", "2"))

    shop = read_records(odd_data, "shop_customers")
    masked_dir = write_tables(
        tmp_path,
        shop_customers=[
            row | {"true_customer_id": None} if is_held_out(row) else row
            for row in shop[::-1]
        ],
        billing_customers=read_records(odd_data, "billing_customers"),
    )
    scores, scores_without_test_labels = (
        collect_sorted_rows(
            jobs.supervised_pair_classifier(spark, folder).drop("data_split")
        )
        for folder in (odd_data, masked_dir)
    )
    assert scores == scores_without_test_labels
    assert [row[:2] for row in scores] == [
        row[:2] for row in collect_sorted_rows(run_sql(odd_data, CANDIDATE_PAIRS))
    ]
    assert all(
        0 <= score <= 1 and is_match == (score >= 0.5) for *_, score, is_match in scores
    )


def test_classifier_requires_labels(spark, strangers):
    with pytest.raises(ValueError, match="no labelled candidate pairs"):
        jobs.supervised_pair_classifier(spark, strangers)
