"""Tests for the quality classifier. Both the high- and low-quality texts are synthetic."""

from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pytest

from samefolk.llm import jobs
from samefolk.llm.quality import Ftrl, QualitySettings, hash_ngrams, train_quality_model
from samefolk.operators.frames import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, prose
from tests.support import read_records, collect_sorted_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_ftrl_updates_match_published_algorithm():
    settings = QualitySettings(hash_bits=2, alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    learner = Ftrl(settings)
    z = [0.0] * 3
    n = [0.0] * 3

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.1
            else -(z[i] - np.sign(z[i]) * 0.1) / ((1 + sqrt(n[i])) / 0.5 + 0.2)
        )

    for values, target in [
        ([1, 0.5, 0.01], 1),
        ([0.2, 1, 0.01], 0),
        ([1, 0, 0], 1),
    ] * 3:
        error = (
            1
            / (
                1
                + exp(-sum(compute_weight(i) * value for i, value in enumerate(values)))
            )
            - target
        )
        for i, gradient in enumerate(error * value for value in values):
            z[i] += gradient - (
                sqrt(n[i] + gradient**2) - sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
        learner.learn(np.arange(3), np.array(values), target)
    assert learner.weights(np.arange(3)) == pytest.approx(
        [compute_weight(0), compute_weight(1), 0]
    )


def test_hashes_words_punctuation_and_bigrams_independently_per_text():
    texts = ["one two!! one", None, "one", "one one"]
    batch_vectors = hash_ngrams(pa.array(texts), QualitySettings())
    assert sorted(batch_vectors.values[batch_vectors.rows == 0] ** 2) == pytest.approx(
        [*[1 / 7] * 5, 2 / 7, 1]
    )
    for row_index, text in enumerate(texts):
        single_vector = hash_ngrams(pa.array([text], pa.string()), QualitySettings())
        assert np.array_equal(
            batch_vectors.features[batch_vectors.rows == row_index],
            single_vector.features,
        )


def test_rejects_unseen_keyword_stuffing_regardless_of_partitioning(spark):
    rows = [
        (doc_id, prose(doc_id, 80) if doc_id % 3 else f"{prose(doc_id, 1)} " * 40)
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (999, 0),
        (None, 1),
    ]
    settings = QualitySettings(max_examples=200, examples_per_shard=70)
    model, reversed_input_model = (
        train_quality_model(
            create_documents_df(spark, rows[::step]),
            create_literal_df(spark, labels[::step], LABEL_SCHEMA),
            settings,
        )
        for step in (1, -1)
    )
    assert np.array_equal(model.weights, reversed_input_model.weights)

    unseen_df = create_documents_df(
        spark,
        [
            (1, prose(900, 60)),
            (2, "cheap " * 30),
            (3, prose(901, 60) + " pills" * 5_000),
        ],
    )
    filtered_df = model.keep_good(unseen_df)
    assert filtered_df.columns == unseen_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]

    scores = model.score(create_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert (
        all(0 <= row.score <= 1 for row in scores)
        and scores[0].score == scores[1].score == scores[2].score
    )


def test_untrained_model_returns_neutral_scores(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, [(1, "text"), (2, None)]))
    ) == [(1, 0.5), (2, 0.5)]
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_held_out_recall_meets_threshold_for_both_classes(spark, small_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(small_data, "labels")
    }
    held_out = jobs.score_quality(spark, small_data).filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )
