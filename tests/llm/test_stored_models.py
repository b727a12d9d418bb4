"""Tests for training and saving filter models, then applying them to unlabelled documents."""

import numpy as np
import pytest

from samefolk.llm import jobs
from samefolk.llm.documents import read_table
from samefolk.llm.language_id import LanguageModel
from samefolk.llm.quality import QualityModel, QualitySettings
from tests.llm.support import create_documents_df
from tests.support import collect_sorted_rows


def test_saved_models_match_freshly_trained_models_on_unlabelled_documents(
    spark, tiny_data, tmp_path, output_dir
):
    assert (
        dict(collect_sorted_rows(jobs.learn_filters(spark, tiny_data, output_dir)))[
            "language_model"
        ]
        == 4
    )
    read_table(spark, tiny_data, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for job in (jobs.identify_languages, jobs.score_quality):
        predictions_df = job(
            spark, str(tmp_path), model_dir=f"{output_dir}/learn_filters"
        )
        assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
            job(spark, tiny_data)
        )


def test_quality_model_round_trip_preserves_feature_hashing_settings(spark):
    model_df = QualityModel(
        QualitySettings(ngram_length=3, hash_bits=4), np.array([2, 16]), np.ones(2)
    ).to_table(spark)
    loaded = QualityModel.from_table(model_df)
    assert loaded.settings == QualitySettings(
        ngram_length=3, hash_bits=4
    ) and loaded.features.tolist() == [2, 16]
    with pytest.raises(ValueError, match="one row"):
        QualityModel.from_table(model_df.union(model_df))


def test_empty_models_round_trip(spark):
    documents_df = create_documents_df(spark, [(1, "kalo")])
    language_model = LanguageModel.from_table(
        LanguageModel((), np.empty((0, 64))).to_table(spark)
    )
    quality_model = QualityModel.from_table(
        QualityModel(QualitySettings(), np.empty(0, int), np.empty(0)).to_table(spark)
    )
    assert collect_sorted_rows(language_model.identify(documents_df)) == [
        (1, "und", 0)
    ] and collect_sorted_rows(quality_model.score(documents_df)) == [(1, 0.5)]
