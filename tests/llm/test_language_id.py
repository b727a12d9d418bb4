"""Tests for language identification. The two languages defined here are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from samefolk.llm import jobs
from samefolk.llm.language_id import DIMENSIONS, letter_vector, train_language_model
from samefolk.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import read_records, collect_sorted_rows

HARSH_SYLLABLES = "brz gry wst öch zwü"
EXAMPLES = [
    ("soft", prose(1, 300)),
    ("soft", prose(2, 50)),
    ("harsh", prose(3, 300, HARSH_SYLLABLES)),
]
INVALID_EXAMPLES = [
    (None, prose(4, 20)),
    ("soft", None),
    ("digits", "123"),
    ("blank", ""),
]


@pytest.fixture(scope="module")
def model(spark):
    examples_df = create_literal_df(
        spark, EXAMPLES + INVALID_EXAMPLES, "lang STRING, text STRING"
    )
    return train_language_model(with_conflicting_columns(examples_df))


def reference_profile(text: str) -> np.ndarray:
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        return np.roll(
            1 - 2 * np.unpackbits(letter_vector(letter, DIMENSIONS)).astype(int),
            8 * shift,
        )

    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    trigrams = Counter(zip(letters, letters[1:], letters[2:]))
    return sum(
        count.bit_length()
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in trigrams.items()
    )


def test_prototypes_and_scores_match_reference_trigram_sum(spark, model):
    harsh_profile, soft_profile = (
        sum(reference_profile(text) for lang, text in EXAMPLES if lang == name)
        for name in ("harsh", "soft")
    )
    assert model.languages == ("harsh", "soft") and np.array_equal(
        model.prototypes, [harsh_profile, soft_profile]
    )

    text = "Brzgry, ZWÜÖCH 12 wst!"
    cosine = (
        reference_profile(text)
        @ harsh_profile
        / np.linalg.norm(reference_profile(text))
        / np.linalg.norm(harsh_profile)
    )
    assert collect_sorted_rows(
        model.identify(create_documents_df(spark, [(1, text)]))
    ) == [(1, "harsh", pytest.approx(cosine))]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = model.identify(create_documents_df(spark, EDGE_CASE_ROWS)).collect()
    for (doc_id, text), prediction in zip(EDGE_CASE_ROWS, predictions, strict=True):
        assert prediction.doc_id == doc_id and 0 <= prediction.score <= 1
        assert (prediction[1:] == ("und", 0)) == (not any(map(str.isalpha, text or "")))


def test_uses_full_text_and_rejects_unknown_scripts(spark, model):
    mixed_language_text = f"{prose(5, 4) * 500} {prose(6, 2_000, HARSH_SYLLABLES)}"
    documents_df = create_documents_df(
        spark,
        enumerate(
            [mixed_language_text, prose(7, 3), "это совсем другой язык", "42", None]
        ),
    )
    assert model.identify(documents_df).first().lang_pred == "harsh"
    identified_df = model.keep_identified(documents_df)
    assert identified_df.columns == documents_df.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [0, 1]


def test_untrained_model_predicts_undetermined_and_keeps_all_rows(spark, model):
    untrained_model = train_language_model(
        create_literal_df(spark, [], "lang STRING, text STRING")
    )
    documents_df = create_documents_df(spark, [(1, "kalo")])
    assert collect_sorted_rows(untrained_model.identify(documents_df)) == [
        (1, "und", 0)
    ]
    assert untrained_model.keep_identified(documents_df).count() == 1
    assert model.identify(create_documents_df(spark, [])).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, small_data):
    languages = {
        row["doc_id"]: row["lang"] for row in read_records(small_data, "documents")
    }
    held_out = jobs.identify_languages(spark, small_data).filter("held_out").collect()
    assert (
        len(held_out) > 150
        and np.mean([row.lang_pred == languages[row.doc_id] for row in held_out])
        >= 0.98
    )
