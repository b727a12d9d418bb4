"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva 2016).

Each letter has a fixed random bipolar vector. A trigram vector binds its letter vectors, each rotated by its position,
and a text's profile bundles its trigram vectors. A language's prototype is the sum of its training profiles, and a text
is assigned to the prototype with the highest cosine similarity. All sums are integers, so results do not depend on
partitioning.
"""

import hashlib
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from math import sqrt
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samefolk.llm.workers import (
    distinct_values,
    passing_memory,
    prepare_workers,
    iter_text_chunks,
)
from samefolk.operators.frames import create_literal_df, summarize

UNDETERMINED = "und"
DIMENSIONS = 4096

# Limits the size of the model, which is copied to every task.
MAX_LANGUAGES = 1_000

_END_OF_TEXT, _GAP = 0, ord(" ")
_CODE_POINT_BITS = 21
_CHUNK_BYTES, _CHUNK_ROWS = 1_000_000, 512
_COARSE_DIMENSIONS = 256
_TRIGRAMS_PER_CHUNK = 256


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier, holding the sorted languages and a matrix with one prototype row for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one (``lang``, ``prototype``) row per language."""
        rows = zip(self.languages, self.prototypes.astype(np.int64).tolist())
        return create_literal_df(
            spark, rows, "lang STRING, prototype ARRAY<BIGINT>"
        ).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model in ``to_table`` format. Raises ``ValueError`` if it exceeds ``MAX_LANGUAGES``."""
        rows = table.select("lang", "prototype").orderBy("lang").take(MAX_LANGUAGES + 1)
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(f"A model may have at most {MAX_LANGUAGES} languages.")
        return cls(
            tuple(row.lang for row in rows),
            np.array([row.prototype for row in rows], np.float64),
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity, clipped at 0) for each row.

        Null texts and texts without letters get 'und' with score 0, as do all texts if the model is empty. Ties go
        to the language that sorts first. Duplicate rows and rows with a null id are classified like any other.
        """
        return documents.select(
            "doc_id", self._verdict(documents).alias("verdict")
        ).select("doc_id", "verdict.*")

    def keep_identified(
        self, documents: DataFrame, min_deviations: float = 2.0
    ) -> DataFrame:
        """Filter to documents that match a known language, keeping all columns. An empty model keeps every row.

        The cosine similarity of unrelated vectors has a standard deviation of 1 / sqrt(dimensions). A score within
        ``min_deviations`` standard deviations of zero is treated as a chance match. Texts in a known script share
        trigrams with its languages, so they usually pass even if they are in another language or are gibberish.
        """
        if not self.languages:
            return documents
        return documents.filter(
            self._verdict(documents)["score"]
            > min_deviations / sqrt(self.prototypes.shape[1])
        )

    def _verdict(self, documents: DataFrame) -> Column:
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks(texts, _CHUNK_BYTES, _CHUNK_ROWS)
            with passing_memory():
                return pa.concat_arrays(
                    [self._nearest(texts[chunk]) for chunk in chunks]
                )

        prepare_workers(documents.sparkSession)
        return F.arrow_udf(predict_language, "lang_pred STRING, score DOUBLE")(
            F.make_valid_utf8("text")
        )

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            strings = texts.fill_null("").to_pylist()
            has_letters = np.array(
                [any(map(str.isalpha, string)) for string in strings]
            )
            profiles = self._profiles(strings)[has_letters]
            norm_products = np.outer(
                np.linalg.norm(profiles, axis=1),
                np.linalg.norm(self.prototypes, axis=1),
            )
            similarities = profiles @ self.prototypes.T / np.maximum(norm_products, 1)
            labels[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _profiles(self, texts: list[str]) -> np.ndarray:
        """Compute profiles in groups by low-dimensional prediction, since bundling is O(texts * distinct trigrams)."""
        trigrams = _count_trigrams(texts)
        coarse = self.prototypes[:, :_COARSE_DIMENSIONS]
        scores = (
            _bundle(trigrams, np.arange(len(texts)), coarse.shape[1]) @ coarse.T
        ) / np.hypot.reduce(coarse, axis=1)
        coarse_labels = scores.argmax(axis=1)
        profiles = np.empty((len(texts), self.prototypes.shape[1]))
        for label in np.unique(coarse_labels):
            mask = coarse_labels == label
            profiles[mask] = _bundle(
                trigrams.of_texts(mask), np.cumsum(mask) - 1, profiles.shape[1]
            )
        return profiles


def train_language_model(
    examples: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and a ``text`` containing letters, pre-aggregating per partition."""
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64.")
    prepare_workers(examples.sparkSession)
    labelled = examples.selectExpr(
        "string(lang) AS lang", "make_valid_utf8(text) AS text"
    ).dropna()
    partial_sums = labelled.mapInArrow(
        partial(_sum_profiles, dimensions), "lang STRING, profile ARRAY<BIGINT>"
    )
    totals = summarize(
        partial_sums.selectExpr("lang", "posexplode(profile)"),
        "lang",
        "pos",
        total="sum(col)",
    )
    prototypes = summarize(
        totals, "lang", prototype="sort_array(collect_list(struct(pos, total))).total"
    )
    return LanguageModel.from_table(
        prototypes.filter("exists(prototype, total -> total != 0)")
    )


def letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Return a letter's pseudorandom bipolar vector, bit-packed into bytes. A set bit represents -1."""
    return np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8), np.uint8
    )


class _Trigrams(NamedTuple):
    """Distinct trigram ``codes`` for a batch of texts, and a sparse (COO) weight matrix sorted by trigram."""

    codes: np.ndarray
    trigram: np.ndarray
    text: np.ndarray
    weight: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "_Trigrams":
        """Select the entries for the texts in ``text_mask``, dropping unused trigrams."""
        indices = np.flatnonzero(text_mask[self.text])
        is_new_trigram = np.diff(self.trigram[indices], prepend=-1) > 0
        codes = self.codes[self.trigram[indices[is_new_trigram]]]
        return _Trigrams(
            codes,
            np.cumsum(is_new_trigram) - 1,
            self.text[indices],
            self.weight[indices],
        )


def _sum_profiles(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            languages, language_ids = distinct_values(batch["lang"][chunk])
            profiles = _bundle(
                _count_trigrams(batch["text"][chunk].to_pylist()),
                language_ids,
                dimensions,
            )
            for language, profile in zip(languages, profiles.astype(np.int64)):
                sums[language] += profile
    for language, profile in sums.items():
        yield pa.record_batch({"lang": [language], "profile": [profile]})


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks, and maps everything else to a space."""
    table = np.full(sys.maxunicode + 1, _GAP, np.int32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _count_trigrams(texts: list[str]) -> _Trigrams:
    """Count trigrams per text, weighting each by the bit length of its count so repeated words cannot dominate."""
    padded = [f" {unicodedata.normalize('NFC', text)}  " for text in texts]
    letters = _build_case_fold_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    )
    letters[np.cumsum([len(text) for text in padded]) - 1] = _END_OF_TEXT
    is_space = letters == _GAP
    letters = letters.compress(np.append(True, ~(is_space[1:] & is_space[:-1]))).astype(
        np.int64
    )

    in_text = letters != _END_OF_TEXT
    codes = (
        letters[:-2] << _CODE_POINT_BITS | letters[1:-1]
    ) << _CODE_POINT_BITS | letters[2:]
    codes, trigram_ids = distinct_values(
        pa.array(codes[in_text[:-2] & in_text[1:-1] & in_text[2:]])
    )
    trigrams_per_text = np.maximum(np.diff(np.flatnonzero(~in_text), prepend=-1) - 3, 0)
    index_dtype = np.promote_types(
        np.uint32, np.min_scalar_type(len(codes) * len(texts))
    )
    text_ids = np.repeat(np.arange(len(texts), dtype=index_dtype), trigrams_per_text)
    flat_indices, counts = np.unique(
        trigram_ids.astype(index_dtype) * len(texts) + text_ids, return_counts=True
    )
    return _Trigrams(
        codes,
        *np.divmod(flat_indices.astype(np.int64), len(texts)),
        np.frexp(counts)[1],
    )


def _bundle(
    trigrams: _Trigrams, target_rows: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum each text's weighted trigram vectors into the output row given by ``target_rows``."""
    code_points = [
        trigrams.codes >> (_CODE_POINT_BITS * pos) & (2**_CODE_POINT_BITS - 1)
        for pos in range(3)
    ]
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    vectors = np.array([letter_vector(chr(letter), dimensions) for letter in alphabet])
    rotated = [np.roll(vectors, pos, axis=-1) for pos in range(3)]

    rows = target_rows[trigrams.text]
    num_rows = target_rows.max() + 1
    negative_sums = np.zeros((num_rows, dimensions), np.float32)
    for start in range(0, len(trigrams.codes), _TRIGRAMS_PER_CHUNK):
        last, middle, first = letter_ids[:, start : start + _TRIGRAMS_PER_CHUNK]
        sign_bits = np.unpackbits(
            rotated[2][first] ^ rotated[1][middle] ^ rotated[0][last], axis=1
        ).astype(np.float32)
        chunk = slice(
            *np.searchsorted(trigrams.trigram, [start, start + len(sign_bits)])
        )
        flat_indices = rows[chunk] * len(sign_bits) + trigrams.trigram[chunk] - start
        weights = np.bincount(
            flat_indices, trigrams.weight[chunk], num_rows * len(sign_bits)
        ).astype(np.float32)
        negative_sums += weights.reshape(num_rows, -1) @ sign_bits
    return np.bincount(rows, trigrams.weight, num_rows)[
        :, None
    ] - 2 * negative_sums.astype(np.float64)
