"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al. 2013).

Examples are hash-partitioned into shards, one task trains on each shard, and the weights are averaged (Zinkevich et
al. 2010). Scoring is one sparse dot product per document and needs no shuffle.
"""

import json
from dataclasses import asdict, dataclass
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samefolk.functions.draws import random_int_below, random_fraction
from samefolk.functions.sql import double, text
from samefolk.llm.documents import select_valid_texts
from samefolk.llm.workers import (
    HASH_MULTIPLIER,
    binary_array,
    distinct_values,
    flatten_bytes,
    group_by_bucket,
    passing_memory,
    prepare_workers,
    iter_text_chunks,
)
from samefolk.operators.frames import create_literal_df, summarize
from samefolk.session import checkpoint

_CHUNK_BYTES = 250_000

# Weights are summed as integer multiples of this unit, so that the result does not depend on shard order.
_WEIGHT_UNIT = 2.0**-24

_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _SPACE
            if byte <= 0x20
            else _WORD if byte >= 0x80 or chr(byte).isalnum() else _PUNCTUATION
        )
        for byte in range(256)
    ],
    np.uint8,
)
_REPEATED_WORD_HASH = xxhash.xxh64_intdigest(b"same word again")


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters for the classifier.

    max_examples: maximum number of labelled documents to train on; larger inputs get a deterministic random sample.
    examples_per_shard, bytes_per_shard: approximate limits on the example count and text size per training task.
    alpha, beta: a feature's learning rate is alpha / (beta + sqrt(sum of its squared gradients)).
    """

    ngram_length: int = 2
    hash_bits: int = 20
    max_examples: int = 50_000
    examples_per_shard: int = 2_000
    bytes_per_shard: int = 8_000_000
    epochs: int = 5
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A sparse linear model of ``features`` and their non-zero ``weights``. Feature ``2**hash_bits`` is the bias."""

    settings: QualitySettings
    features: np.ndarray
    weights: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a single-row DataFrame of settings (JSON), features and weights."""
        row = (
            json.dumps(asdict(self.settings)),
            self.features.tolist(),
            self.weights.tolist(),
        )
        return create_literal_df(
            spark, [row], "settings STRING, features ARRAY<INT>, weights ARRAY<DOUBLE>"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model from a table produced by ``to_table``."""
        rows = table.select("settings", "features", "weights").take(2)
        if len(rows) != 1:
            raise ValueError("A stored quality model must have exactly one row.")
        settings, features, weights = rows[0]
        return cls(
            QualitySettings(**json.loads(settings)),
            np.array(features, np.int32),
            np.array(weights),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each row.

        Null or empty text is scored by the bias alone. A model trained on no examples scores everything 0.5. Duplicate
        rows and rows with a null id are scored like any other.
        """
        return documents.select("doc_id", self._chance(documents).alias("score"))

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents that score at least ``min_score``, preserving all columns."""
        return documents.filter(self._chance(documents) >= min_score)

    def _chance(self, documents: DataFrame) -> Column:
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(_sigmoid(self._margins(texts)))

        prepare_workers(documents.sparkSession)
        return F.arrow_udf(predict_quality, "DOUBLE")(F.col("text").cast("string"))

    @passing_memory()
    def _margins(self, texts: pa.Array) -> np.ndarray:
        weights = np.zeros(2**self.settings.hash_bits + 1)
        margins = np.empty(len(texts))
        weights[self.features] = self.weights
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            vectors = hash_ngrams(texts[chunk], self.settings)
            margins[chunk] = np.bincount(
                vectors.rows, weights[vectors.features] * vectors.values
            )
        return margins


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a quality classifier on ``documents`` and their ``labels`` (doc_id, quality).

    Labels other than 0 and 1, and labels with no matching document, are ignored. Multiple labels for the same document
    are averaged.
    """
    valid_labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    targets = summarize(valid_labels, "doc_id", target="avg(quality)")
    targets = checkpoint(
        targets.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    num_labelled = targets.count()
    sample_key = random_fraction(text("example"), "doc_id")
    # Downsample first so that the sort only processes about twice as many rows as the limit keeps.
    downsampled = targets.filter(
        f"{sample_key} * {num_labelled} < {double(2 * settings.max_examples)}"
    )
    sample = downsampled.orderBy(F.expr(sample_key), "doc_id").limit(
        settings.max_examples
    )

    examples = checkpoint(
        select_valid_texts(documents).join(F.broadcast(sample), "doc_id")
    )
    num_examples, total_bytes = examples.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    num_shards = max(
        1,
        ceil(num_examples / settings.examples_per_shard),
        ceil(total_bytes / settings.bytes_per_shard),
    )
    sharded = examples.selectExpr(
        "text",
        "target",
        f"{sample_key} AS turn",
        f"int({random_int_below(num_shards, 'doc_id')}) AS shard",
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        return _fit(shard, settings)

    shard_weights = group_by_bucket(sharded, "shard", num_shards).applyInArrow(
        fit_shard, "feature INT, units BIGINT"
    )
    totals = (
        summarize(shard_weights, "feature", units="sum(units)")
        .toArrow()
        .sort_by("feature")
    )
    return QualityModel(
        settings,
        totals["feature"].to_numpy(),
        totals["units"].to_numpy() * _WEIGHT_UNIT / num_shards,
    )


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def hash_ngrams(texts: pa.Array, settings: QualitySettings) -> SparseRows:
    """Build a hashed n-gram feature vector for each text.

    Values are the square roots of relative frequencies, which gives unit L2 norm, plus a bias feature of 1.
    """
    token_hashes, text_indices = _hash_tokens(texts)
    bias_index = 2**settings.hash_bits
    keys = [np.arange(len(texts)) * 2 * bias_index + bias_index]
    ngram_hashes = token_hashes * HASH_MULTIPLIER
    for offset in range(settings.ngram_length):
        if offset:
            ngram_hashes = (ngram_hashes[:-1] + token_hashes[offset:]) * HASH_MULTIPLIER
        features = (ngram_hashes >> (64 - settings.hash_bits)).view(np.int64)
        keys.append(
            (text_indices[offset:] * (2 * bias_index) + features)[
                text_indices[offset:] == text_indices[: len(ngram_hashes)]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> (settings.hash_bits + 1)
    features = keys & (2 * bias_index - 1)
    totals = np.maximum(np.bincount(rows, counts) - 1, 1)
    return SparseRows(
        rows,
        features,
        np.where(features == bias_index, 1, np.sqrt(counts / totals[rows])),
    )


class Ftrl:
    """Follow-the-regularised-leader optimizer that accumulates adjusted and squared gradients per feature."""

    def __init__(self, settings: QualitySettings) -> None:
        self.settings = settings
        self.adjusted, self.squared = np.zeros((2, 2**settings.hash_bits + 1))

    def weights(self, features: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. Features within the L1 threshold get zero."""
        settings = self.settings
        adjusted = self.adjusted[features]
        denominator = (
            settings.beta + np.sqrt(self.squared[features])
        ) / settings.alpha + settings.l2
        return (adjusted.clip(-settings.l1, settings.l1) - adjusted) / denominator

    def learn(self, features: np.ndarray, values: np.ndarray, target: float) -> None:
        """Update the optimizer state with one training example."""
        weights = self.weights(features)
        old_squared = self.squared[features]
        gradient = (_sigmoid((weights * values).sum()) - target) * values
        new_squared = self.squared[features] = old_squared + np.square(gradient)
        self.adjusted[features] += (
            gradient
            - weights
            * (np.sqrt(new_squared) - np.sqrt(old_squared))
            / self.settings.alpha
        )


@passing_memory()
def _fit(shard: pa.Table, settings: QualitySettings) -> pa.Table:
    shard = shard.sort_by("turn")
    texts = shard["text"].combine_chunks()
    examples = []
    for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
        vectors = hash_ngrams(texts[chunk], settings)
        row_starts = np.flatnonzero(np.diff(vectors.rows)) + 1
        examples += zip(
            np.split(vectors.features, row_starts), np.split(vectors.values, row_starts)
        )
    optimizer = Ftrl(settings)
    for _ in range(settings.epochs):
        for example, target in zip(examples, shard["target"].to_numpy(), strict=True):
            optimizer.learn(*example, target)
    features = np.flatnonzero(np.abs(optimizer.adjusted) > settings.l1).astype(np.int32)
    return pa.table(
        {
            "feature": features,
            "units": np.rint(optimizer.weights(features) / _WEIGHT_UNIT).astype(
                np.int64
            ),
        }
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each token (a word or run of punctuation) and the index of its text.

    Hashing is case-sensitive. A word that repeats the previous word is replaced by a sentinel token, so that keyword
    stuffing is detected regardless of the keyword.
    """
    data, text_offsets = flatten_bytes(texts)
    byte_kinds = _BYTE_KINDS.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    non_space_indices = np.flatnonzero(byte_kinds[boundaries[:-1]] != _SPACE)
    unique_tokens, inverse_indices = distinct_values(
        binary_array(data, boundaries).take(non_space_indices)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )[inverse_indices]
    token_starts = boundaries[non_space_indices]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(token_starts, text_offsets))
    )
    words = np.flatnonzero(byte_kinds[token_starts] == _WORD)
    hashes[
        words[1:][(np.diff(hashes[words]) == 0) & (np.diff(text_indices[words]) == 0)]
    ] = _REPEATED_WORD_HASH
    return hashes, text_indices


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
