"""Vectorized Jaro similarity over Arrow batches, for jobs that need every pair's exact score and cannot prune."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_jaro(left: str, right: str) -> Column:
    """Compute the same score as ``similarity.jaro`` for non-null strings, without its interpreted character loop."""
    # Pickle this module by value so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return F.arrow_udf(_compute_similarities, "double")(
        F.make_valid_utf8(left), F.make_valid_utf8(right)
    )


def _compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    """Score pairs grouped by match window radius, so short strings are not padded to the length of long ones."""
    texts = [
        *left.to_numpy(zero_copy_only=False),
        *right.to_numpy(zero_copy_only=False),
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(lengths) - lengths

    def pad(indices: np.ndarray, fill_value: int) -> np.ndarray:
        positions = np.arange(lengths[indices].max())
        rows = code_points.take(offsets[indices, None] + positions, mode="clip")
        return np.where(positions < lengths[indices, None], rows, fill_value)

    # Jaro is symmetric and matching loops over the first string, so put the shorter one first.
    sides = np.arange(len(texts)).reshape(2, len(left))
    shorter, longer = np.where(
        lengths[sides[0]] <= lengths[sides[1]], sides, sides[::-1]
    )
    radii = np.maximum(lengths[longer] // 2 - 1, 0)
    non_empty = lengths[shorter] > 0
    similarities = np.zeros(len(left))
    for radius in np.unique(radii[non_empty]).tolist():
        pairs = np.flatnonzero(non_empty & (radii == radius))
        short_idx = shorter[pairs]
        long_idx = longer[pairs]
        matches, out_of_order = _count_matches_and_transpositions(
            pad(short_idx, -1), pad(long_idx, -2), radius
        )
        in_order_ratio = (matches - out_of_order // 2) / np.maximum(matches, 1)
        similarities[pairs] = (
            matches / lengths[short_idx] + matches / lengths[long_idx] + in_order_ratio
        ) / 3
    return pa.array(similarities)


def _count_matches_and_transpositions(
    a: np.ndarray, b: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per row, the one-to-one code point matches within ``radius`` and how many of them are out of order."""
    rows = np.arange(len(a))
    available = b.copy()
    match_mask = np.zeros(a.shape, bool)
    for pos in range(a.shape[1]):
        window = available[:, max(pos - radius, 0) : pos + radius + 1]
        is_equal = window == a[:, pos, None]
        first_match = is_equal.argmax(axis=1)
        match_mask[:, pos] = has_match = is_equal[rows, first_match]
        window[has_match, first_match[has_match]] = -3
    matches = match_mask.sum(axis=1)
    is_transposed = a[match_mask] != b[available != b]
    return matches, np.bincount(rows.repeat(matches)[is_transposed], minlength=len(a))
