"""A static 3-wise binary fuse filter with 8-bit fingerprints (Graf and Lemire 2022).

It uses 9 to 10 bits per key for large sets, with no false negatives and a false positive rate of 1/256.
"""

from itertools import count
from math import ceil, log
from typing import NamedTuple, Self

import numpy as np

# The multipliers of the 64-bit MurmurHash3 finalizer.
_MIX_MULTIPLIERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


class FuseFilter(NamedTuple):
    """A membership filter that stores each key's fingerprint as the XOR of three ``cells`` in consecutive segments."""

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a filter from 64-bit keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # With the sizing formulas from the paper, peeling nearly always succeeds with the first seed.
        segment_length = 1 << min(18, int(log(size) / log(3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * log(1e6) / log(size))
        cells = np.zeros(
            max(3, ceil(capacity / segment_length)) * segment_length, np.uint8
        )
        for seed in count():
            fingerprints, cell_indices = _locate(keys, seed, segment_length, len(cells))
            rounds = _peel(cell_indices, len(cells))
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                break
        for peeled, assigned_cells in reversed(rounds):
            cells[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                cells[cell_indices[:, peeled]]
            )
        return cls(seed, segment_length, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set. False positives are possible, false negatives are not."""
        cells = np.frombuffer(self.cells, np.uint8)
        fingerprints, cell_indices = _locate(
            keys, self.seed, self.segment_length, len(cells)
        )
        return fingerprints == np.bitwise_xor.reduce(cells[cell_indices])


def _locate(
    keys: np.ndarray, seed: int, segment_length: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' fingerprints and their cell indices, the latter with shape ``(3, len(keys))``."""
    hash1 = _mix(keys.astype(np.uint64) + np.uint64(seed))
    hash2 = _mix(~hash1)
    start_segment = (hash1 >> 8) % (num_cells // segment_length - 2)
    cell_indices = [
        (start_segment + i) * segment_length + (hash2 >> 20 * i) % segment_length
        for i in range(3)
    ]
    return hash1.astype(np.uint8), np.array(cell_indices, np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ values >> 33) * np.uint64(multiplier)
    return values ^ values >> 33


def _peel(
    cell_indices: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that map to a singleton cell. Return the key indices and their cells for each round."""
    key_counts = np.bincount(cell_indices.ravel(), minlength=num_cells)
    key_index_xor = np.zeros(num_cells, np.int64)
    np.bitwise_xor.at(
        key_index_xor,
        cell_indices.ravel(),
        np.tile(np.arange(cell_indices.shape[1]), 3),
    )
    rounds = []
    singleton_cells = np.flatnonzero(key_counts == 1)
    while len(singleton_cells):
        peeled, first_indices = np.unique(
            key_index_xor[singleton_cells], return_index=True
        )
        rounds.append((peeled, singleton_cells[first_indices]))
        affected_cells = cell_indices[:, peeled].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.bitwise_xor.at(key_index_xor, affected_cells, np.tile(peeled, 3))
        singleton_cells = affected_cells[key_counts[affected_cells] == 1]
    return rounds
