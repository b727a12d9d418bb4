"""Vectorized memoization for functions of byte strings."""

from array import array
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samefolk.llm.workers import HASH_MULTIPLIER, distinct_values, flatten_bytes

# The cache is cleared once it exceeds this size. This limits worker memory and never affects results.
MAX_REMEMBERED_BYTES = 64_000_000

_SLOT_BITS = 22


class DirectMappedCache:
    """A direct-mapped cache in front of ``compute``, which maps a list of byte strings to another.

    Lookups use a cheap hash followed by a byte comparison, so cache hits are never converted to Python objects.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]]) -> None:
        self._compute = compute
        self._forget()

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing it on a cache miss. Keys must be non-empty."""
        if self._keys.nbytes + self._values.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        slots = _hash_to_slots(keys)
        entries = self._entries.take(slots)
        misses = (
            pc.indices_nonzero(pc.not_equal(self._keys.take(entries), keys))
            .to_numpy()
            .view(np.int64)
        )
        new_keys, inverse_indices = distinct_values(keys.take(misses))
        self._values.extend(self._compute(new_keys.tolist()))
        self._entries[slots[misses]] = entries[misses] = (
            len(self._keys) + inverse_indices
        )
        self._keys.extend(new_keys.tolist())
        return self._values.take(entries)

    def _forget(self) -> None:
        self._entries, self._keys, self._values = (
            np.zeros(2**_SLOT_BITS, np.int32),
            _ByteStringPool(),
            _ByteStringPool(),
        )


class _ByteStringPool:
    """An append-only list of byte strings, with the empty string at index 0."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + 8 * len(self._offsets)

    def extend(self, strings: list[bytes]) -> None:
        self._offsets.extend(accumulate(map(len, strings), initial=self._offsets.pop()))
        self._data += b"".join(strings)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


def _hash_to_slots(keys: pa.Array) -> np.ndarray:
    """Map each key to a cache slot by hashing its first and last eight bytes."""
    data, offsets = flatten_bytes(keys)
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts = offsets[:-1]
    extra_bytes = np.diff(offsets) - 8
    padding_bits = (-8 * np.minimum(extra_bytes, 0)).view(np.uint64)
    prefix = windows[starts] << padding_bits
    suffix = windows[starts + np.maximum(extra_bytes, 0)] << padding_bits
    return (
        ((prefix.byteswap() * HASH_MULTIPLIER + suffix) * HASH_MULTIPLIER)
        >> (64 - _SLOT_BITS)
    ).view(np.int64)
