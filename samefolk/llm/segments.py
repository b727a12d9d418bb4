"""Choose which bits of 64-bit fingerprints to index, so that all near-duplicate pairs collide and few others do.

A segment indexed with one wildcard needs two differing bits to mismatch, and an exact-match segment needs one. So with
k differing bits, at least one of k // 2 + 1 segments matches, and for even k the last needs no wildcard (Qin et al.
2018).

Among billions of fingerprints, many unrelated ones share a segment. Its key is then extended with each of k + 1 blocks
of the remaining bits in turn, at least one of which a near-duplicate pair shares (Manku, Jain and Das Sarma 2007). Key
length affects performance only, not the result.
"""

from typing import NamedTuple

import numpy as np

# Shuffling and joining one signature costs about as much as comparing this many pairs.
COMPARISONS_PER_SIGNATURE = 100

# Wildcards cause about 2^5 times as many collisions, so an exact-match segment can be this many bits shorter.
_WILDCARD_BITS = 5

_BITS = np.int64(1) << np.arange(64)


class Segment(NamedTuple):
    """A blocking key: fingerprints collide if equal under the signed ``mask``, apart from at most one wildcard bit."""

    mask: int
    wildcards: tuple[int, ...] = ()

    @property
    def chance(self) -> float:
        """The collision probability for two unrelated fingerprints."""
        return (1 + len(self.wildcards)) / 2 ** (self.mask % 2**64).bit_count()


def segments_for(max_distance: int, num_fingerprints: int) -> list[Segment]:
    """Choose the lowest-cost segments such that every pair within ``max_distance`` collides on at least one."""

    def estimate_cost(segments: list[Segment]) -> float:
        num_signatures = sum(2 + len(segment.wildcards) for segment in segments)
        return (
            num_signatures * COMPARISONS_PER_SIGNATURE
            + sum(segment.chance for segment in segments) * num_fingerprints / 2
        )

    best_segments = _build_disjoint_segments(max_distance)
    while estimate_cost(
        extended := _extend_segments(best_segments, max_distance)
    ) < estimate_cost(best_segments):
        best_segments = extended
    return best_segments


def _build_disjoint_segments(max_distance: int) -> list[Segment]:
    num_fuzzy, num_exact = divmod(max_distance + 1, 2)
    exact_bits = num_exact * max(
        1, (64 - _WILDCARD_BITS * num_fuzzy) // (num_fuzzy + 1)
    )
    bit_groups = np.array_split(_BITS[exact_bits:], num_fuzzy) if num_fuzzy else []
    return [Segment(_mask(_BITS[:exact_bits]))] * num_exact + [
        Segment(_mask(bits), (*bits.tolist(),)) for bits in bit_groups
    ]


def _extend_segments(segments: list[Segment], max_distance: int) -> list[Segment]:
    return [
        Segment(mask | _mask(block), wildcards)
        for mask, wildcards in segments
        for block in np.array_split(_BITS[_BITS & mask == 0], max_distance + 1)
    ]


def _mask(bits: np.ndarray) -> int:
    return int(np.bitwise_or.reduce(bits))
