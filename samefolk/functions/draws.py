"""Deterministic pseudo-random values.

Each value is derived from a hash of its seed expressions. Unlike ``rand()``, it does not depend on partitioning or
row order, so task retries and reruns produce the same result.
"""

from collections.abc import Collection

from samefolk.functions.sql import array, text

_FRACTION_STEPS = 2**53


def random_int_below(limit: int | str, *seeds: object) -> str:
    """Return a uniformly distributed integer from 0 to ``limit - 1``."""
    return f"pmod(xxhash64({', '.join(map(str, seeds))}), {limit})"


def random_fraction(*seeds: object) -> str:
    """Return a uniformly distributed double in [0, 1)."""
    return f"({random_int_below(_FRACTION_STEPS, *seeds)} / {_FRACTION_STEPS})"


def random_choice(choices: Collection[str], *seeds: object) -> str:
    """Pick one of ``choices`` uniformly at random."""
    return f"{array(map(text, choices))}[int({random_int_below(len(choices), *seeds)})]"
