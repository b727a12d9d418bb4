"""Compute per-field agreement levels for record pairs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from samefolk.functions.similarity import (
    jaro_winkler_bounds_met,
    levenshtein_bounds_met,
)
from samefolk.operators.frames import add_columns_with_barrier

NULL_LEVEL = -1

_BOUNDS_MET = {
    "levenshtein": levenshtein_bounds_met,
    "jaro_winkler": jaro_winkler_bounds_met,
}


@dataclass(frozen=True)
class Comparison:
    """A comparison of one column by 'exact' equality, 'levenshtein' distance or 'jaro_winkler' similarity.

    A pair's agreement level (gamma) is -1 if either value is null, the top level if the values are equal, and
    otherwise the number of thresholds in ``bounds`` that the pair meets. With ``term_frequency``, agreement on a
    common value is weighted lower than agreement on a rare one.
    """

    column: str
    measure: str = "exact"
    bounds: tuple[float, ...] = ()
    term_frequency: bool = False

    def __post_init__(self) -> None:
        bounds_valid = {
            "exact": not self.bounds,
            "levenshtein": self.bounds
            and all(isinstance(bound, int) and bound > 0 for bound in self.bounds),
            "jaro_winkler": self.bounds
            and all(0 < bound <= 1 for bound in self.bounds),
        }
        if self.measure not in bounds_valid:
            raise ValueError(
                f"Unknown measure '{self.measure}'; choose from {sorted(bounds_valid)}."
            )
        if not bounds_valid[self.measure]:
            raise ValueError(
                f"Bounds {self.bounds} do not suit the {self.measure} comparison of {self.column}."
            )

    @property
    def gamma(self) -> str:
        """The name of the agreement level column."""
        return f"gamma_{self.column}"

    @property
    def top_level(self) -> int:
        """The agreement level of an exact match."""
        return len(self.bounds) + 1

    @property
    def levels(self) -> range:
        """All possible agreement levels for two non-null values."""
        return range(self.top_level + 1)

    @property
    def is_slow(self) -> bool:
        """Whether the measure runs outside Spark's codegen and should be deferred until needed."""
        return self.measure == "jaro_winkler"

    def level_sql(self, if_unequal: int | None = None) -> str:
        """Return SQL for the agreement level between ``<column>_l`` and ``<column>_r``.

        If ``if_unequal`` is set, unequal values are assigned that level without computing the measure.
        """
        left = f"{self.column}_l"
        right = f"{self.column}_r"
        bounds_met = (
            _BOUNDS_MET[self.measure](left, right, self.bounds) if self.bounds else "0"
        )
        return f"""
            CASE WHEN {left} IS NULL OR {right} IS NULL THEN {NULL_LEVEL}
                 WHEN {left} = {right} THEN {self.top_level}
                 ELSE {bounds_met if if_unequal is None else if_unequal} END"""


def gamma_columns(comparisons: Sequence[Comparison]) -> list[str]:
    """Return the names of the columns added by ``add_agreement_levels``."""
    return [comparison.gamma for comparison in comparisons]


def require_compared_columns(
    pairs: DataFrame, comparisons: Sequence[Comparison]
) -> None:
    """Raise ``ValueError`` if a compared column is missing from either side of ``pairs``."""
    columns = set(pairs.columns)
    missing = sorted(
        c.column
        for c in comparisons
        if not {f"{c.column}_l", f"{c.column}_r"} <= columns
    )
    if missing:
        raise ValueError(f"The comparisons name unknown columns: {missing}")


def add_agreement_levels(
    pairs: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Add each comparison's agreement level to ``pairs``."""
    require_compared_columns(pairs, comparisons)
    level_exprs = {
        comparison.gamma: comparison.level_sql() for comparison in comparisons
    }
    return add_columns_with_barrier(pairs, **level_exprs) if level_exprs else pairs
