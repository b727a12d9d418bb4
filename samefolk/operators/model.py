"""The parameters of a Fellegi-Sunter linkage model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators.comparison import Comparison
from samefolk.operators.frames import create_literal_df

# Probability that two random records match, used when no estimate is available.
DEFAULT_PRIOR = 0.0001

# A model has one row per comparison and level. A larger table is not a valid model and is not collected to the driver.
MAX_MODEL_ROWS = 10_000

Level = tuple[str, int]


@dataclass(frozen=True)
class LinkageModel:
    """The probability of each (column, level) among matches (``m``) and non-matches (``u``)."""

    m: Mapping[Level, float]
    u: Mapping[Level, float]
    prior: float = DEFAULT_PRIOR

    def __post_init__(self) -> None:
        if self.m.keys() != self.u.keys() or not all(
            p and p > 0 for p in [*self.m.values(), *self.u.values()]
        ):
            raise ValueError("Every level of a model needs an m and a u above 0.")
        if not 0 < self.prior < 1:
            raise ValueError(
                f"A model's prior must lie between 0 and 1, got {self.prior}."
            )

    @property
    def prior_odds(self) -> float:
        """The odds of a match before any field is compared."""
        return self.prior / (1 - self.prior)

    def bayes_factor(self, column: str, gamma: int) -> float:
        """Return the Bayes factor ``m / u`` for a level, or a neutral 1.0 if the level is not in the model."""
        level = (column, gamma)
        return self.m[level] / self.u[level] if level in self.m else 1.0

    def best_unequal_level(self, comparison: Comparison) -> int:
        """Return the level with the highest Bayes factor among those possible for unequal values."""
        return max(
            range(comparison.top_level),
            key=lambda gamma: self.bayes_factor(comparison.column, gamma),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per level, repeating the prior on each row."""
        rows = [(*level, m, self.u[level], self.prior) for level, m in self.m.items()]
        return create_literal_df(
            spark,
            rows,
            "comparison STRING, gamma INT, m DOUBLE, u DOUBLE, prior DOUBLE",
        ).coalesce(1)

    @classmethod
    def from_table(
        cls, table: DataFrame, comparisons: Sequence[Comparison]
    ) -> "LinkageModel":
        """Load a model from the stored levels of the given comparisons. A null prior falls back to the default."""
        stored_rows = table.take(MAX_MODEL_ROWS + 1)
        if len(stored_rows) > MAX_MODEL_ROWS:
            raise ValueError(f"The stored model has more than {MAX_MODEL_ROWS} rows.")
        requested_levels = {
            (comparison.column, level)
            for comparison in comparisons
            for level in comparison.levels
        }
        rows = {
            row
            for row in stored_rows
            if (row.comparison, row.gamma) in requested_levels
        }
        if not rows:
            raise ValueError(
                "The stored model has no levels for these comparisons; train a model first."
            )
        m = {(row.comparison, row.gamma): row.m for row in rows}
        u = {(row.comparison, row.gamma): row.u for row in rows}
        priors = {DEFAULT_PRIOR if row.prior is None else row.prior for row in rows}
        if len(m) < len(rows) or len(priors) > 1:
            raise ValueError(
                "The stored model contradicts itself: a level or the prior has two values."
            )
        return cls(m, u, priors.pop())
