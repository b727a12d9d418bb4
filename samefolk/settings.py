"""Record linkage settings: blocking rules, comparisons and match thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import Any

from samefolk.functions.sql import double
from samefolk.operators.blocking import BlockingRule, block_on
from samefolk.operators.comparison import Comparison

AUTO_MERGE, NEEDS_REVIEW, DISCARDED = TIERS = (
    "auto_merge",
    "needs_review",
    "discarded",
)
LINK_ONLY, DEDUPE_ONLY = LINK_MODES = ("link_only", "dedupe_only")

# Default blocking rules. Their order determines each pair's match_key.
STANDARD_RULES = (
    block_on("email", covered_by="email_prefix"),
    BlockingRule("email_prefix", "left(l.email, 6) = left(r.email, 6)"),
    block_on("phone"),
    block_on("zipcode"),
)

# Default comparisons and the thresholds that define their levels.
STANDARD_COMPARISONS = (
    Comparison("email", "levenshtein", (1, 2), term_frequency=True),
    Comparison("name", "jaro_winkler", (0.9, 0.8)),
    Comparison("phone", "levenshtein", (2, 5)),
    Comparison("address", "levenshtein", (5, 10)),
    Comparison("zipcode"),
)

# Placeholder values that the shop's point-of-sale (POS) system records for walk-in customers.
POS_PLACEHOLDERS = {
    "zipcode": ("00417",),
    "email": ("walkin@till.example",),
    "phone": ("000-000-0000",),
}


@dataclass(frozen=True)
class Thresholds:
    """Minimum match probabilities for merging a pair automatically or queuing it for manual review."""

    auto_merge: float = 0.95
    review: float = 0.75

    def __post_init__(self) -> None:
        if not 0 <= self.review <= self.auto_merge <= 1:
            raise ValueError(
                f"Thresholds must satisfy 0 <= review <= auto_merge <= 1, got {self}."
            )

    def merges(self, probability: str = "match_probability") -> str:
        """Return a SQL predicate that is true for probabilities in the auto-merge tier."""
        return f"{probability} >= {double(self.auto_merge)}"

    def keeps(self, probability: str = "match_probability") -> str:
        """Return a SQL predicate that is true for probabilities in the auto-merge or review tier."""
        return f"{probability} >= {double(self.review)}"

    def tier(
        self, probability: str = "match_probability", otherwise: str = DISCARDED
    ) -> str:
        """Return a SQL expression that maps a probability to its tier name."""
        return f"""
            CASE WHEN {self.merges(probability)} THEN '{AUTO_MERGE}'
                 WHEN {self.keeps(probability)} THEN '{NEEDS_REVIEW}'
                 ELSE '{otherwise}' END"""


@dataclass(frozen=True)
class LinkSettings:
    """Configuration for blocking, comparison and model training.

    link_mode: 'link_only' pairs shop with billing records; 'dedupe_only' pairs any two records.
    filler_values: placeholder values per column, treated as null.
    training_columns: columns to block on for training, with one EM session per column.
    training_recall: assumed fraction of true matches that agree exactly on at least one training column.
    random_pairs: approximate number of random pairs sampled to estimate the u probabilities.
    """

    blocking_rules: tuple[BlockingRule, ...] = STANDARD_RULES
    comparisons: tuple[Comparison, ...] = STANDARD_COMPARISONS
    link_mode: str = LINK_ONLY
    filler_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    training_columns: Sequence[str] = ("email", "zipcode")
    training_recall: float = 0.7
    random_pairs: int = 1_000_000
    seed: int = 42

    def __post_init__(self) -> None:
        if self.link_mode not in LINK_MODES:
            raise ValueError(
                f"Unknown link mode '{self.link_mode}'; choose from {LINK_MODES}."
            )
        names_by_kind = {
            "blocking rule": [rule.name for rule in self.blocking_rules],
            "comparison": [comparison.column for comparison in self.comparisons],
        }
        for kind, names in names_by_kind.items():
            if not names or len(set(names)) < len(names):
                raise ValueError(
                    f"Settings need at least one {kind} and none twice, got {names}."
                )

    def updated(self, overrides: Mapping[str, Any]) -> "LinkSettings":
        """Return a copy with JSON-style ``overrides`` applied: rules as SQL strings, comparisons as objects."""
        unknown_keys = sorted(
            set(overrides) - {setting.name for setting in fields(self)}
        )
        if unknown_keys:
            raise ValueError(f"There are no such settings: {unknown_keys}")
        parsed = dict(overrides)
        if "blocking_rules" in parsed:
            parsed["blocking_rules"] = tuple(
                BlockingRule(sql, sql) for sql in parsed["blocking_rules"]
            )
        if "comparisons" in parsed:
            parsed["comparisons"] = tuple(
                Comparison(**{**entry, "bounds": tuple(entry.get("bounds", ()))})
                for entry in parsed["comparisons"]
            )
        return replace(self, **parsed)


STANDARD_THRESHOLDS = Thresholds()
STANDARD_SETTINGS = LinkSettings()
POS_AWARE_SETTINGS = LinkSettings(filler_values=POS_PLACEHOLDERS)

# Treat POS placeholders as null; otherwise all of the shop's walk-in customers would be paired with each other.
DEDUPE_SETTINGS = LinkSettings(link_mode=DEDUPE_ONLY, filler_values=POS_PLACEHOLDERS)
