"""Candidate generation: use blocking rules to pair only records that might be the same customer."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefolk.functions.sql import array
from samefolk.operators.frames import union_by_name, summarize
from samefolk.operators.joins import prefilter_tables, tiled_join, tiled_self_join
from samefolk.session import checkpoint

Side = Literal["l", "r"]

HIT_BLOCKS = "hit_blocks"

_STRING_LITERAL = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"""")
_INNERMOST_PARENTHESES = re.compile(r"\([^()]*\)")
_AND_TERM = re.compile(r"\s*(.+?)\s*(?:\bAND\b|\Z)", re.IGNORECASE | re.DOTALL)
_EQUALITY = re.compile(r"([\w.#]+)\s*==?\s*([\w.#]+)")


@dataclass(frozen=True)
class BlockingRule:
    """A SQL join condition over a left record ``l`` and a right record ``r``.

    At least one AND-ed term must be an equality between a column or function of ``l`` and one of ``r``, such as
    ``left(l.email, 6) = left(r.email, 6)``. Records are partitioned by these blocking keys; without one, the rule
    would require a cross join. Write OR conditions as separate rules.

    ``covered_by`` names a rule that generates a superset of this rule's pairs. When both are used, this rule adds
    no shuffle cost.
    """

    name: str
    condition: str
    covered_by: str | None = None

    def __post_init__(self) -> None:
        if not self.keys("l"):
            raise ValueError(
                f"Blocking rule '{self.name}' needs an equality between l and r: {self.condition}"
            )

    def keys(self, side: Side) -> list[str]:
        """Return the equi-join key expressions for one side."""
        return [equality[side] for equality in self._terms if equality]

    def if_keyed(self, side: Side, value: str) -> str:
        """Return SQL that evaluates to ``value``, or to null if any key is null, since null keys never match."""
        return f"IF({' AND '.join(f'{key} IS NOT NULL' for key in self.keys(side))}, {value}, NULL)"

    def mentions(self, column: str) -> bool:
        """Return whether the rule may reference ``column``."""
        return column.lower() in re.findall(r"\w+", self.condition.lower())

    @property
    def is_keys_only(self) -> bool:
        """Whether the condition consists only of key equalities."""
        return all(self._terms)

    def implies(self, other: "BlockingRule") -> bool:
        """Return whether this rule is known to be stricter than ``other``, via ``covered_by`` or extra equalities."""
        own_keys, other_keys = (
            set(zip(rule.keys("l"), rule.keys("r"))) for rule in (self, other)
        )
        return self.covered_by == other.name or (
            other.is_keys_only and other_keys < own_keys
        )

    def only_where(self, condition: str) -> "BlockingRule":
        """Return a copy of this rule that also requires ``condition``."""
        return replace(self, condition=f"({self.condition}) AND ({condition})")

    @cached_property
    def _terms(self) -> list[dict[str, str] | None]:
        return list(_parse_equalities(self.condition))


def block_on(*columns: str, covered_by: str | None = None) -> BlockingRule:
    """Build a rule that requires equality on all the given columns."""
    return BlockingRule(
        "_".join(columns),
        " AND ".join(f"l.{name} = r.{name}" for name in columns),
        covered_by,
    )


def first_rule_met(rules: Sequence[BlockingRule]) -> str:
    """Return SQL over l and r for the index of the first rule a pair matches, or null if none match."""
    return (
        "CASE "
        + " ".join(f"WHEN {rule.condition} THEN {i}" for i, rule in enumerate(rules))
        + " END"
    )


def any_rule_met(rules: Sequence[BlockingRule]) -> str:
    """Return a SQL predicate over l and r for whether a pair matches any rule. It never evaluates to null."""
    return f"({first_rule_met(rules)} IS NOT NULL)"


def block_join(
    left: DataFrame,
    right: DataFrame,
    rules: Sequence[BlockingRule],
    *,
    extra: Sequence[str] = (),
    row_id: str = "unique_id",
    around: str | None = None,
    counted_in: Sequence[DataFrame] = (),
    listed_if: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row for each pair of left and right records that matches at least one rule.

    The output has both records' columns suffixed with ``_l`` and ``_r``, ``match_key`` (the first matching rule) and
    the ``extra`` SQL expressions over l and r. ``row_id`` lists the columns that identify a record within its side.
    ``around`` is a selective predicate that at least one record of every pair satisfies; blocks without such a
    record are pruned before the shuffle.
    ``counted_in`` holds the two sides before any expensive columns were joined, and is used to compute block sizes.
    ``listed_if`` is a predicate that restricts which ``_block`` values a record is assigned to.
    ``tasks`` is passed through to ``tiled_join``.

    All rules share one equi-join. Each record is exploded by the hash of each rule's keys, and a pair is kept only
    under the first rule it actually matches. This avoids deduplication and makes hash collisions harmless.
    """
    _validate_rules(left, right, rules)
    join_rules = _drop_covered_rules(rules)
    exploded = _explode_sides_by_block([left, right], join_rules)
    if listed_if:
        exploded = [side.filter(listed_if) for side in exploded]
    if around:
        prefiltered = prefilter_tables(
            union_by_name(*(side.filter(around).select("_block") for side in exploded)),
            ["_block"],
            *exploded,
        )
        # The join reads its inputs twice. Checkpoint the few remaining rows to avoid a second full scan.
        exploded = [
            full if filtered is full else checkpoint(filtered)
            for filtered, full in zip(prefiltered, exploded)
        ]

    first_rule_condition = (
        f"IF(l._rule = r._rule, l._rule, -1) = {first_rule_met(join_rules)}"
    )
    join_fn = tiled_self_join if left is right else tiled_join
    pairs = join_fn(
        *exploded,
        row_id,
        first_rule_condition,
        tasks,
        _explode_sides_by_block(counted_in, join_rules),
        implies_block=True,
    )
    return pairs.selectExpr(
        *suffix_pair_columns(left, right),
        f"{first_rule_met(rules)} AS match_key",
        *extra,
    )


def probe_join(
    new: Sequence[DataFrame],
    existing: Sequence[DataFrame],
    rules: Sequence[BlockingRule],
    row_id: str = "unique_id",
    narrowed: bool = False,
) -> DataFrame:
    """Run an incremental ``block_join`` of each side's ``new`` records against the other's ``existing`` records.

    Both arguments hold a left and a right table, and ``is_new_l`` indicates which side of a pair is new. Existing
    records are scanned, but only the blocks that the batch hits are shuffled. Set ``narrowed`` to skip this prefilter
    if they are already restricted to those blocks. An existing record with ``hit_blocks`` joins only in those blocks.
    """
    left, right = (
        union_by_name(
            batch.selectExpr("*", "true AS is_new"),
            table.selectExpr("*", "false AS is_new"),
        )
        for batch, table in zip(new, existing, strict=True)
    )
    incremental_rules = [rule.only_where("l.is_new = (NOT r.is_new)") for rule in rules]
    around = None if narrowed else "is_new"
    listed_if = None
    if HIT_BLOCKS in left.columns:
        # The join's blocking keys include ``is_new``, so its block hashes differ from those used in the lookup.
        left, right = (
            records.alias(side).selectExpr(
                "*", f"{_blocks(side, _drop_covered_rules(rules))} AS _entries"
            )
            for records, side in zip((left, right), "lr")
        )
        listed_if = f"arrays_overlap({HIT_BLOCKS}, array(_entries[_rule], ~_entries[_rule])) IS NOT FALSE"
    return block_join(
        left,
        right,
        incremental_rules,
        row_id=row_id,
        around=around,
        listed_if=listed_if,
    )


def build_block_entries(
    sides: Sequence[DataFrame], rules: Sequence[BlockingRule]
) -> DataFrame:
    """Return one row per record and ``block``. Right-side hashes are bitwise inverted to keep the sides separate."""
    _validate_rules(*sides, rules)
    left, right = _explode_sides_by_block(sides, _drop_covered_rules(rules))
    entries = union_by_name(
        left.selectExpr("*", "_block AS block"),
        right.selectExpr("*", "~_block AS block"),
    )
    return entries.drop("_rule", "_block")


def get_partner_blocks(entries: DataFrame) -> DataFrame:
    """Return the opposite-side blocks that may hold candidates for these ``build_block_entries`` rows."""
    return entries.selectExpr("~block AS block")


def hit_blocks(entries: DataFrame) -> DataFrame:
    """Collect the distinct blocks per ``unique_id`` from the block entries returned by a lookup."""
    return summarize(entries, "unique_id", **{HIT_BLOCKS: "collect_set(block)"})


def suffix_pair_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Return SQL expressions that alias every column of l and r with an ``_l`` or ``_r`` suffix."""
    sides = (("l", left), ("r", right))
    return [
        f"{side}.{column} AS {column}_{side}"
        for side, records in sides
        for column in records.columns
    ]


def build_self_join_rules(rules: Sequence[BlockingRule]) -> list[BlockingRule]:
    """Restrict rules for a self-join to pairs of different records with the smaller id on the left."""
    return [rule.only_where("l.unique_id < r.unique_id") for rule in rules]


def _drop_covered_rules(rules: Sequence[BlockingRule]) -> list[BlockingRule]:
    names = {rule.name for rule in rules}
    return [rule for rule in rules if rule.covered_by not in names]


def _explode_sides_by_block(
    sides: Sequence[DataFrame], rules: Sequence[BlockingRule]
) -> list[DataFrame]:
    return [
        _explode_by_block(records, side, rules) for records, side in zip(sides, "lr")
    ]


def _explode_by_block(
    records: DataFrame, side: Side, rules: Sequence[BlockingRule]
) -> DataFrame:
    exploded = records.alias(side).selectExpr(
        "*", f"posexplode({_blocks(side, rules)}) AS (_rule, _block)"
    )
    return exploded.filter("_block IS NOT NULL")


def _blocks(side: Side, rules: Sequence[BlockingRule]) -> str:
    return array(
        rule.if_keyed(side, f"xxhash64({i}, {', '.join(rule.keys(side))})")
        for i, rule in enumerate(rules)
    )


def _validate_rules(
    left: DataFrame, right: DataFrame, rules: Sequence[BlockingRule]
) -> None:
    """Resolve the rules without running a Spark job. Key types must match for equal keys to get the same hash."""
    try:
        pairs = left.alias("l").join(right.alias("r"), F.expr(any_rule_met(rules)))
    except AnalysisException as error:
        raise ValueError(
            f"The blocking rules do not fit the records: {error.getMessage()}"
        ) from error
    keys = [
        key
        for rule in rules
        for key_pair in zip(rule.keys("l"), rule.keys("r"))
        for key in key_pair
    ]
    types = [sql_type for _, sql_type in pairs.selectExpr(*keys).dtypes]
    for key, left_type, right_type in zip(keys[::2], types[::2], types[1::2]):
        if left_type != right_type:
            raise ValueError(
                f"Blocking key {key} compares {left_type} with {right_type}; cast one side."
            )


def _parse_equalities(condition: str) -> Iterator[dict[str, str] | None]:
    """For each AND-ed term, yield its operands keyed by side if it is an equality between l and r, otherwise None."""
    without_literals = masked = _STRING_LITERAL.sub(_mask_match, condition)
    while _INNERMOST_PARENTHESES.search(masked):
        masked = _INNERMOST_PARENTHESES.sub(_mask_match, masked)
    if re.search(r"\b(OR|CASE)\b|--|/\*", masked, re.IGNORECASE):
        yield None
        return
    for term in _AND_TERM.finditer(masked):
        start, end = term.span(1)
        if condition[start] == "(" and not term[1].strip("#"):
            yield from _parse_equalities(condition[start + 1 : end - 1])
            continue
        equality = _EQUALITY.fullmatch(masked, start, end)
        operands = (
            [slice(*equality.span(group)) for group in (1, 2)] if equality else []
        )
        sides = {
            "".join(set(re.findall(r"\b([lr])\.", without_literals[span]))): condition[
                span
            ]
            for span in operands
        }
        yield sides if set(sides) == {"l", "r"} else None


def _mask_match(match: re.Match) -> str:
    return "#" * len(match[0])
