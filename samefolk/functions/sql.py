"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping


def double(value: float) -> str:
    """Build a full-precision DOUBLE literal; a bare 0.95 would be parsed as a DECIMAL."""
    return f"{float(value)!r}D"


def text(value: str) -> str:
    """Build an escaped STRING literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(items: Iterable[object]) -> str:
    """Build an array of the given expressions."""
    return f"array({', '.join(map(str, items))})"


def struct(fields: Mapping[str, object]) -> str:
    """Build a struct with the given field names and expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def inline(rows: Iterable[Mapping[str, object]]) -> str:
    """Explode each input row into one output row per mapping of column name to expression."""
    return f"inline({array(map(struct, rows))})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so the value is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide as doubles, returning 0 if the divisor is 0 or either operand is null."""
    return f"coalesce(try_divide(CAST({dividend} AS DOUBLE), {divisor}), 0D)"
