"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samefolk.functions.sql import inline


def require_columns(rows: DataFrame, required: Iterable[str], label: str) -> None:
    """Raise ``ValueError`` if ``rows`` is missing required columns, listing them in sorted order."""
    missing = sorted(set(required).difference(rows.columns))
    if missing:
        raise ValueError(f"Missing required columns in {label}: {missing}")


def ddl(rows: DataFrame) -> str:
    """Return the schema as a DDL string accepted by Spark's readers."""
    return ", ".join(f"{column} {sql_type}" for column, sql_type in rows.dtypes)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Using Arrow embeds them in the plan and avoids a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns from SQL expressions, like ``withColumns``."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def summarize(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Apply ``groupBy(keys).agg(aggregates)`` with SQL expressions. Without keys the result is always one row."""
    columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return rows.groupBy(*map(F.expr, keys)).agg(*columns)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row, without a join."""
    unioned = union_by_name(*summaries)
    return summarize(
        unioned, **{column: f"max({column})" for column in unioned.columns}
    )


def fill_missing_groups(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per group in ``groups``, with zeros for those missing from ``counts``."""
    keys = [column for column in groups.columns if column in counts.columns]
    return (
        groups.join(counts, keys, "left")
        .select(*dict.fromkeys(groups.columns + counts.columns))
        .fillna(0)
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. The remaining columns break ties."""
    return _keep_extreme(rows, keys, order_by, "min")


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Also works on streams."""
    return _keep_extreme(rows, keys, order_by, "max")


def add_columns_with_barrier(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so that a later filter does not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions. It does not push
    one below a generator, so the values are passed through a generator that yields a single row.
    """
    staged = rows.selectExpr(
        "*", *(f"{expression} AS _{name}" for name, expression in expressions.items())
    )
    with_barrier = staged.selectExpr(
        "*", inline([{name: f"_{name}" for name in expressions}])
    )
    return with_barrier.drop(*(f"_{name}" for name in expressions))


def cast_money_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double for presentation. Apply last in a report, so that monetary sums stay exact."""
    decimal_columns = [
        column for column, sql_type in rows.dtypes if sql_type.startswith("decimal")
    ]
    return add_columns(
        rows, **{column: f"CAST({column} AS DOUBLE)" for column in decimal_columns}
    )


def _keep_extreme(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    """Keep the min or max row per key. Unlike a window, partial aggregation reduces hot keys before the shuffle."""
    other_columns = [
        column for column in rows.columns if column not in (*keys, *order_by)
    ]
    deduplicated = summarize(
        rows,
        *keys,
        _kept=f"{agg_func}(struct({', '.join([*order_by, *other_columns])}))",
    )
    return deduplicated.selectExpr(
        *(column if column in keys else f"_kept.{column}" for column in rows.columns)
    )
