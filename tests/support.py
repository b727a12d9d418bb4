"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from samefolk.operators.frames import create_literal_df
from samefolk.sources import schemas
from samefolk.sources.versions import get_current_version

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.TableSchema)
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    schemas.MONEY: pa.decimal128(18, 2),
}


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def build_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in TABLES[table_name].columns.items()
        }
    )
    return pa.Table.from_pylist(list(records), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, records in tables.items():
        pq.write_table(
            build_arrow_table(table_name, records), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_published_dir(spark: SparkSession, output_dir: str, job_name: str) -> Path:
    """Return the directory of a job's current output version."""
    return Path(get_current_version(spark, f"{output_dir}/{job_name}"))


def build_match_rows(*pairs: tuple[str, str, float]) -> list[dict]:
    """Build match table rows from (left ID, right ID, match probability) tuples."""
    columns = ("row_id", "unique_id_l", "unique_id_r", "match_probability")
    return [dict(zip(columns, (row_id, *pair))) for row_id, pair in enumerate(pairs)]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def evaluate(
    spark: SparkSession, expression: str, inputs: list[tuple], schema: str
) -> list:
    """Evaluate a SQL expression for each row and return the values in input order."""
    indexed_df = create_literal_df(
        spark, [(index, *row) for index, row in enumerate(inputs)], f"no INT, {schema}"
    )
    return [
        value
        for _, value in sorted(
            indexed_df.repartition(4).selectExpr("no", expression).collect()
        )
    ]


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_to_utc, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results contain the same rows, ignoring order and small floating-point differences."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
