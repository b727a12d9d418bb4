"""File format helpers for CSV, JSON and plain text."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefolk.operators.frames import summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.ranking import number_rows
from samefolk.sources.csv_records import ends_in_quotes, assemble_records
from samefolk.sources.files import create_text_file

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if nullValue is
# non-empty, so use a Unicode noncharacter that does not occur in real text.
_CSV_READ_OPTIONS = _CSV_DIALECT | {"nullValue": chr(0xFFFF), "enforceSchema": "false"}

# Sort keys that reproduce the row order of the source files.
_POSITION_COLUMNS = ("_file", "_split", "_order")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header. Sort order is preserved across part files by name."""
    rows.write.options(**_CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, with_place: bool = False) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings. Large files are read in splits.

    Quoted values may span lines. Spark cannot split files in multiLine mode, so if a scan finds such a value, records
    are reassembled from lines instead. ``with_place`` keeps the position columns that ``with_file_position`` needs.
    """
    schema = spark.read.options(**_CSV_READ_OPTIONS).csv(path, multiLine=True).schema
    if spark.read.text(path).filter(ends_in_quotes("value")).isEmpty():
        df = _with_position_columns(
            spark.read.options(**_CSV_READ_OPTIONS).csv(path, schema)
        )
    else:
        df = _read_multiline_csv(spark, path, schema.names)
    return df if with_place else df.drop(*_POSITION_COLUMNS)


def write_json_object(
    spark: SparkSession, data: Mapping[str, object], path: str
) -> None:
    """Write a small mapping to a new file as a single JSON object."""
    create_text_file(spark, path, json.dumps(data, indent=2) + "\n")


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash file metadata at or under ``paths`` to detect added, removed or rewritten files without reading them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def with_file_position(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row index to a freshly read DataFrame, ordered by file name and then position in the file."""
    positioned_df = (
        df if set(_POSITION_COLUMNS) <= set(df.columns) else _with_position_columns(df)
    )
    return number_rows(positioned_df, list(_POSITION_COLUMNS), output_col).rows.drop(
        *_POSITION_COLUMNS
    )


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the text files in a directory as ``file_name``, ``line_no`` (zero-based) and ``line_text``.

    Large files are read in splits, like any other input, rather than whole by a single task.
    """
    text_df = spark.read.text(directory).selectExpr(
        "_metadata.file_name", "value AS line_text", "_metadata"
    )
    lines_df = with_file_position(text_df, "position")
    offsets_df = summarize(lines_df, "file_name", start="min(position)")
    joined_df = lookup_join(lines_df, offsets_df, "file_name", spread_by="position")
    return joined_df.selectExpr("file_name", "position - start AS line_no", "line_text")


def _with_position_columns(df: DataFrame) -> DataFrame:
    exprs = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
    )
    return df.selectExpr(
        "*", *(f"{expr} AS {column}" for expr, column in zip(exprs, _POSITION_COLUMNS))
    )


def _read_multiline_csv(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame:
    # Preserve the original line terminators, since those inside quotes are part of the value.
    lines_expr = r"explode(split(value || '\n', r'(?<=\r)(?!\n)')) AS value"
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(lines_expr, "_metadata")
    records_df = assemble_records(_with_position_columns(lines_df).drop("_metadata"))
    fields = F.from_csv(
        "value",
        ", ".join(f"field_{i} STRING" for i in range(len(columns))),
        _CSV_READ_OPTIONS,
    )
    parsed_df = records_df.select(
        fields.alias("fields"), "_file", F.lit(0).alias("_split"), "_order"
    )
    if parsed_df.filter("_order = 0").select("fields").distinct().count() > 1:
        raise ValueError(f"The files of {path} have different headers.")
    return (
        parsed_df.filter("_order > 0")
        .select("fields.*", *_POSITION_COLUMNS)
        .toDF(*columns, *_POSITION_COLUMNS)
    )
