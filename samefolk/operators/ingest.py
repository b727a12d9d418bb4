"""Parsing of raw CSV export lines into typed platform records.

Every file has its own header, so each line is parsed independently and then mapped using its file's column order.
No file is ever collected onto a single node.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefolk.functions.parsing import (
    has_unclosed_quote,
    split_csv_fields,
    cast_field,
    unquote_fields,
)
from samefolk.functions.sql import array, text
from samefolk.operators.frames import add_columns, add_columns_with_barrier, summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.platforms import ID_PREFIXES, Platforms, PlatformSizes
from samefolk.operators.ranking import NumberedRows, number_rows
from samefolk.session import background, checkpoint

# Columns read from an export, matched by exact name. A file missing any required column is rejected.
EXPORT_COLUMNS = {
    "source_customer_id": "STRING",
    "true_customer_id": "STRING",
    "name": "STRING",
    "email": "STRING",
    "phone": "STRING",
    "address": "STRING",
    "zipcode": "STRING",
    "order_count": "INT",
    "total_spent": "DECIMAL(18,2)",
    "subscription_active": "BOOLEAN",
    "lifetime_value": "DECIMAL(18,2)",
}
REQUIRED_COLUMNS = ("name", "email", "phone", "address", "zipcode", "true_customer_id")

# Broadcast the layouts of up to this many files, so that lines are parsed without a shuffle.
MAX_BROADCAST_FILES = 200_000


class IngestResult(NamedTuple):
    """The parsed records and their counts per platform, the quarantined lines, and the rejected files."""

    platforms: Platforms
    sizes: PlatformSizes
    quarantine: DataFrame
    refused_files: DataFrame


def ingest(lines: DataFrame) -> IngestResult:
    """Parse export lines. Records are numbered per platform by file name and line, so ids are deterministic."""
    layouts = checkpoint(_detect_file_layouts(lines))
    accepted = layouts.filter("size(missing_columns) = 0")
    parsed = checkpoint(
        _parse_lines(
            lines,
            (
                F.broadcast(accepted)
                if accepted.count() <= MAX_BROADCAST_FILES
                else accepted
            ),
        )
    )

    def assign_ids(platform: str) -> NumberedRows:
        valid_rows = parsed.filter(f"reason IS NULL AND source_platform = '{platform}'")
        numbered, row_count = number_rows(
            valid_rows, ["file_name", "line_no"], "position"
        )
        unique_id = f"'{ID_PREFIXES[platform]}' || position AS unique_id"
        records = numbered.selectExpr(
            "file_name", "line_no", unique_id, "source_platform", *EXPORT_COLUMNS
        )
        return NumberedRows(records, row_count)

    with background(lines.sparkSession) as submit:
        futures = [submit(assign_ids, platform) for platform in Platforms._fields]
    tables, sizes = zip(*(future.result() for future in futures))
    return IngestResult(
        Platforms(*tables),
        PlatformSizes(*sizes),
        quarantine=parsed.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line_text"
        ),
        refused_files=layouts.filter("size(missing_columns) > 0").select(
            "file_name", "missing_columns"
        ),
    )


def _detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's field count, the index of each known column (-1 if absent), and its missing required columns."""
    files = lines.selectExpr(
        "file_name", "IF(line_no = 0, line_text, '') AS header"
    ).distinct()
    headers = add_columns(
        summarize(files, "file_name", header="max(header)"),
        raw=split_csv_fields("header"),
    )
    column_names = (
        f"IF({has_unclosed_quote('header', 'raw')}, array(), {unquote_fields('raw')})"
    )
    return add_columns(headers, names=column_names).selectExpr(
        "file_name",
        "size(names) AS field_count",
        f"{array(f'int(array_position(names, {text(column)})) - 1' for column in EXPORT_COLUMNS)} AS places",
        f"sort_array(array_except({array(map(text, REQUIRED_COLUMNS))}, names)) AS missing_columns",
    )


def _parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the given files' data lines into typed columns. Malformed lines get a ``reason`` and keep their raw text."""
    data_lines = lookup_join(
        lines.filter("line_no != 0 AND line_text != ''"),
        layouts,
        "file_name",
        how="inner",
    )
    reason = f"""
        CASE WHEN {has_unclosed_quote("line_text", "raw")} THEN 'unclosed_quote'
             WHEN size(raw) < field_count THEN 'too_few_fields'
             WHEN size(raw) > field_count THEN 'too_many_fields' END"""
    tokenized = add_columns_with_barrier(data_lines, raw=split_csv_fields("line_text"))
    field_exprs = {
        column: f"get(fields, places[{i}])" for i, column in enumerate(EXPORT_COLUMNS)
    }
    return add_columns(
        tokenized, reason=reason, fields=unquote_fields("raw")
    ).selectExpr(
        "file_name",
        "line_no",
        "IF(startswith(file_name, 'shop'), 'shop', 'billing') AS source_platform",
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
        *(
            f"{cast_field(field_exprs[column], sql_type)} AS {column}"
            for column, sql_type in EXPORT_COLUMNS.items()
        ),
    )
