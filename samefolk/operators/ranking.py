"""Global row numbers without a single-partition window."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from samefolk.functions.sql import array
from samefolk.operators.frames import summarize
from samefolk.session import checkpoint


class NumberedRows(NamedTuple):
    """Numbered rows in sort order, and the total row count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: list[str | Column], output_column: str, start: int = 0
) -> NumberedRows:
    """Add consecutive BIGINT row numbers as ``output_column``, beginning at ``start`` and sorted by ``order_by``.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of the preceding
    partitions. Only one row per partition is collected. The checkpoint fixes the partition boundaries, which are
    sampled and would otherwise differ between the count and the result.

    End ``order_by`` with a unique column: it makes the numbering deterministic and lets many ties span partitions.
    """
    sorted_df = df.orderBy(*order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    checkpointed_df = checkpoint(sorted_df)
    partition_stats = sorted(
        summarize(
            checkpointed_df, "_range", first_serial="min(_serial)", size="count(*)"
        ).collect()
    )

    offsets, total = {}, 0
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = start + total - first_serial
        total += row_count
    offsets_expr = array(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    numbered_df = checkpointed_df.selectExpr(
        "*", f"_serial + {offsets_expr}[_range] AS {output_column}"
    )
    return NumberedRows(numbered_df.drop("_range", "_serial"), total)
