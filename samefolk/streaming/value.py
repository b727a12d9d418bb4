"""Streaming aggregation of customer value over auto-merge matches."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators.frames import cast_money_to_double, union_by_name, summarize
from samefolk.operators.platforms import Platforms
from samefolk.operators.value import VALUE_TOTALS, with_values
from samefolk.sources.inputs import MONEY_COLUMNS, DataFolder
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.schemas import AUTO_MATCHES, CUSTOMER_TABLES
from samefolk.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_TOTAL_TYPES = {
    "duplicates_found": "BIGINT",
    "valued_pairs": "BIGINT",
    "shop_total": "DECIMAL(38,2)",
    "billing_total": "DECIMAL(38,2)",
    "hidden_value": "DECIMAL(38,2)",
    "vip_count": "BIGINT",
}


def stream_hidden_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the customer value KPIs as auto-merge matches arrive, and return the latest totals.

    The ``running_totals`` table has one row per micro-batch: the previous totals plus this batch's aggregates.
    A replayed batch recomputes the same row, so no match is double-counted.
    """
    inputs = DataFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir, "stream_hidden_value")
    records = inputs.platforms(needs=MONEY_COLUMNS).stacked()
    amounts = records.selectExpr(
        "unique_id", "platform AS source_platform", *MONEY_COLUMNS
    )
    lookup_amounts = output.index(
        "money", amounts, "unique_id", stamp=inputs.stamp(*CUSTOMER_TABLES)
    )
    schema = ", ".join(
        f"{name} {sql_type}"
        for name, sql_type in {"batch_id": "BIGINT", **_TOTAL_TYPES}.items()
    )
    table = output.keyed_table("running_totals", "batch_id", schema=schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_ids = batch_df.selectExpr(
            "explode(array(unique_id_l, unique_id_r)) AS unique_id"
        )
        matched_records = Platforms.split(lookup_amounts(matched_ids))
        batch_totals = summarize(with_values(batch_df, matched_records), **VALUE_TOTALS)
        previous_totals = table.read().filter(f"batch_id = {batch_id - 1}")
        table.merge(
            _sum_totals(union_by_name(batch_totals, previous_totals)).selectExpr(
                f"bigint({batch_id}) AS batch_id", "*"
            )
        )

    match_stream = DataFolder(spark, matches_dir or data_dir).stream(
        AUTO_MATCHES, pace.files_per_batch
    )
    run_stream(
        match_stream.select("unique_id_l", "unique_id_r"),
        "append",
        process_batch,
        output,
        pace,
    )
    return cast_money_to_double(
        _sum_totals(table.read().orderBy("batch_id", ascending=False).limit(1))
    )


def _sum_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"CAST(coalesce(sum({name}), 0) AS {sql_type})"
        for name, sql_type in _TOTAL_TYPES.items()
    }
    return summarize(totals, **sum_exprs)
