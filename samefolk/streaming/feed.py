"""Streaming jobs for the change feed. No watermark is set, as events can arrive days late and must not be dropped."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators import arrivals
from samefolk.operators.blocking import (
    build_block_entries,
    hit_blocks,
    get_partner_blocks,
)
from samefolk.operators.feed import get_latest_changes
from samefolk.operators.frames import ddl, cast_money_to_double, union_by_name
from samefolk.operators.linking import link_batch
from samefolk.operators.platforms import CONTACT_FIELDS, Platforms, nullify_placeholders
from samefolk.operators.scoring import with_term_frequencies
from samefolk.session import background, checkpoint
from samefolk.settings import (
    STANDARD_SETTINGS,
    STANDARD_THRESHOLDS,
    LinkSettings,
    Thresholds,
)
from samefolk.sources.inputs import DataFolder
from samefolk.sources.outputs import TIER_TABLES, OutputFolder
from samefolk.sources.schemas import CUSTOMER_FEED, CUSTOMER_TABLES
from samefolk.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_MATCH_SCHEMA = "event_id BIGINT, matched_id STRING, unique_id STRING, match_probability DOUBLE, tier STRING"


def stream_current_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest state of each changed record, including deletes. Stale out-of-order events are ignored."""
    output = OutputFolder(spark, output_dir, "stream_current_records")
    latest_changes = get_latest_changes(
        DataFolder(spark, data_dir).stream(CUSTOMER_FEED, pace.files_per_batch)
    )
    table = output.keyed_table("records", "unique_id", schema=ddl(latest_changes))
    run_stream(
        latest_changes,
        "update",
        lambda batch_df, _: table.merge(batch_df),
        output,
        pace,
    )
    return cast_money_to_double(table.read())


def stream_link_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: LinkSettings = STANDARD_SETTINGS,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match each incoming record against the other platform's customers, and route it to auto-merge or review.

    The customer lookup table and blocking index are reused until the source files or settings change. A micro-batch
    reads only the buckets containing its blocks and their customers. The query is stateless: a redelivered event
    produces the same matches, which are upserted idempotently.
    """
    model = DataFolder(spark, model_dir or data_dir).model(settings.comparisons)
    inputs = DataFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir, "stream_link_arrivals")
    customers = inputs.platforms().without_fillers(settings.filler_values).stacked()
    customers = customers.selectExpr(
        "unique_id", "platform AS source_platform", *CONTACT_FIELDS
    )
    block_entries = build_block_entries(
        Platforms.split(customers), settings.blocking_rules
    ).select("block", "unique_id")
    customers = with_term_frequencies(customers, customers, settings.comparisons)
    fingerprint = (inputs.stamp(*CUSTOMER_TABLES), settings)
    lookup_block_entries = output.index(
        "blocks", block_entries, "block", stamp=fingerprint
    )
    customer_table = output.indexed_table(
        "records", customers, "unique_id", stamp=fingerprint
    )
    tier_tables = {
        tier: output.keyed_table(name, "event_id", "matched_id", schema=_MATCH_SCHEMA)
        for tier, name in TIER_TABLES.items()
    }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_records = Platforms.split(
            checkpoint(
                nullify_placeholders(batch_df.distinct(), settings.filler_values)
            )
        )
        candidate_blocks = checkpoint(
            hit_blocks(
                lookup_block_entries(
                    get_partner_blocks(
                        build_block_entries(new_records, settings.blocking_rules)
                    )
                )
            )
        )
        candidates = Platforms.split(
            checkpoint(customer_table.joined_to(candidate_blocks).distinct())
        )
        matches = link_batch(
            new_records,
            candidates,
            model,
            settings,
            thresholds,
            row_id="unique_id, event_id",
        ).selectExpr(
            "coalesce(event_id_l, event_id_r) AS event_id",
            "IF(is_new_l, unique_id_r, unique_id_l) AS matched_id",
            "IF(is_new_l, unique_id_l, unique_id_r) AS unique_id",
            "match_probability",
            "tier",
        )
        matches = checkpoint(matches)
        with background(spark) as submit:
            for tier, table in tier_tables.items():
                submit(table.merge, matches.filter(f"tier = '{tier}'"))

    events = _read_upsert_stream(inputs, pace).select(
        "event_id", "unique_id", "source_platform", *CONTACT_FIELDS
    )
    run_stream(events, "append", process_batch, output, pace)
    return union_by_name(*(table.read() for table in tier_tables.values()))


def stream_cross_platform_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Find shop and billing events that use the same email within a day of each other.

    A stream-stream join would accumulate unbounded executor state and send all events for a hot email key to one task.
    Past events are instead stored as time-partitioned Parquet, and each micro-batch reads only the relevant days.
    """
    output = OutputFolder(spark, output_dir, "stream_cross_platform_arrivals")
    table = output.keyed_table(
        "arrivals", "shop_event_id", "billing_event_id", schema=arrivals.PAIR_SCHEMA
    )
    history_path = f"{output.path}/sightings"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_arrivals = checkpoint(batch_df.distinct().hint("rebalance", "period"))
        new_arrivals.write.partitionBy("period").parquet(history_path, mode="append")
        history_df = spark.read.schema(arrivals.ARRIVAL_SCHEMA).parquet(history_path)
        table.merge(arrivals.find_co_arrivals(new_arrivals, history_df))

    run_stream(
        arrivals.extract_arrivals(
            _read_upsert_stream(DataFolder(spark, data_dir), pace)
        ),
        "append",
        process_batch,
        output,
        pace,
    )
    return table.read()


def _read_upsert_stream(inputs: DataFolder, pace: Pace) -> DataFrame:
    return inputs.stream(CUSTOMER_FEED, pace.files_per_batch).filter(
        "change_type != 'delete'"
    )
