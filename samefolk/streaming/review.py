"""Streaming jobs for analyst review decisions. No watermark is set, as late decisions must never be dropped."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators.frames import ddl
from samefolk.operators.linking import PAIR_KEYS
from samefolk.operators.matches import UNORDERED_PAIR_KEYS, with_unordered_keys
from samefolk.operators.review import (
    get_approved_links,
    compute_daily_throughput,
    latest_verdicts,
)
from samefolk.session import checkpoint
from samefolk.sources.inputs import DataFolder
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.schemas import REVIEW_DECISIONS, REVIEW_MATCHES
from samefolk.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_accepted_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert approved links as review decisions arrive, and delete links whose approval is overturned."""
    matches_folder = DataFolder(spark, matches_dir or data_dir)
    review_queue = with_unordered_keys(
        matches_folder.read(REVIEW_MATCHES).select(*PAIR_KEYS, "match_probability")
    )
    decisions = latest_verdicts(
        DataFolder(spark, data_dir).stream(REVIEW_DECISIONS, pace.files_per_batch)
    )
    output = OutputFolder(spark, output_dir, "stream_accepted_links")
    table = output.keyed_table(
        "accepted_links", *UNORDERED_PAIR_KEYS, schema=ddl(decisions.drop("decision"))
    )
    lookup_queued_pairs = output.index(
        "queue",
        review_queue,
        *UNORDERED_PAIR_KEYS,
        stamp=matches_folder.stamp(REVIEW_MATCHES),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        approved_links = get_approved_links(batch_df, lookup_queued_pairs(batch_df))
        table.merge(
            approved_links.drop("decision"),
            deletes=batch_df.filter("decision IS DISTINCT FROM 'accept'"),
        )

    run_stream(decisions, "update", process_batch, output, pace)
    return table.read()


def stream_review_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain review decision counts per day and analyst."""
    daily_counts = compute_daily_throughput(
        DataFolder(spark, data_dir).stream(REVIEW_DECISIONS, pace.files_per_batch)
    )
    output = OutputFolder(spark, output_dir, "stream_review_throughput")
    table = output.keyed_table(
        "daily_counts", "day_start", "analyst", schema=ddl(daily_counts)
    )
    run_stream(
        daily_counts, "update", lambda batch_df, _: table.merge(batch_df), output, pace
    )
    return table.read()
