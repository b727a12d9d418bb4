"""Run streaming queries that write to tables through ``foreachBatch`` sinks."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame

from samefolk.session import SHUFFLE_PARTITIONS, configured, is_local_mode
from samefolk.sources.outputs import OutputFolder

# Without a watermark, state is never evicted, so keep it on disk rather than in executor memory.
# Explicit session settings override these defaults.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config at startup, so queries that share a session must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    interval: processing-time trigger interval, such as '1 minute'. If None, process the available input and stop.
    files_per_batch: maximum number of input files per micro-batch. If None, read all pending files.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    output_mode: str,
    sink: Callable[[DataFrame, int], None],
    output: OutputFolder,
    pace: Pace,
) -> None:
    """Pass each micro-batch to ``sink``, resuming from the checkpoint in ``output``.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID and rows. The sinks upsert by
    key, so a replay causes no data loss or duplicates.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    defaults = dict(ROCKSDB_STATE_STORE_CONFIG)
    if is_local_mode(spark):
        defaults[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    with _QUERY_START_LOCK, configured(
        spark, {key: spark.conf.get(key, default) for key, default in defaults.items()}
    ):
        query = writer.start(checkpointLocation=f"{output.path}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
