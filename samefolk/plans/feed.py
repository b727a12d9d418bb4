"""Batch jobs that apply the change feed. A job's first run stores the customer tables as its initial snapshot."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.incremental.linkage import LinkageStore
from samefolk.operators import feed
from samefolk.operators.frames import cast_money_to_double
from samefolk.settings import (
    STANDARD_SETTINGS,
    STANDARD_THRESHOLDS,
    LinkSettings,
    Thresholds,
)
from samefolk.sources.inputs import MONEY_COLUMNS, DataFolder
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.schemas import CUSTOMER_FEED

_STORED_COLUMNS = ("source_platform", *MONEY_COLUMNS)


def merge_customer_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored records, and return the active records.

    Events may be duplicated, late or out of order, even across runs; only each record's latest event takes effect.
    """
    data = DataFolder(spark, data_dir)
    table = OutputFolder(spark, output_dir, "merge_customer_feed").keyed_table(
        "records", "unique_id"
    )
    if not table.exists():
        table.merge(feed.build_initial_records(data.platforms(needs=_STORED_COLUMNS)))
    table.merge(
        feed.drop_stale_changes(
            feed.get_latest_changes(data.read(CUSTOMER_FEED)), table.read()
        )
    )
    active_records = table.read().filter("NOT deleted")
    return cast_money_to_double(
        active_records.select(
            "unique_id", "source_platform", *feed.RECORD_DETAILS, "changed_at"
        )
    )


def incremental_relink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: LinkSettings = STANDARD_SETTINGS,
    thresholds: Thresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Merge new feed events, relink only the changed records, and replace their stored links.

    Returns the links of all records affected by the feed so far. Events processed by an earlier run may be
    removed from the feed. ``settings`` must stay the same across all runs that share an output folder.
    """
    model = DataFolder(spark, model_dir or data_dir).model(settings.comparisons)
    data = DataFolder(spark, data_dir)
    store = LinkageStore(
        OutputFolder(spark, output_dir, "incremental_relink"),
        model,
        settings,
        thresholds,
    )
    store.start_from(data.platforms(needs=_STORED_COLUMNS))
    store.take_in(data.read(CUSTOMER_FEED))
    return store.touched_links()
