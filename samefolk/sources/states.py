"""History of validation metrics and KPI snapshots, stored as one small JSON file per run."""

import logging
import time
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from samefolk.operators.frames import create_literal_df, union_by_name
from samefolk.sources.files import exists
from samefolk.sources.formats import write_json_object
from samefolk.sources.inputs import DataFolder
from samefolk.sources.schemas import SAVED_STATES

logger = logging.getLogger(__name__)


def save_state(
    spark: SparkSession, base_dir: str, kind: str, metrics: Mapping[str, object]
) -> None:
    """Write ``metrics`` to ``states/<kind>-<microseconds>.json`` under ``base_dir``.

    The history is only used for later comparisons, so a write failure logs a warning instead of failing the job.
    """
    path = f"{base_dir}/states/{kind}-{time.time_ns() // 1000}.json"
    try:
        write_json_object(spark, metrics, path)
    except Py4JJavaError as error:
        logger.warning(
            "The %s state was not saved to %s: %s",
            kind,
            path,
            error.java_exception.getMessage(),
        )


def read_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return the union of the ``saved_states`` table and the state files in ``base_dir``. Either may be missing."""
    inputs = DataFolder(spark, base_dir)
    state_dfs = [inputs.read(SAVED_STATES)] if inputs.has(SAVED_STATES) else []
    if exists(spark, f"{base_dir}/states"):
        raw_df = spark.read.text(
            f"{base_dir}/states", wholetext=True, pathGlobFilter="*-[0-9]*.json"
        )
        micros_expr = "bigint(regexp_extract(_metadata.file_name, '-([0-9]+)', 1))"
        state_dfs.append(
            raw_df.selectExpr(
                f"{micros_expr} AS state_id",
                "substring_index(_metadata.file_name, '-', 1) AS state_kind",
                f"timestamp_micros({micros_expr}) AS saved_at",
                "value AS state_json",
            )
        )
    return (
        union_by_name(*state_dfs)
        if state_dfs
        else create_literal_df(spark, [], SAVED_STATES.ddl)
    )
