"""Output directories and writers for job results."""

import hashlib
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samefolk.operators.frames import ddl
from samefolk.operators.platforms import Platforms
from samefolk.session import background, new_temp_path
from samefolk.settings import AUTO_MERGE, NEEDS_REVIEW
from samefolk.sources import schemas
from samefolk.sources.formats import write_csv, write_json_object
from samefolk.sources.keyed_table import KeyedTable
from samefolk.sources.versions import new_version

logger = logging.getLogger(__name__)

TIER_TABLES = {
    AUTO_MERGE: schemas.AUTO_MATCHES.name,
    NEEDS_REVIEW: schemas.REVIEW_MATCHES.name,
}


class RunOutput:
    """Writer for the outputs of one job run, using file names that ``DataFolder`` can read.

    Tables are written concurrently and are complete once the run has been published.
    """

    def __init__(
        self, spark: SparkSession, path: str, start: Callable[..., Future]
    ) -> None:
        self.spark = spark
        self.path = path
        self._start = start
        self._schemas: dict[str, StructType] = {}

    def table(self, name: str, df: DataFrame) -> None:
        """Write a Parquet table."""
        self._schemas[name] = df.schema
        self._start(df.write.parquet, f"{self.path}/{name}.parquet")

    def stored(self, name: str) -> DataFrame:
        """Read back a Parquet table from the published run to avoid recomputing it."""
        return self.spark.read.schema(self._schemas[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def csv(self, name: str, df: DataFrame) -> None:
        """Write a CSV table."""
        self._start(write_csv, df, f"{self.path}/{name}.csv")

    def model(self, name: str, fitted_model: MLWritable) -> None:
        """Write a fitted MLlib model."""
        self._start(fitted_model.save, f"{self.path}/{name}")

    def json(self, name: str, metrics: Mapping[str, object]) -> None:
        """Write one JSON object."""
        write_json_object(self.spark, metrics, f"{self.path}/{name}.json")

    def tiers(self, matches: DataFrame) -> None:
        """Write the auto-merge and review tiers of ``matches`` as CSV for analysts and Parquet for downstream jobs.

        ``row_id``, the tiebreaker in reports, is a hash of the pair's IDs. It is deterministic across runs and
        requires no sort on write or read.
        """
        matches_with_id = matches.selectExpr(
            "shiftrightunsigned(xxhash64(unique_id_l, unique_id_r), 1) AS row_id", "*"
        )
        for tier, name in TIER_TABLES.items():
            self.csv(name, matches_with_id.filter(f"tier = '{tier}'"))
            self.table(name, matches_with_id.filter(f"tier = '{tier}'"))

    def platforms(self, platforms: Platforms) -> None:
        """Write both customer tables, each with the columns declared in its schema."""
        for table, records in zip(schemas.CUSTOMER_TABLES, platforms):
            self.table(table.name, records.select(*table.columns))


class OutputFolder:
    """A job's output directory, ``<output_dir>/<job>``.

    Without ``output_dir``, the job uses a new temporary directory on shared storage and starts with no saved state.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> None:
        self.spark = spark
        self.root = str(output_dir or new_temp_path(spark))
        self.path = f"{self.root}/{job_name}"

    @contextmanager
    def publish(self) -> Iterator[RunOutput]:
        """Yield a writer whose outputs atomically replace the previous version when the block exits successfully."""
        with new_version(self.spark, self.path) as path, background(
            self.spark
        ) as submit:
            yield RunOutput(self.spark, path, submit)
        logger.info("Published %s", path)

    def keyed_table(
        self,
        name: str,
        *keys: str,
        schema: str | None = None,
        found_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a table that is updated incrementally across runs."""
        return KeyedTable(
            self.spark, f"{self.path}/{name}", keys, schema, found_by=found_by
        )

    def index(
        self, name: str, df: DataFrame, *found_by: str, stamp: object
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that looks up the rows of ``df`` matching a batch's keys, using partition pruning."""
        return self.indexed_table(name, df, *found_by, stamp=stamp).rows_for

    def indexed_table(
        self, name: str, df: DataFrame, *found_by: str, stamp: object
    ) -> KeyedTable:
        """Materialize ``df`` as a lookup table, hash-partitioned on ``found_by``.

        The table is written once and reused until ``stamp``, the fingerprint of its inputs, changes.
        """
        version = hashlib.sha256(repr(stamp).encode()).hexdigest()[:16]
        table = self.keyed_table(
            f"{name}-{version}", *found_by, schema=ddl(df), found_by=found_by
        )
        if not table.exists():
            table.merge(df)
        return table
