"""Upserts and deletes on plain Parquet."""

from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators.frames import (
    ddl,
    keep_last,
    create_literal_df,
    union_by_name,
    summarize,
)
from samefolk.operators.joins import semi_join_batch, bloom_filter_by_keys
from samefolk.sources.files import create_text_file, exists, list_names
from samefolk.sources.versions import iter_complete_versions, new_version

# Compaction rewrites the snapshot once the changes reach this fraction of its row count.
REWRITE_SHARE = 0.1

# Target bucket size and maximum bucket count for snapshots partitioned by lookup key.
ROWS_PER_BUCKET = 500_000
MAX_BUCKETS = 65_536

_BUCKET = "key_bucket"
_BUCKET_COUNT = "_BUCKETS-"
_COMPRESSION = "zstd"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent change sets.

    A merge writes only the changed rows as a new version, so its cost is independent of table size and an
    interrupted write leaves the previous state readable. Merges are idempotent. After ``max_change_sets`` merges,
    the change sets are compacted into a single change set or, if large enough, a new snapshot.

    If ``schema`` is given, reading the table before the first write returns an empty DataFrame.

    If ``found_by`` is given, snapshots are hash-partitioned on those lookup columns, so ``rows_for`` scans only a
    few partitions for a small batch. The lookup columns must be a subset of ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        max_change_sets: int = 32,
        found_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.max_change_sets = max_change_sets
        self.found_by = list(found_by)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_parts())

    def read(self) -> DataFrame:
        """Return the current rows. Later merges do not affect the returned DataFrame."""
        active_paths = self._live_parts()
        if not active_paths:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been stored in {self.path} yet.")
            return create_literal_df(self.spark, [], self.schema)
        *change_paths, snapshot_path = active_paths
        return self._with_changes(self._snapshot(snapshot_path), change_paths)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return the current rows that match ``batch`` on the ``found_by`` columns. The table must exist."""
        candidates, batch_size = self._candidates_for(batch)
        return semi_join_batch(candidates, batch, *self.found_by, batch_rows=batch_size)

    def joined_to(self, batch: DataFrame) -> DataFrame:
        """Inner-join the current rows to ``batch`` on ``found_by``. The batch must have one row per join key."""
        candidates, _ = self._candidates_for(batch)
        return candidates.join(batch, self.found_by)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Atomically delete the keys in ``deletes``, then apply ``upserts`` (one row per key).

        ``expected_rows`` sizes the initial snapshot's buckets, avoiding an extra pass to count the rows. All rows
        are written regardless of the estimate. Declare ``schema`` if the input could turn out to be empty.
        """
        active_paths = self._live_parts()
        if not active_paths:
            self.schema = self.schema or ddl(upserts)
            self._write("snapshot", upserts, expected_rows)
            return
        changes = upserts.selectExpr("*", "true AS _present")
        if deletes is not None:
            changes = union_by_name(
                changes, deletes.selectExpr(*self.keys, "false AS _present")
            )
        self._write("changes", changes)
        if len(active_paths) >= self.max_change_sets:
            self._fold()

    def _candidates_for(self, batch: DataFrame) -> tuple[DataFrame, int]:
        """Return a superset of the current rows that match the batch's keys, and the batch's row count.

        Most non-matching rows are filtered out before any shuffle.
        """
        *change_paths, snapshot_path = self._live_parts()
        [marker] = list_names(self.spark, snapshot_path, f"{_BUCKET_COUNT}*")
        bucket_sizes = dict(
            summarize(
                batch,
                self._bucket(int(marker.removeprefix(_BUCKET_COUNT))),
                size="count(*)",
            ).collect()
        )
        partitions = [f"{_BUCKET}={bucket}" for bucket in bucket_sizes]
        pruned_df = self._snapshot(
            snapshot_path,
            [
                name
                for name in partitions
                if exists(self.spark, f"{snapshot_path}/{name}")
            ],
        )
        batch_size = sum(bucket_sizes.values())
        return (
            self._with_changes(
                bloom_filter_by_keys(
                    pruned_df, batch, *self.found_by, batch_rows=batch_size
                ),
                change_paths,
            ),
            batch_size,
        )

    def _fold(self) -> None:
        *change_paths, snapshot_path = self._live_parts()
        snapshot = self._snapshot(snapshot_path)
        changes = self._changes(change_paths)
        if changes.count() < REWRITE_SHARE * snapshot.count():
            self._write(f"since-{snapshot_path.split('/')[-2]}", self._latest(changes))
        else:
            self._write("snapshot", self.read())

    def _with_changes(
        self, snapshot: DataFrame, change_paths: Sequence[str]
    ) -> DataFrame:
        if not change_paths:
            return snapshot
        changes = self._changes(change_paths)
        unchanged = snapshot.join(changes, self.keys, "left_anti")
        return union_by_name(
            unchanged, self._latest(changes).filter("_present")
        ).select(snapshot.columns)

    def _snapshot(self, path: str, partitions: Iterable[str] = ("",)) -> DataFrame:
        self.schema = self.schema or ddl(self.spark.read.parquet(path).drop(_BUCKET))
        return (
            self.spark.read.schema(self.schema)
            .parquet(*(f"{path}/{name}" for name in partitions))
            .drop(_BUCKET)
        )

    def _bucket(self, num_buckets: int) -> str:
        return f"pmod(xxhash64('bucket', {', '.join(self.found_by)}), {num_buckets}) AS {_BUCKET}"

    def _changes(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, _present BOOLEAN").parquet(
            *paths
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        version_expr = "element_at(split(_metadata.file_path, '/'), -3) AS _version"
        return keep_last(
            changes.selectExpr("*", version_expr), self.keys, ["_version", "_present"]
        ).drop("_version")

    def _write(
        self, kind: str, rows: DataFrame, expected_rows: int | None = None
    ) -> None:
        with new_version(self.spark, self.path) as version_path:
            if kind == "snapshot" and self.found_by:
                self._write_buckets(
                    rows, f"{version_path}/{kind}", expected_rows or rows.count()
                )
            else:
                rows.write.parquet(f"{version_path}/{kind}", compression=_COMPRESSION)

    def _write_buckets(self, rows: DataFrame, path: str, size: int) -> None:
        num_buckets = min(ceil(size / ROWS_PER_BUCKET), MAX_BUCKETS)
        if num_buckets:
            bucketed_df = rows.selectExpr("*", self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET
            )
            bucketed_df.write.parquet(
                path, partitionBy=_BUCKET, compression=_COMPRESSION
            )
        else:
            # An empty partitioned write would produce no file to infer the schema from.
            rows.write.parquet(path)
        create_text_file(self.spark, f"{path}/{_BUCKET_COUNT}{max(num_buckets, 1)}", "")

    def _live_parts(self) -> list[str]:
        """Return the paths of the change sets that apply to the latest snapshot, followed by the snapshot's path.

        Each version holds a full snapshot ('snapshot'), one merge's changes ('changes'), or the compacted changes
        since a snapshot ('since-<version>').
        """
        active_paths = []
        for version_path in iter_complete_versions(self.spark, self.path):
            [kind] = list_names(self.spark, version_path, "[a-z]*")
            active_paths.append(f"{version_path}/{kind}")
            if kind == "snapshot":
                return active_paths
            if kind.startswith("since-"):
                return [
                    *active_paths,
                    f"{self.path}/{kind.removeprefix('since-')}/snapshot",
                ]
        if active_paths:
            raise FileNotFoundError(
                f"{self.path} holds change sets, but the snapshot they apply to is gone."
            )
        return active_paths
