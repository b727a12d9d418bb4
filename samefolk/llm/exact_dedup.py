"""Incremental exact deduplication of a corpus that grows in batches.

Each batch is persisted as an immutable snapshot: a digest-to-document index (``buckets``) and binary fuse filters over
those digests. A new batch first groups its own duplicates. Its distinct digests are then probed against each snapshot's
filters, and only the positives are joined to the index. To guard against hash collisions, texts with equal digests are
compared byte by byte, and only those texts are fetched.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame

from samefolk.functions.draws import random_int_below
from samefolk.functions.sql import array, double
from samefolk.functions.text import ascii_lower
from samefolk.llm.documents import (
    select_valid_texts,
    apply_keep_decisions,
    filter_by_ids,
)
from samefolk.llm.fuse_filter import FuseFilter
from samefolk.llm.workers import group_by_bucket
from samefolk.operators.frames import add_columns, union_by_name, summarize
from samefolk.operators.joins import lookup_join, prefilter_tables
from samefolk.session import checkpoint, new_temp_path

DIGEST = "unhex(sha2(text, 256))"

# Approximate maximum number of digests per filter, and per UDF call that probes it.
DIGESTS_PER_SHARD = 100_000

_FILTER_KEY = "xxhash64(digest) AS filter_key"
_FILTERS = "shard INT, seed INT, segment_length INT, cells BINARY"
_BUCKETS = "digest BINARY, class_id BIGINT"


@dataclass(frozen=True)
class Snapshot:
    """The persisted index and filters of a batch. Texts are not copied, so ``documents`` must not change afterwards."""

    documents: DataFrame
    buckets: DataFrame
    filters: DataFrame

    @classmethod
    def seal(cls, documents: DataFrame, classes: DataFrame, path: str) -> Self:
        """Index the texts that ``assign_duplicate_classes`` marked as new, writing to the new directory ``path``."""
        classes.filter("is_new AND doc_id = class_id").select(
            "digest", "class_id"
        ).write.parquet(f"{path}/buckets")
        buckets = documents.sparkSession.read.schema(_BUCKETS).parquet(
            f"{path}/buckets"
        )
        num_shards = _get_shard_count(buckets.count())
        keys = buckets.selectExpr(_FILTER_KEY, f"{_shard_id_expr(num_shards)} AS shard")
        group_by_bucket(keys, "shard", num_shards).applyInArrow(
            _build_filter, _FILTERS
        ).write.parquet(f"{path}/filters")
        return cls.open(documents, path)

    @classmethod
    def open(cls, documents: DataFrame, path: str) -> Self:
        """Load the snapshot of ``documents`` stored at ``path``."""
        spark = documents.sparkSession
        buckets = spark.read.schema(_BUCKETS).parquet(f"{path}/buckets")
        return cls(
            documents, buckets, spark.read.schema(_FILTERS).parquet(f"{path}/filters")
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the (doc_id, digest) rows that pass the filters.

        There are no false negatives, and the false positive rate is 1/256. If the batch is larger than the snapshot,
        each shard's probes are salted across several groups and its filter is replicated to each.
        """
        num_shards = _get_shard_count(self.buckets.count())
        num_salts = ceil(_get_shard_count(digests.count()) / num_shards)
        salted_key = f"int({_shard_id_expr(num_shards)} * {num_salts} + {random_int_below(num_salts, 'doc_id')}) AS call"
        exploded_keys = f"explode(sequence(shard * {num_salts}, (shard + 1) * {num_salts} - 1)) AS call"
        probes = digests.selectExpr("doc_id", "digest", _FILTER_KEY, salted_key)
        filters = self.filters.selectExpr("*", exploded_keys)
        probes, filters = (
            group_by_bucket(df, "call", num_shards * num_salts)
            for df in (probes, filters)
        )
        return probes.cogroup(filters).applyInArrow(
            _probe_filter, "doc_id BIGINT, digest BINARY"
        )


def assign_duplicate_classes(
    batch: DataFrame, snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``class_id`` and ``is_new`` (true if no snapshot contains its text).

    Identical texts share a ``class_id``: their largest id in the first batch that contained the text. Each snapshot
    must have been classified against all earlier snapshots.
    """
    texts = _add_digests(batch)
    members = _group_duplicates(texts)
    if not snapshots:
        return members.selectExpr(
            "doc_id", "digest", "leader AS class_id", "true AS is_new"
        )
    leaders = members.filter("doc_id = leader")
    matches = checkpoint(
        union_by_name(
            *(_lookup_in_snapshot(snapshot, leaders, texts) for snapshot in snapshots)
        )
    )
    joined = lookup_join(
        members,
        matches,
        "digest",
        "leader",
        spread_by="doc_id",
        table_rows=matches.count(),
    )
    return joined.selectExpr(
        "doc_id",
        "digest",
        "coalesce(class_id, leader) AS class_id",
        "class_id IS NULL AS is_new",
    )


def exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Among identical texts, the one with the largest id is kept. The corpus is processed in ``batches`` ascending id
    ranges, which bounds the work per step without changing the result. Null text is treated as empty. Duplicate rows
    are each counted and returned; rows with a null id are dropped.
    """
    temp_dir = new_temp_path(documents.sparkSession)
    snapshots = []
    batch_classes = []
    *earlier_batches, last_batch = _split_by_id_range(
        select_valid_texts(documents), batches
    )
    for batch in earlier_batches:
        batch_classes.append(assign_duplicate_classes(batch, snapshots))
        snapshots.append(
            Snapshot.seal(batch, batch_classes[-1], f"{temp_dir}/{len(snapshots)}")
        )
    classes = union_by_name(
        *batch_classes, assign_duplicate_classes(last_batch, snapshots)
    )
    class_stats = summarize(
        classes, "digest", "class_id", largest="max(doc_id)", copies="count(*)"
    )
    duplicates = checkpoint(class_stats.filter("copies > 1"))
    return lookup_join(
        classes,
        duplicates,
        "digest",
        "class_id",
        spread_by="doc_id",
        table_rows=duplicates.count(),
    ).selectExpr(
        "doc_id",
        "coalesce(largest, doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "doc_id = coalesce(largest, doc_id) AS kept",
        f"{ascii_lower('hex(digest)')} AS text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents using ``exact_duplicates``, preserving all columns and any rows with a null id."""
    return apply_keep_decisions(documents, exact_duplicates(documents))


def _split_by_id_range(texts: DataFrame, batches: int) -> list[DataFrame]:
    if batches <= 1:
        return [texts]
    quantiles = array(double(i / batches) for i in range(1, batches))
    bounds = sorted(
        set(
            texts.selectExpr(f"approx_percentile(doc_id, {quantiles}, 100)").first()[0]
            or [0]
        )
    )
    inner_ranges = (
        f"doc_id > {low} AND doc_id <= {high}" for low, high in pairwise(bounds)
    )
    return [
        texts.filter(predicate)
        for predicate in (
            f"doc_id <= {bounds[0]}",
            *inner_ranges,
            f"doc_id > {bounds[-1]}",
        )
    ]


def _add_digests(documents: DataFrame) -> DataFrame:
    return add_columns(select_valid_texts(documents), digest=DIGEST)


def _group_duplicates(texts: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and ``leader`` (the largest id in the batch with the same text)."""
    digests = checkpoint(texts.select("doc_id", "digest"))
    duplicates = checkpoint(
        summarize(digests, "digest", leader="max(doc_id)", copies="count(*)").filter(
            "copies > 1"
        )
    )
    members = checkpoint(
        lookup_join(
            digests,
            duplicates,
            "digest",
            spread_by="doc_id",
            table_rows=duplicates.count(),
        )
    )
    by_digest = members.selectExpr(
        "doc_id", "digest", "coalesce(leader, doc_id) AS leader"
    )

    candidates = filter_by_ids(texts, members.filter("copies > 1"))
    distinct_texts = summarize(candidates, "digest", "text", leader="max(doc_id)")
    collisions = checkpoint(
        summarize(distinct_texts, "digest", texts="count(*)").filter("texts > 1")
    )
    if not collisions.count():
        return by_digest
    by_text = lookup_join(
        candidates.join(collisions, "digest", "left_semi"),
        distinct_texts,
        "digest",
        "text",
        spread_by="doc_id",
    )
    return checkpoint(
        union_by_name(
            by_digest.join(collisions, "digest", "left_anti"), by_text.drop("text")
        )
    )


def _lookup_in_snapshot(
    snapshot: Snapshot, leaders: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the ``class_id`` of each ``leader`` whose text is already in the snapshot."""
    candidates = checkpoint(snapshot.screen(leaders))
    digest_matches = checkpoint(
        candidates.join(
            *prefilter_tables(candidates, ["digest"], snapshot.buckets), "digest"
        )
    )
    incoming = filter_by_ids(texts, digest_matches).withColumnRenamed(
        "doc_id", "leader"
    )
    existing = filter_by_ids(
        _add_digests(snapshot.documents),
        digest_matches.selectExpr("class_id AS doc_id"),
    )
    return summarize(
        incoming.join(existing, ["digest", "text"]),
        "digest",
        "leader",
        class_id="max(doc_id)",
    )


def _get_shard_count(num_digests: int) -> int:
    return max(1, ceil(num_digests / DIGESTS_PER_SHARD))


def _shard_id_expr(num_shards: int) -> str:
    return f"pmod(hash(digest), {num_shards})"


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(keys["filter_key"].to_numpy())
    int_columns = {
        name: pa.array([getattr(fuse_filter, name)], pa.int32())
        for name in ("seed", "segment_length")
    }
    return pa.table(
        {"shard": keys["shard"][:1], **int_columns, "cells": [fuse_filter.cells]}
    )


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    rows = probes.select(["doc_id", "digest"])
    if not filters.num_rows:
        return rows[:0]
    fuse_filter = FuseFilter(**filters.select(FuseFilter._fields).to_pylist()[0])
    return rows.filter(fuse_filter.may_contain(probes["filter_key"].to_numpy()))
