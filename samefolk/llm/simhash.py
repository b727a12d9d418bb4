"""Near-duplicate detection with SimHash fingerprints (Charikar 2002) and deletion variants (Zhang et al. 2013).

Fingerprints are split into k // 2 + 1 segments, so any pair within Hamming distance k has a segment that differs in at
most one bit. The ``segments`` are indexed both unchanged and with one bit at a time as a wildcard. An equi-join on
these signatures finds every near-duplicate pair, and candidates are verified against the full fingerprints.

Fingerprints are deduplicated before the join. Those that share a segment value are grouped into salted buckets of
bounded size (strips), and comparing two strips emits only edges that merge components. A large cluster of near
duplicates is therefore spread over many tasks, and its pairs are never all materialized.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefolk.functions.draws import random_int_below
from samefolk.functions.sql import array
from samefolk.llm.documents import select_valid_texts, apply_keep_decisions
from samefolk.llm.segments import segments_for
from samefolk.llm.workers import sizes_to_offsets, prepare_workers, spans
from samefolk.operators.components import connected_components
from samefolk.operators.frames import union_by_name, summarize
from samefolk.operators.joins import lookup_join
from samefolk.session import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Approximate maximum number of fingerprints per strip. Affects performance only, not the result.
STRIP_LENGTH = 256

_SHINGLES_PER_STEP = 50_000
_PAIRS_PER_STEP = 500_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, a BIGINT ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the connected component. Null and blank texts have fingerprint zero and are
    clustered like any other. Duplicate rows are preserved; rows with a null id are dropped.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    prepare_workers(documents.sparkSession)
    fingerprint_col = F.arrow_udf(simhash, "BIGINT")(
        F.col("text").cast("binary")
    ).alias("fingerprint")
    return group_fingerprints(
        checkpoint(select_valid_texts(documents).select("doc_id", fingerprint_col)),
        max_distance,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, with all its columns. Rows with a null id are kept."""
    clusters = near_duplicates(documents, shingle_words, max_distance)
    return apply_keep_decisions(
        documents, clusters.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    unique_fingerprints = checkpoint(
        summarize(fingerprints, "fingerprint", first_id="min(doc_id)")
    )
    non_root_nodes = checkpoint(
        connected_components(
            checkpoint(_find_spanning_links(unique_fingerprints, max_distance))
        )
    )
    max_rows = 2 * non_root_nodes.count()
    root_lookup = union_by_name(
        non_root_nodes, non_root_nodes.selectExpr("leader AS node", "leader").distinct()
    )
    root_lookup = root_lookup.withColumnRenamed("node", "fingerprint")
    members = checkpoint(
        lookup_join(
            unique_fingerprints,
            root_lookup,
            "fingerprint",
            how="inner",
            table_rows=max_rows,
        )
    )
    component_ids = summarize(members, "leader", smallest_id="min(first_id)")
    labelled = lookup_join(
        members.drop("first_id"),
        component_ids,
        "leader",
        spread_by="fingerprint",
        table_rows=max_rows,
    )
    component_lookup = lookup_join(
        unique_fingerprints, labelled, "fingerprint", table_rows=max_rows
    )
    clustered = lookup_join(
        fingerprints, component_lookup, "fingerprint", spread_by="doc_id"
    )
    return clustered.selectExpr(
        "doc_id", "fingerprint", "coalesce(smallest_id, first_id) AS component_id"
    )


def _find_spanning_links(
    unique_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``max_distance``."""
    segments = segments_for(max_distance, unique_fingerprints.count())
    strips = checkpoint(
        _strips(unique_fingerprints, [segment.mask for segment in segments])
    )
    wildcards = array(
        array(f"{bit}L" for bit in (0, *segment.wildcards)) for segment in segments
    )
    variants = strips.selectExpr("*", f"explode({wildcards}[segment]) AS wildcard")
    columns = (
        "xxhash64(segment, wildcard, bits & ~wildcard) AS signature",
        "strip",
        "in_all",
        "in_any",
        "members",
    )
    # The wildcard bit must be 0 on the left and 1 on the right, so that two strips join on only one signature.
    left = (
        variants.filter("bits & wildcard = 0")
        .selectExpr(*columns, "wildcard = 0 AS whole")
        .alias("l")
    )
    right = (
        variants.filter("bits & wildcard = wildcard").selectExpr(*columns).alias("r")
    )
    dedup_condition = "NOT l.whole OR l.strip < r.strip OR (l.strip = r.strip AND l.in_all != l.in_any)"
    min_distance = "bit_count((l.in_all & ~r.in_any) | (r.in_all & ~l.in_any))"
    candidates = left.join(
        right,
        F.expr(
            f"l.signature = r.signature AND ({dedup_condition}) AND {min_distance} <= {max_distance}"
        ),
    )
    prepare_workers(unique_fingerprints.sparkSession)
    strip_pairs = candidates.selectExpr("l.members AS lefts", "r.members AS rights")
    return strip_pairs.mapInArrow(
        partial(_verify_tiles, max_distance), "id_low BIGINT, id_high BIGINT"
    )


def _strips(unique_fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Group fingerprints into strips by ``segment`` and ``bits``, salting hot keys to bound the strip size.

    Each row holds the strip's ``members``, their bitwise AND (``in_all``) and their bitwise OR (``in_any``).
    """
    masked_bits = array(f"fingerprint & {mask}L" for mask in masks)
    segment_keys = unique_fingerprints.selectExpr(
        "fingerprint", f"posexplode({masked_bits}) AS (segment, bits)"
    )
    strip_counts = summarize(
        segment_keys, "segment", "bits", strips=f"ceil(count(*) / {STRIP_LENGTH})"
    )
    hot_keys = checkpoint(strip_counts.filter("strips > 1"))
    return summarize(
        lookup_join(
            segment_keys,
            hot_keys,
            "segment",
            "bits",
            spread_by="fingerprint",
            table_rows=hot_keys.count(),
        ),
        "segment",
        "bits",
        f"{random_int_below('coalesce(strips, 1)', 'fingerprint')} AS strip",
        in_all="bit_and(fingerprint)",
        in_any="bit_or(fingerprint)",
        members="collect_list(fingerprint)",
    )


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each strip pair (tile) and yield a spanning forest of the matches in each batch."""
    for batch in batches:
        left_values, right_values = (
            column.flatten().to_numpy() for column in batch.columns
        )
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        nodes, node_indices = np.unique(
            np.concatenate([left_values, right_values]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        fanout = np.repeat(right_sizes, left_sizes)
        right_starts = np.repeat(sizes_to_offsets(right_sizes)[:-1], left_sizes)
        for chunk in spans(fanout, _PAIRS_PER_STEP):
            left = np.repeat(np.arange(chunk.start, chunk.stop), fanout[chunk])
            right = np.arange(len(left)) + np.repeat(
                right_starts[chunk] - sizes_to_offsets(fanout[chunk])[:-1],
                fanout[chunk],
            )
            is_match = (
                np.bitwise_count(
                    (left_values[left] ^ right_values[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_components(
                roots,
                node_indices[
                    np.stack([left[is_match], len(left_values) + right[is_match]])
                ],
            )
        yield pa.record_batch({"id_low": nodes[roots], "id_high": nodes}).filter(
            nodes[roots] != nodes
        )


def _union_components(roots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots`` after merging the two edge endpoints in each column of ``ends``."""
    while not np.array_equal(*(endpoint_roots := roots[ends])):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
