"""Read and write a tokenized corpus as a directory of ``pfor`` files ordered by ``doc_id``.

Each task tokenizes one ``doc_id`` range and writes its own files, with names unique to the task attempt. A Parquet
manifest committed by Spark lists the files in the corpus, so orphaned files from failed or duplicate attempts are
never read. The directory can be on any file system accessible to both Spark and PyArrow.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from samefolk.llm.documents import select_valid_texts
from samefolk.llm.pfor import PERCENTILE, TokenFile, TokenFileBuilder
from samefolk.llm.tokenizing import Encoder, Vocabulary
from samefolk.llm.workers import binary_array, prepare_workers, spans
from samefolk.operators.frames import create_literal_df, summarize
from samefolk.session import estimate_task_count
from samefolk.sources.files import qualify_path

TOKENS_PER_FILE = 32_000_000
FULL_ID_RANGE = (-(2**63), 2**63 - 1)

_MANIFEST_SCHEMA = "file STRING, part BIGINT, start_in_part BIGINT, tokens BIGINT, first_id BIGINT, last_id BIGINT"
_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
_IDS_PER_BATCH = 1_000_000


def write_token_files(
    documents_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eos_token_id: int,
    percentile: float = PERCENTILE,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Write the corpus to the new directory ``path``, rolling over once a file has at least ``tokens_per_file`` tokens.

    ``eos_token_id`` is appended to every document, so a null or empty document contains only that token. Rows with
    a duplicate ``doc_id`` are all written, ordered by text. Rows with a null ``doc_id`` are dropped.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must be from 0 to 100.")
    folder = qualify_path(documents_df.sparkSession, path)

    def build_token_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[TokenFileBuilder]:
        builder = TokenFileBuilder(percentile)
        for batch in batches:
            token_ids = (
                Encoder.shared(vocabulary)
                .encode(batch["text"])
                .ended_with(eos_token_id)
            )
            builder.add(
                batch["doc_id"].to_numpy(), np.diff(token_ids.offsets), token_ids.values
            )
            if builder.tokens >= tokens_per_file:
                yield builder
                builder = TokenFileBuilder(percentile)
        if builder.tokens:
            yield builder

    def tokenize_and_write(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _write_partition(folder, build_token_files(batches))

    prepare_workers(documents_df.sparkSession)
    sorted_df = (
        select_valid_texts(documents_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_df.mapInArrow(tokenize_and_write, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] = FULL_ID_RANGE
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian 32-bit integers. Only the files and blocks of documents in the inclusive
    ``id_range`` are read.
    """
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    # Collects only one row per written partition.
    partitions = sorted(
        summarize(manifest_df, "part", tokens="sum(tokens)", files="count(*)").collect()
    )
    partition_offsets = zip(
        (row.part for row in partitions),
        accumulate((row.tokens for row in partitions), initial=0),
    )
    pruned_df = manifest_df.filter(
        (manifest_df.last_id >= id_range[0]) & (manifest_df.first_id <= id_range[1])
    )
    files_df = pruned_df.join(
        create_literal_df(spark, partition_offsets, "part BIGINT, part_start BIGINT"),
        "part",
    )
    num_tasks = estimate_task_count(spark, sum(row.files for row in partitions), 1)
    partitioned_df = files_df.selectExpr(
        "file", "part_start + start_in_part AS start"
    ).repartitionByRange(num_tasks, "start")
    prepare_workers(spark)
    return partitioned_df.sortWithinPartitions("start").mapInArrow(
        partial(_read_partition, qualify_path(spark, path), id_range), _DOCUMENTS_SCHEMA
    )


def _write_partition(
    folder: str, builders: Iterator[TokenFileBuilder]
) -> Iterator[pa.RecordBatch]:
    """Write this partition's token files and yield a manifest row for each."""
    file_system, base_path = _resolve_filesystem(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    token_offset = 0
    for file_index, builder in enumerate(builders):
        file_name = f"part-{partition_id:07d}-{file_index:05d}-{attempt_id}.pfor"
        with file_system.open_output_stream(f"{base_path}/{file_name}") as sink:
            builder.write(sink)
        entry = {
            "file": file_name,
            "part": partition_id,
            "start_in_part": token_offset,
            "tokens": builder.tokens,
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"first_id": builder.doc_ids[0], "last_id": builder.doc_ids[-1]}]
        )
        token_offset += builder.tokens


def _read_partition(
    folder: str, id_range: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{base_path}/{entry['file']}") as source:
            reader = TokenFile(source)
            start, stop = reader.doc_ids.searchsorted(
                id_range[0]
            ), reader.doc_ids.searchsorted(id_range[1], "right")
            doc_ids, offsets = (
                reader.doc_ids[start:stop],
                reader.offsets[start : stop + 1],
            )
            for chunk in spans(np.diff(offsets), _IDS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                token_ids = binary_array(
                    reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                ).cast(pa.binary())
                starts, sizes = entry["start"] + bounds[:-1], np.diff(bounds)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[chunk],
                        "start": starts,
                        "n_tokens": sizes,
                        "ids": token_ids,
                    }
                )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
