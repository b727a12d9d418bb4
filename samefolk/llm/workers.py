"""Utilities for running this package's NumPy code inside Spark tasks on size-limited chunks of data."""

import ctypes
import gc
import io
import sys
import zipfile
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from samefolk.session import new_temp_path, get_max_shuffle_partitions
from samefolk.sources.files import create_file, qualify_path

# 2^64 divided by the golden ratio, the multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_prepared_contexts = WeakSet()
_kept: dict[Hashable, object] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per context and cap Arrow batches at 8 MB unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    sc = spark.sparkContext
    # If the package is not a directory, it was loaded from an archive that spark-submit has already shipped.
    if sc in _prepared_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(_PACKAGE.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = f"{new_temp_path(spark)}.zip"
    create_file(spark, path, buffer.getvalue())
    sc.addPyFile(qualify_path(spark, path))
    _prepared_contexts.add(sc)


def get_or_create_cached[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)`` from this worker's single-entry cache, evicting the previous entry on a miss."""
    if (factory, args) not in _kept:
        _clear_worker_cache()
        _kept[factory, args] = factory(*args)
    return _kept[factory, args]


@contextmanager
def passing_memory() -> Iterator[None]:
    """Clear the worker cache before code that allocates large temporary arrays, and release free memory afterwards.

    Workers are reused across jobs and would otherwise accumulate the peak memory usage of each.
    """
    _clear_worker_cache()
    yield
    _release_free_memory()


def group_by_bucket(
    df: DataFrame, bucket_col: str, num_buckets: int, *keys: str
) -> GroupedData:
    """Group by ``bucket_col`` (an INT in ``[0, num_buckets)``) and ``keys``, spreading buckets evenly across tasks."""
    prepare_workers(df.sparkSession)
    num_partitions = min(num_buckets, get_max_shuffle_partitions(df.sparkSession))
    return df.repartitionById(num_partitions, bucket_col).groupBy(bucket_col, *keys)


def spans(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items with a total size of at most ``max_size``. A larger item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and their offsets, as in ``sizes_to_offsets``.

    Nulls are treated as empty values.
    """
    binary = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def distinct_values(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values`` and return the distinct values and each element's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def iter_text_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield slices of whole texts limited by ``max_bytes`` and ``max_rows``. An oversized text gets its own slice."""
    return spans(
        np.maximum(np.diff(flatten_bytes(texts)[1]), max_bytes // max_rows), max_bytes
    )


def _clear_worker_cache() -> None:
    if _kept:
        _kept.clear()
        gc.collect()
        _release_free_memory()


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
