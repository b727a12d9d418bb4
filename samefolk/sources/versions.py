"""Atomic output replacement using immutable, versioned directories.

A version is a numbered subdirectory that becomes visible only once its commit marker exists. Writes are therefore
atomic, even across several tables, and readers never see an interrupted write. Old versions are never deleted here;
they remain until the storage retention policy expires them. Concurrent writers are not supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from samefolk.sources.files import create_text_file, exists, list_names

_COMMIT_MARKER = "_COMPLETE"
_VERSION_DIGITS = 9


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of the next version of ``folder``, and commit it if the block exits without an error."""
    existing_versions = _list_version_names(spark, folder)
    next_version = (
        int(existing_versions[-1].removeprefix("v")) + 1 if existing_versions else 1
    )
    path = f"{folder}/v{next_version:0{_VERSION_DIGITS}d}"
    yield path
    create_text_file(spark, f"{path}/{_COMMIT_MARKER}", "")


def iter_complete_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of the committed versions of ``folder``, newest first."""
    for name in reversed(_list_version_names(spark, folder)):
        if exists(spark, f"{folder}/{name}/{_COMMIT_MARKER}"):
            yield f"{folder}/{name}"


def get_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version of ``folder``, or None if there is none."""
    return next(iter_complete_versions(spark, folder), None)


def _list_version_names(spark: SparkSession, folder: str) -> list[str]:
    return list_names(spark, folder, "v" + "[0-9]" * _VERSION_DIGITS)
