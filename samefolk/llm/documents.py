"""Helpers for reading a corpus and filtering its documents without shuffling their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samefolk.operators import joins
from samefolk.operators.frames import summarize
from samefolk.session import checkpoint


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_valid_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string.

    Rows with a null id are dropped because they cannot be referenced.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return texts.filter("doc_id IS NOT NULL")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows in ``fold``. Uses the CRC-32 of ``doc_id`` as a string, so other tools can reproduce it."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``. Note that ``ids`` is evaluated twice."""
    return _join_ids(documents, ids, "left_semi")


def apply_keep_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents rejected by ``decisions`` (doc_id, kept), and deduplicate those with multiple decision rows."""
    decisions_by_id = summarize(
        decisions, "doc_id", kept="any(kept)", copies="count(*)"
    )
    affected_ids = checkpoint(decisions_by_id.filter("NOT kept OR copies > 1"))
    unaffected_docs = _join_ids(documents, affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(documents, duplicate_ids).dropDuplicates(["doc_id"])
    )


def _join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents to ids packed into 64-bit bitmaps. Text is shuffled only if there are too many to broadcast."""
    word_index = "shiftright(bigint(doc_id), 6)"
    bit_mask = "shiftleft(1L, int(bigint(doc_id) & 63))"
    bitmaps = summarize(ids, f"{word_index} AS word", bits=f"bit_or({bit_mask})").alias(
        "listed"
    )
    if bitmaps.count() <= joins.MAX_BROADCAST_KEYS:
        bitmaps = F.broadcast(bitmaps)
    return documents.join(
        bitmaps,
        F.expr(f"{word_index} = listed.word AND listed.bits & {bit_mask} != 0"),
        how,
    )
