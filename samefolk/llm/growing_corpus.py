"""An append-only corpus that deduplicates each batch on ingestion.

Each batch with new texts is written as one version in the corpus directory, holding its new documents and the filters
and digest index used to deduplicate later batches. Versions are immutable and visible only once complete, so ingestion
is idempotent: an interrupted or redelivered batch can safely be added again. Concurrent writers are not supported.
"""

from pyspark.sql import DataFrame, SparkSession

from samefolk.llm.documents import apply_keep_decisions, read_table
from samefolk.llm.exact_dedup import Snapshot, assign_duplicate_classes
from samefolk.session import checkpoint
from samefolk.sources.versions import iter_complete_versions, new_version


def add_batch(batch: DataFrame, corpus_dir: str) -> DataFrame:
    """Append the documents in ``batch`` whose text is not yet in the corpus, and return them with all their columns.

    Existing documents are never replaced, regardless of id. Among duplicates within the batch, one row with the
    largest id is added. Null text is treated as empty, and rows with a null id are dropped. No version is created if
    the batch has no new texts.
    """
    spark = batch.sparkSession
    snapshots = [
        Snapshot.open(read_table(spark, path, "documents"), path)
        for path in iter_complete_versions(spark, corpus_dir)
    ]
    classes = checkpoint(assign_duplicate_classes(batch, snapshots))
    decisions = classes.selectExpr("doc_id", "is_new AND doc_id = class_id AS kept")
    if decisions.filter("kept").isEmpty():
        return batch.limit(0)
    with new_version(spark, corpus_dir) as version_dir:
        apply_keep_decisions(
            batch.filter("doc_id IS NOT NULL"), decisions
        ).write.parquet(f"{version_dir}/documents.parquet")
        snapshot = Snapshot.seal(
            read_table(spark, version_dir, "documents"), classes, version_dir
        )
    return snapshot.documents


def read_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents of all batches, merging schemas and filling missing columns with null.

    Raises ``FileNotFoundError`` if nothing has been added yet.
    """
    paths = [
        f"{version_dir}/documents.parquet"
        for version_dir in iter_complete_versions(spark, corpus_dir)
    ]
    if not paths:
        raise FileNotFoundError(f"There is no corpus in {corpus_dir}.")
    return spark.read.parquet(*paths, mergeSchema=True)
