"""Pipeline from raw documents to packed training sequences: filter by quality and language, deduplicate, and pack.

Each stage takes a session, the previous stage's output, and the data directory. Every stage except the last returns
a subset of its input rows with the schema unchanged. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from samefolk.llm import jobs
from samefolk.llm.documents import read_table
from samefolk.llm.exact_dedup import drop_exact_duplicates
from samefolk.llm.simhash import drop_near_duplicates
from samefolk.session import new_temp_path
from samefolk.sources.files import create_text_file, exists
from samefolk.sources.formats import fingerprint_files
from samefolk.sources.versions import get_current_version, new_version


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the ``labels`` table. Without labels, keep all."""
    return jobs.quality_model(docs, sf_dir).keep_good(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang`` better than chance.

    This rejects unseen scripts. Unseen languages and gibberish in a known script usually pass the filter.
    """
    return jobs.language_model(docs).keep_identified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null is treated as empty text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into one row per chunk, with its sequence position and token ids. Null text counts as empty."""
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("language_id", filter_by_language),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result as a version of ``<output_dir>/<stage>``.

    A stage is skipped if its latest version was built from the same input files, so an interrupted run resumes where
    it stopped. ``output_dir`` defaults to a new path in the cluster's shared temporary directory.
    """
    base_dir = output_dir or new_temp_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = fingerprint_files(
        spark, [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels")]
    )
    for name, stage in STAGES:
        version = get_current_version(spark, f"{base_dir}/{name}")
        if not (version and exists(spark, f"{version}/_INPUT_{fingerprint}")):
            with new_version(spark, f"{base_dir}/{name}") as version:
                stage(spark, docs, sf_dir).write.parquet(f"{version}/{name}.parquet")
                create_text_file(spark, f"{version}/_INPUT_{fingerprint}", "")
        docs = read_table(spark, version, name)
    return docs
