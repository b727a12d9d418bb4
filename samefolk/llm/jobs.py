"""Corpus processing jobs. Each reads full tables from a data directory and returns a report with one row per item.

Token ids are reported as checksums, so that runs or tools can be compared. Use the operators to get the ids themselves.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefolk.functions.text import ascii_lower
from samefolk.llm import bpe
from samefolk.llm.documents import in_fold, read_table
from samefolk.llm.exact_dedup import exact_duplicates
from samefolk.llm.growing_corpus import add_batch
from samefolk.llm.html_extraction import extract_articles
from samefolk.llm.language_id import LanguageModel, train_language_model
from samefolk.llm.licenses import scan_licenses
from samefolk.llm.neighbours import ProjectionIndex
from samefolk.llm.packing import pack
from samefolk.llm.quality import QualityModel, train_quality_model
from samefolk.llm.simhash import near_duplicates
from samefolk.llm.token_files import read_token_files, write_token_files
from samefolk.llm.tokenizing import Vocabulary
from samefolk.operators.frames import create_literal_df
from samefolk.session import new_temp_path
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.versions import get_current_version

# Vocabulary files and end-of-document token ids, for packed sequences and token files respectively.
BYTE_VOCABULARY = "byte_bpe_50k.json"
PACKED_END_ID = 1
WORD_VOCABULARY = "word_bpe_49k.json"
EXPORTED_END_ID = 2

# (held-out fold, number of folds) for each model.
LANGUAGE_HOLDOUT = (0, 5)
QUALITY_HOLDOUT = (1, 3)

EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WHERE doc_id IS NOT NULL
    WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report the size of its exact-duplicate group and which copy is kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def add_to_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the documents with a new text to the corpus in ``<output_dir>/add_to_corpus``, and return them."""
    return add_batch(
        read_table(spark, data_dir, "documents"),
        f"{output_dir or new_temp_path(spark)}/add_to_corpus",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate cluster."""
    clusters = near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = ascii_lower("lpad(hex(fingerprint), 16, '0')")
    return clusters.selectExpr(
        "doc_id", f"{fingerprint_hex} AS fingerprint", "component_id"
    )


def learn_filters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the language and quality models and save them for other jobs to load through ``model_dir``.

    Returns the number of ``entries`` in each ``model``: languages and weighted features respectively.
    """
    documents = read_table(spark, data_dir, "documents")
    language_classifier = language_model(documents)
    quality_classifier = quality_model(documents, data_dir)
    with OutputFolder(spark, output_dir, "learn_filters").publish() as output:
        output.table("language_model", language_classifier.to_table(spark))
        output.table("quality_model", quality_classifier.to_table(spark))
    sizes = {
        "language_model": len(language_classifier.languages),
        "quality_model": len(quality_classifier.features),
    }
    return create_literal_df(spark, sizes.items(), "model STRING, entries INT")


def identify_languages(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, using a saved model or else one trained on four fifths of the documents."""
    documents = read_table(spark, data_dir, "documents")
    saved_model = model_dir and LanguageModel.from_table(
        _load_model_table(spark, model_dir, "language_model")
    )
    predictions = (saved_model or language_model(documents)).identify(documents)
    return predictions.select(
        "doc_id", in_fold(*LANGUAGE_HOLDOUT).alias("held_out"), "lang_pred", "score"
    )


def score_quality(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score each document's quality, using a saved model or else one trained on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    saved_model = model_dir and QualityModel.from_table(
        _load_model_table(spark, model_dir, "quality_model")
    )
    scored = (saved_model or quality_model(documents, data_dir)).score(documents)
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scored.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), "score", predicted
    )


def find_neighbours(
    spark: SparkSession, data_dir: str, *, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is a multiple of ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = ProjectionIndex.build(embeddings).search(
        embeddings.filter(f"vec_id % {query_stride} = 0"), k
    )
    return neighbours.orderBy("query_id", "rank")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_articles(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def find_licenses(
    spark: SparkSession, data_dir: str, *, table: str = "files"
) -> DataFrame:
    """Detect the licence and its origin for each file in a table of ``doc_id``, ``path`` and ``text``."""
    return scan_licenses(read_table(spark, data_dir, table))


def encode_and_decode(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the tokenizer and report checksums of the token ids and decoded text."""
    vocabulary = Vocabulary.load(BYTE_VOCABULARY, tokenizer_dir)
    return bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, decode_again=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each piece."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files to the new directory ``<output_dir>/export_tokens`` and read them back."""
    path = f"{output_dir or new_temp_path(spark)}/export_tokens"
    vocabulary = Vocabulary.load(WORD_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, vocabulary, EXPORTED_END_ID
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_model(documents: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents, excluding the held-out fold."""
    return train_language_model(documents.filter(~in_fold(*LANGUAGE_HOLDOUT)))


def quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents, labels.filter(~in_fold(*QUALITY_HOLDOUT)))


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return each piece with its token ids and their checksum."""
    pieces = pack(
        documents, Vocabulary.load(BYTE_VOCABULARY, tokenizer_dir), PACKED_END_ID
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _load_model_table(
    spark: SparkSession, model_dir: str, table_name: str
) -> DataFrame:
    return read_table(
        spark, get_current_version(spark, model_dir) or model_dir, table_name
    )
