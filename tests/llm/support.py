"""Edge-case documents and reference implementations of the operators. All test text is synthetic."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from samefolk.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "12 345 !!",
    "Same text.",
    "Same text.",
    "same text.",
    "Same text. ",
    "Renée",
    "Rene\N{COMBINING ACUTE ACCENT}e",
    "it's  two\N{NO-BREAK SPACE} spaces\r\n\n  and <|endoftext|> more<|startoftext|>",
    "日本語のテキスト 🙂🙂 \x00 ΟΔΟΣ İ",
    "x" * 30_000,
    " ".join(f"word{i % 997}" for i in range(60_000)),
]

# Includes the minimum and maximum BIGINT IDs, a duplicate row, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-(2**63), "lowest"),
    (2**63 - 1, "Same text."),
    *[(77, "twice")] * 2,
    (None, "who"),
]
ROWS_WITH_IDS = [
    (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_key_hash _part call class_id cohort copies digest directory file fingerprint ids kept leader length license "
    "own pool quality score shard site start target vector verdict"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id BIGINT, text STRING")
    )


def prose(seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def library_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Hamming distance."""
    cluster_ids = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in cluster_ids else [root_id]
        cluster_ids.setdefault(root_id, root_id)
        while stack:
            fingerprint = fingerprints[stack.pop()]
            for other_id, other_fingerprint in fingerprints.items():
                if (
                    other_id not in cluster_ids
                    and ((fingerprint ^ other_fingerprint) % 2**64).bit_count()
                    <= max_distance
                ):
                    cluster_ids[other_id] = root_id
                    stack.append(other_id)
    return cluster_ids
