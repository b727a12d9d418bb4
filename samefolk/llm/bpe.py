"""Byte-level BPE encoding and decoding using a trie traversal.

Dropping the last token of an encoding leaves the encoding of the shorter text (Berglund and van der Merwe 2023). It is
therefore enough to store the last token of each prefix: the unique token that ends there and is compatible with the
last token of the preceding text. The distinct words of a batch are inserted into a trie, and a depth-first traversal
propagates these last tokens, so a shared prefix is encoded only once.
"""

import json
import re
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from math import inf
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from samefolk.llm.tokenizing import Encoder, TokenIds, Vocabulary
from samefolk.llm.workers import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    prepare_workers,
    spans,
)

_CACHE_SIZE = 2**17
_IDS_PER_CHUNK = 500_000

# Byte-level vocabularies map these bytes to the code point of the same value, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)).difference(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {
    chr(code): byte
    for code, byte in (
        *zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES),
        *enumerate(_NON_PRINTABLE_BYTES, 0x100),
    )
}


def encode(
    documents: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize each document and return ``doc_id`` and ``ids``. Null text yields an empty array.

    Rows with a null or duplicate ``doc_id`` are preserved. If ``decode_again`` is set, the token ids are also decoded
    into a ``decoded`` column in the same pass.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codec = TrieCodec.shared(vocabulary)
            ids = codec.encode(batch["text"])
            id_lists = pa.ListArray.from_arrays(
                ids.offsets.astype(np.int32), ids.values.view(np.int32)
            )
            columns = {"doc_id": batch["doc_id"], "ids": id_lists}
            yield pa.record_batch(
                columns | {"decoded": codec.decode(ids)} if decode_again else columns
            )

    prepare_workers(documents.sparkSession)
    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded STRING" if decode_again else ""
    )
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (doc_id, ids) row and return ``doc_id`` and ``text``.

    Special tokens are included, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
            ids = TokenIds(
                batch["ids"].flatten().fill_null(-1).to_numpy().view(np.uint32),
                sizes_to_offsets(sizes),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": TrieCodec.shared(vocabulary).decode(ids),
                }
            )

    prepare_workers(encoded.sparkSession)
    rows = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(ids AS ARRAY<INT>) AS ids"
    )
    return rows.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")


class MergeTable:
    """BPE merge rules, indexed for finding the last token of a prefix."""

    def __init__(self, ids: Mapping[str, int], merges: Iterable[Sequence[str]]) -> None:
        self._lengths = {token_id: len(token) for token, token_id in ids.items()}
        # Track the tokens that encoding can produce, each with the (rank, left, right) of the merge that creates it.
        self._tokens = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        self._origins = dict.fromkeys(self._tokens.values(), (-1, None, None))
        self._ranks: dict[tuple[int, int], int] = {}
        seen_tokens = set(self._tokens)
        for rank, (left, right) in enumerate(merges):
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} comes before the merges that make them."
                )
            seen_tokens.add(left + right)
            if (
                left in self._tokens
                and right in self._tokens
                and self._may_follow(ids[left], ids[right])
            ):
                token_id = self._tokens[left + right] = ids[left + right]
                self._origins[token_id] = (rank, ids[left], ids[right])
                self._ranks[ids[left], ids[right]] = rank
        self._beginnings = {
            token[:end] for token in self._tokens for end in range(len(token) + 1)
        }
        self._may_follow = lru_cache(_CACHE_SIZE)(self._may_follow)
        self._endings = lru_cache(_CACHE_SIZE)(self._endings)

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each distinct word."""
        get_endings = self._endings
        may_follow = self._may_follow
        lengths = self._lengths
        # last_tokens[n] is the last token in the encoding of the first n symbols on the path from the root.
        encodings, last_tokens = {}, [None]
        stack = [(build_trie(words), 0, "")]
        while stack:
            node, depth, tail = stack.pop()
            del last_tokens[depth + 1 :]
            for symbol in node.symbols:
                depth += 1
                tail, candidates = get_endings(tail + symbol)
                for token_id, length in candidates:
                    if length == depth or may_follow(
                        last_tokens[depth - length], token_id
                    ):
                        break
                last_tokens.append(token_id)
            for child in node.children.values():
                stack.append((child, depth, tail))
            if node.word is not None:
                ids = []
                while depth:
                    ids.append(last_tokens[depth])
                    depth -= lengths[ids[-1]]
                encodings[node.word] = ids[::-1]
        return encodings

    def _endings(self, tail: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Return the longest suffix of ``tail`` that is a token prefix, and the tokens it ends with, longest first."""
        while tail not in self._beginnings:
            tail = tail[1:]
        suffixes = (tail[start:] for start in range(len(tail)))
        return tail, tuple(
            (self._tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to exactly those tokens.

        Their merges are undone in reverse order. At no step may the pair spanning the token boundary take priority
        over the next merge. Ties go to the leftmost merge.
        """
        next_rank = inf
        while self._ranks.get((left, right), inf) >= next_rank:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, next_rank = inner_left, left_rank
            elif right_rank >= 0:
                right, next_rank = inner_right, right_rank + 1
            else:
                return True
        return False


class TrieNode:
    """A trie node with its edge label (``symbols``), ``children`` keyed by first symbol, and any ``word`` ending here."""

    __slots__ = ("symbols", "children", "word")

    def __init__(self, symbols: str, children: dict[str, "TrieNode"]) -> None:
        self.symbols = symbols
        self.children = children
        self.word = None


def build_trie(words: Iterable[str]) -> TrieNode:
    """Build a path-compressed (radix) trie, so that a very long word costs no more memory than its text."""
    root = TrieNode("", {})
    for word in words:
        node, depth = root, 0
        while depth < len(word):
            siblings, symbol = node.children, word[depth]
            node = siblings.get(symbol)
            if node is None:
                node = siblings[symbol] = TrieNode(word[depth:], {})
            elif not word.startswith(node.symbols, depth):
                prefix = commonprefix(
                    (node.symbols, word[depth : depth + len(node.symbols)])
                )
                node.symbols = node.symbols[len(prefix) :]
                node = siblings[symbol] = TrieNode(prefix, {node.symbols[0]: node})
            depth += len(node.symbols)
        node.word = word
    return root


class TrieCodec(Encoder):
    """A BPE codec that pre-tokenizes text according to the vocabulary file and applies merges by trie traversal."""

    # The new words of a chunk share one trie, so larger chunks reuse more prefixes.
    chunk_bytes = 3_000_000

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary)
        definition = json.loads(vocabulary.definition)
        model = definition["model"]
        ids = self.tokenizer.get_vocab()
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_byte_level = (definition["decoder"] or {}).get(
            "type"
        ) == "ByteLevel" and _CHAR_TO_BYTE.keys() <= ids.keys()
        has_token_flags = any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
        if (
            model["type"] != "BPE"
            or not is_byte_level
            or has_token_flags
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError(
                "Only plain byte-level BPE vocabularies with plain added tokens are supported."
            )
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(model["vocab"], merge_pairs)

        added_tokens = (
            token
            for token in definition["added_tokens"]
            if not (token["special"] and vocabulary.special_as_text)
        )
        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added_ids, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})").split

        id_to_token = {token_id: token for token, token_id in ids.items()}
        # All unknown ids map to an empty sentinel entry after the last id.
        token_bytes = [
            _to_bytes(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 2)
        ]
        self._bytes = pa.array(token_bytes, pa.large_binary())

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """Return the packed token ids of each segment, using one trie for all their words."""
        segment_parts = [self._words_and_added_ids(segment) for segment in segments]
        encodings = self._merges.encode_words(
            part for parts in segment_parts for part in parts if isinstance(part, str)
        )
        encodings |= {token_id: [token_id] for token_id in self._added_ids.values()}
        return [
            array(
                "I", [token_id for part in parts for token_id in encodings[part]]
            ).tobytes()
            for parts in segment_parts
        ]

    def decode(self, ids: TokenIds) -> pa.Array:
        """Decode each row of token ids to text."""
        texts = []
        for chunk in spans(np.diff(ids.offsets), _IDS_PER_CHUNK):
            offsets = ids.offsets[chunk.start : chunk.stop + 1]
            clipped_ids = np.minimum(
                ids.values[offsets[0] : offsets[-1]], len(self._bytes) - 1
            )
            data, byte_offsets = flatten_bytes(self._bytes.take(clipped_ids))
            rows = binary_array(data, byte_offsets[offsets - offsets[0]])
            texts += [raw.decode(errors="replace") for raw in rows.to_pylist()]
        return pa.array(texts, pa.string())

    def _words_and_added_ids(self, segment: str) -> list[str | int]:
        first, *rest = self._around_added(segment)
        parts = self.words(first)
        for added_token, following_text in zip(rest[::2], rest[1::2]):
            parts += [self._added_ids[added_token], *self.words(following_text)]
        return parts


def _to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
