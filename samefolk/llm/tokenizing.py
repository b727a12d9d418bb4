"""Cached tokenization that matches the tokenizers library exactly, at a fraction of its cost on natural text.

A tokenizer splits text into words and encodes each independently. Because words repeat, this module splits texts
into segments at guaranteed word boundaries and caches the token IDs of each distinct segment per worker.
"""

import os
import re
from array import array
from dataclasses import dataclass, field
from itertools import product
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from samefolk.llm.memo import DirectMappedCache
from samefolk.llm.workers import (
    binary_array,
    flatten_bytes,
    get_or_create_cached,
    sizes_to_offsets,
    iter_text_chunks,
)

# Triples of these pieces cover every type of segment boundary next to every character class.
_PROBE_PIECES = (
    *"aß7中 \n.!",
    "Zé",
    "'s",
    "\N{NO-BREAK SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
)

# The Latin, Greek and Cyrillic letters lie below this code point.
_END_OF_PLAIN_LETTERS = 0x530

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer's JSON file, serialized with the job so executors do not need the file.

    special_as_text: whether special token strings in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    special_as_text: bool = False

    @classmethod
    def load(
        cls, file_name: str, folder: str | None = None, special_as_text: bool = False
    ) -> Self:
        """Load ``file_name`` from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), file_name).read_text(
                "utf-8"
            ),
            special_as_text,
        )


class TokenIds(NamedTuple):
    """Concatenated token IDs of several texts. ``offsets`` holds each text's start, followed by the total length."""

    values: np.ndarray
    offsets: np.ndarray

    def ended_with(self, eos_token_id: int) -> Self:
        """Return a copy with ``eos_token_id`` appended to each text."""
        return TokenIds(
            np.insert(self.values, self.offsets[1:], eos_token_id),
            self.offsets + np.arange(len(self.offsets)),
        )


class Encoder:
    """Encodes text without added special tokens, truncation or padding.

    Segmentation is first validated on a probe text. If it changes the tokenizer's word splits, the encoder falls back
    to encoding whole texts.
    """

    # Process text in chunks that fit in the CPU cache.
    chunk_bytes = 300_000

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = vocabulary.special_as_text
        self._ids_of = DirectMappedCache(
            lambda segments: self.encode_segments(
                [raw.decode(errors="replace") for raw in segments]
            )
        )
        self._spellings = self._plain_spellings()
        self._is_plain = re.compile(
            f" ?[a{''.join(chr(code) for code in self._spellings if code > 0x20)}]+"
        ).fullmatch
        self.cuts_texts = True
        self.cuts_texts = self._cutting_keeps_words()

    @classmethod
    def shared(cls, vocabulary: Vocabulary) -> Self:
        """Return this worker's shared encoder, whose cache is reused across tasks."""
        return get_or_create_cached(cls, vocabulary)

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token IDs of each text. Null texts produce no tokens."""
        values = [np.empty(0, np.uint32)]
        sizes = [np.empty(0, np.int64)]
        for chunk in iter_text_chunks(texts, self.chunk_bytes):
            segments, segment_offsets = self._cut(texts[chunk])
            id_bytes, byte_offsets = flatten_bytes(self._ids_of(segments))
            values.append(id_bytes.view(np.uint32))
            sizes.append(np.diff(byte_offsets[segment_offsets]) // 4)
        return TokenIds(np.concatenate(values), sizes_to_offsets(np.concatenate(sizes)))

    def words(self, segment: str) -> list[str]:
        """Normalize and pre-tokenize a segment without special tokens into words in the vocabulary's representation."""
        if self.cuts_texts and self._is_plain(segment):
            return [segment.translate(self._spellings)]
        return self._split(segment)

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """Encode uncached segments as packed 32-bit token IDs. Plain words are passed directly to the model."""
        encode = self.tokenizer.encode
        tokenize = self.tokenizer.model.tokenize
        ids_per_segment = (
            (
                [token.id for token in tokenize(segment.translate(self._spellings))]
                if self.cuts_texts and self._is_plain(segment)
                else encode(segment, add_special_tokens=False).ids
            )
            for segment in segments
        )
        return [array("I", token_ids).tobytes() for token_ids in ids_per_segment]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments and return them with the index of each text's first segment.

        A segment starts at a space or newline after a visible character, at an ASCII letter after such a newline,
        and at punctuation after a Latin-1 letter.
        """
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_texts:
            before_prev = data[:-2]
            prev = data[1:-1]
            current = data[2:]
            after_visible = (prev > 0x20) & (
                (prev < 0x80) | ~_is_in(before_prev, _WIDE_SPACE_BYTES)
            )
            after_letter = _is_ascii_letter(prev) | (
                (before_prev == 0xC3) & ~_is_in(prev, "×÷".encode())
            )
            at_space, at_punct = after_visible & _is_in(
                current, b" \n"
            ), after_letter & _is_in(current, b"!#$%&*,.:;?")
            is_boundary[2:-1] = at_space | at_punct
            is_boundary[3:-1] |= (
                at_space[:-1]
                & (current[:-1] == ord("\n"))
                & _is_ascii_letter(current[1:])
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)

    def _split(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _plain_spellings(self) -> dict[int, str]:
        """Map the leading space, and each letter that does not split a word, to its pre-tokenized form."""
        translation_table = {ord(" "): "".join(self._split(" a")).removesuffix("a")}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_PLAIN_LETTERS))):
            if len(words := self._split(f"a{letter}a")) == 1:
                translation_table[ord(letter)] = words[0][1:-1]
        return translation_table

    def _cutting_keeps_words(self) -> bool:
        def split_segments(text: str) -> list[str]:
            return [
                segment.decode()
                for segment in self._cut(pa.array([text]))[0].to_pylist()
            ]

        for token in self.tokenizer.get_added_tokens_decoder().values():
            is_context_sensitive = token.lstrip or token.rstrip or token.single_word
            if (
                is_context_sensitive
                or self._is_plain(token.content)
                or len(split_segments(f"  {token.content}")) > 1
            ):
                return False
        probe = "".join(map("".join, product(_PROBE_PIECES, repeat=3)))
        return [
            word for segment in split_segments(probe) for word in self.words(segment)
        ] == self._split(probe)


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def _is_in(data: np.ndarray, byte_values: bytes | tuple[int, ...]) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for byte in byte_values:
        mask |= data == byte
    return mask
