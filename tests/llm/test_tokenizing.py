"""Parity tests for Encoder and TrieCodec against the tokenizers library."""

import json
import random
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from samefolk.llm import bpe, memo
from samefolk.llm.bpe import MergeTable, TrieCodec
from samefolk.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from samefolk.llm.tokenizing import Encoder, TokenIds, Vocabulary
from samefolk.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    library_ids,
    library_tokenizer,
)
from tests.support import collect_sorted_rows

ENCODERS = [
    (Encoder, BYTE_VOCABULARY),
    (Encoder, WORD_VOCABULARY),
    (TrieCodec, BYTE_VOCABULARY),
]
WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
EDGE_CASE_FRAGMENTS = [
    *"aAsé'.,!*7²ßΣİ中🙂<|>",
    " ",
    " ",
    "\n",
    "'ll",
    "<|endoftext|>",
    "\N{COMBINING ACUTE ACCENT}",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.sampled_from(WHITE_SPACE)
    | st.text(max_size=3)
).map("".join)


@cache
def encoder_for(kind: type[Encoder], name: str) -> Encoder:
    return kind(Vocabulary.load(name))


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids = encoder.encode(pa.array(texts, pa.string()))
    return [chunk.tolist() for chunk in np.split(ids.values, ids.offsets[1:])[:-1]]


@pytest.mark.parametrize(("kind", "name"), ENCODERS)
@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_encode_matches_library_for_arbitrary_texts(kind, name, texts):
    assert encode_texts(encoder_for(kind, name), texts) == [
        library_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize(("kind", "name"), ENCODERS)
def test_encode_matches_library_for_edge_cases_with_small_cache(
    kind, name, monkeypatch
):
    monkeypatch.setattr(memo, "MAX_REMEMBERED_BYTES", 100_000)
    encoder = encoder_for(kind, name)
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(
            random.Random(1).choices(3 * EDGE_CASE_FRAGMENTS + WHITE_SPACE, k=30_000)
        ),
    ]
    for _ in range(2):
        assert encoder.cuts_texts and encode_texts(encoder, texts) == [
            library_ids(name, text) for text in texts
        ]


def test_text_is_not_split_when_pre_tokens_span_spaces():
    definition = json.loads(Vocabulary.load(BYTE_VOCABULARY).definition)
    definition["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    encoder = Encoder(Vocabulary(json.dumps(definition)))
    text = "Well, that\nis it...  Done."
    expected = Tokenizer.from_str(json.dumps(definition)).encode(text).ids
    assert not encoder.cuts_texts and encode_texts(encoder, [text]) == [expected]


@pytest.mark.parametrize("kind", [Encoder, TrieCodec])
def test_special_tokens_can_be_encoded_as_plain_text(kind):
    encoder = kind(replace(Vocabulary.load(BYTE_VOCABULARY), special_as_text=True))
    assert encode_texts(encoder, ["<|endoftext|>"]) == [
        [27, 91, 437, 1659, 5239, 91, 29]
    ]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_library_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 30:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    words = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(200)]
    model = BPE(vocab, merges)
    assert MergeTable(vocab, merges).encode_words(words) == {
        word: [t.id for t in model.tokenize(word)] for word in words
    }


def test_shared_prefix_is_traversed_once():
    merge_table = MergeTable({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    assert merge_table.encode_words(["abab", "aba", "abb", "abab"]) == {
        "abab": [2, 2],
        "aba": [2, 0],
        "abb": [2, 1],
    }
    cache_info = merge_table._endings.cache_info()
    assert cache_info.hits + cache_info.misses == 5


def test_decode_matches_library_for_random_ids():
    ids = (
        np.random.default_rng(3)
        .choice([*range(256), *range(50_000, 50_260)], 5_000)
        .astype(np.uint32)
    )
    offsets = np.arange(0, 5_001, 50)
    expected = library_tokenizer(BYTE_VOCABULARY).decode_batch(
        ids.reshape(-1, 50).tolist(), skip_special_tokens=False
    )
    assert (
        encoder_for(TrieCodec, BYTE_VOCABULARY)
        .decode(TokenIds(ids, offsets))
        .to_pylist()
        == expected
    )


def test_trie_codec_rejects_vocabulary_with_end_of_word_suffix():
    with pytest.raises(ValueError, match="plain byte-level"):
        TrieCodec(Vocabulary.load(WORD_VOCABULARY))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encode_decode_round_trip(spark, rows):
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    encoded_df = bpe.encode(create_documents_df(spark, rows), vocabulary)
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(
        (doc_id, library_ids(BYTE_VOCABULARY, text)) for doc_id, text in rows
    )
    assert collect_sorted_rows(
        bpe.decode(encoded_df, vocabulary)
    ) == collect_sorted_rows((doc_id, text or "") for doc_id, text in rows)


def test_null_and_unknown_ids_are_skipped(spark):
    encoded_df = create_literal_df(
        spark,
        [(1, None), (2, [64, None, -5, 99_999, 65])],
        "doc_id BIGINT, ids ARRAY<INT>",
    )
    assert collect_sorted_rows(
        bpe.decode(encoded_df, Vocabulary.load(BYTE_VOCABULARY))
    ) == [(1, ""), (2, "ab")]
