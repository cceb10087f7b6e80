"""Tests for byte-level BPE, using tiktoken as the reference, and for its perfect hash."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from revpulse.errors import ConfigurationError
from revpulse.llm import queries
from revpulse.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_ids, encode_texts
from revpulse.llm.perfect_hash import PerfectHash
from revpulse.llm.unicode_rules import SplitPattern
from tests.llm.corpus import ALL_UNICODE_CHARACTERS, column, documents, read_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@given(st.sets(st.binary(max_size=6), min_size=1, max_size=200))
@settings(deadline=None)
def test_hash_is_perfect_and_minimal(keys):
    assert sorted(PerfectHash(list(keys)).slots(list(keys))) == list(range(len(keys)))


@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs"])
            | st.sampled_from("ab' s\n\t\x1c\x85\xa01")
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids[1:]).to_pylist() == [
        text.encode() for text in texts[1:]
    ]


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken(pattern):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    (matches,) = SplitPattern(pattern).split(pa.array([ALL_UNICODE_CHARACTERS]))
    assert "".join(matches).encode() == bytes(
        reference.encode_ordinary(ALL_UNICODE_CHARACTERS)
    )


def test_letter_from_newer_unicode_version_matches_tiktoken(tokenizer, expected_ids):
    assert tokenizer.encode(pa.array(["a\u0558's x"])).to_pylist() == [
        expected_ids("a\u0558's x")
    ]


def test_corpus_matches_tiktoken_and_round_trips(spark, medium, expected_ids):
    rows = (
        queries.token_round_trip(spark, medium).toArrow().sort_by("doc_id").to_pylist()
    )
    for document, row in zip(read_rows(medium, "documents"), rows, strict=True):
        ids = expected_ids(document["text"])
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(document["text"].encode()).hexdigest()
        )


def test_handles_long_pre_tokens_merge_ties_and_null_texts(
    spark, tokenizer, expected_ids
):
    texts = [
        "a" * 30_001,
        "".join(random.Random(0).choices("abcdeé", k=30_000)),
        "<|endoftext|>",
        "",
        None,
    ]
    result = decode_ids(encode_texts(documents(spark, texts), tokenizer), tokenizer)
    assert column(result, "token_ids") == [expected_ids(text or "") for text in texts]
    assert column(result, "decoded") == [(text or "").encode() for text in texts]


def test_invalid_ids_decode_to_null(spark, tokenizer):
    rows = enumerate([[64], None, [64, None], [-1], [len(tokenizer.ranks)], []])
    ids = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert column(decode_ids(ids, tokenizer), "decoded") == [
        b"a",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ConfigurationError):
        Tokenizer({b"a": 0})
