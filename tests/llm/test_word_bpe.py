"""Tests comparing end-of-word BPE with the tokenizers library, and its pair index with sequential merging."""

import hashlib
import json
import os
import random
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from revpulse.errors import ConfigurationError
from revpulse.llm import queries
from revpulse.llm.pair_index import MergeRules, PairIndex
from revpulse.llm.ragged import as_lists
from revpulse.llm.unicode_rules import SplitPattern, composed, lower_cased
from revpulse.llm.word_bpe import (
    VOCABULARY_FILE,
    WordTokenizer,
    decode_words,
    encode_words,
)
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    ALL_UNICODE_CHARACTERS,
    column,
    documents,
    prose,
    read_rows,
    write_corpus,
)

SPECIAL_TOKENS = ["<|startoftext|>", "<|endoftext|>"]
FRAGMENTS = [
    *"aAeE'' \n\t\x1c\x85\xa01Σİ!\u0301\u0338",
    "'s",
    "'LL",
    *SPECIAL_TOKENS,
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def vocabulary_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def tokenizer() -> WordTokenizer:
    return WordTokenizer.load()


@pytest.fixture(scope="module")
def expected(vocabulary_file):
    """Return a function that computes token IDs and decoded text with the reference tokenizer."""
    reference = tokenizers.Tokenizer.from_file(str(vocabulary_file))

    def round_trip(text: str | None) -> tuple[list[int], str]:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        return ids, reference.decode(ids, skip_special_tokens=False)

    return round_trip


def apply_merges_sequentially(
    word: list[int], rules: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], rules[rank][2], *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(20))
def test_pair_index_matches_sequential_merges(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < seed:
        pairs.setdefault(tuple(rng.choices(range(2 + len(pairs)), k=2)), 2 + len(pairs))
    rules = [(*pair, merged) for pair, merged in pairs.items()]
    words = [rng.choices([0, 0, 0, 1], k=rng.randrange(30)) for _ in range(100)]
    index = PairIndex(
        np.array(sum(words, [])),
        np.array(list(map(len, words))),
        MergeRules(np.array(rules)),
    )
    assert as_lists(*index.merge_all()).to_pylist() == [
        apply_merges_sequentially(word, rules) for word in words
    ]


@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"])
        ).map("".join)
    )
)
@settings(deadline=None, max_examples=300)
def test_encode_and_decode_match_reference_on_arbitrary_texts(
    tokenizer, expected, texts
):
    ids = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())) == list(
        map(expected, texts)
    )


def test_unicode_normalisation_and_character_classes_match_reference():
    assert lower_cased(
        ALL_UNICODE_CHARACTERS
    ) == tokenizers.normalizers.Lowercase().normalize_str(ALL_UNICODE_CHARACTERS)
    combining_sequences = "".join(
        f"a\u0345{mark}\u0334\u0301"
        for mark in ALL_UNICODE_CHARACTERS
        if unicodedata.combining(mark)
    )
    for text in (
        ALL_UNICODE_CHARACTERS,
        unicodedata.normalize("NFD", " ".join(ALL_UNICODE_CHARACTERS)),
        combining_sequences,
    ):
        assert composed(text) == tokenizers.normalizers.NFC().normalize_str(text)
    for pattern in (r"\p{L}+", r"\p{N}+", r"\s+"):
        reference = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        matches = [
            match for match, _ in reference.pre_tokenize_str(ALL_UNICODE_CHARACTERS)
        ]
        assert SplitPattern(pattern).split(pa.array([ALL_UNICODE_CHARACTERS])) == [
            matches
        ]


def test_round_trip_matches_reference_on_corpus_and_null_texts(
    spark, configure, medium, tmp_path, expected
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    texts = [
        None,
        "",
        *(document["text"] for document in read_rows(medium, "documents")),
    ]
    digests_df = queries.word_token_round_trip(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert get_physical_plan(digests_df).count("EvalPython") == 1
    for text, row in zip(
        texts, digests_df.toArrow().sort_by("doc_id").to_pylist(), strict=True
    ):
        ids, decoded = expected(text)
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize("block_bytes", [1, 3000, 1 << 30])
def test_handles_long_words_ties_and_null_texts_at_any_block_size(
    spark, configure, tokenizer, expected, block_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    long_texts = [
        "a" * 300_001,
        "".join(random.Random(0).choices("abcdeé", k=100_000)),
        prose(0, 50_000),
    ]
    texts = [
        *long_texts,
        "<|endoftext|>",
        "",
        " \n",
        None,
        *(prose(seed, 100) for seed in range(20)),
    ]
    result_df = decode_words(
        encode_words(documents(spark, texts), tokenizer, block_bytes=block_bytes),
        tokenizer,
    )
    rows = result_df.toArrow().sort_by("doc_id").to_pylist()
    assert [(row["token_ids"], row["decoded"]) for row in rows] == list(
        map(expected, texts)
    )


def test_decode_skips_invalid_token_ids(spark, tokenizer):
    id_lists = [[64, 320], None, [None, 64, -1, 10**6, 320], []]
    ids_df = spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>")
    assert column(decode_words(ids_df, tokenizer, "ids"), "decoded") == [
        "a a</w>",
        None,
        "a a</w>",
        "",
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["model"].update(dropout=0.1),
        lambda config: config["model"]["merges"].reverse(),
        lambda config: config["model"]["merges"].append(config["model"]["merges"][-1]),
        lambda config: config["model"]["vocab"].pop("!"),
        lambda config: config["added_tokens"][0].update(lstrip=True),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0]["pattern"].update(
            Regex=r" ?\S+"
        ),
        lambda config: config.update(normalizer={"type": "NFKC"}),
        lambda config: config.update(pre_tokenizer={"type": "Whitespace"}),
        lambda config: config.update(decoder={"type": "ByteLevel"}),
    ],
)
def test_rejects_unsupported_tokenizer_config(vocabulary_file, change):
    config = json.loads(vocabulary_file.read_bytes())
    change(config)
    with pytest.raises(ConfigurationError):
        WordTokenizer(config)
