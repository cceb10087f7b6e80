"""BPE encoding and decoding with a pretrained vocabulary that uses end-of-word suffixes and drops whitespace.

Each task buffers its partition's texts in blocks of up to ``BLOCK_BYTES`` and deduplicates their words. A
:class:`~revpulse.llm.pair_index.PairIndex` applies the merges to all distinct words at once, so each merge rank runs
once per block rather than once per word. The token ids are then mapped back to every occurrence of each word.

Only the vocabulary is broadcast, and there is no shuffle.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from revpulse.errors import ConfigurationError
from revpulse.llm.batches import map_chained, map_text_blocks, map_values
from revpulse.llm.pair_index import MergeRules, PairIndex
from revpulse.llm.ragged import as_bytes, as_lists, sizes_to_offsets
from revpulse.llm.unicode_rules import SplitPattern, composed, lower_cased

VOCABULARY_FILE = "word_bpe_49k.json"

# Maximum size of the broadcast vocabulary.
MAX_VOCABULARY_BYTES = 64 << 20

# Bytes of text per pair index. Limits task memory and does not affect the token ids.
BLOCK_BYTES = 8 << 20

# Unsupported tokenizer options, which must be disabled.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_BYTE_LEVEL_OPTIONS = ("add_prefix_space", "use_regex")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_NORMALISERS = {"NFC": composed, "Lowercase": lower_cased}
_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Bytes that map to the same code point in the byte-level alphabet. The rest map to U+0100 and up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Words never contain whitespace, so these are safe as the run delimiter and the special-token prefix.
_RUN_END = "\n"
_SPECIAL = " "


class WordTokenizer:
    """A tokenizer built from the ``tokenizers`` library's JSON format. Unsupported settings are rejected."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        _require(
            model["type"] == "BPE" and not any(map(model.get, _MODEL_OPTIONS)),
            "a plain BPE model",
        )
        _require(config.get("decoder") is None, "no decoder")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._normalisers = _normalisers(config.get("normalizer"))
        self._pattern = SplitPattern(
            f"{_word_pattern(config.get('pre_tokenizer'))}|{_RUN_END}"
        )
        _require(
            self._pattern.split(pa.array(["a b"])) == [["a", "b"]],
            "a split pattern that drops white space",
        )

        alphabet = _byte_level_alphabet()
        byte_ids = [
            [vocabulary.get(char + ending, -1) for char in alphabet]
            for ending in ("", suffix)
        ]
        self._inner_ids, self._final_ids = np.array(byte_ids, np.int32)
        _require(
            np.min(byte_ids) >= 0,
            "a token for every byte, inside a word and at its end",
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            np.array(
                [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
            )
        )

        self._special_ids = _special_ids(config.get("added_tokens", []))
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "WordTokenizer":
        """Load a tokenizer from ``path``, which defaults to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "pass the path of a vocabulary file or set TOKENIZER_DIR"
            )
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ConfigurationError(f"{file} is too large to broadcast")
        return cls(json.loads(file.read_bytes()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct run of non-whitespace characters is encoded once."""
        runs = pc.ascii_split_whitespace(texts)
        dict_encoded = runs.values.dictionary_encode()
        return _concat_lists(
            self._encode_runs(dict_encoded.dictionary).take(dict_encoded.indices),
            runs.offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Convert each list of ids to space-separated vocabulary tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten()
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(as_lists(tokens, np.diff(offsets)), " "),
            None,
        )

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        (joined,) = pc.binary_join(as_lists(runs, [len(runs)]), _RUN_END).to_pylist()
        words = pa.array(self._words_of(_RUN_END + joined + _RUN_END), pa.string())
        run_ends = pc.indices_nonzero(pc.equal(words, _RUN_END))
        reserved = {
            _RUN_END: [],
            **{
                _SPECIAL + token: [token_id]
                for token, token_id in self._special_ids.items()
            },
        }
        dict_encoded = pa.concat_arrays(
            [pa.array(list(reserved)), words]
        ).dictionary_encode()
        merged = self._merge(dict_encoded.dictionary[len(reserved) :])
        ids = pa.concat_arrays([pa.array(list(reserved.values()), merged.type), merged])
        return _concat_lists(ids.take(dict_encoded.indices[len(reserved) :]), run_ends)

    def _words_of(self, text: str) -> list[str]:
        """Pre-tokenize the text: extract special tokens first, then normalise and split the rest."""
        parts = self._special_token.split(text)
        segments = parts[::2]
        for normalise in self._normalisers:
            segments = list(map(normalise, segments))
        words, *remaining = self._pattern.split(pa.array(segments, pa.string()))
        for special_token, segment_words in zip(parts[1::2], remaining, strict=True):
            words += [_SPECIAL + special_token, *segment_words]
        return words

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, sizes = as_bytes(words)
        symbols = self._inner_ids[data]
        last_indices = np.cumsum(sizes) - 1
        symbols[last_indices] = self._final_ids[data[last_indices]]
        return as_lists(*PairIndex(symbols, sizes, self._rules).merge_all())


def encode_words(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``token_ids``, encoding the full text. Special tokens in the text are encoded, but none are inserted.

    Null, empty and whitespace-only texts produce no ids. When identical pairs overlap, the leftmost is merged.
    Texts and words are never truncated or split across blocks; one larger than ``block_bytes`` uses up to 100 bytes of
    memory per input byte. All rows are preserved, including duplicates, and empty input gives empty output. Other
    columns are preserved, but an existing ``token_ids`` column is overwritten.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return docs.withColumn("token_ids", _token_ids(text_col, tokenizer_bc, block_bytes))


def decode_words(
    docs: DataFrame, tokenizer: WordTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the space-separated vocabulary tokens for the ids.

    A null list decodes to null and an empty list to an empty string; null and unknown ids are skipped. Rows and other
    columns are preserved as in :func:`encode_words`.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return docs.withColumn(
        "decoded",
        map_values(col(ids_col), lambda ids: tokenizer_bc.value.decode(ids), "string"),
    )


def round_trip(
    text: Column | str, tokenizer: WordTokenizer, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Return a struct of ``token_ids`` (see :func:`encode_words`) and ``decoded`` (see :func:`decode_words`).

    Both are computed in one worker, so :func:`~revpulse.llm.batches.map_chained` can reduce them before serialization.
    """
    tokenizer_bc = SparkSession.active().sparkContext.broadcast(tokenizer)

    def with_decoded(ids: pa.ListArray) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [ids, tokenizer_bc.value.decode(ids)], ["token_ids", "decoded"]
        )

    return map_chained(
        _token_ids(text, tokenizer_bc, block_bytes),
        with_decoded,
        "token_ids array<int>, decoded string",
    )


def _token_ids(text: Column | str, tokenizer_bc: Broadcast, block_bytes: int) -> Column:
    return map_text_blocks(
        text, lambda texts: tokenizer_bc.value.encode(texts), "array<int>", block_bytes
    )


def _concat_lists(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _byte_level_alphabet() -> list[str]:
    non_printable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _normalisers(normaliser: dict | None) -> list[Callable[[str], str]]:
    steps = normaliser.get("normalizers", [normaliser]) if normaliser else []
    step_types = [step["type"] for step in steps if step != _COLLAPSE_WHITE_SPACE]
    _require(
        set(step_types) <= set(_NORMALISERS),
        "no normalisers but NFC, lower case and collapsed white space",
    )
    return [_NORMALISERS[step_type] for step_type in step_types]


def _word_pattern(pre_tokenizer: dict | None) -> str:
    match (pre_tokenizer or {}).get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel"} as byte_level,
        ] if not any(map(byte_level.get, _BYTE_LEVEL_OPTIONS)):
            return pattern
    raise ConfigurationError(
        "the vocabulary file must have a pattern that matches words, which are read as bytes"
    )


def _special_ids(added_tokens: list[dict]) -> dict[str, int]:
    for token in added_tokens:
        is_literal = token["content"].split() == [token["content"]] and not any(
            map(token.get, _ADDED_TOKEN_OPTIONS)
        )
        _require(
            is_literal,
            "added tokens without white space that are matched as they stand",
        )
    return {token["content"]: token["id"] for token in added_tokens}


def _require(condition: bool, requirement: str) -> None:
    if not condition:
        raise ConfigurationError(f"the vocabulary file must have {requirement}")
