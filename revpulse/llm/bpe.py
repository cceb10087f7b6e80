"""Byte-level BPE encoding and decoding with a given vocabulary.

A regex splits each text into pre-tokens. Pre-tokens that are already in the vocabulary are looked up with a minimal
perfect hash. The rest are merged from single bytes: a min-heap yields the lowest-ranked adjacent pair, and a linked
list of segments makes each merge constant time, so even a multi-megabyte pre-token is encoded in ``O(n log n)``.

Only the vocabulary is broadcast, and there is no shuffle.
"""

import base64
import heapq
import os
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from revpulse.errors import ConfigurationError
from revpulse.llm.batches import map_texts, map_values
from revpulse.llm.perfect_hash import PerfectHash
from revpulse.llm.ragged import as_lists, sizes_to_offsets
from revpulse.llm.unicode_rules import SplitPattern

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

# Size limit for the broadcast vocabulary.
MAX_RANK_FILE_BYTES = 64 << 20

# Each worker caches the merge results for up to this many short pre-tokens.
_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHE_KEY_BYTES = 32
_SLICE_BYTES = 1 << 20


class Tokenizer:
    """Byte-level BPE tokenizer defined by a vocabulary and a split pattern. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigurationError(
                "a byte-level vocabulary must hold all 256 single bytes"
            )
        self.ranks = ranks
        self.pattern = SplitPattern(pattern)
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.index = PerfectHash(list(ranks))
        self.rank_in_slot = np.empty(len(ranks), np.int32)
        self.rank_in_slot[self.index.slots(list(ranks))] = list(ranks.values())
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                "pass the path of a rank file or set TOKENIZER_DIR"
            )
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        if file.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ConfigurationError(f"{file} is too large to broadcast")
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pre-token only once."""
        splits = self.pattern.split(texts)
        pre_tokens = pa.array(
            list(chain.from_iterable(splits)), pa.string()
        ).dictionary_encode()
        ids = self._resolve(pre_tokens.dictionary.cast(pa.binary())).take(
            pre_tokens.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(sizes_to_offsets([len(split) for split in splits])),
            ids.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, ids.values, None))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, tokens), pa.scalar(b"")
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to a pre-token, lowest rank first, breaking ties by leftmost position."""
        size, get_rank = len(word), self.ranks.get
        # Segments are indexed by start offset. Merging sets the right one's end to 0, invalidating its heap entries.
        ends = list(range(1, size + 1))
        previous = list(range(-1, size - 1))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not start < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if start and (rank := get_rank(word[previous[start] : end])) is not None:
                heapq.heappush(heap, (rank, previous[start], end))
            if end < size:
                previous[end] = start
                if (rank := get_rank(word[start : ends[end]])) is not None:
                    heapq.heappush(heap, (rank, start, ends[end]))
        return [get_rank(word[start:end]) for start, end in enumerate(ends) if end]

    def _resolve(self, pre_tokens: pa.Array) -> pa.ListArray:
        words = pre_tokens.to_numpy(zero_copy_only=False)
        ranks = self.rank_in_slot[self.index.slots(words)]
        in_vocab = pc.equal(self.tokens.take(ranks), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        get_cached = self._remembered.get
        merged = [
            get_cached(word) or self._merge_and_remember(word)
            for word in words[~in_vocab]
        ]
        sizes = np.ones(len(words), np.int64)
        sizes[~in_vocab] = np.fromiter(map(len, merged), np.int64) // ranks.itemsize
        ids = np.repeat(ranks, sizes)
        ids[np.repeat(~in_vocab, sizes)] = np.frombuffer(b"".join(merged), np.int32)
        return as_lists(ids, sizes)

    def _merge_and_remember(self, word: bytes) -> bytes:
        packed = array("i", self.merge(word)).tobytes()
        if len(self._remembered) >= _MAX_CACHE_ENTRIES:
            self._remembered.clear()
        if len(word) <= _MAX_CACHE_KEY_BYTES:
            self._remembered[word] = packed
        return packed


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full text, without special tokens.

    Texts and pre-tokens can be any length; null and empty texts produce no ids. All rows are preserved, including
    duplicates, and empty input gives empty output. Other columns are preserved, but an existing ``token_ids`` column
    is overwritten.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ids = map_texts(
        text_col,
        lambda texts: tokenizer_bc.value.encode(texts),
        "array<int>",
        max_bytes=_SLICE_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode_ids(
    docs: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column of bytes, which is null if the id list is null or contains a null or unknown id.

    The result is binary because a partial token sequence can end mid-character. Rows and other columns are preserved
    as in :func:`encode_texts`.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return docs.withColumn(
        "decoded",
        map_values(col(ids_col), lambda ids: tokenizer_bc.value.decode(ids), "binary"),
    )


def round_trip(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return a struct of ``token_ids`` (see :func:`encode_texts`) and ``decoded`` bytes (see :func:`decode_ids`).

    Both are computed in the same worker, so :func:`~revpulse.llm.batches.map_values` can reduce them before transfer.
    """
    tokenizer_bc = SparkSession.active().sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer_bc.value.decode(ids)], ["token_ids", "decoded"]
        )

    return map_texts(
        text,
        encode_and_decode,
        "token_ids array<int>, decoded binary",
        max_bytes=_SLICE_BYTES,
    )
