"""Vectorized character and word operations on batches of texts, using NumPy arrays."""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from revpulse.llm.ragged import sizes_to_offsets

# Punctuation used in ordinary prose. All other marks are classified as symbols.
_SENTENCE_ENDS = ".。।"
_EXCLAMATIONS = "!?¡¿！？"
_MINOR_PUNCTUATION = ",;:'\"()-–—‘’“”«»、，"

# Kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED = range(0x3040, 0xA000)

_BASE = 0x9E3779B1


class Kind(IntEnum):
    """Character classes. Letters in caseless scripts are ``LOWER``."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    SENTENCE_END = 3
    EXCLAMATION = 4
    PAUSE = 5
    SYMBOL = 6
    SPACE = 7
    LINE_END = 8


@dataclass(frozen=True)
class Runs:
    """Word or line spans. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``; equal content has equal ``hashes``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)


class Characters:
    """A flat array of code points for a batch of texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.to_pylist()
        self.points = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        self.offsets = sizes_to_offsets(self.sizes)

    def kinds(self) -> np.ndarray:
        """Return the :class:`Kind` of each character."""
        return _kind_table().take(self.points)

    def folded(self) -> np.ndarray:
        """Return the code points with letters lowercased, digits unchanged and everything else set to zero."""
        return _folding_table().take(self.points)

    def words(self) -> Runs:
        """Return the alphanumeric spans, with case-insensitive hashes."""
        symbols = self.folded()
        return self._runs(
            symbols,
            (symbols != 0)
            & ((symbols < _UNSPACED.start) | (symbols >= _UNSPACED.stop)),
        )

    def lines(self) -> Runs:
        """Return the spans of non-empty lines."""
        in_line = self.points != ord("\n")
        return self._runs((self.points + 1) * in_line, in_line)

    def _runs(self, symbols: np.ndarray, joinable: np.ndarray) -> Runs:
        joins_next = joinable[:-1] & joinable[1:]
        in_run = symbols != 0
        starts = np.flatnonzero(in_run & ~np.append(False, joins_next))
        ends = np.flatnonzero(in_run & ~np.append(joins_next, False)) + 1
        powers, inverses = _powers(max(len(symbols).bit_length(), 20))
        prefix_hashes = np.cumsum(symbols * powers[: len(symbols)], dtype=np.uint32)
        hashes = (
            np.diff(prefix_hashes[ends - 1], prepend=np.uint32(0)) * inverses[starts]
        )
        return Runs(
            starts, ends, mix_hash(hashes), np.searchsorted(starts, self.offsets)
        )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 32-bit values so that the high bits depend on all other bits."""
    return (values ^ (values >> 15)) * np.uint32(0x85EBCA6B)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, ...]:
    """Return powers of the hash base and its modular inverse, which make polynomial hashes position-independent."""
    bases = (_BASE, pow(_BASE, -1, 1 << 32))
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint32), dtype=np.uint32)
        for base in bases
    )


@cache
def _kind_table() -> np.ndarray:
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    kinds = np.full(len(characters), Kind.SYMBOL, np.uint8)
    is_letter = np.strings.isalpha(characters)
    kinds[is_letter] = Kind.LOWER
    kinds[is_letter & np.strings.isupper(characters)] = Kind.UPPER
    kinds[np.strings.isdecimal(characters)] = Kind.DIGIT
    kinds[np.strings.isspace(characters)] = Kind.SPACE
    punctuation = {
        Kind.SENTENCE_END: _SENTENCE_ENDS,
        Kind.EXCLAMATION: _EXCLAMATIONS,
        Kind.PAUSE: _MINOR_PUNCTUATION,
    }
    for kind, members in (punctuation | {Kind.LINE_END: "\n"}).items():
        kinds[list(map(ord, members))] = kind
    return kinds


@cache
def _folding_table() -> np.ndarray:
    kinds = _kind_table()
    folded = np.arange(len(kinds), dtype=np.uint32) * (kinds <= Kind.DIGIT)
    for code_point in np.flatnonzero(kinds == Kind.UPPER):
        folded[code_point] = ord(chr(code_point).lower()[0])
    return folded
