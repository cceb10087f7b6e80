"""Count words, capitals, code points and symbols in one table-driven pass over UTF-8 bytes.

A finite-state transducer reads each byte once. Its transition table maps a state and a byte to the next state and the
events to emit. The resulting word spans are deduplicated in a hash table that verifies every match byte by byte, so
the distinct word count is exact even when hashes collide.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import IntFlag
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from revpulse.errors import ConfigurationError
from revpulse.llm.ragged import as_bytes, sizes_to_offsets, owners, concat_ranges

METRICS = ("n_words", "n_distinct_words", "n_capitals", "n_code_points", "n_symbols")

# States: between words, or inside a word with 0 to 3 continuation bytes left in the current character.
_BETWEEN_WORDS = 0
_IN_WORD = 1
_MAX_CONTINUATION_BYTES = 3

# UTF-8 byte ranges. Lead bytes are keyed by the number of continuation bytes that follow them.
_LEAD_BYTES = {1: range(0xC2, 0xE0), 2: range(0xE0, 0xF0), 3: range(0xF0, 0xF5)}
_CONTINUATION_BYTES = range(0x80, 0xC0)

_LANE_BYTES = 64
_BLOCK_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_EMPTY_SLOT = -1


class Event(IntFlag):
    """Flags the transducer emits for a byte. ``WORD_END`` is emitted on the first byte after the word."""

    CODE_POINT = 1
    CAPITAL = 2
    SYMBOL = 4
    WORD_START = 8
    WORD_END = 16


@dataclass(frozen=True)
class Transducer:
    """Finite-state transducer configured with ASCII word ``separators``, ``capitals`` and ``symbols``.

    A byte that neither starts nor continues a UTF-8 character counts as a separate code point.
    """

    separators: str = " \t\n\v\f\r"
    capitals: str = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    symbols: str = "#$%&*|"

    def __post_init__(self) -> None:
        if (
            not self.separators
            or not (self.separators + self.capitals + self.symbols).isascii()
        ):
            raise ConfigurationError(
                "the classes must be ASCII characters, with at least one separator"
            )

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``METRICS`` for each text. Texts must be non-null binary values."""
        # Append a separator to each text to end its last word and reset the transducer to its initial state.
        data, sizes = as_bytes(
            pc.binary_join_element_wise(texts, b"", self.separators[0].encode())
        )
        events = self.run(data)
        offsets = sizes_to_offsets(sizes)
        events[offsets[1:] - 1] &= Event.WORD_END.value

        def count(event: Event) -> np.ndarray:
            return np.add.reduceat(
                (events & event.value) != 0, offsets[:-1], dtype=np.int64
            )

        boundaries = np.flatnonzero(
            (events & (Event.WORD_START | Event.WORD_END).value) != 0
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        n_words = np.diff(starts.searchsorted(offsets))
        text_indices = owners(n_words)
        n_distinct = np.bincount(
            text_indices[distinct_spans(data, starts, ends, text_indices)],
            minlength=len(texts),
        )
        counts = [
            n_words,
            n_distinct,
            count(Event.CAPITAL),
            count(Event.CODE_POINT),
            count(Event.SYMBOL),
        ]
        return pa.StructArray.from_arrays(counts, METRICS)

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the event flags for each byte.

        The input is split into lanes for vectorized processing. The state depends only on the last three bytes, so
        starting each lane three bytes early puts it in the correct state by its first byte.
        """
        padded = np.full(
            _MAX_CONTINUATION_BYTES + (len(data) // _LANE_BYTES + 1) * _LANE_BYTES,
            ord(self.separators[0]),
            "u1",
        )
        padded[_MAX_CONTINUATION_BYTES : _MAX_CONTINUATION_BYTES + len(data)] = data
        steps = sliding_window_view(padded, _MAX_CONTINUATION_BYTES + _LANE_BYTES)[
            ::_LANE_BYTES
        ].T.copy()
        entries = np.full(steps.shape[1], _BETWEEN_WORDS << 8, np.uint16)
        for step in steps:
            entries = self.table.take(entries & 0xFF00 | step)
            step[:] = entries & 0xFF
        return steps[_MAX_CONTINUATION_BYTES:].T.ravel()[: len(data)]

    @cached_property
    def table(self) -> np.ndarray:
        """Transition table that stores ``next_state << 8 | events`` at index ``state << 8 | byte``."""
        transitions = (
            self._move(state, byte)
            for state in range(_IN_WORD + _MAX_CONTINUATION_BYTES + 1)
            for byte in range(256)
        )
        return np.array(
            [state << 8 | events.value for state, events in transitions], np.uint16
        )

    def _move(self, state: int, byte: int) -> tuple[int, Event]:
        if state > _IN_WORD and byte in _CONTINUATION_BYTES:
            return state - 1, Event(0)
        events = Event.CODE_POINT
        if chr(byte) in self.capitals:
            events |= Event.CAPITAL
        if chr(byte) in self.symbols:
            events |= Event.SYMBOL
        if chr(byte) in self.separators:
            return _BETWEEN_WORDS, (
                events if state == _BETWEEN_WORDS else events | Event.WORD_END
            )
        remaining_bytes = next(
            (size for size, lead_bytes in _LEAD_BYTES.items() if byte in lead_bytes), 0
        )
        return _IN_WORD + remaining_bytes, (
            events | Event.WORD_START if state == _BETWEEN_WORDS else events
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that the high bits depend on all input bits."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ values >> 32) * np.uint64(0xD6E8FEB86659FD93)


def distinct_spans(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    mix: Callable[[np.ndarray], np.ndarray] = _mix_hash,
) -> np.ndarray:
    """Deduplicate non-empty byte spans by group and content, returning one index per distinct span.

    The hash table uses linear probing with a load factor of at most 0.5. In each round, every pending span claims its
    slot if it is free, then is compared with the slot's occupant. It is resolved if they are equal, and otherwise
    probes the next slot.
    """
    spans = _Spans(data, starts, ends, groups)
    bits = len(starts).bit_length() + 1
    table = np.full(1 << bits, _EMPTY_SLOT, np.int32)
    pending = np.arange(len(starts))
    slots = (spans.hashes(mix) >> (64 - bits)).astype(np.int64)
    while len(pending):
        free = np.flatnonzero(table[slots] == _EMPTY_SLOT)
        table[slots[free]] = pending[free]
        collisions = np.flatnonzero(
            ~spans.equal(pending, table[slots].astype(np.int64))
        )
        pending = pending[collisions]
        slots = (slots[collisions] + 1) % len(table)
    return table[table != _EMPTY_SLOT]


class _Spans:
    """Byte spans stored as 8-byte blocks, with the last block of each span zero-padded."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
    ) -> None:
        self.kinds = groups << 32 | ends - starts
        self.counts = (ends - starts + 7) >> 3
        self.firsts = sizes_to_offsets(self.counts)[:-1]
        span_indices = owners(self.counts)
        self.places = np.arange(len(span_indices)) - self.firsts[span_indices]
        byte_offsets = starts[span_indices] + 8 * self.places
        uint64_view = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
        )
        self.blocks = (
            uint64_view[byte_offsets]
            & _BLOCK_MASKS[np.minimum(ends[span_indices] - byte_offsets, 8)]
        )
        self.heads = self.blocks[self.firsts]

    def hashes(self, mix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Hash each span's group, length and bytes."""
        block_hashes = mix(self.blocks) * (2 * self.places + 1).view(np.uint64)
        return mix(
            np.add.reduceat(block_hashes, self.firsts) + self.kinds.view(np.uint64)
        )

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of spans has the same group, length and bytes."""
        is_equal = (self.kinds[left] == self.kinds[right]) & (
            self.heads[left] == self.heads[right]
        )
        multi_block = np.flatnonzero(
            is_equal & (left != right) & (self.counts[left] > 1)
        )
        tail_sizes = self.counts[left[multi_block]] - 1
        left_tail, right_tail = (
            self.blocks[concat_ranges(self.firsts[side[multi_block]] + 1, tail_sizes)]
            for side in (left, right)
        )
        is_equal[np.repeat(multi_block, tail_sizes)[left_tail != right_tail]] = False
        return is_equal
