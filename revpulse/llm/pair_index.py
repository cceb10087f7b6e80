"""Apply BPE merges to a batch of words using an index from symbol pairs to their positions."""

import heapq

import numpy as np

from revpulse.errors import ConfigurationError
from revpulse.llm.ragged import sizes_to_offsets, concat_ranges

# Sentinels for a word boundary and for a symbol removed by a merge.
_BOUNDARY = -1
_TOMBSTONE = -2


class MergeRules:
    """A vocabulary's BPE merges, stored as (left id, right id, merged id) rows in rank order."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows.reshape(-1, 3).astype(np.int32)
        left_ids, right_ids, merged_ids = self.rows.T
        ranks = np.arange(len(self.rows))
        creation_ranks = np.full(self.rows.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, merged_ids, ranks)
        # Applying a rank at all positions at once matches merging one pair at a time only if this ordering holds.
        if (
            np.maximum(creation_ranks[left_ids], creation_ranks[right_ids]) >= ranks
        ).any():
            raise ConfigurationError(
                "every merge must rank after the merges that make its two parts"
            )
        keys, first_ranks = np.unique(
            _pair_keys(left_ids, right_ids), return_index=True
        )
        if len(keys) < len(ranks):
            raise ConfigurationError("a pair may be listed among the merges only once")
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = np.append(first_ranks, -1)

    def ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge rule."""
        keys = _pair_keys(left_ids, right_ids)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)


class PairIndex:
    """Words stored as one linked list of symbols, with the positions of mergeable pairs indexed by rank.

    A rank is active while it has positions. A position becomes stale when an adjacent merge consumes either symbol,
    and is lazily dropped when its rank is applied, so the cost is linear in the symbol count for any word length.
    """

    def __init__(
        self, symbols: np.ndarray, word_lengths: np.ndarray, rules: MergeRules
    ) -> None:
        self._rules = rules
        self._symbols = np.full(
            len(symbols) + len(word_lengths) + 1, _BOUNDARY, np.int32
        )
        positions = concat_ranges(
            sizes_to_offsets(word_lengths + 1)[:-1] + 1, word_lengths
        )
        self._symbols[positions] = symbols
        self._preceding = np.arange(-1, len(self._symbols) - 1, dtype=np.int32)
        self._following = self._preceding + 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._add_pairs_at(positions.astype(np.int32))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in ascending rank order and return the remaining symbols and their count per word."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        remaining = self._symbols[self._symbols != _TOMBSTONE]
        return (
            remaining[remaining != _BOUNDARY],
            np.diff(np.flatnonzero(remaining == _BOUNDARY)) - 1,
        )

    def _apply(self, rank: int) -> None:
        symbols = self._symbols
        following = self._following
        left_id, right_id, merged_id = self._rules.rows[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (symbols[positions] == left_id)
            & (symbols[following[positions]] == right_id)
        ]
        if not len(positions):
            return
        if left_id == right_id:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = following[positions]
        symbols[positions], symbols[right_positions] = merged_id, _TOMBSTONE
        following[positions] = following[right_positions]
        self._preceding[following[positions]] = positions
        self._add_pairs_at(np.concatenate([self._preceding[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Remove overlaps in runs of identical symbols by keeping every other pair, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._following[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _add_pairs_at(self, positions: np.ndarray) -> None:
        ranks = self._rules.ranks_of(
            self._symbols[positions], self._symbols[self._following[positions]]
        )
        mergeable = np.flatnonzero(ranks >= 0)
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)], strict=True
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into a 64-bit key, which is negative if either id is a sentinel."""
    return left_ids.astype(np.int64) << 32 | right_ids
