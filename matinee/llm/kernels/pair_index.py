"""Apply byte-pair encoding (BPE) merges to a batch of words using an index of pair occurrences."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from matinee.llm.kernels.arrays import lengths_to_bounds, mark_run_starts

_NULL_INDEX = -1


class MergeRules:
    """A vocabulary's BPE merge rules as (left, right, merged) token ids, ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self.rules = np.array(rules, np.int64).reshape(-1, 3)
        left, right, merged = self.rules.T
        creation_ranks = np.full(self.rules.max(initial=0) + 1, _NULL_INDEX)
        np.maximum.at(creation_ranks, merged, np.arange(len(merged)))
        if (
            np.maximum(creation_ranks[left], creation_ranks[right])
            >= np.arange(len(merged))
        ).any():
            raise ValueError(
                "a merge ranks before one that makes its parts, so ranks cannot be applied in order"
            )
        pair_keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if no rule matches."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NULL_INDEX
        )


class PairIndex:
    """Stores non-empty words as linked lists of tokens, with an inverted index from mergeable pairs to positions.

    A merge only creates pairs of higher rank. Processing ranks in ascending order is therefore equivalent to
    tokenizing each word separately, but applies each rule only once per batch.
    """

    def __init__(self, merges: MergeRules, tokens: np.ndarray, bounds: np.ndarray):
        self._merges = merges
        self._tokens = tokens.astype(np.int32)
        self._bounds = bounds
        self._next = np.arange(1, len(tokens) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._next[bounds[1:] - 1] = self._previous[bounds[:-1]] = _NULL_INDEX
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(np.flatnonzero(self._next != _NULL_INDEX))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the resulting tokens and word bounds."""
        while self._active:
            rank = heapq.heappop(self._active)
            self._merge(
                np.concatenate(self._occurrences.pop(rank)),
                *self._merges.rules[rank].tolist(),
            )
        is_valid = self._tokens != _NULL_INDEX
        return self._tokens[is_valid], lengths_to_bounds(is_valid)[self._bounds]

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        # Skip stale entries: occurrences invalidated by an earlier merge are not removed from the index.
        positions = positions[
            (self._tokens[positions] == left)
            & (self._tokens[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._every_other(np.sort(positions))
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        (
            self._tokens[positions],
            self._tokens[right_positions],
            self._next[positions],
        ) = (merged, _NULL_INDEX, next_positions)
        has_next = next_positions != _NULL_INDEX
        self._previous[next_positions[has_next]] = positions[has_next]
        prev_positions = self._previous[positions]
        self._enter(
            np.concatenate(
                [prev_positions[prev_positions != _NULL_INDEX], positions[has_next]]
            )
        )

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping occurrences, as in ``aaaa``, by keeping every other one, starting with the first."""
        positions = positions[mark_run_starts(positions)]
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(self._previous[positions] == np.roll(positions, 1), 0, index)
        )
        return positions[(index - run_start) % 2 == 0]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at ``positions`` by rank."""
        ranks = self._merges.ranks(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        entries = (ranks << 32 | positions)[ranks != _NULL_INDEX]
        entries.sort()
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = np.flatnonzero(mark_run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active, rank)
            self._occurrences[rank].append(positions[start:end])
