"""Byte-pair encoding (BPE): repeatedly merge a word's lowest-ranked adjacent token pair, leftmost first on ties."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

# Sentinel for a token that was merged into its left neighbour, and for positions outside a word.
NO_TOKEN = -1
# Scanning is quadratic in word length, but still faster than maintaining a heap for typical words.
MAX_SHORT_WORD_LENGTH = 256


class MergeTable:
    """A vocabulary's merge rules as (left, right, merged) token ids, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._no_merge = len(merges)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self._rank_of], dtype=np.int64
        )
        self._ranks = np.array([*self._rank_of.values(), self._no_merge], np.int32)
        self._joined = np.array([merged_id for _, _, merged_id in merges], np.int64)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated words. Each token replaces its first symbol; the rest become `NO_TOKEN`."""
        tokens = np.append(symbols, NO_TOKEN)
        starts = np.cumsum(lengths) - lengths
        is_short = lengths <= MAX_SHORT_WORD_LENGTH
        self._merge_by_scanning(tokens, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            tokens[start : start + length] = self._merged_by_heap(
                tokens[start : start + length].tolist()
            )
        return tokens[:-1]

    def _merge_by_scanning(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges to short words in place using a vectorized scan.

        Each word has a contiguous row in `offsets` (token start positions) and in `ranks` (adjacent pair ranks).
        Each iteration finds the lowest rank, removes that token boundary and updates the ranks on both sides.
        Words with the same token count are processed as one batch, then added to the batch with one token fewer.
        Every row ends with the offset of the `NO_TOKEN` sentinel, so index -1 also finds it left of the first token.
        """
        max_length = lengths.max(initial=0)
        sentinel_index = len(tokens) - 1
        offsets, ranks = np.empty((2, 0, max_length + 1), np.int32)
        for count in range(max_length, 1, -1):
            new_offsets = (
                starts[lengths == count, None] + np.arange(count + 1)
            ).astype(np.int32)
            new_offsets[:, -1] = sentinel_index
            offsets = np.vstack([offsets, new_offsets])
            ranks = np.vstack(
                [
                    ranks,
                    self._ranks_of(
                        tokens[new_offsets], tokens[np.roll(new_offsets, -1, axis=1)]
                    ),
                ]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            rows = np.flatnonzero(min_ranks != self._no_merge)
            merge_pos = merge_pos[rows]
            merged_ids = self._joined[min_ranks[rows]]
            tokens[offsets[rows, merge_pos]], tokens[offsets[rows, merge_pos + 1]] = (
                merged_ids,
                NO_TOKEN,
            )

            keep_mask = np.zeros(offsets.shape, bool)
            keep_mask[rows] = np.arange(count + 1) != merge_pos[:, None] + 1
            offsets = offsets[keep_mask].reshape(-1, count)
            ranks = ranks[keep_mask].reshape(-1, count)
            rows = np.arange(len(merge_pos))
            ranks[rows, merge_pos - 1] = self._ranks_of(
                tokens[offsets[rows, merge_pos - 1]], merged_ids
            )
            ranks[rows, merge_pos] = self._ranks_of(
                merged_ids, tokens[offsets[rows, merge_pos + 1]]
            )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            self._pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)

    def _merged_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply the same merges in O(n log n), for very long words such as encoded data or scripts without spaces."""
        tokens = [*symbols, NO_TOKEN]
        pair_ranks = self._rank_of
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        heap = sorted(
            (pair_ranks[pair], i)
            for i, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in pair_ranks
        )
        while heap:
            rank, i = heapq.heappop(heap)
            if pair_ranks.get((tokens[i], tokens[next_index[i]])) != rank:
                continue
            tokens[i], tokens[next_index[i]] = int(self._joined[rank]), NO_TOKEN
            next_index[i] = next_index[next_index[i]]
            prev_index[next_index[i]] = i
            for left, right in ((prev_index[i], i), (i, next_index[i])):
                if (pair := (tokens[left], tokens[right])) in pair_ranks:
                    heapq.heappush(heap, (pair_ranks[pair], left))
        return tokens[:-1]
