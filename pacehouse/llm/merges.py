"""The byte-pair encoding (BPE) merge loop, implemented on contiguous rank arrays.

Each word is an array of parts, with a parallel array holding the merge rank of each adjacent pair.
The loop finds the lowest rank, merges that pair and updates the two adjacent ranks. Words with the
same number of parts are stacked into one matrix, so each step is vectorized across them.
"""

import heapq

import numpy as np

from pacehouse.llm import arrays

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
SHORT_WORD_BYTES = 256
MERGED_TOKEN = -1

_SLOT_BITS = 20
_COLLISION_SLOT = -1


class MergeRules:
    """BPE merge rules, built from rows of (left, right, merged) token ids in rank order."""

    def __init__(self, rules: np.ndarray):
        self._no_rank = len(rules)
        self._pairs = np.append(
            _pairs(rules[:, 0], rules[:, 1]), np.iinfo(np.int64).max
        )
        self._merged = rules[:, 2].astype(np.int32)
        self._by_pair = np.argsort(self._pairs)
        self._sorted_pairs = self._pairs[self._by_pair]
        slots = _hash_to_slots(self._pairs[:-1])
        self._rank_by_slot = np.full(1 << _SLOT_BITS, self._no_rank, np.int32)
        self._rank_by_slot[slots] = np.arange(len(rules))
        self._rank_by_slot[np.flatnonzero(np.bincount(slots) > 1)] = _COLLISION_SLOT

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words given as single-byte token ids; return tokens and word offsets."""
        tokens = np.full(len(symbols), MERGED_TOKEN, np.int32)
        lengths = np.diff(offsets)
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short(symbols, offsets[:-1][is_short], lengths[is_short], tokens)
        for start, end in zip(
            offsets[:-1][~is_short], offsets[1:][~is_short], strict=True
        ):
            tokens[start:end] = self._merge_long(symbols[start:end])
        is_token = tokens != MERGED_TOKEN
        return tokens[is_token], arrays.lengths_to_offsets(is_token)[offsets]

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        max_length = lengths.max(initial=0)
        active_starts = np.zeros(0, np.int64)
        parts = ranks = np.zeros((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            # Batch words of this byte length with longer words already merged to this many parts.
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            new_parts = symbols[new_starts[:, None] + columns]
            new_ranks = np.full_like(new_parts, self._no_rank)
            new_ranks[:, :-1] = self._ranks(new_parts[:, :-1], new_parts[:, 1:])
            active_starts = np.concatenate([active_starts, new_starts])
            parts, ranks = np.vstack([parts, new_parts]), np.vstack([ranks, new_ranks])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != self._no_rank
            tokens[active_starts[~can_merge, None] + columns] = parts[~can_merge]

            keep_mask = (columns != merge_pos[:, None] + 1) & can_merge[:, None]
            active_starts, merge_pos = active_starts[can_merge], merge_pos[can_merge]
            parts, ranks = (
                array[keep_mask].reshape(len(active_starts), width - 1)
                for array in (parts, ranks)
            )
            rows = np.arange(len(active_starts))
            parts[rows, merge_pos], ranks[rows, merge_pos] = (
                self._merged[min_ranks[can_merge]],
                self._no_rank,
            )
            for neighbor in (merge_pos - 1, merge_pos):
                valid_rows = np.flatnonzero((neighbor >= 0) & (neighbor < width - 2))
                left = neighbor[valid_rows]
                ranks[valid_rows, left] = self._ranks(
                    parts[valid_rows, left], parts[valid_rows, left + 1]
                )

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        parts, size = symbols.tolist(), len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), self._no_rank]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != self._no_rank
        )
        rank_cache = {}

        def update_rank(pos: int) -> None:
            pair = parts[pos], parts[next_pos[pos]]
            if pair not in rank_cache:
                rank_cache[pair] = self._ranks(*np.array(pair)[:, None]).item()
            ranks[pos] = rank_cache[pair]
            if ranks[pos] != self._no_rank:
                heapq.heappush(heap, (ranks[pos], pos))

        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            parts[pos], parts[right] = int(self._merged[rank]), MERGED_TOKEN
            ranks[pos] = ranks[right] = self._no_rank
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            if prev_pos[pos] >= 0:
                update_rank(prev_pos[pos])
            if next_pos[pos] < size:
                update_rank(pos)
        return parts

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up pair ranks in the hash table, falling back to binary search on slot collisions."""
        pairs = _pairs(left_ids, right_ids)
        ranks = self._rank_by_slot[_hash_to_slots(pairs)]
        is_collision = ranks == _COLLISION_SLOT
        ranks[is_collision] = self._by_pair[
            np.searchsorted(self._sorted_pairs, pairs[is_collision])
        ]
        ranks[self._pairs[ranks] != pairs] = self._no_rank
        return ranks


def _pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    hashes = pairs.view(np.uint64) * arrays.GOLDEN_RATIO
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
