"""The byte-pair encoding merge loop, driven by a priority queue with one bucket per merge rank."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from shelfrank.llm.blocks import find_run_offsets

# Sentinel for the rank of an unmergeable pair and the id of an empty list node. Greater than every valid id.
NO_TOKEN = 2**31 - 1
_WORD_BITS = 64


class RankQueue:
    """A bucket queue of list positions keyed by merge rank, with a hierarchical bitmap of non-empty buckets.

    Each leaf bit represents a bucket, and each higher bit a 64-bit word in the level below. One find-first-set
    per level gives the lowest rank: three steps for up to 262,144 ranks, regardless of input length.
    """

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, bytearray] = {}
        self._levels = [[0] * -(-n_ranks // _WORD_BITS)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // _WORD_BITS))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ranks equal to ``NO_TOKEN``."""
        is_mergeable = ranks != NO_TOKEN
        entries = np.sort(
            ranks[is_mergeable].astype(np.int64) << 32 | positions[is_mergeable]
        )
        ranks = entries >> 32
        packed = entries.astype(np.int32).tobytes()
        offsets = find_run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise((4 * offsets).tolist())
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank] += packed[start:stop]

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions."""
        rank = 0
        for level in reversed(self._levels):
            rank = rank * _WORD_BITS + (level[rank] & -level[rank]).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.frombuffer(self._buckets.pop(rank), np.int32)

    def _open(self, rank: int) -> None:
        self._buckets[rank] = bytearray()
        for level in self._levels:
            rank, bit = divmod(rank, _WORD_BITS)
            level[rank] |= 1 << bit


def merge_pairs(
    ids: np.ndarray,
    offsets: np.ndarray,
    get_rank: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_ranks: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent tokens in each segment of ``ids``, lowest rank first and then leftmost; return ids and offsets.

    ``get_rank`` returns the rank of each pair of ids, which is also the merged token's id. All segments share one
    linked list, so a bucket is processed in a few vectorised operations. Deletion is lazy: a stale entry, whose pair
    has changed since it was queued, stays in its bucket and is skipped when popped.
    """
    tokens = np.insert(ids, offsets, NO_TOKEN)
    sentinel_positions = offsets + np.arange(len(offsets))
    positions = np.arange(len(tokens), dtype=np.int32)
    prev_links = positions - 1
    next_links = positions + 1
    pair_ranks = np.append(get_rank(tokens[:-1], tokens[1:]), np.int32(NO_TOKEN))
    queue = RankQueue(n_ranks)
    queue.push(pair_ranks, positions)

    while queue:
        rank, bucket = queue.pop()
        candidates = np.sort(bucket[pair_ranks[bucket] == rank])
        if not candidates.size:
            continue
        left = _drop_overlapping_pairs(candidates, next_links[candidates])
        right = next_links[left]
        next_nodes = next_links[right]
        prev_tokens = tokens[prev_links[left]]
        prev_tokens[1:][left[1:] == next_nodes[:-1]] = rank
        prev_ranks = get_rank(prev_tokens, rank)
        next_ranks = get_rank(rank, tokens[next_nodes])

        # Stop after a merge that creates a lower-rank pair, because that pair may consume a token of the next merge.
        creates_lower_rank = np.minimum(prev_ranks, next_ranks) < rank
        if creates_lower_rank.any():
            prefix = slice(creates_lower_rank.argmax() + 1)
            left = left[prefix]
            right = right[prefix]
            next_nodes = next_nodes[prefix]
            prev_ranks = prev_ranks[prefix]
            next_ranks = next_ranks[prefix]
            queue.push(pair_ranks[candidates], candidates)

        tokens[left], tokens[right], pair_ranks[right] = rank, NO_TOKEN, NO_TOKEN
        next_links[left], prev_links[next_nodes] = next_nodes, left
        prev_nodes = prev_links[left]
        pair_ranks[left] = next_ranks
        pair_ranks[prev_nodes] = prev_ranks
        queue.push(
            np.concatenate([next_ranks, prev_ranks]), np.concatenate([left, prev_nodes])
        )

    remaining = np.flatnonzero(tokens != NO_TOKEN)
    return tokens[remaining], np.searchsorted(remaining, sentinel_positions)


def _drop_overlapping_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run such as "aaaaa", where each pair shares a token with the next."""
    overlaps = left[1:] == right[:-1]
    if not overlaps.any():
        return left
    indices = np.arange(len(left))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return left[(indices - run_start) % 2 == 0]
