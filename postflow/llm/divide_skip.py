"""T-occurrence search: find the documents that appear in at least T of a query's posting lists.

MergeSkip and DivideSkip are from Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches".
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from postflow.llm.shingles import ShingleSets
from postflow.llm.words import lengths_to_offsets, concat_ranges

# T / (mu log M + 1) lists are treated as long, where M is the maximum list length. The coefficient
# is the cost of a probe relative to a heap operation, and is small because probes are batched.
_MU = 0.001

_PROBE_BATCH_SIZE = 1 << 14


def merge_skip(
    posting_lists: Sequence[Sequence[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield `(value, count)` for each value found in at least `min_count` of the sorted lists."""
    heap = [
        (values[0], list_id, 0)
        for list_id, values in enumerate(posting_lists)
        if values
    ]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        top, popped = heap[0][0], []
        while heap and heap[0][0] == top:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield top, len(popped)
            target = top + 1
        else:
            # No value below the T-th smallest head can appear in T lists, so skip ahead to it.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            position = bisect_left(posting_lists[list_id], target, position)
            if position < len(posting_lists[list_id]):
                heapq.heappush(
                    heap, (posting_lists[list_id][position], list_id, position)
                )


class InvertedIndex:
    """Index from each shingle in a block to the sorted indices of the documents that contain it.

    All posting lists share one sorted array, encoded as `list_id * n_documents + doc_index`.
    """

    def __init__(self, shingle_sets: ShingleSets) -> None:
        self._bounds = shingle_sets.bounds
        self._documents = len(shingle_sets.bounds) - 1
        _, self._lists, self._lengths = np.unique(
            shingle_sets.hashes, return_inverse=True, return_counts=True
        )
        self.sizes = np.diff(shingle_sets.bounds)
        self.shared = np.diff(
            lengths_to_offsets(self._lengths[self._lists] > 1)[shingle_sets.bounds]
        )
        doc_indices = np.repeat(np.arange(self._documents), self.sizes)
        self._entries = np.sort(self._lists * self._documents + doc_indices)
        self._starts = lengths_to_offsets(self._lengths)

    def search(
        self, query: int, doc_mask: np.ndarray, min_overlaps: np.ndarray
    ) -> dict[int, int]:
        """Return the exact overlap of `query` with each matching document in `doc_mask`.

        The short lists are merged to generate candidates. Each candidate is probed in the long
        lists by binary search and pruned once it can no longer reach its `min_overlaps` entry.
        """
        doc_mask = doc_mask & (
            np.minimum(self.shared, self.shared[query]) >= min_overlaps
        )
        if not doc_mask.any():
            return {}
        list_ids = self._lists[self._bounds[query] : self._bounds[query + 1]]
        list_ids = list_ids[np.argsort(self._lengths[list_ids])][-self.shared[query] :]
        min_count = int(min_overlaps[doc_mask].min())
        optimal_n_long = min_count / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1)
        short_lists, long_lists = np.split(
            list_ids, [len(list_ids) - min(int(optimal_n_long), min_count - 1)]
        )

        merged = merge_skip(
            self._members(short_lists, doc_mask), min_count - len(long_lists)
        )
        candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T
        while True:
            can_match = overlaps + len(long_lists) >= min_overlaps[candidates]
            candidates = candidates[can_match]
            overlaps = overlaps[can_match]
            if not len(candidates) or not len(long_lists):
                return dict(zip(candidates.tolist(), overlaps.tolist()))
            probe_lists, long_lists = np.split(
                long_lists, [_PROBE_BATCH_SIZE // len(candidates) + 1]
            )
            keys = probe_lists[:, None] * self._documents + candidates
            nearest = self._entries.take(
                np.searchsorted(self._entries, keys), mode="clip"
            )
            overlaps += (nearest == keys).sum(axis=0)

    def _members(self, list_ids: np.ndarray, doc_mask: np.ndarray) -> list[list[int]]:
        lengths = self._lengths[list_ids]
        doc_indices = (
            self._entries[concat_ranges(self._starts[list_ids], lengths)]
            % self._documents
        )
        is_selected = doc_mask[doc_indices]
        postings = doc_indices[is_selected].tolist()
        offsets = lengths_to_offsets(is_selected)[lengths_to_offsets(lengths)]
        return [
            postings[start:end]
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
