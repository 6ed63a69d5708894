"""Viterbi decoding for sequence labelling with a constant penalty per label change."""

from __future__ import annotations

import numpy as np

from postflow.llm.words import lengths_to_offsets, concat_ranges


def viterbi_decode(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path of each sequence, given emission scores `scores[label, codes[i]]`.

    Sequence `s` spans items `offsets[s]:offsets[s + 1]`. Ties prefer keeping the current label,
    then the lowest label. Sequences are decoded together in time-major order, longest first, so
    each time step is one contiguous slice of the items.
    """
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    packed_indices = step_offsets[time_steps] + np.repeat(length_ranks, lengths)
    packed_codes = np.empty_like(codes)
    packed_codes[packed_indices] = codes
    step_ranges = list(zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()))

    # Score of the best path ending in each label at each item, relative to that item's best path.
    path_scores = scores.take(packed_codes, axis=1)
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in step_ranges:
        step_scores = path_scores[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)

    path = path_scores.argmax(axis=0)
    item_indices = np.arange(len(codes))
    for (start, _), (next_start, next_end) in zip(
        step_ranges[-2::-1], step_ranges[::-1]
    ):
        next_labels = path[next_start:next_end]
        active_slice = slice(start, start + len(next_labels))
        keeps_label = path_scores[next_labels, item_indices[active_slice]] >= -penalty
        np.copyto(path[active_slice], next_labels, where=keeps_label)
    return path[packed_indices]
