"""Subword lattices for summing over all segmentations of a word in log space.

In a unigram model (Kudo, "Subword regularization") a segmentation's probability is the product of
its piece probabilities. The forward algorithm sums over all segmentations of a word, and
forward-backward gives the expected count of each piece.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from postflow.llm.words import lengths_to_offsets

WORD_START = "▁"

_NUM_CODE_POINTS = 0x110000


class Vocabulary(NamedTuple):
    """Subword pieces with natural-log probabilities and a lookup trie.

    `edges[i]` encodes a trie edge as `node * 0x110000 + code point` and leads to `targets[i]`.
    `piece_at[node]` is the id of the piece ending at that node, or -1 if there is none.
    Out-of-vocabulary characters fall back to the `byte_pieces` of their UTF-8 bytes.
    """

    log_probs: np.ndarray
    end_piece: int
    byte_pieces: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    piece_at: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a SentencePiece model.

    A unigram model's scores are log-probabilities and are used directly. A BPE model's scores only
    rank its pieces by frequency, so the ranks are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if all(score == round(score) for score in scores.values()):
        ranked_pieces = sorted(scores, key=scores.get, reverse=True)
        scores = {
            piece: -np.log(rank) for rank, piece in enumerate(ranked_pieces, start=1)
        }
    return build_vocabulary(scores)


def build_vocabulary(scores: dict[str, float]) -> Vocabulary:
    """Build the trie and normalise log-scores. The 256 bytes and EOS get the minimum score."""
    children: dict[int, int] = {}
    node_to_piece = {}
    for piece_id, piece in enumerate(scores):
        node = 0
        for character in piece:
            node = children.setdefault(
                node * _NUM_CODE_POINTS + ord(character), len(children) + 1
            )
        node_to_piece[node] = piece_id
    piece_at = np.array(
        [node_to_piece.get(node, -1) for node in range(len(children) + 1)], np.int32
    )
    edges, targets = np.array(sorted(children.items())).T.copy()
    weights = np.array([*scores.values(), *[min(scores.values())] * 257])
    log_probs = weights - np.logaddexp.reduce(weights)
    return Vocabulary(
        log_probs,
        len(weights) - 1,
        len(scores) + np.arange(256),
        edges,
        targets,
        piece_at,
    )


class Lattice:
    """A lattice over a batch of words, with a node per character boundary and an arc per piece."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        words = words.cast(pa.large_string())
        joined_words = "".join(
            f"{WORD_START}{word} " for word in words.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4")
        node_counts = pc.utf8_length(words).to_numpy() + 2
        offsets = lengths_to_offsets(node_counts)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._nodes = offsets[-1]
        is_word_end = np.zeros(self._nodes, bool)
        is_word_end[self._lasts] = True

        self._vocabulary = vocabulary
        starts, ends, pieces = self._arcs(code_points, is_word_end)
        fallback_log_probs = [
            vocabulary.log_probs[byte_pieces].sum() for byte_pieces in self._spellings
        ]
        depths = (np.arange(self._nodes) - np.repeat(self._firsts, node_counts))[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self._begins = starts[order]
        self._ends = ends[order]
        self._pieces = pieces[order]
        self._weights = np.append(vocabulary.log_probs, fallback_log_probs)[
            self._pieces
        ]
        step_offsets = lengths_to_offsets(np.bincount(depths)).tolist()
        self._steps = [
            slice(start, end) for start, end in zip(step_offsets, step_offsets[1:])
        ]

    def log_marginals(self) -> np.ndarray:
        """Return each word's log marginal probability over all its segmentations."""
        return self._forward()[self._lasts]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by `word_counts`."""
        forward = self._forward()
        backward = np.full(self._nodes, -np.inf)
        backward[self._lasts] = np.log(word_counts) - forward[self._lasts]
        for step in reversed(self._steps):
            outgoing_scores = self._weights[step] + backward[self._ends[step]]
            np.logaddexp.at(backward, self._begins[step], outgoing_scores)
        arc_counts = np.exp(
            forward[self._begins] + self._weights + backward[self._ends]
        )
        vocab_size = len(self._vocabulary.log_probs)
        counts = np.bincount(
            self._pieces, arc_counts, vocab_size + len(self._spellings)
        )
        for byte_pieces, count in zip(self._spellings, counts[vocab_size:]):
            np.add.at(counts, byte_pieces, count)
        return counts[:vocab_size]

    def _forward(self) -> np.ndarray:
        forward = np.full(self._nodes, -np.inf)
        forward[self._firsts] = 0.0
        for step in self._steps:
            incoming_scores = forward[self._begins[step]] + self._weights[step]
            np.logaddexp.at(forward, self._ends[step], incoming_scores)
        return forward

    def _arcs(
        self, code_points: np.ndarray, is_word_end: np.ndarray
    ) -> list[np.ndarray]:
        """Walk the trie from all positions at once. Unknown characters get byte-fallback arcs."""
        vocabulary, arcs = self._vocabulary, []
        starts = ends = np.flatnonzero(~is_word_end).astype(np.int32)
        nodes = np.zeros(len(starts), np.int64)
        is_unknown = ~is_word_end
        while len(starts):
            edge_keys = nodes * _NUM_CODE_POINTS + code_points[ends]
            edge_indices = (
                pc.index_in(edge_keys, pa.array(vocabulary.edges))
                .fill_null(-1)
                .to_numpy()
            )
            can_advance = (edge_indices >= 0) & ~is_word_end[ends]
            starts, ends = starts[can_advance], ends[can_advance] + 1
            nodes = vocabulary.targets[edge_indices[can_advance]]
            pieces = vocabulary.piece_at[nodes]
            if not arcs:
                is_unknown[starts[pieces >= 0]] = False
            arcs.append([column[pieces >= 0] for column in (starts, ends, pieces)])

        starts = np.flatnonzero(is_unknown).astype(np.int32)
        unknown_codes, fallback_ids = np.unique(
            code_points[starts], return_inverse=True
        )
        self._spellings = [
            vocabulary.byte_pieces[list(chr(code).encode())] for code in unknown_codes
        ]
        arcs.append(
            [
                starts,
                starts + 1,
                fallback_ids.astype(np.int32) + len(vocabulary.log_probs),
            ]
        )
        return [np.concatenate(column) for column in zip(*arcs)]
