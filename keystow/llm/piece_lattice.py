"""Vectorised forward-backward algorithm over all subword segmentations of a batch of words."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from keystow.llm.batches import get_bytes_and_offsets, register_pickle_by_value

register_pickle_by_value(__name__)

# The (node, byte) transitions, where the n-th leads to node n + 1, and each node's piece id or -1.
Trie = tuple[pd.Index, np.ndarray]

_WORD_END = 256
_NUM_SYMBOLS = _WORD_END + 1


def build_trie(pieces: Sequence[bytes]) -> Trie:
    """Build a trie from the vocabulary, which must include every single-byte piece."""
    transitions: dict[int, int] = {}
    terminal_nodes = []
    for piece in pieces:
        node = 0
        for byte in piece:
            node = transitions.setdefault(
                node * _NUM_SYMBOLS + byte, len(transitions) + 1
            )
        terminal_nodes.append(node)
    piece_id_by_node = np.full(len(transitions) + 1, -1, np.int32)
    piece_id_by_node[terminal_nodes] = np.arange(len(pieces))
    return pd.Index(list(transitions), np.int64), piece_id_by_node


class Lattice:
    """Segmentation lattice for a batch of words: one state per byte boundary, one edge per piece."""

    def __init__(self, words: pa.Array, trie: Trie):
        word_bytes, offsets = get_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        self._lasts = np.cumsum(lengths + 1) - 1
        self._word = np.repeat(np.arange(len(words)), lengths + 1)
        self._bytes_left = self._lasts[self._word] - np.arange(len(self._word))
        self._bytes_done = lengths[self._word] - self._bytes_left

        symbols = np.full(len(self._word), _WORD_END, np.int16)
        symbols[self._bytes_left > 0] = word_bytes
        self._starts, self._stops, self._pieces = _build_edges(symbols, trie)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, per probability column."""
        return self._forward(log_probabilities)[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability."""
        weights = log_probabilities[:, None]
        forward = self._forward(weights)[:, 0]
        backward = self._sweep(self._stops, self._starts, self._bytes_left, weights)[
            :, 0
        ]
        word_indices = self._word[self._starts]
        edge_scores = (
            forward[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._stops]
        )
        posteriors = np.exp(edge_scores - forward[self._lasts][word_indices])
        return np.bincount(
            self._pieces, posteriors * word_counts[word_indices], len(log_probabilities)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(self._starts, self._stops, self._bytes_done, weights)

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of all path scores into each state, one depth level at a time."""
        order = np.argsort(depths[targets] * len(depths) + targets)
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        states = targets[edge_offsets[:-1]]
        state_scores = np.zeros((len(depths), weights.shape[1]))
        for start, stop in pairwise(
            np.flatnonzero(np.diff(depths[states], prepend=-1, append=-1))
        ):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            edge_scores = state_scores.take(sources[edges], 0) + weights.take(
                piece_ids[edges], 0
            )
            state_scores[states[start:stop]] = np.logaddexp.reduceat(
                edge_scores, edge_offsets[start:stop] - edges.start
            )
        return state_scores


def _build_edges(symbols: np.ndarray, trie: Trie) -> tuple[np.ndarray, ...]:
    """Traverse the trie from all positions at once and return each edge's start, stop and piece id."""
    transitions, piece_id_by_node = trie
    starts = np.arange(len(symbols))
    nodes = np.zeros(len(symbols), np.int64)
    edges_by_length = []
    while len(starts):
        nodes = (
            transitions.get_indexer(
                nodes * _NUM_SYMBOLS + symbols[starts + len(edges_by_length)]
            )
            + 1
        )
        starts = starts[nodes > 0]
        nodes = nodes[nodes > 0]
        piece_ids = piece_id_by_node[nodes]
        match_starts = starts[piece_ids >= 0]
        edges_by_length.append(
            (
                match_starts,
                match_starts + len(edges_by_length) + 1,
                piece_ids[piece_ids >= 0],
            )
        )
    return tuple(map(np.concatenate, zip(*edges_by_length)))
