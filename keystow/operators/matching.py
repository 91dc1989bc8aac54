"""Executor-side dictionary matching on a single Arrow batch of texts.

Resolving overlapping matches requires a left-to-right scan, which Spark's built-in functions can
only express by exploding to one row per character and re-aggregating. The module is pickled by
value, so it does not need to be installed on executors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODE_POINT_BITS = 21
_END_OF_TEXT = 0x110000
# Small enough for the trie traversal arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 16


class Matches(NamedTuple):
    """All dictionary matches in a batch of concatenated texts, sorted by start and then end.

    Text ``i`` starts at offset ``bounds[i]`` and is followed by a one-character separator.
    """

    starts: np.ndarray
    ends: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


# Start and end offsets of text segments.
Segments = tuple[np.ndarray, np.ndarray]
SegmentationRule = Callable[[Matches], Segments]
# Sorted edge keys (parent node and code point packed into one integer), the child node of each
# edge, and each node's end-of-word flag and weight.
Trie = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def every_match(matches: Matches) -> Segments:
    """Return all matches, including overlapping ones."""
    return matches.starts, matches.ends


def with_neighbours(matches: Matches) -> Segments:
    """Extend every match by one character on each side. Matches must not touch a text boundary."""
    return matches.starts - 1, matches.ends + 1


def longest_matches(matches: Matches) -> Segments:
    """Greedily select the leftmost-longest non-overlapping matches."""
    is_longest = np.diff(matches.starts, append=-1) != 0
    starts = matches.starts[is_longest]
    ends = matches.ends[is_longest]
    next_match = np.searchsorted(starts, ends).tolist()
    selected, i = [], 0
    while i < len(next_match):
        selected.append(i)
        i = next_match[i]
    return starts[selected], ends[selected]


def heaviest_cover(matches: Matches) -> Segments:
    """Return the non-overlapping matches with maximum total weight, plus the unmatched gaps."""
    starts, ends, weights, bounds = matches
    next_match = np.searchsorted(starts, ends).tolist()
    scores = weights.tolist()
    best_score = [0] * (len(scores) + 1)
    for i in reversed(range(len(scores))):
        best_score[i] = max(best_score[i + 1], scores[i] + best_score[next_match[i]])
    selected, i = [], 0
    while i < len(scores):
        if best_score[i] > best_score[i + 1]:
            selected.append(i)
            i = next_match[i]
        else:
            i += 1
    separators = bounds[1:] - 1
    is_split = np.zeros(bounds[-1] + 1, bool)
    is_split[np.concatenate([starts[selected], ends[selected], bounds, separators])] = (
        True
    )
    split_points = np.flatnonzero(is_split)
    is_text = ~np.isin(split_points[:-1], separators)
    return split_points[:-1][is_text], split_points[1:][is_text]


def matched_stretches(matches: Matches) -> Segments:
    """Merge overlapping matches into disjoint spans that can be segmented independently."""
    if not len(matches.starts):
        return every_match(matches)
    max_ends = np.maximum.accumulate(matches.ends)
    is_gap = matches.starts[1:] >= max_ends[:-1]
    return matches.starts[np.append(True, is_gap)], max_ends[np.append(is_gap, True)]


def build_trie(words: Iterable[tuple[str, int]]) -> Trie:
    """Build an array-backed trie of weighted words for vectorized traversal from every offset."""
    children: dict[int, int] = {}
    terminal_weights: dict[int, int] = {}
    for word, weight in words:
        node = 0
        for character in word:
            node = children.setdefault(
                node << _CODE_POINT_BITS | ord(character), len(children) + 1
            )
        terminal_weights[node] = weight
    is_word = np.zeros(len(children) + 1, bool)
    weights = np.zeros(len(children) + 1, np.int64)
    is_word[list(terminal_weights)] = True
    weights[list(terminal_weights)] = list(terminal_weights.values())
    # Append a sentinel edge that never matches, so binary search results stay in bounds.
    edges = np.array([*sorted(children.items()), (np.iinfo(np.int64).max, 0)], np.int64)
    return edges[:, 0].copy(), edges[:, 1].copy(), is_word, weights


def segment_with_trie(
    texts: pa.Array, trie: Trie, rules: Mapping[str, SegmentationRule]
) -> pa.Array:
    """Match each text against the trie and return the ``terms`` and ``positions`` for each rule."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _CHUNK_BYTES
    chunk_bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    chunks = (
        _ConcatenatedTexts(texts[start:end]) for start, end in pairwise(chunk_bounds)
    )
    return pa.concat_arrays(
        [chunk.segments(chunk.matches(trie), rules) for chunk in chunks]
    )


def segment_with_matches(
    texts: pa.Array, matches: pa.Array, rules: Mapping[str, SegmentationRule]
) -> pa.Array:
    """Like ``segment_with_trie``, but takes sorted (position, length, weight) matches per text."""
    batch = _ConcatenatedTexts(texts)
    positions, lengths, weights = (
        field.to_numpy() for field in matches.flatten().flatten()
    )
    starts = batch.bounds[pc.list_parent_indices(matches).to_numpy()] + positions
    return batch.segments(
        Matches(starts, starts + lengths, weights, batch.bounds), rules
    )


class _ConcatenatedTexts:
    """A batch of texts joined into one string, each followed by a separator that never matches."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self.joined = "\0".join([*strings, ""])
        self.bounds = np.cumsum([0, *(len(string) + 1 for string in strings)])

    def matches(self, trie: Trie) -> Matches:
        """Find all matches by traversing the trie from every offset, one character per step."""
        edges, children, is_word, weights = trie
        code_points = np.frombuffer(self.joined.encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        code_points[self.bounds[1:] - 1] = _END_OF_TEXT
        starts = np.arange(len(code_points))
        nodes = np.zeros_like(starts)
        found, length = [np.empty((3, 0), np.int64)], 0
        while len(starts):
            edge_keys = nodes << _CODE_POINT_BITS | code_points[starts + length]
            edge_indices = np.searchsorted(edges, edge_keys)
            has_edge = edges[edge_indices] == edge_keys
            starts = starts[has_edge]
            nodes = children[edge_indices[has_edge]]
            length = length + 1
            is_match = is_word[nodes]
            found.append(
                np.stack(
                    [
                        starts[is_match],
                        starts[is_match] + length,
                        weights[nodes[is_match]],
                    ]
                )
            )
        matches = np.concatenate(found, axis=1)
        return Matches(*matches[:, np.argsort(matches[0], kind="stable")], self.bounds)

    def segments(
        self, matches: Matches, rules: Mapping[str, SegmentationRule]
    ) -> pa.Array:
        """Apply the segmentation rules and return one struct per text, with a field per rule."""
        results = [self._terms(*rule(matches)) for rule in rules.values()]
        return pa.StructArray.from_arrays(results, list(rules))

    def _terms(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract each segment's substring and position, grouped by source text."""
        utf8 = np.frombuffer(self.joined.encode(), np.uint8)
        char_to_byte = np.flatnonzero(utf8 & 0xC0 != 0x80)
        sizes = char_to_byte[ends] - char_to_byte[starts]
        offsets = np.append(0, np.cumsum(sizes))
        data = utf8[
            np.repeat(char_to_byte[starts] - offsets[:-1], sizes)
            + np.arange(offsets[-1])
        ]
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        terms = pa.LargeStringArray.from_buffers(len(starts), *buffers).cast(
            pa.string()
        )

        list_offsets = np.searchsorted(starts, self.bounds).astype(np.int32)
        positions = (
            starts - np.repeat(self.bounds[:-1], np.diff(list_offsets))
        ).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(list_offsets, values)
            for values in (terms, positions)
        ]
        return pa.StructArray.from_arrays(lists, ["terms", "positions"])
