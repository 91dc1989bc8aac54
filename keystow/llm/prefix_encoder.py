"""Byte-pair encoding (BPE) using dynamic programming over byte prefixes.

Every prefix of a valid encoding is also valid, and a token sequence is valid if and only if every
adjacent pair is. So exactly one of the tokens ending a byte prefix is compatible with the last
token of the preceding prefix. Backtracking through a table of these last tokens gives the encoding.
Each entry depends only on earlier ones, so entries before an append or edit can be reused.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from keystow.llm.batches import get_bytes_and_offsets, register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization pattern: splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE = regex.compile(SPLIT_PATTERN)
# Non-whitespace followed by whitespace is always a piece boundary, regardless of context.
_NEXT_SEAM = regex.compile(r"\S\s")
_PREVIOUS_SEAM = regex.compile(r"(?r)\S\s")

_PAIR_CACHE_SIZE = 300_000
_OBJECTS_PER_BATCH = 4096


class BpeVocabulary(NamedTuple):
    """A BPE vocabulary whose token ids are also the merge ranks."""

    tokens: list[bytes]
    # Maps each merged token to its (left, right) pair; ``merged`` is the inverse.
    halves: dict[int, tuple[int, int]]
    merged: dict[tuple[int, int], int]
    # Maps every token suffix to its token id, or -1 if the suffix is not itself a token.
    suffixes: dict[bytes, int]
    # See ``_newer_unicode_characters``.
    recent: frozenset[str]

    @classmethod
    def of(cls, tokens: Sequence[bytes]) -> BpeVocabulary:
        """Build a vocabulary by reconstructing the merges from tokens in rank order."""
        suffixes = {
            token[start:]: -1 for token in tokens for start in range(1, len(token))
        }
        suffixes.update((token, rank) for rank, token in enumerate(tokens) if token)
        vocab = cls(list(tokens), {}, {}, suffixes, _newer_unicode_characters())
        ranks = {token: rank for rank, token in enumerate(tokens) if len(token) == 1}
        for rank, token in enumerate(tokens):
            if len(token) < 2:
                continue
            splits = (
                (ranks.get(token[:i]), ranks.get(token[i:]))
                for i in range(1, len(token))
            )
            pair = next(
                (ids for ids in splits if None not in ids and vocab.stay_apart(*ids)),
                None,
            )
            if pair is None:
                raise ValueError(f"token {rank} is not the merge of two earlier ones")
            vocab.halves[rank], vocab.merged[pair], ranks[token] = pair, rank, rank
        return vocab

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes the merges at their boundary in reverse rank order, checking that no pair across the
        boundary would have merged first. Ties in rank go to the leftmost merge.
        """
        rank_limit = math.inf
        while self.merged.get((left, right), math.inf) >= rank_limit:
            if left in self.halves and (left > right or right not in self.halves):
                rank_limit, left = left, self.halves[left][1]
            elif right in self.halves:
                rank_limit = right + 1
                right = self.halves[right][0]
            else:
                return True
        return False


def _newer_unicode_characters() -> frozenset[str]:
    """Return the letters and numbers found only in the ``regex`` package's newer Unicode tables.

    Arrow and the public tokenizers use older tables, which split these characters like punctuation.
    """
    chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    is_arrow_alnum = pc.or_(pc.utf8_is_alpha(chars), pc.utf8_is_numeric(chars))
    return frozenset(chars.filter(pc.invert(is_arrow_alnum)).to_pylist())


class PrefixEncoder:
    """A per-task BPE encoder that runs in time linear in the text length."""

    def __init__(self, vocab: BpeVocabulary):
        self._tokens = vocab.tokens
        self._suffixes = vocab.suffixes
        self._recent = vocab.recent
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(vocab.stay_apart)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode a batch of texts to token ids, processing each distinct word and piece once."""

        def encode_words(words: pa.StringArray) -> pa.ListArray:
            pieces = _build_list_array(words, partial(map, self._pieces), pa.string())
            return _encode_and_concat(pieces, self._encode_pieces)

        return _encode_and_concat(_split_at_spaces(texts), encode_words)

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        order = pc.sort_indices(pieces).to_numpy()
        ids = _build_list_array(
            pieces.take(order).cast(pa.binary()), self._encode_sorted, pa.int32()
        )
        return ids.take(np.argsort(order))

    def _encode_sorted(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """Encode sorted pieces, reusing the previous piece's table for their common prefix."""
        previous, table = b"", []
        for piece in pieces:
            prefix_length = 0
            for previous_byte, current_byte in zip(previous, piece):
                if previous_byte != current_byte:
                    break
                prefix_length += 1
            previous = piece
            table = self.extend(table[:prefix_length], piece)
            yield self.ids(table)

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend a prefix's last-token table in place to cover the whole piece."""
        suffixes = self._suffixes
        is_compatible = self._fits
        for end in range(len(table) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = suffixes[piece[start:end]]
                if token >= 0 and (not start or is_compatible(table[start - 1], token)):
                    table.append(token)
                    break
        return table

    def ids(self, table: Sequence[int]) -> list[int]:
        """Return the token ids by backtracking through a last-token table."""
        ids, end = [], len(table)
        while end > 0:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def table(self, text: str) -> list[int]:
        """Build the last-token table: for each byte, the last token of its piece's prefix."""
        return self.edited("", [], 0, 0, text)

    def edited(
        self, text: str, table: list[int], start: int, stop: int, new: str
    ) -> list[int]:
        """Return the last-token table after replacing ``text[start:stop]`` with ``new``.

        Only pieces between the nearest context-independent boundaries are re-encoded. A piece
        whose start offset is unchanged reuses its entries up to the edit.
        """
        before = _PREVIOUS_SEAM.search(text, 0, start)
        after = _NEXT_SEAM.search(text, stop)
        low = before.start() + 1 if before else 0
        high = after.start() + 1 if after else len(text)
        result = table[: len(text[:low].encode())]
        edit_offset = len(result) + len(text[low:start].encode())
        old_sizes = (len(piece.encode()) for piece in self._pieces(text[low:high]))
        old_ends = dict(pairwise(accumulate(old_sizes, initial=len(result))))
        for piece in map(
            str.encode, self._pieces(text[low:start] + new + text[stop:high])
        ):
            offset = len(result)
            reuse_end = min(
                old_ends.get(offset, offset), edit_offset, offset + len(piece)
            )
            result += self.extend(table[offset:reuse_end], piece)
        return result + table[len(table) - len(text[high:].encode()) :]

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or self._recent.isdisjoint(text):
            return _PIECE.findall(text)
        masked = "".join(
            "#" if character in self._recent else character for character in text
        )
        bounds = accumulate(map(len, _PIECE.findall(masked)), initial=0)
        return [text[start:stop] for start, stop in pairwise(bounds)]


def _split_at_spaces(texts: pa.StringArray) -> pa.ListArray:
    """Split texts before each space that follows a visible ASCII byte (always a piece boundary)."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 128)
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, text_offsets).astype(np.int32), words
    )


def _build_list_array(
    inputs: pa.Array,
    make_lists: Callable[[Iterable], Iterable[list]],
    value_type: pa.DataType,
) -> pa.ListArray:
    """Build one list per input, working in chunks to limit the Python objects held in memory."""
    arrays = [pa.array([], pa.list_(value_type))]
    for start in range(0, len(inputs), _OBJECTS_PER_BATCH):
        values, offsets = [], [0]
        chunk = inputs.slice(start, _OBJECTS_PER_BATCH).to_numpy(zero_copy_only=False)
        for items in make_lists(chunk):
            values += items
            offsets.append(len(values))
        arrays.append(pa.ListArray.from_arrays(offsets, pa.array(values, value_type)))
    return pa.concat_arrays(arrays)


def _encode_and_concat(
    parts: pa.ListArray, encode: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    """Call ``encode`` on the distinct parts, then concatenate the token ids for each list."""
    distinct = parts.flatten().dictionary_encode()
    ids = encode(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)
