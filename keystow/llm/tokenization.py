"""Byte-level BPE for DataFrames: encoding, decoding and incremental re-encoding after edits.

``prefix_encoder`` encodes each text in full, without a shuffle or special tokens. Every transform
returns one row per input row: null and duplicate ids are preserved, other columns are dropped, and
empty input returns no rows. Null text is treated as empty and has no tokens. Invalid UTF-8 bytes
are replaced with U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit, overlay

from keystow.functions.names import column
from keystow.llm.batches import (
    byte_lengths,
    register_pickle_by_value,
    slice_by_size,
    split_batches,
)
from keystow.llm.expressions import to_valid_utf8
from keystow.llm.prefix_encoder import BpeVocabulary, PrefixEncoder
from keystow.llm.vocabulary import read_tokens

register_pickle_by_value(__name__)

# Encoding deduplicates words per batch, so it is the only step that benefits from large batches.
_ENCODE_BYTES_PER_BATCH = 16 << 20
_BYTES_PER_BATCH = 1 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

Batches = Iterator[pa.RecordBatch]


@cache
def read_merges(path: str) -> BpeVocabulary:
    """Load a BPE vocabulary from a rank file."""
    return BpeVocabulary.of(read_tokens(path))


def encode_texts(
    docs: DataFrame,
    vocab: BpeVocabulary,
    decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and token ``ids``, optionally with the round-trip ``decoded`` bytes."""

    def encode(batches: Batches, vocab: BpeVocabulary) -> Batches:
        encoder = PrefixEncoder(vocab)
        tokens = pa.array(vocab.tokens)
        for batch in split_batches(batches, "text", _ENCODE_BYTES_PER_BATCH):
            ids = encoder.encode(batch["text"])
            for chunk in slice_by_size(byte_lengths(batch["text"]), _BYTES_PER_BATCH):
                round_trip = (
                    {"decoded": _decode_id_lists(ids[chunk], tokens)} if decoded else {}
                )
                yield pa.record_batch(
                    {"id": batch["id"][chunk], "ids": ids[chunk], **round_trip}
                )

    output_schema = "ids array<int>" + (", decoded binary" if decoded else "")
    return _map_batches(
        docs, vocab, id_column, encode, output_schema, text=to_valid_utf8(text_column)
    )


def decode_ids(
    encoded_df: DataFrame,
    vocab: BpeVocabulary,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's id and ``decoded`` bytes (null for a null list or null/unknown token)."""

    def decode(batches: Batches, vocab: BpeVocabulary) -> Batches:
        tokens = pa.array(vocab.tokens)
        for batch in batches:
            yield pa.record_batch(
                {"id": batch["id"], "decoded": _decode_id_lists(batch["ids"], tokens)}
            )

    return _map_batches(
        encoded_df, vocab, id_column, decode, "decoded binary", ids=column(ids_column)
    )


def encode_editable(
    docs: DataFrame,
    vocab: BpeVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``text``, ``ids`` and the ``last_tokens`` state for ``edit_texts``."""
    initial_df = docs.select(
        column(id_column),
        lit("").alias("text"),
        array().cast("array<int>").alias("last_tokens"),
        column(text_column).alias("content"),
    )
    return append_texts(initial_df, vocab, col("content"), id_column)


def append_texts(
    editable_df: DataFrame,
    vocab: BpeVocabulary,
    suffix: Column,
    id_column: str = "doc_id",
) -> DataFrame:
    """Append ``suffix`` to each text from ``encode_editable`` and update its token ids."""
    return edit_texts(editable_df, vocab, F.length("text"), lit(0), suffix, id_column)


def edit_texts(
    editable_df: DataFrame,
    vocab: BpeVocabulary,
    start: Column,
    length: Column,
    replacement: Column,
    id_column: str = "doc_id",
) -> DataFrame:
    """Replace ``length`` characters at zero-based ``start``, re-encoding only around the edit.

    Input and output use the ``encode_editable`` schema. The range is clamped to the text, a null
    start means the end of the text, and a null length or replacement is treated as empty.
    """

    def apply_edits(batches: Batches, vocab: BpeVocabulary) -> Batches:
        encoder = PrefixEncoder(vocab)
        for batch in split_batches(batches, "edited", _BYTES_PER_BATCH):
            edits = batch.select(["text", "table", "start", "stop", "new"]).to_pylist()
            tables = [encoder.edited(**kwargs) for kwargs in edits]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "text": batch["edited"],
                    "ids": pa.array(map(encoder.ids, tables), _TOKEN_IDS_TYPE),
                    "last_tokens": pa.array(tables, _TOKEN_IDS_TYPE),
                }
            )

    text = col("text")
    text_length = F.length("text")
    new_text = to_valid_utf8(replacement)
    start = greatest(least(start, text_length), lit(0)).cast("int")
    length = least(greatest(length, lit(0)), text_length - start).cast("int")
    return _map_batches(
        editable_df,
        vocab,
        id_column,
        apply_edits,
        "text string, ids array<int>, last_tokens array<int>",
        text=text,
        table=col("last_tokens"),
        start=start,
        stop=start + length,
        new=new_text,
        edited=overlay(text, new_text, start + 1, length),
    )


def _map_batches(
    df: DataFrame,
    vocab: BpeVocabulary,
    id_column: str,
    transform: Callable[[Batches, BpeVocabulary], Batches],
    output_schema: str,
    **input_columns: Column,
) -> DataFrame:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(tuple(vocab))
    input_df = df.select(
        column(id_column).alias("id"),
        *(value.alias(name) for name, value in input_columns.items()),
    )
    result_df = input_df.mapInArrow(
        lambda batches: transform(batches, BpeVocabulary(*broadcast_vocab.value)),
        f"id {input_df.dtypes[0][1]}, {output_schema}",
    )
    return result_df.withColumnRenamed("id", id_column)


def _decode_id_lists(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()))
    grouped = pa.ListArray.from_arrays(
        offsets.astype(np.int32), token_bytes, mask=id_lists.is_null()
    )
    return pc.binary_join(grouped, b"")
