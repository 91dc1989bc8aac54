"""Map-side aggregation of terms per Arrow batch, within the task that tokenized the documents.

Native Spark would explode every occurrence into a row and then sort or shuffle them. These
functions emit one row per distinct term instead, leaving Spark to aggregate across batches. The
last column of each input batch must be a list of terms. The module is pickled by value, so it does
not need to be installed on executors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, array_size, concat, explode, lit
from pyspark.sql.types import StructType

from keystow.functions.names import columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Maximum term occurrences grouped at once. Bounds memory, as each one needs several integers.
OCCURRENCES_PER_STEP = 500_000

# Number of terms in a document for each padding row added to the Arrow batch.
TERMS_PER_ROW = 50


def map_term_lists(
    df: DataFrame, batch_func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``batch_func`` with ``mapInArrow``, using fewer documents per batch when they are long.

    Spark sizes batches by row count, so each long term list is followed by padding rows with null
    terms. These take up space in the batch without affecting the output of this module's functions.
    """
    *other_cols, terms = columns(df.columns)
    padding_count = (array_size(terms) / TERMS_PER_ROW).cast("int")
    padding = array_repeat(lit(None).cast(df.schema[-1].dataType), padding_count)
    padded_terms = explode(concat(array(terms), padding)).alias(df.columns[-1])
    return df.select(*other_cols, padded_terms).mapInArrow(batch_func, schema)


def gather_positions(batches: Batches) -> Batches:
    """Collect the ``positions`` of each ``term`` per document, preserving the other columns."""
    for batch in _slice_batches(batches):
        row_indices, terms = _flatten_terms(batch)
        positions = (
            np.arange(len(row_indices))
            - np.searchsorted(row_indices, np.arange(len(batch)))[row_indices]
        )
        group_keys = row_indices * len(terms.dictionary) + terms.indices.to_numpy()
        order = np.argsort(group_keys, kind="stable")
        run_starts = _find_run_starts(group_keys[order])
        other_cols = [col.take(row_indices[run_starts]) for col in batch.columns[:-1]]
        term_cols = terms.take(
            order[run_starts]
        ).dictionary_decode(), _build_list_array(run_starts, positions[order])
        yield pa.record_batch(
            [*other_cols, *term_cols], [*batch.schema.names[:-1], "term", "positions"]
        )


def invert(batches: Batches) -> Batches:
    """Build posting lists per ``term``: ``docs`` (first column) in input order and ``term_counts``."""
    for batch in _slice_batches(batches):
        row_indices, terms, counts = _build_postings(batch)
        run_starts = _find_run_starts(terms.indices.to_numpy())
        posting_lists = _build_list_array(
            run_starts, batch[0].take(row_indices)
        ), _build_list_array(run_starts, counts)
        names = ["term", "docs", "term_counts"]
        yield pa.record_batch(
            [terms.take(run_starts).dictionary_decode(), *posting_lists], names
        )


def count_terms(batches: Batches) -> Batches:
    """Compute ``doc_count``, ``total_count`` and ``max_count`` by first column and ``term``."""
    for batch in _slice_batches(batches):
        row_indices, terms, counts = _build_postings(batch)
        postings = pa.table(
            {"group": batch[0].take(row_indices), "term": terms.indices, "n": counts}
        )
        totals = postings.group_by(["group", "term"], use_threads=False).aggregate(
            [("n", "count"), ("n", "sum"), ("n", "max")]
        )
        totals = totals.set_column(1, "term", terms.dictionary.take(totals["term"]))
        names = [batch.schema.names[0], "term", "doc_count", "total_count", "max_count"]
        yield from totals.rename_columns(names).to_batches()


def _slice_batches(batches: Batches) -> Batches:
    """Yield slices of at most ``OCCURRENCES_PER_STEP`` terms, or a single oversized document."""
    for batch in batches:
        sizes = pc.list_value_length(batch.columns[-1]).fill_null(0).to_numpy()
        end_offsets = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            max_offset = end_offsets[start] - sizes[start] + OCCURRENCES_PER_STEP
            stop = max(
                start + 1, int(np.searchsorted(end_offsets, max_offset, "right"))
            )
            yield batch[start:stop]
            start = stop


def _flatten_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the row index and term of every occurrence, in text order."""
    term_lists = batch.columns[-1]
    return (
        pc.list_parent_indices(term_lists).to_numpy(),
        term_lists.flatten().dictionary_encode(),
    )


def _build_postings(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Return each distinct (row index, term) pair with its count, sorted by term and then row."""
    row_indices, terms = _flatten_terms(batch)
    pair_keys = terms.indices.to_numpy().astype(np.int64) * len(batch) + row_indices
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    term_ids, row_indices = np.divmod(pair_keys, len(batch))
    return (
        row_indices,
        pa.DictionaryArray.from_arrays(term_ids, terms.dictionary),
        counts,
    )


def _find_run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1))


def _build_list_array(
    starts: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    values = values.astype(np.int32) if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
