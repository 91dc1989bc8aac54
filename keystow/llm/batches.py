"""Running numpy and Arrow code inside tasks with bounded memory."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's code along with its jobs, so that executors need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs whose sizes add up to the limit at most, or hold a single item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        reach = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, reach, "right")))
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The bytes in each text; none in a null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts in a row, without a copy, and the bounds of the texts in them."""
    texts = texts.cast(pa.string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], name: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes in the named column, or one row."""
    for batch in batches:
        for part in slice_by_size(byte_lengths(batch[name]), limit):
            yield batch[part]
