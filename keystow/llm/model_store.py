"""Persistence of fitted models across runs. A model is a few named arrays of bounded size."""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from keystow.sources.output import Output

Arrays = dict[str, np.ndarray]


def load_or_fit(
    spark: SparkSession, store_dir: str | None, name: str, fit: Callable[[], Arrays]
) -> Arrays:
    """Load the named model from ``store_dir``, or fit and save it if it does not exist.

    Models are published atomically. If ``store_dir`` is not set, the model is fitted but not saved.
    """
    if not store_dir:
        return fit()
    output = Output(spark, f"{store_dir}/{name}")
    if model_dir := output.current():
        stored_rows = spark.read.parquet(model_dir).collect()
        return {row.array: np.load(io.BytesIO(row.content)) for row in stored_rows}
    arrays = fit()
    table = pa.table(
        {"array": list(arrays), "content": list(map(_serialize_array, arrays.values()))}
    )
    with output.replacing() as model_dir:
        spark.createDataFrame(table).coalesce(1).write.parquet(model_dir)
    return arrays


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array, allow_pickle=False)
    return buffer.getvalue()
