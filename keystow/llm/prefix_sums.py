"""Distributed row numbers and running totals for arbitrarily large groups.

A window function would process each group in a single task. Instead, rows are range-partitioned
and sorted, each task computes local prefix sums, and a table with one row per partition and group
supplies the offsets. Partitions are materialized first so task retries see the same boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from keystow.llm.batches import register_pickle_by_value
from keystow.operators.partitioning import join_skewed
from keystow.workspace import materialize

register_pickle_by_value(__name__)


def with_row_number(
    df: DataFrame, group_column: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive, zero-based row numbers within each group. Group keys must not be null.

    If ``order_by`` is empty, rows are numbered in their current partitions without being shuffled.
    """
    sorted_df = (
        _range_partition_and_sort(df, group_column, order_by)
        if order_by
        else df.sortWithinPartitions(group_column)
    )
    local_df = sorted_df.withColumn(output_column, monotonically_increasing_id())
    return _add_partition_offsets(local_df, group_column, lit(1), output_column)


def with_running_total(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add a per-group running total of an integer column, excluding the current row."""

    def add_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = batch[value_column].to_numpy().astype(np.int64)
            yield batch.append_column(
                output_column, pa.array(total + np.cumsum(values) - values)
            )
            total += values.sum()

    schema = df.withColumn(output_column, col(value_column).cast("long")).schema
    local_df = _range_partition_and_sort(df, group_column, order_by).mapInArrow(
        add_totals, schema
    )
    return _add_partition_offsets(
        local_df, group_column, col(value_column), output_column
    )


def _range_partition_and_sort(
    df: DataFrame, group_column: str, order_by: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(group_column, *order_by).sortWithinPartitions(
        group_column, *order_by
    )


def _add_partition_offsets(
    local_df: DataFrame, group_column: str, value: Column, output_column: str
) -> DataFrame:
    """Convert per-partition running totals into per-group running totals."""
    materialized_df = materialize(
        local_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    partition_stats = materialized_df.groupBy(group_column, "_range").agg(
        F.min(output_column).alias("_first"), F.sum(value).alias("_sum")
    )
    cumulative_sum = F.sum("_sum").over(
        Window.partitionBy(group_column).orderBy("_range")
    )
    offset = (cumulative_sum - col("_sum") - col("_first")).alias("_shift")
    offsets_df = materialize(
        partition_stats.select(group_column, "_range", offset), "shifts"
    )
    joined_df = join_skewed(
        materialized_df, offsets_df, [group_column, "_range"], entries=1
    )
    return joined_df.withColumn(output_column, col(output_column) + col("_shift")).drop(
        "_range", "_shift"
    )
