"""Entry points for loading Parquet data into a search index or a wide-column table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keystow.errors import LoadRefused
from keystow.functions.names import Names, column, require_columns
from keystow.sources.cell_table import CellTable
from keystow.sources.parquet import read_parquet
from keystow.sources.search_index import IndexOptions, SearchIndex
from keystow.sources.target import Delivery
from keystow.workspace import materialize

# Above this many deliveries, partitioning the input once is cheaper than scanning it per delivery.
_DELIVERY_COUNT_THRESHOLD = 6


def load_index(
    spark: SparkSession,
    input_path: str,
    root: str,
    index_name: str,
    key: Names = None,
    analysers: Names = None,
    strategy: str | None = None,
    recreate: bool = False,
    delivery: Delivery | None = None,
    **options: Any,
) -> SearchIndex:
    """Load a Parquet file or directory with any schema into an index under ``root``.

    ``key``, ``analysers``, ``strategy`` and any extra options are passed to ``IndexOptions``.
    If ``recreate`` is set, the existing index is replaced entirely.
    """
    index = SearchIndex(spark, root, index_name)
    index_options = IndexOptions(
        key=key, analysers=analysers, strategy=strategy, **options
    )
    index.load(read_parquet(spark, input_path), index_options, recreate, delivery)
    return index


def load_cells(
    spark: SparkSession,
    input_path: str,
    root: str,
    table_name: str,
    row_key: str,
    family: str | None = None,
    order_by: Names = None,
    version: str | None = None,
    delivery: Delivery | None = None,
) -> CellTable:
    """Load a Parquet file or directory with any schema into a cell table under ``root``.

    The arguments after ``table_name`` are passed to ``CellTable.put_rows``.
    """
    table = CellTable(spark, root, table_name)
    table.put_rows(
        read_parquet(spark, input_path), row_key, family, order_by, version, delivery
    )
    return table


def split_deliveries(df: DataFrame, delivery_col: str) -> dict[int, DataFrame]:
    """Split the input by delivery number, in ascending order. Only the numbers are collected."""
    require_columns(df, [delivery_col], "delivery")
    numbers = [
        number for (number,) in df.select(column(delivery_col)).distinct().collect()
    ]
    if not all(isinstance(number, int) for number in numbers):
        raise LoadRefused(f"every row needs a whole delivery number in {delivery_col}")
    if len(numbers) > _DELIVERY_COUNT_THRESHOLD:
        rebalanced = df.hint("rebalance", column(delivery_col))
        df = materialize(rebalanced, "deliveries", partition_by=[delivery_col])
    return {
        number: df.filter(column(delivery_col) == number) for number in sorted(numbers)
    }


def load_backlog(
    index: SearchIndex,
    df: DataFrame,
    source: str,
    delivery_col: str,
    options: IndexOptions,
    stop_after: int | None = None,
) -> list[int]:
    """Load the source's pending deliveries in order and return the numbers of those loaded.

    Each delivery is marked as loaded in the same commit that makes it visible. Whether the job
    fails or stops after ``stop_after`` deliveries, the next run resumes where it left off.
    """
    deliveries = split_deliveries(df, delivery_col)
    if not deliveries:
        # Even an empty backlog creates the index and declares its fields.
        index.load(df, options)
    snapshot = index.snapshot()
    pending = [
        number
        for number in deliveries
        if not snapshot.has_loaded(Delivery(source, number))
    ]
    for number in pending[:stop_after]:
        index.load(deliveries[number], options, delivery=Delivery(source, number))
    return pending[:stop_after]
