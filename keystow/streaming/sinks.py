"""Streaming sinks for search indexes and cell tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from keystow.functions.names import Names, column, parse_names
from keystow.sources.cell_table import CellTable
from keystow.sources.search_index import IndexOptions, SearchIndex, resolve_strategy
from keystow.sources.target import Delivery, Target
from keystow.streaming.landing import BatchLoader


def create_index_sink(
    index: SearchIndex, options: IndexOptions, delivery_column: str | None = None
) -> BatchLoader:
    """Create a sink that loads each micro-batch into the index.

    A batch may contain several deliveries. If ``delivery_column`` numbers them, the result matches
    loading them sequentially: for each id, the earliest delivery takes precedence under ``skip``,
    and the latest under the other strategies.
    """
    if delivery_column:
        delivery_no = column(delivery_column)
        precedence = (
            -delivery_no
            if resolve_strategy(options.strategy) == "skip"
            else delivery_no
        )
        options = replace(
            options, order_by=[precedence, *parse_names(options.order_by)]
        )

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        index.load(batch_df, options, delivery=delivery)

    return process_batch


def create_cell_sink(
    table: CellTable,
    row_key: str,
    family: str | None = None,
    order_by: Names = None,
    version: str | None = None,
) -> BatchLoader:
    """Create a sink that writes each micro-batch to the cell table.

    If ``version`` is set, late-arriving rows never overwrite newer ones.
    """

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        table.put_rows(batch_df, row_key, family, order_by, version, delivery)

    return process_batch


def with_compaction(
    load_batch: BatchLoader, target: Target, max_loads: int = 50
) -> BatchLoader:
    """Wrap a sink to compact the target between batches when a table exceeds ``max_loads`` loads.

    Every batch adds folders that readers must merge, so long-running streams need compaction.
    """

    def process_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        load_batch(batch_df, delivery)
        if any(
            len(loads) > max_loads
            for loads in target.snapshot().manifest.loads.values()
        ):
            target.compact()

    return process_batch
