"""Streaming load jobs. Each replays a table in micro-batches, with a mid-stream restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from keystow.functions.times import parse_date
from keystow.operators.cells import CELL_COLUMNS
from keystow.operators.documents import ID_COLUMN
from keystow.plans.inputs import PERSON_KEY, format_for_report, table, table_path
from keystow.sources.cell_table import CellTable
from keystow.sources.search_index import IndexOptions, SearchIndex
from keystow.sources.target import Delivery
from keystow.streaming.daily import DailyTable, DailyTermCounts
from keystow.streaming.landing import BatchLoader, replay_deliveries, replay_table
from keystow.streaming.sinks import create_cell_sink, create_index_sink
from keystow.workspace import new_folder_path


def _replay(
    spark: SparkSession, data_dir: str, name: str, load_batch: BatchLoader, *fields: str
) -> None:
    replay_table(
        spark,
        table_path(data_dir, name),
        load_batch,
        new_folder_path(spark, "stream"),
        fields,
    )


def stream_index_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the people export, then insert new people from the stream, skipping existing keys."""
    index = SearchIndex(spark, new_folder_path(spark, "indexes"), "people")
    options = IndexOptions(key=PERSON_KEY, strategy="skip", order_by="record_id")
    index.load(table(spark, data_dir, "people"), options)
    load_batch = create_index_sink(index, options, delivery_column="batch_no")
    updates = table(spark, data_dir, "people_updates")
    replay_deliveries(
        updates, col("batch_no"), load_batch, new_folder_path(spark, "stream")
    )
    fields = "record_id", "batch_no", "name", "birthday", "age", "description", "amount"
    return format_for_report(index.documents().select(ID_COLUMN, *fields))


def stream_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream. Late-arriving rows fill nulls but never overwrite newer values."""
    index = SearchIndex(spark, new_folder_path(spark, "indexes"), "people")
    options = IndexOptions(key=PERSON_KEY, strategy="upsert", version="record_id")
    _replay(spark, data_dir, "people_updates", create_index_sink(index, options))
    fields = "record_id", "name", "age", "description", "amount", "ip"
    return format_for_report(index.documents().select(ID_COLUMN, *fields))


def stream_cells_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream searches into a cell table that holds the latest search for each user."""
    fields = (
        "uid",
        "log_id",
        "received_at",
        "query",
        "country",
        "province",
        "city",
        "sttime",
    )
    cell_table = CellTable(spark, new_folder_path(spark, "tables"), "latest_search")
    _replay(
        spark,
        data_dir,
        "search_log",
        create_cell_sink(cell_table, "uid", version="log_id"),
        *fields,
    )
    return cell_table.cells().select(*CELL_COLUMNS)


def stream_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each streamed search exactly once to a table partitioned by client-side event date."""
    day = parse_date(col("sttime")).cast("date").cast("string")
    day = coalesce(day, lit("unknown"))
    daily_table = DailyTable(
        spark, new_folder_path(spark, "searches"), "log_id", "search_day"
    )

    def append_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        daily_table.append(batch_df.withColumn("search_day", day), delivery)

    _replay(spark, data_dir, "search_log", append_batch)
    return daily_table.read().select("log_id", "search_day", "uid", "query", "sttime")


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily query term counts from the search stream."""
    day = col("received_at").cast("date")
    output_dir = new_folder_path(spark, "term_counts")
    counts = DailyTermCounts(spark, output_dir, "log_id", "received_day", "query")

    def append_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        counts.append(batch_df.withColumn("received_day", day), delivery)

    _replay(
        spark, data_dir, "search_log", append_batch, "log_id", "received_at", "query"
    )
    return counts.read()
