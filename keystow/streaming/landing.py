"""Stream files from a landing folder and replay stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import Future
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keystow.functions.names import Names, columns, parse_names
from keystow.operators.partitioning import estimated_bytes
from keystow.sources.files import Folder, escape_glob
from keystow.sources.parquet import read_parquet
from keystow.sources.target import Delivery
from keystow.workspace import generate_unique_name

# Loads one micro-batch into a target, skipping deliveries that are already committed.
BatchLoader = Callable[[DataFrame, Delivery], None]

# Default maximum input size per micro-batch when replaying a table.
BATCH_BYTES = 64 << 30
_MIN_FILES = 3


def read_landing(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its subfolders.

    Stage each delivery elsewhere and move its folder in, so that it becomes visible atomically.
    ``options`` are passed to Spark's file source. Options such as ``maxBytesPerTrigger`` can split
    a delivery across batches, so use them only with targets that do not depend on arrival order.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(str(path))


def start_loading(
    stream_df: DataFrame,
    load_batch: BatchLoader,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that loads a target with exactly-once semantics.

    The query triggers every ``interval`` or, if unset, processes the available data and stops.
    After a failure, Spark retries the last batch with the same batch id, and the target skips it
    if it was committed. The delivery source is named after the query id, which is stored in the
    checkpoint, so a new checkpoint is never mistaken for an old one.
    """
    source_name: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_batch(batch_df, Delivery(source_name.result(), batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", str(checkpoint_path)).start()
    source_name.set_result(f"stream {query.id}")
    return query


def replay_table(
    spark: SparkSession,
    source_path: str,
    load_batch: BatchLoader,
    path: str,
    fields: Names = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Backfill an order-independent target by streaming a table's existing files.

    Each batch reads at most ``batch_bytes``, or a single larger file. To fail fast, the stream
    first processes one file and stops, then resumes from its checkpoint under ``path``. Calling
    this again with the same ``path`` resumes the backfill. The table is only copied to a staging
    folder if it has too few files for multiple batches.
    """
    folder = Folder(spark, path)
    source_df = read_parquet(spark, source_path)
    selected_df = source_df.select(*columns(parse_names(fields) or source_df.columns))
    if len(source_df.inputFiles()) < _MIN_FILES:
        if not folder.names("staged.txt"):
            staging_path = f"{folder.path}/{generate_unique_name('staged')}"
            rows_per_file = max(1, math.ceil(selected_df.count() / _MIN_FILES))
            selected_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_path
            )
            folder.create_text("staged.txt", staging_path)
        source_path = folder.read_text("staged.txt")
        source_df = spark.read.schema(selected_df.schema).parquet(source_path)

    first_file = escape_glob(unquote(min(source_df.inputFiles()).rpartition("/")[2]))
    max_bytes = max(1, min(batch_bytes, estimated_bytes(source_df) // 2))
    # By default, the file source ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(selected_df.schema).options(
        maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
    )
    # A resumed stream retries its uncommitted batch, so the glob must not exclude those files.
    for glob_pattern in ["*"] if folder.names("checkpoint") else [first_file, "*"]:
        stream_df = reader.parquet(str(source_path), pathGlobFilter=glob_pattern)
        start_loading(
            stream_df, load_batch, f"{folder.path}/checkpoint"
        ).awaitTermination()


def replay_deliveries(
    df: DataFrame,
    delivery_no: Column,
    load_batch: BatchLoader,
    path: str,
    num_runs: int = 3,
) -> None:
    """Backfill an order-dependent target through a landing folder under ``path``.

    Rows are partitioned into deliveries by the integer ``delivery_no`` and arrive in ascending
    order. The stream is run up to ``num_runs`` times, resuming from its checkpoint each time.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    df.withColumn("_no", delivery_no).write.partitionBy("_no").parquet(
        f"{folder.path}/waiting"
    )
    pending = sorted(
        folder.names("waiting/_no=*"), key=lambda name: int(name.partition("=")[2])
    )

    folder.create_folder("landing")
    stream_df = read_landing(spark, f"{folder.path}/landing", df.schema)
    if not pending:
        # An empty file still triggers a batch, which creates the target.
        df.write.parquet(f"{folder.path}/waiting/_no=0")
        pending = ["_no=0"]
    num_runs = min(num_runs, len(pending))
    for run in range(num_runs):
        for name in pending[
            len(pending) * run // num_runs : len(pending) * (run + 1) // num_runs
        ]:
            folder.rename(
                f"waiting/{name}", f"landing/delivery_{name.partition('=')[2]}"
            )
        start_loading(
            stream_df, load_batch, f"{folder.path}/checkpoint"
        ).awaitTermination()
