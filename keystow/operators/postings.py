"""Build an inverted index: a sorted posting list per term, split into blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from keystow.functions.text import words
from keystow.operators.partitioning import fits_one_task
from keystow.operators.term_batches import invert, map_term_lists
from keystow.workspace import materialize

BLOCK_SIZE = 128


def posting_lists(documents: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return blocks of ascending ``docs`` with ``term_counts``, sorted by ``term``, ``block_no``.

    ``documents`` must have one row per ``doc`` with its ``text``.

    A common term can occur in most documents, so its postings are never collected in one task.
    Each id range is inverted independently into sorted runs. Only a term's per-range sizes are
    combined, to compute each run's offset. The runs are then split at block boundaries.
    """
    runs = _sorted_runs(documents)
    size = col("size")
    range_offset = (
        F.sum(size).over(Window.partitionBy("term").orderBy("range_no")) - size
    )
    range_offsets = (
        runs.groupBy("term", "range_no")
        .agg(F.sum(size).alias("size"))
        .select("term", "range_no", range_offset.alias("offset"))
    )
    range_window = Window.partitionBy("term", "range_no").orderBy(get("docs", 0))
    block_slices = (
        runs.join(range_offsets, ["term", "range_no"])
        .withColumn("offset", col("offset") + F.sum(size).over(range_window) - size)
        .select("term", inline(_split_run_into_blocks(block_size)))
    )
    sorted_slices = sort_array(collect_list(struct("docs", "term_counts")))
    return (
        block_slices.repartitionByRange("term", "block_no")
        .groupBy("term", "block_no")
        .agg(
            *(
                flatten(sorted_slices[name]).alias(name)
                for name in ("docs", "term_counts")
            )
        )
        .sortWithinPartitions("term", "block_no")
    )


def _sorted_runs(documents: DataFrame) -> DataFrame:
    """Build a sorted run of postings per term and batch of ids, with its ``size`` and ``range_no``.

    The runs are materialized because recomputing them could sample different range boundaries.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    partitioned = documents.repartitionByRange(
        *([parallelism] if fits_one_task(documents) else []), "doc"
    )
    id_type = documents.schema["doc"].dataType.simpleString()
    tokenized = partitioned.sortWithinPartitions("doc").select(
        "doc", words("text").alias("terms")
    )
    schema = f"term string, docs array<{id_type}>, term_counts array<int>"
    runs = map_term_lists(tokenized, invert, schema).withColumns(
        {"range_no": spark_partition_id(), "size": F.size("docs")}
    )
    return materialize(runs, "posting_runs")


def _split_run_into_blocks(block_size: int) -> Column:
    """Split a run into one slice for each block it overlaps."""
    offset = col("offset")

    def slice_for_block(block_no: Column) -> Column:
        start = greatest(block_no * block_size - offset, lit(0))
        length = (block_no + 1) * block_size - offset - start
        slices = [
            F.slice(name, (start + 1).cast("int"), length.cast("int")).alias(name)
            for name in ("docs", "term_counts")
        ]
        return struct(block_no.cast("int").alias("block_no"), *slices)

    last = offset + col("size") - 1
    return transform(
        sequence(floor(offset / block_size), floor(last / block_size)), slice_for_block
    )
