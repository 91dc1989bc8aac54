"""Estimates for sizing a target. Each aggregates all rows into summaries of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    nullif,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from keystow.functions.names import Names, column, parse_names
from keystow.operators.cells import cell_size
from keystow.operators.partitioning import (
    frequent_values,
    get_shuffle_partitions,
    partition_salt,
)

# With 2 ** 14 HyperLogLog registers, distinct counts have a standard error of 0.8%.
_HLL_BITS = 14


def estimate_field_cardinality(
    df: DataFrame, fields: Names, period: Column
) -> DataFrame:
    """Estimate the distinct non-null values per ``field`` and ``period``, plus an 'all' total.

    The total is computed by merging the per-period sketches, so the input is scanned once.
    """
    fields = parse_names(fields)

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = when(column(name).isNotNull(), xxhash64(column(name)))
        hll = hll_sketch_agg(hashed, _HLL_BITS)
        return struct(lit(name).alias("field"), hll.alias("hll"))

    sketches = array(*map(build_sketch, fields)).alias("sketches")
    periods = explode(array(col("period").cast("string"), lit("all"))).alias("period")
    # Add empty sketches so that 'all' is reported even for empty input.
    empty_sketches = df.filter(lit(False)).agg(lit("all"), sketches)
    return (
        df.groupBy(period.alias("period"), partition_salt(32))
        .agg(sketches)
        .select(periods, "sketches")
        .union(empty_sketches)
        .select("period", inline("sketches"))
        .groupBy("field", "period")
        .agg(hll_sketch_estimate(hll_union_agg("hll")).alias("distinct_estimate"))
    )


def find_hot_keys(df: DataFrame, fields: Names, share: float = 0.01) -> DataFrame:
    """Return the ``frequent_values`` of candidate key columns, except nulls and empty strings."""
    values = {
        name: nullif(column(name).cast("string"), lit(""))
        for name in parse_names(fields)
    }
    return frequent_values(df, values, share).dropna(subset="value")


def compute_row_size_stats(
    cell_versions: DataFrame, version_id_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Return the row count and p50, p90, p99 and max row size in bytes per family of a cell dump.

    Each version is counted once. Percentiles have a relative rank error of at most ``1 / accuracy``.
    """
    cell_sizes = cell_versions.select(
        column(version_id_col), "family", "row_key", cell_size().alias("bytes")
    )
    row_sizes = (
        cell_sizes.distinct()
        .groupBy("family", "row_key")
        .agg(F.sum("bytes").alias("bytes"))
    )
    percents = (50, 90, 99)
    percentiles = percentile_approx(
        "bytes", [percent / 100 for percent in percents], accuracy
    )
    return row_sizes.groupBy("family").agg(
        count("*").alias("row_count"),
        *(
            percentiles[i].alias(f"p{percent}_bytes")
            for i, percent in enumerate(percents)
        ),
        F.max("bytes").alias("max_bytes"),
    )


def compute_split_points(
    df: DataFrame, key: str, ranges: int = 16, num_tiles: int = 256
) -> DataFrame:
    """Return keys that split the N distinct non-empty keys into near-equal ranges, in byte order.

    Each partition of distinct keys is sorted locally and divided into about ``num_tiles`` tiles.
    Only each tile's maximum key and size are merged. A partition contributes at most one tile of
    error at either end, so a split's rank error is at most about ``2 * N / num_tiles``.
    """
    keys = df.select(column(key).alias("key")).filter(col("key") != "")
    (approx_key_count,) = keys.agg(approx_count_distinct("key")).first()
    tile_size = max(1, approx_key_count // (get_shuffle_partitions(keys) * num_tiles))
    tile_id = expr(f"monotonically_increasing_id() DIV {tile_size}")
    summary = (
        keys.distinct()
        .sortWithinPartitions("key")
        .select("key", spark_partition_id().alias("share"), tile_id.alias("tile"))
        .groupBy("share", "tile")
        .agg(F.max("key").alias("split_key"), count("*").alias("size"))
    )
    running_window = Window.orderBy("split_key")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.sum("size").over(running_window)
    total = F.sum("size").over(full_window)
    split_bounds = summary.select(
        "split_key",
        (floor((running_total - col("size")) * ranges / total) + 1)
        .cast("int")
        .alias("first"),
        least(floor(running_total * ranges / total), lit(ranges - 1))
        .cast("int")
        .alias("last"),
    )
    split_numbers = explode(sequence("first", "last")).alias("split_no")
    return split_bounds.filter(col("first") <= col("last")).select(
        split_numbers, "split_key"
    )
