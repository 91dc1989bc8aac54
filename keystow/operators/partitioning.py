"""Partitioning and join helpers that parallelize small inputs and mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from keystow.functions.names import column, columns
from keystow.functions.values import fingerprint

BROADCAST_ROWS = 500_000

_SALT = "_salt"

# Salt a key if it would fill half a shuffle partition and has at least this fraction of all rows.
_LEAST_HOT_SHARE = 0.001


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _would_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough (4 MB by default) for Spark to use a single task."""
    return estimated_bytes(df) <= _get_sql_conf(df).filesOpenCostInBytes()


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of scan tasks (128 MB each by default), with a minimum of one."""
    return max(1, -(-estimated_bytes(df) // _get_sql_conf(df).filesMaxPartitionBytes()))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return _get_sql_conf(df).numShufflePartitions()


def dwarfs(table: DataFrame, batch: DataFrame) -> bool:
    """Return whether the table spans several scan tasks and is over four times the batch's size."""
    table_bytes = estimated_bytes(table)
    max_partition_bytes = _get_sql_conf(table).filesMaxPartitionBytes()
    return table_bytes > max_partition_bytes and table_bytes > 4 * estimated_bytes(
        batch
    )


def prevent_large_broadcast(df: DataFrame) -> DataFrame:
    """Count the rows of a DataFrame Spark would broadcast, and hint a sort-merge join if too many.

    Spark decides based on file size, but Parquet can compress sorted keys by a factor of 100.
    """
    if _would_broadcast(df) and df.count() > BROADCAST_ROWS:
        return df.hint("merge")
    return df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and hint a broadcast join if it is small, otherwise sort-merge."""
    return df.hint("broadcast" if df.count() <= BROADCAST_ROWS else "merge")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive work such as tokenization.

    Spark cannot split a row group, so a scan of a few files may run on a single core. A scan with
    at least one file or full partition per core is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) >= parallelism * _get_sql_conf(df).filesMaxPartitionBytes():
        return df
    return df if len(df.inputFiles()) >= parallelism else df.repartition(parallelism)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key, leaving the result partitioned by that key.

    Duplicates are dropped map-side before the shuffle. Only an input that fits in one task is
    repartitioned across all cores first, since AQE would otherwise coalesce it into one partition.
    """
    if fits_one_task(rows):
        rows = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, column(key)
        )
    return rows.dropDuplicates([key])


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    entries: Column | int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, handling key skew in ``rows``. Supports inner and all left joins.

    If ``lookup`` is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``rows``
    is not shuffled. Otherwise, one pass over the join keys detects hot keys. Their rows are salted
    across all shuffle partitions, and only the matching ``lookup`` rows are replicated per salt.

    File size can underestimate highly compressed data. For such a lookup table, pass the number of
    ``entries`` per row; it is then broadcast only if the total is at most ``BROADCAST_ROWS``.
    """
    if _would_broadcast(lookup):
        total_entries = (
            0 if entries is None else lookup.agg(F.sum(lit(entries))).first()[0]
        )
        if (total_entries or 0) <= BROADCAST_ROWS:
            return rows.join(lookup, list(on), how)
        lookup = lookup.hint("merge")

    num_partitions = get_shuffle_partitions(rows)
    key_hash = xxhash64(*columns(on))
    share = max(0.5 / num_partitions, _LEAST_HOT_SHARE)
    hot_hashes = [
        row.value for row in frequent_values(rows, {"key": key_hash}, share).collect()
    ]
    if not hot_hashes:
        return rows.join(lookup, list(on), how)

    # Derive the salt from the row's content so it is deterministic across task retries.
    salt = pmod(fingerprint(rows.schema), lit(num_partitions)).cast("int")
    salted = rows.withColumn(_SALT, when(key_hash.isin(hot_hashes), salt).otherwise(0))
    # Cast the lookup keys first, because equal numbers of different widths hash differently.
    lookup_hash = xxhash64(
        *(column(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    max_salt = when(lookup_hash.isin(hot_hashes), num_partitions - 1).otherwise(0)
    replicated_lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
    return salted.join(replicated_lookup, [*on, _SALT], how).drop(_SALT)


def partition_salt(num_groups: int) -> Column:
    """Return a grouping key for two-stage aggregation, so no single task merges every sketch."""
    return (spark_partition_id() % num_groups).alias("_task_group")


def frequent_values(
    rows: DataFrame, exprs: Mapping[str, Column], share: float
) -> DataFrame:
    """Return, for each named ``field``, every ``value`` found in at least ``share`` of the rows.

    All expressions must have the same type. Values below half that share are never returned, which
    bounds the result size. The sketch is sized to keep the ``row_estimate`` error below a quarter
    of the share for any data distribution.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(16 / share)
    aliases = {name: f"_{i}" for i, name in enumerate(exprs)}
    sketches, top_k_structs = [], []
    for name, alias in aliases.items():
        sketches.append(
            expr(f"approx_top_k_accumulate({alias}, {max_tracked}) AS {alias}")
        )
        top_values = expr(
            f"approx_top_k_estimate(approx_top_k_combine({alias}, {max_tracked}), {top_k})"
        )
        top_k_structs.append(struct(lit(name).alias("field"), top_values.alias("top")))
    return (
        rows.select(
            partition_salt(256),
            *(exprs[name].alias(alias) for name, alias in aliases.items()),
        )
        .groupBy("_task_group")
        .agg(count("*").alias("total"), *sketches)
        # Group by a constant: a global aggregation fails on empty input, with no sketch to combine.
        .groupBy(lit("all"))
        .agg(F.sum("total").alias("total"), array(*top_k_structs).alias("tops"))
        .select("total", inline("tops"))
        .select("total", "field", inline("top").alias("value", "row_estimate"))
        .filter(col("row_estimate") >= 0.75 * share * col("total"))
        .drop("total")
    )
