"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Each group is assigned whole to the least-loaded shard, largest group first. Groups of equal size
are interchangeable, so the heap needs only a size histogram: ``n`` bytes contain fewer than
``sqrt(2 n)`` distinct sizes. The resulting quotas for each size are then filled in parallel.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from keystow.llm.batches import register_pickle_by_value
from keystow.llm.expressions import bisect_right
from keystow.llm.prefix_sums import with_row_number
from keystow.llm.rows import ROW_KEY, join_original_rows, row_key, unpack_rows
from keystow.operators.partitioning import join_skewed
from keystow.workspace import materialize

register_pickle_by_value(__name__)


def assign_shards(
    df: DataFrame, num_shards: int, group_key: Column, size: Column
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Rows with the same ``group_key``, including null, get adjacent slots in one shard. Shard loads
    differ by at most the smallest group in the fullest shard. A ``size`` that is null or below 1
    counts as 1. Load ties go to the lower shard and equal-sized groups are ordered by hash, so the
    result is independent of partitioning. Duplicate rows each get a slot, existing ``shard`` and
    ``slot`` columns are replaced, and empty input returns no rows.

    The wide rows are shuffled once, by row hash. No group or shard has to fit in a single task.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keys_df = materialize(
        df.select(
            row_key(df),
            xxhash64(group_key).alias("group"),
            greatest(size.cast("long"), lit(1)).alias("size"),
            # Once materialized, this id lets range partitioning spread duplicates across tasks.
            monotonically_increasing_id().alias("copy"),
        ),
        "members",
    )
    groups_df = keys_df.groupBy("group").agg(F.sum("size").alias("load"))
    assigned_df = join_skewed(
        keys_df,
        materialize(_assign_groups_to_shards(groups_df, num_shards), "placement"),
        ["group"],
    )
    slots_df = with_row_number(
        assigned_df.drop("size"), "shard", ["group", ROW_KEY, "copy"], "slot"
    )
    joined_df = join_original_rows(
        slots_df.select(ROW_KEY, "shard", "slot"), df, keys_df
    )
    return unpack_rows(joined_df, {"shard": col("shard"), "slot": col("slot")})


def write_shards(
    assigned_df: DataFrame, path: str, contiguous: bool = False
) -> DataFrame:
    """Write new ``shard=N`` Parquet partitions, each file sorted by slot, and read them back.

    By default, every task writes one file per shard. ``contiguous`` adds a shuffle so that each
    file has consecutive slots and each task writes only a few shards. Use it for thousands of them.
    """
    if contiguous:
        assigned_df = assigned_df.repartitionByRange("shard", "slot")
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(path)


def allocate_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Allocate ``count`` equal-sized groups and return the number assigned to each shard.

    Updates the (load, shard) heap in place, with the same result as assigning groups one at a time.
    Shards within one group of the minimum load are filled round-robin, so whole rounds are
    allocated at once until they catch up with the next shard.
    """
    allocation: Counter[int] = Counter()
    while count:
        least_loaded = [heapq.heappop(heap)]
        next_round_entry = (least_loaded[0][0] + size, least_loaded[0][1])
        while heap and len(least_loaded) < count and heap[0] < next_round_entry:
            least_loaded.append(heapq.heappop(heap))
        rounds = count // len(least_loaded)
        if heap:
            rounds = min(rounds, max(1, (heap[0][0] - least_loaded[-1][0]) // size))
        for load, shard in least_loaded:
            allocation[shard] += rounds
            heapq.heappush(heap, (load + rounds * size, shard))
        count -= rounds * len(least_loaded)
    return allocation


def _assign_groups_to_shards(groups_df: DataFrame, num_shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""

    def compute_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            allocations = [
                allocate_to_least_loaded(heap, row["load"], row["count"])
                for row in batch.to_pylist()
            ]
            shard_ids = pa.array(
                [list(counts) for counts in allocations], pa.list_(pa.int32())
            )
            end_offsets = pa.array(
                [list(accumulate(counts.values())) for counts in allocations]
            )
            yield pa.record_batch(
                {"load": batch["load"], "takers": shard_ids, "ends": end_offsets}
            )

    histogram = (
        groups_df.groupBy("load")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("load"))
    )
    quotas_df = histogram.mapInArrow(
        compute_quotas, "load long, takers array<int>, ends array<long>"
    )
    ranked_df = with_row_number(groups_df, "load", ["group"], "turn")
    shard = get("takers", bisect_right(col("ends"), col("turn")))
    joined_df = join_skewed(
        ranked_df, materialize(quotas_df, "quotas"), ["load"], entries=F.size("ends")
    )
    return joined_df.select("group", shard.alias("shard"))
