"""Look up stored rows by a batch's keys, at a cost that scales with the batch size.

Large tables are pruned in three steps. Partition pruning on hash buckets skips most files. A scan
of only the key column finds the files that contain a requested key. Only those files are read in
full, and a Bloom filter drops their non-matching rows before a join can shuffle them.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64

from keystow.functions.names import column
from keystow.operators import bloom
from keystow.operators.partitioning import dwarfs
from keystow.workspace import materialize

LOAD = "_load"
BUCKET = "_bucket"
FILE = "_file"


def compute_bucket_id(key: str, count: int) -> Column:
    """Return the key's bucket ID, which equals its shuffle partition given ``count`` partitions."""
    return pmod(F.hash(column(key)), lit(count))


class KeyLookup:
    """Prunes scans of stored tables using the values of ``key`` in a batch.

    Both methods return a superset of the matching rows. Pruning is skipped unless the table is
    much larger than the batch.
    """

    def __init__(self, batch: DataFrame, key: str):
        self._batch = batch
        self._key = key

    def keys_in(self, scan: DataFrame, buckets: Mapping[str, int]) -> DataFrame:
        """Prune a scan that needs only narrow columns. ``buckets`` maps loads to bucket counts."""
        if not dwarfs(scan, self._batch):
            return scan
        if bucketed_loads := {
            load: count for load, count in buckets.items() if count > 1
        }:
            scan = scan.filter(self._in_touched_bucket(bucketed_loads))
        return bloom.bloom_semi_join(scan, self._keys, [self._key], self._key_count)

    def rows_in(self, scan: DataFrame, buckets: Mapping[str, int]) -> DataFrame:
        """Prune a scan so that full rows are read only from files containing a requested key.

        If the keys do not fit in one broadcast Bloom filter, files are processed in batches, each
        with a filter of its own keys. Only one count per file is collected to the driver.
        """
        if not dwarfs(scan, self._batch):
            return scan
        # Spark uses filters on this column to prune the file listing before opening any files.
        file_scan = scan.withColumn(
            FILE, xxhash64(scan.metadataColumn("_metadata")["file_path"])
        )
        candidates = self.keys_in(file_scan, buckets).select(column(self._key), FILE)
        hits = materialize(candidates.join(self._keys, self._key, "left_semi"), "hits")
        parts = []
        for file_ids, key_count in _batch_files_by_hits(
            hits.groupBy(FILE).count().collect()
        ):
            rows, keys = (
                df.filter(_build_in_predicate(FILE, file_ids)).drop(FILE)
                for df in (file_scan, hits)
            )
            parts.append(bloom.bloom_semi_join(rows, keys, [self._key], key_count))
        if len(parts) > 1:
            parts = [materialize(part, "looked_up") for part in parts]
        return reduce(DataFrame.union, parts) if parts else scan.filter(lit(False))

    @cached_property
    def _keys(self) -> DataFrame:
        return materialize(self._batch.select(column(self._key)).distinct(), "keys")

    @cached_property
    def _key_count(self) -> int:
        return self._keys.count()

    def _in_touched_bucket(self, buckets: Mapping[str, int]) -> Column:
        counts = sorted(set(buckets.values()))
        bucket_sets = self._keys.agg(
            *(collect_set(compute_bucket_id(self._key, n)) for n in counts)
        ).first()
        conditions = []
        for count, bucket_ids in zip(counts, bucket_sets):
            loads = [load for load in buckets if buckets[load] == count]
            conditions.append(
                ~col(LOAD).isin(loads) | _build_in_predicate(BUCKET, bucket_ids)
            )
        return reduce(operator.and_, conditions)


def _build_in_predicate(name: str, values: Sequence[int]) -> Column:
    """Build a SQL ``IN`` predicate, avoiding the JVM call that ``isin`` makes for each value."""
    return expr(f"{name} IN ({', '.join(map(str, values))})" if values else "false")


def _batch_files_by_hits(
    hits_per_file: Sequence[tuple[int, int]],
) -> Iterator[tuple[list[int], int]]:
    """Yield batches of file IDs sized for one broadcast Bloom filter, with their hit counts."""
    file_ids, total_hits = [], 0
    for file_id, hits in hits_per_file:
        if file_ids and not bloom.fits_broadcast(total_hits + hits):
            yield file_ids, total_hits
            file_ids, total_hits = [], 0
        file_ids.append(file_id)
        total_hits += hits
    if file_ids:
        yield file_ids, total_hits
