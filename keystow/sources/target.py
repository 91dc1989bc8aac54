"""Parquet tables with atomic loads, the storage layer shared by indexes and cell tables.

Each load writes new folders, ``<target>/<table>/_load=<name>``, and commits by adding a small JSON
manifest that lists the completed loads. Readers use the latest manifest, so partial loads are
never visible, multiple tables are updated atomically, and a load writes only its own rows
regardless of the target's size. Nothing is ever deleted. A single writer is assumed.
"""

from __future__ import annotations

import copy
import hashlib
import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from keystow.errors import ConcurrentLoad
from keystow.functions.names import columns
from keystow.operators import bloom
from keystow.operators.mappings import union_any
from keystow.operators.merge import drop_superseded
from keystow.operators.partitioning import prevent_large_broadcast, dwarfs
from keystow.sources.files import Folder
from keystow.sources.lookup import BUCKET, LOAD, KeyLookup, compute_bucket_id

log = logging.getLogger(__name__)

_QUARANTINE = "quarantine"
_MANIFESTS = "manifests"


class Delivery(NamedTuple):
    """Identifier of a numbered input batch from a source.

    A target records its committed deliveries and skips any that are sent again, which makes
    loads idempotent.
    """

    source: str
    number: int


class Buckets(NamedTuple):
    """Bucketing spec: a load hash-partitions a table's rows by ``key`` into ``count`` folders."""

    key: str
    count: int


@dataclass
class Manifest:
    """The state of a target after ``number`` loads."""

    number: int = 0
    # Per table, the loads that contain its rows (oldest first) and their merged schema.
    loads: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    # Per bucketed table, the bucket count of each load.
    buckets: dict[str, dict[str, int]] = field(default_factory=dict)
    # Loads whose rows supersede older rows with the same key.
    replacing: list[str] = field(default_factory=list)
    # Per source, the inclusive [first, last] ranges of committed delivery numbers.
    deliveries: dict[str, list[list[int]]] = field(default_factory=dict)
    settings: dict[str, Any] = field(default_factory=dict)


class Snapshot:
    """A point-in-time view of a target, defined by one manifest and isolated from later loads."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: Manifest):
        self.spark = spark
        self.folder = folder
        self.manifest = manifest

    def has(self, table: str) -> bool:
        """Return whether any load has written the table."""
        return table in self.manifest.loads

    def has_loaded(self, delivery: Delivery | None) -> bool:
        """Return whether the delivery has already been committed."""
        if delivery is None:
            return False
        ranges = self.manifest.deliveries.get(delivery.source, [])
        return any(first <= delivery.number <= last for first, last in ranges)

    def loads(self, table: str) -> list[str]:
        """Return the loads that contain the table's rows, oldest first."""
        if not self.has(table):
            raise FileNotFoundError(f"{self.folder.path} holds no {table}")
        return self.manifest.loads[table]

    def loads_since(self, since: Snapshot, table: str) -> list[str]:
        """Return the loads added to the table since an earlier snapshot."""
        previous_loads = since.manifest.loads.get(table, [])
        return [load for load in self.loads(table) if load not in previous_loads]

    def schema(self, table: str) -> StructType:
        """Return the table's schema, or an empty schema if it has not been written."""
        schema_json = self.manifest.schemas.get(table)
        return StructType.fromJson(schema_json) if schema_json else StructType()

    def path(self, table: str, load: str) -> str:
        """Return the path of the table's partition for the given load."""
        return f"{self.folder.path}/{table}/{LOAD}={load}"

    def scan(
        self,
        table: str,
        loads: Sequence[str] | None = None,
        among: KeyLookup | None = None,
    ) -> DataFrame:
        """Read ``loads`` (all by default), including superseded rows and the ``_load`` column.

        ``among`` prunes most rows with non-matching keys, for callers that need only narrow columns.
        """
        df = self._files(table, loads)
        df = among.keys_in(df, self._buckets(table)) if among else df
        return df.drop(BUCKET) if self._buckets(table) else df

    def current(
        self,
        table: str,
        key: Sequence[str],
        owner: str | None = None,
        loads: Sequence[str] | None = None,
        among: KeyLookup | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read ``loads`` (all by default), excluding rows superseded by a later load.

        ``owner`` names the parent of a child table, such as documents for terms. Child rows are
        excluded once their parent row is replaced. The ``where`` filter is applied first, then
        ``among`` prunes most rows with non-matching keys.
        """
        loads = loads or self.loads(table)
        df = self._files(table, loads)
        df = df if where is None else df.filter(where)
        df = among.rows_in(df, self._buckets(table)) if among else df
        df = df.drop(BUCKET) if self._buckets(table) else df
        replacing_loads = [load for load in self.manifest.replacing if load > loads[0]]
        if not replacing_loads:
            return df.drop(LOAD)

        updates_df = self.scan(owner or table, replacing_loads, among)
        updates_df = updates_df if where is None or owner else updates_df.filter(where)
        updates_df = updates_df.select(*columns(key), LOAD)
        # Exclude rows that cannot have been superseded from the join to avoid shuffling them.
        is_older = col(LOAD) < replacing_loads[-1]
        candidates_df = df.filter(is_older)
        unaffected_df = df.filter(~is_older)
        if not among and where is None and dwarfs(candidates_df, updates_df):
            bloom_args = candidates_df, updates_df, key, updates_df.count()
            candidates_df = bloom.bloom_semi_join(*bloom_args)
            unaffected_df = unaffected_df.union(bloom.bloom_anti_join(*bloom_args))
        remaining_df = drop_superseded(
            candidates_df, prevent_large_broadcast(updates_df), key, LOAD
        )
        return remaining_df.union(unaffected_df).drop(LOAD)

    def _buckets(self, table: str) -> dict[str, int]:
        return self.manifest.buckets.get(table, {})

    def _files(self, table: str, loads: Sequence[str] | None) -> DataFrame:
        paths = [self.path(table, load) for load in loads or self.loads(table)]
        # Use an explicit schema, as inference would parse a partition value like '01' as a number.
        schema = StructType([*self.schema(table), StructField(LOAD, StringType())])
        if self._buckets(table):
            schema.add(BUCKET, IntegerType())
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder.path}/{table}"
        )
        return reader.parquet(*paths)

    def quarantines(self) -> list[str]:
        """Return the names of the quarantine tables, one per input schema."""
        return [table for table in self.manifest.loads if table.startswith(_QUARANTINE)]

    def emptied(self) -> Snapshot:
        """Return an empty snapshot to use as the base of a load that recreates the target."""
        return Snapshot(self.spark, self.folder, Manifest(self.manifest.number))


class Load(Snapshot):
    """An uncommitted load. It reads its own writes; other readers see them after ``publish``."""

    def __init__(self, before: Snapshot, replacing: bool = False):
        super().__init__(before.spark, before.folder, copy.deepcopy(before.manifest))
        self.manifest.number += 1
        self.name = f"{self.manifest.number:010d}-{uuid.uuid4().hex[:8]}"
        if replacing:
            self.manifest.replacing.append(self.name)

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
        whole: bool = False,
        buckets: Buckets | None = None,
    ) -> None:
        """Append ``df`` to a table, or overwrite the table if ``whole`` is set.

        ``schema`` must also cover earlier loads and defaults to ``df.schema``. Each task should
        hold only a few of the ``buckets``. A table created without buckets is only bucketed on a
        full overwrite.
        """
        path = self.path(table, self.name)
        schema = schema or df.schema
        if buckets and (whole or self._buckets(table) or not self.has(table)):
            previous_buckets = {} if whole else self._buckets(table)
            self.manifest.buckets[table] = {
                **previous_buckets,
                self.name: buckets.count,
            }
            if buckets.count == 1:
                path = f"{path}/{BUCKET}=0"
            else:
                partition_by = [BUCKET, *partition_by]
                df = df.withColumn(BUCKET, compute_bucket_id(*buckets))
                df = df.sortWithinPartitions(*partition_by, buckets.key)
        df.write.partitionBy(*partition_by).parquet(path)
        previous_loads = [] if whole else self.manifest.loads.get(table, [])
        self.manifest.loads[table] = [*previous_loads, self.name]
        self.manifest.schemas[table] = schema.jsonValue()

    def quarantine(self, rejected_df: DataFrame) -> None:
        """Write rejected rows to the quarantine table for their schema."""
        schema_hash = hashlib.sha256(
            rejected_df.schema.simpleString().encode()
        ).hexdigest()
        quarantine_df = rejected_df.withColumn("_load_no", lit(self.manifest.number))
        self.write(f"{_QUARANTINE}_{schema_hash[:12]}", quarantine_df)

    def written(self, table: str) -> DataFrame:
        """Return the rows that this load wrote to the table."""
        return self.scan(table, [self.name]).drop(LOAD)

    def publish(self, delivery: Delivery | None = None) -> None:
        """Atomically commit all writes and mark the delivery as loaded."""
        manifest = self.manifest
        if delivery:
            ranges = manifest.deliveries.setdefault(delivery.source, [])
            if ranges and ranges[-1][1] == delivery.number - 1:
                ranges[-1][1] = delivery.number
            else:
                ranges.append([delivery.number, delivery.number])
        active_loads = {load for loads in manifest.loads.values() for load in loads}
        manifest.replacing = [
            load for load in manifest.replacing if load in active_loads
        ]
        try:
            manifest_path = f"{_MANIFESTS}/{manifest.number:010d}.json"
            self.folder.create_text(
                manifest_path, json.dumps(asdict(manifest), indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentLoad(
                f"another load of {self.folder.path} finished first"
            ) from error
        log.info("finished load %s of %s", self.name, self.folder.path)


class Target(ABC):
    """Base class for a load destination stored in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the target as of its latest committed load."""
        latest_name = self.folder.last_name(f"{_MANIFESTS}/*.json")
        manifest_json = (
            json.loads(self.folder.read_text(f"{_MANIFESTS}/{latest_name}"))
            if latest_name
            else {}
        )
        return Snapshot(self.spark, self.folder, Manifest(**manifest_json))

    def exists(self) -> bool:
        """Return whether the target has been created."""
        return self.snapshot().manifest.number > 0

    def quarantine(self) -> DataFrame:
        """Return the rejected rows as received, with their ``_reason`` and ``_load_no``.

        Columns with incompatible types across inputs are cast to string.
        """
        snapshot = self.snapshot()
        quarantine_dfs = [
            snapshot.scan(table).drop(LOAD) for table in snapshot.quarantines()
        ]
        if not quarantine_dfs:
            raise FileNotFoundError(f"{self.folder.path} holds no quarantine")
        return reduce(union_any, quarantine_dfs)

    def rows_written_since(self, since: Snapshot) -> dict[str, int]:
        """Count the rows written to each table and to quarantine since an earlier snapshot."""
        snapshot, counts = self.snapshot(), Counter()
        for table in snapshot.manifest.loads:
            if new_loads := snapshot.loads_since(since, table):
                name = _QUARANTINE if table in snapshot.quarantines() else table
                counts[name] += snapshot.scan(table, new_loads).count()
        return dict(sorted(counts.items()))

    def compact(self) -> None:
        """Rewrite the target as a single load of well-sized files, dropping superseded rows."""
        before = self.snapshot()
        if not before.manifest.loads:
            return
        load = Load(before)
        self._rewrite(before, load)
        for table in before.quarantines():
            load.write(
                table, before.scan(table).drop(LOAD).hint("rebalance"), whole=True
            )
        load.publish()

    @abstractmethod
    def _rewrite(self, before: Snapshot, load: Load) -> None:
        """Overwrite the subclass's tables with their current rows."""

    def unused_folders(self) -> list[str]:
        """List the folders of aborted, discarded or compacted loads for a retention job to delete.

        Folders of loads that may still be running are excluded.
        """
        snapshot = self.snapshot()
        unused_paths = []
        for table in self.folder.names("*"):
            for name in self.folder.names(f"{table}/{LOAD}=*"):
                load = name.removeprefix(f"{LOAD}=")
                is_past_load = int(load.partition("-")[0]) <= snapshot.manifest.number
                if is_past_load and load not in snapshot.manifest.loads.get(table, ()):
                    unused_paths.append(snapshot.path(table, load))
        return unused_paths
