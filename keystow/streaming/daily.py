"""Streaming targets that deduplicate records by key and partition them by day.

Rows with the same key are duplicates, so they share the same day. Deduplicating a batch therefore
reads only the key column of the day partitions it touches, regardless of the size of the history.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull

from keystow.functions.names import column, columns
from keystow.functions.text import words
from keystow.operators.analysis import term_statistics
from keystow.operators.mappings import merge_schemas
from keystow.operators.partitioning import broadcast_if_small
from keystow.operators.screening import validate_keys
from keystow.session import run_concurrently
from keystow.sources.lookup import LOAD, KeyLookup
from keystow.sources.target import Delivery, Load, Snapshot, Target
from keystow.workspace import materialize

RECORDS = "records"
COUNTS = "counts"
_COUNT_COLUMNS = ("doc_count", "total_count")


class DailyTarget(Target):
    """Base class for targets deduplicated on the ``key`` column and partitioned by ``day``."""

    def __init__(self, spark: SparkSession, path: str, key: str, day: str):
        super().__init__(spark, path)
        self.key = key
        self.day = day

    def append(self, batch_df: DataFrame, delivery: Delivery | None = None) -> None:
        """Append records with new keys. Rows missing a key or day are quarantined."""
        before = self.snapshot()
        if before.has_loaded(delivery):
            return
        valid_df, rejected_df = validate_keys(batch_df, [self.key, self.day])
        load = Load(before, replacing=True)
        run_concurrently(
            self.spark,
            lambda: self._store(before, load, self.unseen(before, valid_df)),
            lambda: load.quarantine(rejected_df),
        )
        load.publish(delivery)

    def unseen(self, before: Snapshot, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key and drop keys that already exist in the snapshot."""
        deduplicated_df = df.dropDuplicates([self.key])
        if not before.has(RECORDS):
            return deduplicated_df
        stored_df = self._on_days_of(df, before.scan(RECORDS))
        stored_df = KeyLookup(df, self.key).keys_in(stored_df, buckets={})
        return deduplicated_df.join(
            stored_df.select(column(self.key)), self.key, "left_anti"
        )

    def _on_days_of(self, df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Filter ``stored_df`` to the days present in ``df``.

        Broadcasting the days enables dynamic partition pruning, which Spark only plans when that
        side of the join has a comparison filter.
        """
        day = column(self.day)
        days_df = df.select(day).filter(day.cast("string") != "").distinct()
        return stored_df.join(broadcast_if_small(days_df), self.day, "left_semi")

    @abstractmethod
    def _store(self, before: Snapshot, load: Load, records_df: DataFrame) -> None:
        """Write the new records, or at least their keys and days, to ``RECORDS``."""

    def _rewrite(self, before: Snapshot, load: Load) -> None:
        self._write(load, RECORDS, before.scan(RECORDS).drop(LOAD), whole=True)

    def _write(
        self, load: Load, table: str, df: DataFrame, whole: bool = False
    ) -> None:
        """Write ``df`` partitioned by day.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        schema = merge_schemas(load.schema(table), df.schema)
        load.write(
            table, df.hint("rebalance", column(self.day)), [self.day], schema, whole
        )


class DailyTable(DailyTarget):
    """A table with one row per key, partitioned by day."""

    def read(self) -> DataFrame:
        """Return all records."""
        return self.snapshot().scan(RECORDS).drop(LOAD)

    def _store(self, before: Snapshot, load: Load, records_df: DataFrame) -> None:
        self._write(load, RECORDS, records_df)


class DailyTermCounts(DailyTarget):
    """Daily document and occurrence counts for each term in the ``text`` column."""

    def __init__(self, spark: SparkSession, path: str, key: str, day: str, text: str):
        super().__init__(spark, path, key, day)
        self.text = text

    def read(self) -> DataFrame:
        """Return the current counts as day, ``term``, ``doc_count`` and ``total_count``."""
        return self._counts(self.snapshot())

    def _counts(self, snapshot: Snapshot) -> DataFrame:
        counts_df = snapshot.current(COUNTS, [self.day, "term"])
        return counts_df.select(column(self.day), "term", *_COUNT_COLUMNS)

    def _store(self, before: Snapshot, load: Load, records_df: DataFrame) -> None:
        required_columns = columns(dict.fromkeys([self.key, self.day, self.text]))
        records_df = materialize(records_df.select(*required_columns), "new_records")
        totals_df = term_statistics(
            records_df, self.day, words(column(self.text))
        ).drop("max_count")
        if before.has(COUNTS):
            # Counts increase monotonically, so the maximum stored value is the current one.
            latest_counts = struct(
                *(F.max(name).alias(name) for name in _COUNT_COLUMNS)
            ).alias("old")
            stored_df = self._on_days_of(records_df, before.scan(COUNTS))
            stored_df = stored_df.groupBy(column(self.day), "term").agg(latest_counts)
            sums = {
                name: col(name) + zeroifnull(f"old.{name}") for name in _COUNT_COLUMNS
            }
            totals_df = (
                totals_df.join(stored_df, [self.day, "term"], "left")
                .withColumns(sums)
                .drop("old")
            )
        keys_df = records_df.select(column(self.key), column(self.day))
        run_concurrently(
            self.spark,
            lambda: self._write(load, COUNTS, totals_df),
            lambda: self._write(load, RECORDS, keys_df),
        )

    def _rewrite(self, before: Snapshot, load: Load) -> None:
        super()._rewrite(before, load)
        self._write(load, COUNTS, self._counts(before), whole=True)
