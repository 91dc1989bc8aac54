"""A wide-column table in Parquet, partitioned by family and sorted by row key and qualifier."""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from keystow.errors import LoadRefused
from keystow.functions.names import Names, column, parse_names, require_columns
from keystow.functions.times import from_epoch_millis, as_timestamp_ntz
from keystow.functions.values import plain_text
from keystow.operators import cells as cell_ops
from keystow.operators.cells import CELL_KEY_COLUMNS, CELL_COLUMNS
from keystow.operators.merge import get_latest_per_key, require_version_column
from keystow.operators.partitioning import join_skewed
from keystow.operators.screening import invalid_key_conditions, screen, validate_keys
from keystow.session import run_concurrently
from keystow.sources.lookup import KeyLookup
from keystow.sources.target import Delivery, Load, Snapshot, Target

CELLS = "cells"
# Column families from a restored dump. They come from the data, so their number is unbounded.
DUMPED_FAMILIES = "families"
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, written_at timestamp_ntz"

# A table name with an optional namespace prefix.
TABLE_NAME = re.compile(r"(\w+:)?\w[\w.-]*", re.ASCII)

_FILE_ORDER = ("family", "row_key", "qualifier")


class CellTable(Target):
    """A named wide-column table stored under ``root``.

    A put creates a missing table with the put's column family, and is rejected if the table
    exists without that family. It upserts the given cells and leaves all others unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        if not TABLE_NAME.fullmatch(name):
            raise LoadRefused(f"invalid table name {name!r}")
        self.name = name
        # Hadoop does not allow colons in directory names.
        super().__init__(spark, f"{root}/{name.replace(':', '@')}")

    def create(self, families: Names) -> None:
        """Create the table if it does not exist. Blank ``families`` selects the default family."""
        snapshot = self.snapshot()
        if not _has_declared_families(snapshot):
            family_names = [family for family in parse_names(families) if family]
            _begin_put(snapshot, family_names or [cell_ops.DEFAULT_FAMILY]).publish()

    def families(self) -> list[str]:
        """Return declared families, then those from a dump. Empty if the table does not exist."""
        snapshot = self.snapshot()
        dumped = (
            snapshot.scan(DUMPED_FAMILIES).collect()
            if snapshot.has(DUMPED_FAMILIES)
            else []
        )
        return list(
            dict.fromkeys(
                [*_get_families(snapshot), *sorted(row.family for row in dumped)]
            )
        )

    def cells(self) -> DataFrame:
        """Return the current cells with their ``written_at`` timestamps."""
        return _read_current_cells(self.snapshot())

    def put_rows(
        self,
        df: DataFrame,
        row_key: str,
        family: str | None = None,
        order_by: Names = None,
        version: str | None = None,
        delivery: Delivery | None = None,
    ) -> None:
        """Upsert the latest row per key, by ``order_by``, as one cell per non-key column.

        With an integer ``version`` column, a row is written only if it is newer than the stored
        version cell, so load order does not matter. A ``delivery`` that has already been loaded
        is skipped.
        """
        snapshot = self.snapshot()
        if snapshot.has_loaded(delivery):
            return
        family = _resolve_single_family(family)
        valid_df, rejected_df = validate_keys(df, [row_key])
        if version:
            require_version_column(df, version)
            order_by = [version, *parse_names(order_by)]
        latest_df = get_latest_per_key(valid_df, [row_key], order_by)
        if version and snapshot.has(CELLS):
            lookup = KeyLookup(
                valid_df.select(_row_key_as_string(df, row_key)), "row_key"
            )
            latest_df = _filter_newer_than_stored(
                latest_df, row_key, version, family, snapshot, lookup
            )
        cells = cell_ops.rows_to_cells(
            _partition_by_key_range(latest_df, row_key), row_key, family
        )
        _store(
            _begin_put(snapshot, [family]),
            _with_write_timestamp(cells),
            rejected_df,
            delivery,
        )

    def put_pairs(
        self,
        pairs: DataFrame,
        key: str,
        value: str,
        order_by: Names = None,
        family: str = cell_ops.PAIR_FAMILY,
        qualifier: str = cell_ops.PAIR_QUALIFIER,
    ) -> None:
        """Upsert the latest value per key under a fixed family and qualifier."""
        family = _resolve_single_family(family)
        valid_df, rejected_df = validate_keys(pairs, [key])
        latest_df = get_latest_per_key(valid_df, [key], order_by)
        cells = cell_ops.rows_to_cells(
            _partition_by_key_range(latest_df, key), key, family, [value]
        )
        cells = _with_write_timestamp(cells.withColumn("qualifier", lit(qualifier)))
        _store(_begin_put(self.snapshot(), [family]), cells, rejected_df)

    def put_cells(self, versions: DataFrame, order_by: Names = "written_at") -> None:
        """Upsert the latest version of each cell into an existing table, keeping its timestamp.

        Cells with a missing row key, a missing qualifier or an undeclared family are quarantined.
        """
        snapshot = self.snapshot()
        if not _has_declared_families(snapshot):
            raise LoadRefused(f"create the table {self.name} with its families first")
        require_columns(versions, [*CELL_COLUMNS, "written_at"], "cell")
        is_declared = col("family").isNotNull() & col("family").isin(
            _get_families(snapshot)
        )
        if snapshot.has(DUMPED_FAMILIES):
            dumped = snapshot.scan(DUMPED_FAMILIES).select(
                "family", lit(True).alias("_dumped")
            )
            versions = join_skewed(versions, dumped, ["family"], "left")
            is_declared |= col("_dumped").isNotNull()
        reject_conditions = {
            **invalid_key_conditions(versions.schema, ["row_key"]),
            "missing qualifier": col("qualifier").isNull(),
            "undeclared family": ~is_declared,
        }
        valid_df, rejected_df = (
            df.drop("_dumped") for df in screen(versions, reject_conditions)
        )
        _store(
            _begin_put(snapshot, []), _get_latest_cells(valid_df, order_by), rejected_df
        )

    def restore(
        self, dump: DataFrame, order_by: Names = "written_at", families: Names = None
    ) -> None:
        """Replace the table with a dump, using the dump's families plus any in ``families``."""
        require_columns(dump, [*CELL_COLUMNS, "written_at"], "cell")
        reject_conditions = {
            f"missing {name}": col(name).isNull() for name in CELL_KEY_COLUMNS
        }
        valid_df, rejected_df = screen(dump, reject_conditions)
        load = _begin_put(self.snapshot().emptied(), parse_names(families))
        if not _get_families(load) and valid_df.isEmpty():
            load.manifest.settings["families"] = [cell_ops.DEFAULT_FAMILY]
        family_df = valid_df.select(col("family").cast("string")).distinct()
        _store(
            load,
            _get_latest_cells(valid_df, order_by),
            rejected_df,
            dumped_families=family_df,
        )

    def _rewrite(self, snapshot: Snapshot, load: Load) -> None:
        load.write(
            CELLS,
            _read_current_cells(snapshot).orderBy(*_FILE_ORDER),
            ["family"],
            whole=True,
        )


def _has_declared_families(snapshot: Snapshot) -> bool:
    return "families" in snapshot.manifest.settings


def _get_families(snapshot: Snapshot) -> list[str]:
    return snapshot.manifest.settings.get("families", [])


def _resolve_single_family(family: str | None) -> str:
    if family and "," in family:
        raise LoadRefused(f"a put goes into one family, not {family!r}")
    return cell_ops.family_or_default(family)


def _read_current_cells(snapshot: Snapshot, **filters) -> DataFrame:
    if not snapshot.has(CELLS):
        return snapshot.spark.createDataFrame([], CELL_SCHEMA)
    # Empty partition values are read back as null. Families are never null, so restore "".
    cells = snapshot.current(CELLS, CELL_KEY_COLUMNS, **filters).fillna({"family": ""})
    return cells.select(*CELL_COLUMNS, "written_at")


def _begin_put(snapshot: Snapshot, families: Sequence[str]) -> Load:
    """Start a put into the given families, declaring them if the table is new."""
    load = Load(snapshot, replacing=True)
    declared = load.manifest.settings.setdefault("families", list(families))
    for family in families:
        if family not in declared and not _is_family_dumped(snapshot, family):
            raise LoadRefused(
                f"the table declares the families {declared}, not {family!r}"
            )
    return load


def _is_family_dumped(snapshot: Snapshot, family: str) -> bool:
    if not snapshot.has(DUMPED_FAMILIES):
        return False
    return not snapshot.scan(DUMPED_FAMILIES).filter(col("family") == family).isEmpty()


def _store(
    load: Load,
    cells: DataFrame,
    rejected_df: DataFrame,
    delivery: Delivery | None = None,
    dumped_families: DataFrame | None = None,
) -> None:
    """Write cells that are already range-partitioned by key, then commit the load."""
    writes = [
        lambda: load.write(CELLS, cells.sortWithinPartitions(*_FILE_ORDER), ["family"]),
        lambda: load.quarantine(rejected_df),
    ]
    if dumped_families is not None:
        writes.append(lambda: load.write(DUMPED_FAMILIES, dumped_families))
    run_concurrently(load.spark, *writes)
    load.publish(delivery)


def _row_key_as_string(df: DataFrame, row_key: str) -> Column:
    return plain_text(column(row_key), df.schema[row_key].dataType).alias("row_key")


def _partition_by_key_range(df: DataFrame, row_key: str) -> DataFrame:
    """Range-partition rows before unpivoting them, to avoid shuffling the key once per cell."""
    return df.repartitionByRange(_row_key_as_string(df, row_key))


def _with_write_timestamp(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        "written_at", from_epoch_millis(lit(time.time_ns() // 1_000_000))
    )


def _get_latest_cells(versions: DataFrame, order_by: Names) -> DataFrame:
    """Return the latest version of each cell, range-partitioned for writing.

    The partition key includes the qualifier, so a very wide row is split across several files.
    """
    written_at = as_timestamp_ntz(
        col("written_at"), versions.schema["written_at"].dataType
    )
    cells = cell_ops.get_latest_cells(versions, order_by).select(
        *(col(name).cast("string") for name in CELL_KEY_COLUMNS),
        coalesce(col("value").cast("string"), lit("")).alias("value"),
        written_at.alias("written_at"),
    )
    return cells.repartitionByRange(*_FILE_ORDER)


def _filter_newer_than_stored(
    df: DataFrame,
    row_key: str,
    version: str,
    family: str,
    snapshot: Snapshot,
    lookup: KeyLookup,
) -> DataFrame:
    """Return rows that are newer than their stored version cell or have no stored version."""
    is_version = (col("family") == family) & (col("qualifier") == version)
    stored_versions = (
        _read_current_cells(snapshot, among=lookup, where=is_version)
        .select(
            col("row_key").alias("_key"),
            col("value").try_cast("long").alias("_version"),
        )
        .filter(col("_version").isNotNull())
    )
    keys_match = _row_key_as_string(df, row_key) == col("_key")
    is_stale = column(version).isNull() | (column(version) <= col("_version"))
    return df.join(stored_versions, keys_match & is_stale, "left_anti")
