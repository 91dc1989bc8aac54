"""Load, export and reconciliation jobs for wide-column tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keystow import loaders
from keystow.functions.values import cell_text
from keystow.operators import cells
from keystow.operators.cells import CELL_COLUMNS, DEFAULT_FAMILY
from keystow.operators.documents import ID_COLUMN
from keystow.operators.merge import get_latest_per_key
from keystow.operators.screening import validate_keys
from keystow.plans.inputs import CELL_VERSION, RECORD_IDS, records, table, table_path
from keystow.session import run_concurrently
from keystow.sources.cell_table import CellTable
from keystow.workspace import materialize, new_folder_path

_PERSON_CELLS = (
    "birthday timestamp_ntz, age int, description string, amount decimal(38,18)"
)


def _read_latest_rows(
    spark: SparkSession, data_dir: str, name: str, row_key: str
) -> DataFrame:
    valid_df = validate_keys(table(spark, data_dir, name), [row_key]).accepted
    return get_latest_per_key(valid_df, row_key, RECORD_IDS[name])


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a new table keyed by name, with one string cell per non-key column."""
    source_path = table_path(data_dir, "people")
    root = new_folder_path(spark, "tables")
    cell_table = loaders.load_cells(
        spark, source_path, root, "people", "name", order_by="record_id"
    )
    return cell_table.cells().select(*CELL_COLUMNS)


def load_cells_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into a table restored from its dump, leaving other cells unchanged."""
    source_path = table_path(data_dir, "people_updates")
    root = new_folder_path(spark, "tables")
    dump_df = table(spark, data_dir, "stored_cells")
    CellTable(spark, root, "people").restore(dump_df, CELL_VERSION, families="uc")
    cell_table = loaders.load_cells(
        spark, source_path, root, "people", "name", "uc", order_by="record_id"
    )
    return cell_table.cells().select(*CELL_COLUMNS)


def load_cells_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records by numeric key into the 'nested' family, serialising nested values as JSON."""
    source_path = table_path(data_dir, "nested_records")
    root = new_folder_path(spark, "tables")
    cell_table = loaders.load_cells(
        spark, source_path, root, "records", "id", "nested", "change_id"
    )
    return cell_table.cells().select(*CELL_COLUMNS)


def pairs_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest value for each key to a fixed column family and qualifier."""
    cell_table = CellTable(spark, new_folder_path(spark, "tables"), "pairs")
    cell_table.put_pairs(
        table(spark, data_dir, "kv_pairs"), "rowkey", "value", order_by="pair_id"
    )
    return cell_table.cells().select(*CELL_COLUMNS)


def cells_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each name's export row and latest update to separate column families."""
    cell_table = CellTable(spark, new_folder_path(spark, "tables"), "people")
    cell_table.create("export,update")
    for name, family in (("people", "export"), ("people_updates", "update")):
        cell_table.put_rows(
            table(spark, data_dir, name), "name", family, order_by="record_id"
        )
    return cell_table.cells().select(*CELL_COLUMNS)


def cells_write_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a dump's latest cells to a table that omits the deprecated column family."""
    cell_table = CellTable(spark, new_folder_path(spark, "tables"), "people")
    cell_table.create("uc,ext,01")
    cell_table.put_cells(table(spark, data_dir, "stored_cells"), CELL_VERSION)
    return cell_table.cells()


def cell_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every cell version as four binary columns and return them hex-encoded."""
    versions_df = records(spark, data_dir, "stored_cells", *CELL_COLUMNS)
    export_df = materialize(cells.cell_bytes(versions_df), "cell_bytes")
    return export_df.select(
        "cell_id",
        *(F.hex(name).alias(f"{name}_hex") for name in CELL_COLUMNS),
        cells.cell_size().alias("byte_count"),
    )


def cell_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise every update column except ``record_id`` to its cell string representation."""
    updates_df = records(spark, data_dir, "people_updates")
    fields = [field for field in updates_df.schema if field.name != "record_id"]
    return updates_df.withColumns(
        {f.name: cell_text(col(f.name), f.dataType) for f in fields}
    )


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot catalogue entries into cells in the default column family, without writing them."""
    return cells.rows_to_cells(records(spark, data_dir, "nested_lists"), "entry_id")


def merge_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of the export into the table dump, without writing the result."""
    stored_df = cells.get_latest_cells(
        table(spark, data_dir, "stored_cells"), CELL_VERSION
    )
    incoming_df = cells.rows_to_cells(
        _read_latest_rows(spark, data_dir, "people", "name"), "name"
    )
    return cells.merge_cells(stored_df.select(*CELL_COLUMNS), incoming_df)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the people dump into typed Parquet rows, counting the cells that fail to parse."""
    dump_df = table(spark, data_dir, "stored_cells")
    schema = StructType.fromDDL(_PERSON_CELLS)
    return materialize(
        cells.cells_to_rows(dump_df, DEFAULT_FAMILY, schema, CELL_VERSION), "people"
    )


def cells_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dump against the export and report missing, stale or orphaned person cells."""
    qualifiers = StructType.fromDDL(_PERSON_CELLS).names
    people_df = _read_latest_rows(spark, data_dir, "people", "name")
    versions_df = table(spark, data_dir, "stored_cells").filter(
        (col("family") == DEFAULT_FAMILY) & col("qualifier").isin(qualifiers)
    )
    return cells.compare_cells(
        cells.rows_to_cells(people_df, "name", DEFAULT_FAMILY, qualifiers),
        cells.get_latest_cells(versions_df, CELL_VERSION),
    ).drop("family")


def dual_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same data into an index (``skip`` strategy) and a cell table; report mismatches."""
    root = new_folder_path(spark, "stores")
    source_paths = [table_path(data_dir, name) for name in ("people", "people_updates")]
    fields = ["age", "description"]

    def load_into_index() -> DataFrame:
        for source_path in source_paths:
            index = loaders.load_index(
                spark,
                source_path,
                root,
                "index",
                key="name",
                strategy="skip",
                order_by="record_id",
            )
        return cells.rows_to_cells(index.documents(), ID_COLUMN, "uc", fields)

    def load_into_cell_table() -> DataFrame:
        for source_path in source_paths:
            cell_table = loaders.load_cells(
                spark, source_path, root, "table", "name", "uc", "record_id"
            )
        return cell_table.cells().filter(col("qualifier").isin(fields))

    return cells.compare_cells(
        *run_concurrently(spark, load_into_index, load_into_cell_table)
    ).select(
        col("row_key").alias("name"),
        col("qualifier").alias("field"),
        col("expected_value").alias("index_value"),
        col("stored_value").alias("cell_value"),
    )
