"""Parquet tables in the session catalog, with support for nested schemas and partitioning."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keystow.errors import LoadRefused
from keystow.functions.names import Names, columns, parse_names, quoted, require_columns


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table identified as ``table`` or ``database.table``."""

    spark: SparkSession
    name: str

    @property
    def _identifier(self) -> str:
        return ".".join(quoted(part) for part in self.name.split("."))

    def create(
        self,
        schema: StructType | str,
        partition_by: Names = None,
        location: str | None = None,
        if_absent: bool = False,
    ) -> None:
        """Create the table. If it already exists, raise, or do nothing when ``if_absent`` is set.

        The schema includes the partition columns. The table uses dynamic partition overwrite
        regardless of the session config, so an overwrite replaces only the partitions in its input.
        """
        clauses = [
            f"CREATE TABLE {'IF NOT EXISTS ' if if_absent else ''}{self._identifier}",
            f"({schema if isinstance(schema, str) else schema.toDDL()})",
            "USING PARQUET OPTIONS (partitionOverwriteMode 'dynamic')",
        ]
        if partition_by := parse_names(partition_by):
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
        if location:
            escaped = str(location).replace("\\", "\\\\").replace("'", "\\'")
            clauses.append(f"LOCATION '{escaped}'")
        self.spark.sql("\n".join(clauses))

    def read(self) -> DataFrame:
        """Read the table. Null and empty partition values are both read as null."""
        return self.spark.table(self._identifier)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table, matching columns by name and ignoring extra columns."""
        self._arranged(df, self._description()).write.insertInto(self._identifier)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        metadata = self._description()
        options = {
            k.lower(): v for k, v in metadata.get("storage_properties", {}).items()
        }
        session_mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        mode = options.get("partitionoverwritemode", session_mode)
        if mode.lower() != "dynamic" or "partition_columns" not in metadata:
            raise LoadRefused(
                f"{self.name} must be partitioned and have partitionOverwriteMode 'dynamic', "
                "or an overwrite would empty it"
            )
        self._arranged(df, metadata).write.insertInto(self._identifier, overwrite=True)

    def _description(self) -> dict:
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier} AS JSON"
        )
        return json.loads(metadata_df.first()[0])

    @staticmethod
    def _arranged(df: DataFrame, metadata: dict) -> DataFrame:
        """Select columns in table order and rebalance by partition columns to even out task sizes."""
        column_names = [field["name"] for field in metadata["columns"]]
        require_columns(df, column_names, "table")
        df = df.select(*columns(column_names))
        partition_by = metadata.get("partition_columns")
        return df.hint("rebalance", *columns(partition_by)) if partition_by else df
