"""Read Parquet with schema merging, and write it with a declared schema.

The writer functions return a configured ``DataFrameWriter``. The caller sets the path and save
mode, and therefore controls whether anything is overwritten.
"""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from keystow.errors import LoadRefused
from keystow.functions.names import Names, columns, parse_names, require_columns
from keystow.operators.declared import conform_to_schema

_QUOTED_SCHEMA = re.compile(r'"(STRUCT<.*>)"')


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, merging all file schemas by column name.

    By default, Spark uses the schema of one arbitrary file and drops columns found only in others.
    Files with conflicting column types are rejected; they can be loaded separately.
    """
    try:
        return spark.read.parquet(str(path), mergeSchema=True)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise LoadRefused(f"there are no Parquet files at {path}") from error
        raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise LoadRefused(
            f"the files at {path} disagree: {_describe_type_conflicts(str(error))}"
        ) from error


def _describe_type_conflicts(message: str) -> str:
    """Describe the column type conflicts between the two schemas in Spark's error message."""
    left, right = (
        {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        for schema in _QUOTED_SCHEMA.findall(message)[:2]
    )
    conflicts = [
        name for name, dtype in left.items() if right.get(name, dtype) != dtype
    ]
    return ", ".join(
        f"column {name} is {left[name]} or {right[name]}" for name in conflicts
    )


def create_staging_writer(df: DataFrame, column_names: Names = None) -> DataFrameWriter:
    """Return a writer for the given columns (all by default), preserving values and types."""
    column_names = parse_names(column_names) or df.columns
    require_columns(df, column_names, "staged")
    return df.select(*columns(column_names)).write.format("parquet")


def create_declared_schema_writer(df: DataFrame, schema: StructType) -> DataFrameWriter:
    """Return a Parquet v2 writer that preserves the schema's required and optional fields.

    A null in a required field fails the write; use ``validate_required_fields`` to filter out such
    rows first.
    """
    return (
        conform_to_schema(df, schema)
        .write.format("parquet")
        .option("parquet.writer.version", "v2")
    )
