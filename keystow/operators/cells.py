"""Convert between rows and the cells of a wide-column table.

A cell consists of ``row_key``, ``family``, ``qualifier`` and ``value``, all non-null strings.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import StructType

from keystow.errors import LoadRefused
from keystow.functions.names import Names, column, columns, parse_names, require_columns
from keystow.functions.values import cell_text, parse_cell, plain_text
from keystow.operators.merge import get_latest_per_key

CELL_KEY_COLUMNS = ("row_key", "family", "qualifier")
CELL_COLUMNS = (*CELL_KEY_COLUMNS, "value")

# Default column family for rows, and default family and qualifier for key/value pairs.
DEFAULT_FAMILY = "uc"
PAIR_FAMILY = "column_family"
PAIR_QUALIFIER = "column_qualifier"


def family_or_default(family: str | None) -> str:
    """Return the trimmed column family name, or ``DEFAULT_FAMILY`` if it is None or blank."""
    return (family or "").strip() or DEFAULT_FAMILY


def rows_to_cells(
    df: DataFrame, row_key: str, family: str | None = None, qualifiers: Names = None
) -> DataFrame:
    """Unpivot each row into one cell per qualifier. Qualifiers default to all non-key columns."""
    qualifiers = parse_names(qualifiers) or [
        name for name in df.columns if name != row_key
    ]
    require_columns(df, [row_key, *qualifiers], "cell")
    if not qualifiers:
        raise LoadRefused(f"the input has no column besides the row key {row_key}")
    types = {field.name: field.dataType for field in df.schema}
    values = {
        name: cell_text(column(name), types[name]).alias("value") for name in qualifiers
    }
    cells = [
        struct(lit(name).alias("qualifier"), value) for name, value in values.items()
    ]
    return df.select(
        plain_text(column(row_key), types[row_key]).alias("row_key"),
        lit(family_or_default(family)).alias("family"),
        inline(array(*cells)),
    )


def get_latest_cells(versions: DataFrame, order_by: Names) -> DataFrame:
    """Return the latest version of each cell."""
    return get_latest_per_key(versions, CELL_KEY_COLUMNS, order_by)


def merge_cells(stored: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert ``puts`` into the stored cells. Cell keys in ``puts`` must be unique."""
    return stored.join(
        puts.select(*CELL_KEY_COLUMNS), list(CELL_KEY_COLUMNS), "left_anti"
    ).unionByName(puts)


def cell_bytes(cells: DataFrame) -> DataFrame:
    """Encode the four cell columns as the UTF-8 bytes that a wide-column store expects."""
    return cells.withColumns({name: col(name).cast("binary") for name in CELL_COLUMNS})


def cell_size() -> Column:
    """Return the total size of a cell's four columns in bytes."""
    return reduce(
        operator.add, (octet_length(name).cast("long") for name in CELL_COLUMNS)
    )


def cells_to_rows(
    cells: DataFrame, family: str, schema: StructType, order_by: Names = "written_at"
) -> DataFrame:
    """Pivot a column family into one typed row per row key, using each cell's latest version.

    Missing, empty and malformed cells become null; malformed cells are also counted in
    ``bad_cells``. Version selection and pivoting run in a single aggregation.
    """
    sort_key = struct(*columns(parse_names(order_by)))
    latest_values = [
        max_by("value", when(col("qualifier") == name, sort_key)).alias(f"_text_{i}")
        for i, name in enumerate(schema.names)
    ]
    pivoted = (
        cells.filter(col("family") == family).groupBy("row_key").agg(*latest_values)
    )

    values, bad_cells = [], lit(0)
    for i, field in enumerate(schema):
        text = col(f"_text_{i}")
        value = parse_cell(text, field.dataType)
        values.append(value.alias(field.name))
        bad_cells += when((text != "") & value.isNull(), 1).otherwise(0)
    return pivoted.select("row_key", *values, bad_cells.alias("bad_cells"))


def compare_cells(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return mismatched cells: ``missing`` (not stored), ``orphan`` (not expected) or ``different``."""
    joined = expected.select(
        *CELL_KEY_COLUMNS, col("value").alias("expected_value")
    ).join(
        stored.select(*CELL_KEY_COLUMNS, col("value").alias("stored_value")),
        list(CELL_KEY_COLUMNS),
        "full",
    )
    status = (
        when(col("stored_value").isNull(), "missing")
        .when(col("expected_value").isNull(), "orphan")
        .otherwise("different")
    )
    mismatches = joined.filter(~col("expected_value").eqNullSafe(col("stored_value")))
    return mismatches.select(
        *CELL_KEY_COLUMNS, status.alias("status"), "expected_value", "stored_value"
    )
