"""Helpers for passing input rows through an operator without column name collisions.

Operators work on narrow DataFrames and join back to the wide rows only at the end. Ids may be null
or duplicated, so rows are identified by a content hash.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from keystow.functions.names import quoted
from keystow.functions.values import fingerprint
from keystow.operators.partitioning import join_skewed

ROW = "row"
ROW_KEY = "row_key"


def pack_row() -> Column:
    """Pack all columns into a struct so their names cannot collide with an operator's columns."""
    return struct("*").alias(ROW)


def unpack_rows(
    df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Reverse ``pack_row`` and add ``extra_columns``, replacing columns with the same name."""
    row = col(ROW)
    for name, value in (extra_columns or {}).items():
        row = row.withField(quoted(name), value)
    return df.select(row.alias(ROW)).select(f"{ROW}.*")


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so each column is evaluated once. The rows are unchanged.

    Spark pushes a filter below a projection by duplicating the projected expressions in the filter.
    It cannot push one below a generator, which needs neither a shuffle nor a write.
    """
    return df.select(inline(array(struct("*"))))


def row_key(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns that identifies a row by its content."""
    hashes = (fingerprint(df.schema, seed).alias(f"half_{seed}") for seed in (1, 2))
    return struct(*hashes).alias(ROW_KEY)


def hash_fraction(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def join_original_rows(
    results_df: DataFrame, original_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Join each result to exactly one original ``row`` on ``row_key``.

    ``keys_df`` is a materialized table with the key of every row in ``original_df``, used to detect
    duplicate rows. The wide rows are deduplicated and hot keys salted only if duplicates exist.
    """
    # Without the barrier, Spark would infer a constraint for every subset of the hashed columns.
    packed_df = with_pushdown_barrier(
        original_df.select(row_key(original_df), pack_row())
    )
    if keys_df.groupBy(ROW_KEY).count().filter(col("count") > 1).isEmpty():
        return results_df.join(packed_df, ROW_KEY)
    return join_skewed(results_df, packed_df.dropDuplicates([ROW_KEY]), [ROW_KEY])
