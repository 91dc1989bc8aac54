"""Convert between nested arrays of structs and flat rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, posexplode_outer, sort_array, struct

from keystow.functions.names import Names, column, columns, parse_names


def flatten_list(df: DataFrame, array_column: str, position_column: str) -> DataFrame:
    """Explode an array of structs into rows, with the zero-based position and fields as columns.

    A null or empty array keeps its row, with nulls in the new columns. Call again for inner arrays.
    """
    other_columns = columns(name for name in df.columns if name != array_column)
    exploded = posexplode_outer(column(array_column)).alias(position_column, "_record")
    return df.select(*other_columns, exploded).select(
        *other_columns, column(position_column), "_record.*"
    )


def nest_lists(
    df: DataFrame, key: Names, levels: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per key, with its distinct values collected into sorted nested arrays.

    ``levels`` lists (array name, value column) pairs from outermost to innermost. Rows are
    deduplicated first and aggregated from the innermost level outwards, so no group is larger
    than the array it produces.
    """
    group_keys = [*parse_names(key), *(field for _, field in levels)]
    nested = df.select(*columns(group_keys)).distinct()
    child_columns: list[str] = []
    for array_name, _ in reversed(levels):
        record = struct(*columns([group_keys.pop(), *child_columns]))
        sorted_records = sort_array(collect_list(record)).alias(array_name)
        nested = nested.groupBy(*columns(group_keys)).agg(sorted_records)
        child_columns = [array_name]
    return nested
