"""Deduplicate a batch by key and merge it into its target.

Each batch is first reduced to one row per key by an aggregation that Spark partially applies
map-side, before the shuffle. Subsequent joins therefore have no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct
from pyspark.sql.types import IntegralType

from keystow.errors import LoadRefused
from keystow.functions.names import Names, column, columns, parse_names, require_columns
from keystow.functions.values import fingerprint
from keystow.operators.mappings import union_with_schema_evolution
from keystow.operators.partitioning import join_skewed


def resolve_order_columns(df: DataFrame, order_by: Names) -> list[Column]:
    """Resolve ``order_by`` names and expressions to Columns, checking that named columns exist."""
    order_by = parse_names(order_by)
    require_columns(
        df, [item for item in order_by if isinstance(item, str)], "ordering"
    )
    return [column(item) if isinstance(item, str) else item for item in order_by]


def row_sort_key(df: DataFrame, order_by: Names) -> Column:
    """Build a sort key whose maximum identifies the latest row.

    Nulls sort first. Ties on ``order_by`` are broken by a hash of the row's content, so the result
    is deterministic regardless of partitioning or retries.
    """
    sort_columns = [*resolve_order_columns(df, order_by), fingerprint(df.schema)]
    return struct(*(col.alias(f"_{i}") for i, col in enumerate(sort_columns)))


def require_version_column(df: DataFrame, version_column: str) -> None:
    """Refuse a version column that is missing or does not hold whole numbers."""
    require_columns(df, [version_column], "version")
    if not isinstance(df.schema[version_column].dataType, IntegralType):
        raise LoadRefused(
            f"the version column {version_column} must hold whole numbers"
        )


def get_latest_per_key(
    df: DataFrame, key: Names, order_by: Names = None, **aggregations: Column
) -> DataFrame:
    """Return the latest full row per key, plus any named aggregations over all the key's rows."""
    key = parse_names(key)
    payload = struct(*columns(name for name in df.columns if name not in key))
    latest = df.groupBy(*columns(key)).agg(
        max_by(payload, row_sort_key(df, order_by)).alias("_last"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    unpacked = latest.select(*columns(key), "_last.*", *aggregations)
    return unpacked.select(*columns(df.columns), *aggregations)


def distinct_rows(
    df: DataFrame, subset: Names = None, **aggregations: Column
) -> DataFrame:
    """Return the distinct values of ``subset`` (default: all columns), with per-group aggregations.

    Unlike ``DataFrame.distinct``, this supports map columns and ignores their entry order.
    """
    subset = parse_names(subset) or df.columns
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    groups = df.groupBy(*columns(subset)).agg(count("*").alias("_copies"), *agg_exprs)
    return groups.drop("_copies")


def filter_existing_keys(
    incoming: DataFrame, existing: DataFrame, key: Names
) -> DataFrame:
    """Return all incoming rows whose key is in ``existing``, using a skew-aware semi join."""
    key = parse_names(key)
    return join_skewed(
        incoming, existing.select(*columns(key)).distinct(), key, "left_semi"
    )


def get_new_rows(
    existing: DataFrame, incoming: DataFrame, key: Names, order_by: Names = None
) -> DataFrame:
    """Return the latest incoming row for each key that is not in ``existing``."""
    key = parse_names(key)
    latest = get_latest_per_key(incoming, key, order_by)
    return latest.join(existing.select(*columns(key)), key, "left_anti")


def merge_skip(
    existing: DataFrame, incoming: DataFrame, key: Names, order_by: Names = None
) -> DataFrame:
    """Insert new keys and leave existing rows unchanged. Missing columns become null."""
    return union_with_schema_evolution(
        existing, get_new_rows(existing, incoming, key, order_by)
    )


def merge_replace(
    existing: DataFrame, incoming: DataFrame, key: Names, order_by: Names = None
) -> DataFrame:
    """Upsert incoming rows, replacing matched rows in full. Missing columns become null."""
    key = parse_names(key)
    latest = get_latest_per_key(incoming, key, order_by)
    unmatched = existing.join(latest.select(*columns(key)), key, "left_anti")
    return union_with_schema_evolution(unmatched, latest)


def drop_superseded(
    df: DataFrame, updates: DataFrame, key: Sequence[str], generation: str
) -> DataFrame:
    """Drop rows superseded by any later load, using a single anti join.

    A row is dropped if ``updates`` contains its key with a higher value in the ``generation``
    column. A null generation is treated as lower than any number.
    """
    aliases = {name: f"_later_{i}" for i, name in enumerate([*key, generation])}
    updates = updates.select(
        [column(name).alias(alias) for name, alias in aliases.items()]
    )
    same_key = [column(name) == F.col(aliases[name]) for name in key]
    is_older = column(generation).isNull() | (
        column(generation) < F.col(aliases[generation])
    )
    return df.join(updates, [*same_key, is_older], "left_anti")
