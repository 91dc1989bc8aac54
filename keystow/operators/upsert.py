"""Field-level upserts of partial updates.

Each *leaf* field takes its latest non-null value. Structs are merged recursively by field and maps
by key; all other types, including arrays, are leaves. The merge uses only aggregates that support
map-side partial aggregation, so no single task has to collect all the changes for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import DataType, LongType, MapType, StructField, StructType

from keystow.functions.names import Names, column, columns, parse_names, quoted
from keystow.operators.mappings import union_with_schema_evolution
from keystow.operators.merge import require_version_column, row_sort_key

# Column of a versioned row that records the version that last set each leaf.
VERSIONS = "_versions"

_ORDER = "_upsert_order"
_VERSION = "_upsert_version"


def compute_upserted_rows(
    stored: DataFrame | None,
    incoming: DataFrame,
    key: Names,
    order_by: Names = None,
    version: str | None = None,
) -> DataFrame:
    """Return the merged row for each incoming key.

    Incoming rows are applied on top of the stored row in ``order_by`` order. With an integer
    ``version`` column, each leaf takes the value with the highest version, regardless of arrival
    order. The result then includes a ``_versions`` column, which must be stored and passed back
    with the next batch. If a stored row lacks it, every leaf uses the row's own version column.
    """
    key = parse_names(key)
    ordering_cols = {_ORDER: row_sort_key(incoming, order_by)}
    if version:
        require_version_column(incoming, version)
        ordering_cols[_VERSION] = column(version).cast("long")
    changes = incoming.withColumns(ordering_cols)
    if stored is not None:
        matched_df = stored.join(_keys(incoming, key), key, "left_semi")
        if version in stored.columns:
            lacks_leaf_versions = (
                col(VERSIONS).isNull() if VERSIONS in stored.columns else lit(True)
            )
            matched_df = matched_df.withColumn(
                _VERSION, when(lacks_leaf_versions, ordering_cols[_VERSION])
            )
        changes = union_with_schema_evolution(matched_df, changes)

    payload_schema = StructType(
        [f for f in changes.schema if f.name not in (*key, *ordering_cols, VERSIONS)]
    )
    if not payload_schema:
        return _keys(incoming, key)
    versioned = bool(version)
    merged = _merge_values(
        _pack_changes(changes, key, payload_schema, versioned),
        key,
        payload_schema,
        versioned,
    )
    unpacked = merged.select(
        *columns(key), "_value.*", *([VERSIONS] if versioned else [])
    )
    return _with_metadata(unpacked, payload_schema)


def merge_upsert(
    stored: DataFrame, incoming: DataFrame, key: Names, order_by: Names = None
) -> DataFrame:
    """Return the full table after an upsert: updated, inserted and unchanged rows."""
    key = parse_names(key)
    unmatched_df = stored.join(_keys(incoming, key), key, "left_anti")
    return union_with_schema_evolution(
        unmatched_df, compute_upserted_rows(stored, incoming, key, order_by)
    )


def _keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.select(*columns(key)).distinct()


def _pack_changes(
    changes: DataFrame, key: Sequence[str], payload_schema: StructType, versioned: bool
) -> DataFrame:
    """Project each change to its key columns and the ``_order`` and ``_value`` structs.

    If versioned, incoming changes also carry a single ``_version`` and stored rows ``_versions``.
    """
    select_exprs = [
        *map(quoted, key),
        # A stored row's sort key becomes a struct of nulls, which sorts before any incoming row's.
        f"struct({_ORDER}.*) AS _order",
        f"struct({', '.join(map(quoted, payload_schema.names))}) AS _value",
    ]
    if not versioned:
        return changes.selectExpr(*select_exprs)
    other_fields = [field for field in changes.schema if field.name != VERSIONS]
    changes = changes.to(
        StructType(
            [*other_fields, StructField(VERSIONS, _build_version_type(payload_schema))]
        )
    )
    return changes.selectExpr(*select_exprs, f"{_VERSION} AS _version", VERSIONS)


def _with_metadata(df: DataFrame, schema: StructType) -> DataFrame:
    """Restore column metadata, which stores each field's mapping and is dropped by aggregation."""
    fields_with_metadata = [field for field in schema if field.metadata]
    restored_cols = {
        f.name: column(f.name).alias(f.name, metadata=f.metadata)
        for f in fields_with_metadata
    }
    return df.select([restored_cols.get(name, quoted(name)) for name in df.columns])


def _build_version_type(data_type: DataType) -> DataType:
    """Return ``data_type`` with each leaf replaced by a long that holds its version."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _build_version_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _build_version_type(data_type.valueType))
    return LongType()


def _merge_values(
    changes: DataFrame, key: Sequence[str], data_type: DataType, versioned: bool
) -> DataFrame:
    """Return the merged ``_value`` of type ``data_type`` and its ``_versions`` for each key."""
    aggregates: list[str] = []
    merged_maps: list[DataFrame] = []

    def add_aggregate(agg_sql: str, value_sql: str) -> str:
        alias = f"_merged_{len(aggregates)}"
        aggregates.append(
            f"{agg_sql} FILTER (WHERE {value_sql} IS NOT NULL) AS {alias}"
        )
        return alias

    def build_merge_sql(
        value_sql: str, versions_sql: str, data_type: DataType
    ) -> tuple[str, str]:
        """Register the required aggregates and return SQL for the merged value and its versions."""
        if not isinstance(data_type, (StructType, MapType)):
            if not versioned:
                return add_aggregate(f"max_by({value_sql}, _order)", value_sql), "NULL"
            version = f"coalesce(_version, {versions_sql})"
            latest_value = add_aggregate(
                f"max_by({value_sql}, struct({version}, _order))", value_sql
            )
            return latest_value, add_aggregate(f"max({version})", value_sql)

        if isinstance(data_type, StructType):
            names = [quoted(name) for name in data_type.names]
            field_exprs = [
                build_merge_sql(
                    f"{value_sql}.{name}", f"{versions_sql}.{name}", field.dataType
                )
                for name, field in zip(names, data_type)
            ]
            merged_value, merged_versions = (
                _struct_sql(names, exprs) for exprs in zip(*field_exprs)
            )
        else:
            merged_value = f"_map_{len(merged_maps)}"
            merged_versions = f"_map_versions_{len(merged_maps)}"
            map_df = _merge_map(
                changes, key, value_sql, versions_sql if versioned else None, data_type
            )
            merged_maps.append(map_df.toDF(*key, merged_value, merged_versions))
            merged_value = f"coalesce({merged_value}, map())"
        return (
            f"IF({add_aggregate('count(*)', value_sql)} > 0, {merged_value}, NULL)",
            merged_versions,
        )

    value_sql, versions_sql = build_merge_sql("_value", VERSIONS, data_type)
    grouped = changes.groupBy(*columns(key)).agg(*map(expr, aggregates))
    for map_df in merged_maps:
        grouped = grouped.join(map_df, list(key), "left")
    return grouped.selectExpr(
        *map(quoted, key), f"{value_sql} AS _value", f"{versions_sql} AS {VERSIONS}"
    )


def _struct_sql(names: Sequence[str], values: Sequence[str]) -> str:
    return f"struct({', '.join(f'{value} AS {name}' for name, value in zip(names, values))})"


def _merge_map(
    changes: DataFrame,
    key: Sequence[str],
    map_sql: str,
    versions_sql: str | None,
    map_type: MapType,
) -> DataFrame:
    """Return the merged map and its versions for each key.

    Map keys are added to the grouping key, so entries are merged before they are collected.
    """
    map_key_col = f"_map_key_{len(key)}"
    select_exprs = [
        *map(quoted, key),
        "_order",
        f"explode({map_sql}) AS ({map_key_col}, _value)",
    ]
    if versions_sql:
        # A stored map and its versions were collected together, so their entries align by position.
        entry_versions = f"coalesce(map_values({versions_sql}), array())"
        zipped = (
            f"arrays_zip(map_keys({map_sql}), map_values({map_sql}), {entry_versions})"
        )
        select_exprs[-1:] = [
            "_version",
            f"inline({zipped}) AS ({map_key_col}, _value, {VERSIONS})",
        ]
    entries = _merge_values(
        changes.selectExpr(*select_exprs),
        [*key, map_key_col],
        map_type.valueType,
        versioned=bool(versions_sql),
    )
    collected_entries = f"collect_list(struct({map_key_col} AS name, _value AS value, {VERSIONS} AS versions))"
    sorted_entries = f"array_sort({collected_entries}, (one, other) -> IF(one.name < other.name, -1, 1))"
    return (
        entries.groupBy(*columns(key))
        .agg(expr(f"{sorted_entries} AS _entries"))
        .selectExpr(
            *map(quoted, key),
            "map_from_arrays(_entries.name, _entries.value)",
            "map_from_arrays(_entries.name, _entries.versions)",
        )
    )
