"""Read-only load audits: row counts, change detection, normalization loss and field coverage."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    inline,
    length,
    lit,
    row_number,
    size,
    struct,
    translate,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructField,
    StructType,
)

from keystow.functions import times
from keystow.functions.names import Names, column, columns, parse_names
from keystow.functions.values import plain_text
from keystow.operators.key_audits import names_where
from keystow.operators.mappings import field_type
from keystow.operators.merge import get_latest_per_key
from keystow.operators.normalize import is_rewritten
from keystow.operators.screening import has_valid_key

# Decimals with up to this many significant digits round-trip through a double without loss.
DOUBLE_DIGITS = 15


def dry_run(
    existing: DataFrame, incoming: DataFrame, key: Names, batch_column: str
) -> DataFrame:
    """Count the rows per batch that would be rejected, deduplicated, inserted or already present.

    A key counts as new in the first batch that contains it, so one pass handles any number of
    batches. Both windows run on aggregated data with at most one row per batch in each partition.
    """
    key = parse_names(key)

    def select_keys(df: DataFrame, batch_id: Column) -> DataFrame:
        is_valid = has_valid_key(df.schema, key)
        key_columns = [when(is_valid, column(name)).alias(name) for name in key]
        return df.select(
            is_valid.alias("_usable"), *key_columns, batch_id.alias("_delivery")
        )

    # Treat existing rows as a batch with a null id, which sorts first.
    all_keys = select_keys(existing, lit(None)).unionByName(
        select_keys(incoming, column(batch_column))
    )
    key_window = Window.partitionBy(*columns(key)).orderBy("_delivery")
    key_counts = (
        all_keys.groupBy(*columns(all_keys.columns))
        .agg(count("*").alias("_rows"))
        .withColumn("_first", row_number().over(key_window) == 1)
    )
    is_valid = col("_usable")
    is_first = col("_first")
    batch_stats = key_counts.groupBy(col("_delivery").alias(batch_column)).agg(
        F.sum("_rows").alias("input_rows"),
        F.sum(when(is_valid, 0).otherwise(col("_rows"))).alias("rejected_rows"),
        count_if(is_valid & ~is_first).alias("existing_ids"),
        count_if(is_valid & is_first).alias("new_ids"),
        F.sum(when(is_valid, col("_rows") - 1).otherwise(0)).alias("collapsed_rows"),
    )
    docs_after = F.sum("new_ids").over(Window.orderBy(column(batch_column)))
    return batch_stats.withColumn("docs_after", docs_after).filter(
        column(batch_column).isNotNull()
    )


def change_feed(
    existing: DataFrame, incoming: DataFrame, key: str, record_id: str, fields: Names
) -> DataFrame:
    """Classify each incoming key as ``insert``, ``update`` or ``unchanged`` under an upsert.

    Each side is deduplicated to the highest ``record_id`` per key. Only ``fields`` are compared.
    """
    fields = parse_names(fields)

    def select_latest(df: DataFrame, alias: str) -> DataFrame:
        latest = get_latest_per_key(
            df.select(*columns([key, record_id, *fields])), [key], [record_id]
        )
        return latest.select(
            column(key), struct(*columns([record_id, *fields])).alias(alias)
        )

    old, new = col("_old"), col("_new")
    changed = names_where(
        {n: old.isNotNull() & ~old[n].eqNullSafe(new[n]) for n in fields}
    )
    change_type = (
        when(old.isNull(), "insert")
        .when(size(changed) > 0, "update")
        .otherwise("unchanged")
    )
    joined = select_latest(incoming, "_new").join(
        select_latest(existing, "_old"), key, "left"
    )
    return joined.select(
        column(key),
        change_type.alias("change_type"),
        old[record_id].alias(f"old_{record_id}"),
        new[record_id].alias(f"new_{record_id}"),
        changed.alias("changed_fields"),
    )


def find_normalization_losses(df: DataFrame, key: str) -> DataFrame:
    """Return each key and column where normalization would be lossy, with the ``reason``."""
    checks = [
        struct(
            lit(field.name).alias("column_name"), _loss_reason(field).alias("reason")
        )
        for field in df.schema
        if is_rewritten(field)
    ]
    findings = array(*checks).cast("array<struct<column_name:string,reason:string>>")
    return df.select(column(key), inline(findings)).dropna(subset="reason").distinct()


def _loss_reason(field: StructField) -> Column:
    if isinstance(field.dataType, DecimalType):
        digits = translate(plain_text(column(field.name), field.dataType), "-.", "")
        return when(length(btrim(digits, lit("0"))) > DOUBLE_DIGITS, "long_decimal")
    timestamp = times.as_timestamp_ntz(column(field.name), field.dataType)
    return (
        when(timestamp.isNull(), "null_date")
        .when(timestamp == times.epoch(), "real_epoch")
        .when(
            timestamp != times.from_epoch_millis(times.epoch_millis(timestamp)),
            "sub_millisecond",
        )
    )


def field_coverage(df: DataFrame, key: str) -> DataFrame:
    """Return each ``field`` that indexing ``df`` would create, with its type and ``doc_count``.

    Struct fields and observed map keys are reported as separate fields. Rows with the same key are
    treated as duplicates of one document. Values are reduced to boolean flags before the shuffle.
    """
    leaves = [
        leaf for f in df.schema for leaf in _leaves(f.name, column(f.name), f.dataType)
    ]
    static_leaves = [leaf for leaf in leaves if not isinstance(leaf[2], MapType)]
    flags = [
        _is_populated(value, dtype).alias(f"_{i}")
        for i, (_, value, dtype) in enumerate(static_leaves)
    ]
    field_counts = [
        struct(
            lit(path).alias("field"),
            lit(field_type(dtype)).alias("field_type"),
            count_if(f"_{i}").alias("doc_count"),
        )
        for i, (path, _, dtype) in enumerate(static_leaves)
    ]
    documents = df.select(column(key), *flags).distinct()
    coverage_dfs = [
        documents.agg(array(*field_counts).alias("fields")).select(inline("fields"))
    ]
    for path, value, dtype in leaves:
        if isinstance(dtype, MapType):
            coverage_dfs += _map_coverage(df, key, lit(path), value, dtype)
    return reduce(DataFrame.union, coverage_dfs)


def _map_coverage(
    df: DataFrame, key: str, prefix: Column, map_column: Column, map_type: MapType
) -> Iterator[DataFrame]:
    entries = df.select(
        column(key),
        prefix.alias("_prefix"),
        explode(map_column).alias("_name", "_entry"),
    )
    for suffix, value, dtype in _leaves("", col("_entry"), map_type.valueType):
        path = concat("_prefix", lit("."), col("_name").cast("string"), lit(suffix))
        if isinstance(dtype, MapType):
            yield from _map_coverage(entries, key, path, value, dtype)
            continue
        flags = entries.select(
            column(key), path.alias("field"), _is_populated(value, dtype).alias("_set")
        )
        yield (
            flags.distinct()
            .groupBy("field", lit(field_type(dtype)).alias("field_type"))
            .agg(count_if("_set").alias("doc_count"))
        )


def _leaves(
    path: str, value: Column, dtype: DataType
) -> Iterator[tuple[str, Column, DataType]]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _leaves(
                f"{path}.{field.name}", value[field.name], field.dataType
            )
    else:
        yield path, value, dtype


def _is_populated(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, times.DATE_TYPES):
        return lit(True)
    if isinstance(dtype, ArrayType):
        return value.isNotNull() & exists(value, lambda element: element.isNotNull())
    return value.isNotNull()
