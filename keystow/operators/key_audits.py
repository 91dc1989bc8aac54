"""Audit keys for collisions and conflicts that would cause silent data loss during a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    lit,
    md5,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from keystow.functions.ids import composite_id, key_text
from keystow.functions.names import Names, column, columns, parse_names
from keystow.operators.screening import has_valid_key, validate_keys


def _count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    valid_df = validate_keys(df, key).accepted
    return valid_df.groupBy(*columns(key)).agg(count("*").alias("row_count"))


def safe_id_map(df: DataFrame, key: Names) -> DataFrame:
    """Return each distinct key with its default ``doc_id``, ``safe_id`` and ``row_count``."""
    key = parse_names(key)
    return _count_rows_per_key(df, key).select(
        *columns(key),
        composite_id(df.schema, key).alias("doc_id"),
        composite_id(df.schema, key, safe=True).alias("safe_id"),
        "row_count",
    )


def find_id_collisions(df: DataFrame, key: Names) -> DataFrame:
    """Find default ids shared by distinct keys, listed in ``keys`` as structs of ``k1``, ``k2``, ...

    Colliding keys are different splits of the same concatenated string, so each list stays small.
    """
    key = parse_names(key)
    key_struct = struct(*(column(name).alias(f"k{i}") for i, name in enumerate(key, 1)))
    colliding_keys = (
        _count_rows_per_key(df, key)
        .withColumn("key_text", key_text(df.schema, key))
        .withColumn("key_count", count("*").over(Window.partitionBy("key_text")))
        .filter(col("key_count") > 1)
    )
    collisions = colliding_keys.groupBy("key_text", "key_count").agg(
        sort_array(collect_list(key_struct)).alias("keys"),
        F.sum("row_count").alias("row_count"),
    )
    return collisions.select(md5("key_text").alias("doc_id"), "*")


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    names = [when(conditions[name], name) for name in sorted(conditions)]
    return array_compact(array(*names))


def find_key_conflicts(
    df: DataFrame, key: Names, record_id_col: str, fields: Names
) -> DataFrame:
    """Find keys whose records differ in ``fields``, which forces a load to discard values.

    Null counts as a distinct value. A load keeps the record with the highest ``record_id_col``.
    """
    key, fields = parse_names(key), parse_names(fields)
    variants = df.groupBy(*columns(key), *columns(fields)).agg(
        count("*").alias("_records"), F.max(column(record_id_col)).alias("_last")
    )
    # Wrap each field in a struct so that min and max do not skip nulls.
    field_structs = {name: struct(column(name)) for name in fields}
    has_conflict = {
        name: F.min(value) != F.max(value) for name, value in field_structs.items()
    }
    report = variants.groupBy(*columns(key)).agg(
        F.sum("_records").alias("record_count"),
        count("*").alias("variant_count"),
        F.max("_last").alias("kept_record_id"),
        names_where(has_conflict).alias("conflict_fields"),
    )
    return report.filter(col("variant_count") > 1)


def profile_keys(df: DataFrame, candidates: Sequence[Names]) -> DataFrame:
    """Count the records a load would reject, keep and overwrite for each candidate key."""

    def profile_key(key: Sequence[str]) -> DataFrame:
        is_valid = has_valid_key(df.schema, key)
        key_cols = [when(is_valid, value) for value in columns(key)]
        groups = df.groupBy(is_valid.alias("_usable"), *key_cols).count()
        group_size = when(col("_usable"), col("count"))
        rejected_count = when(~col("_usable"), col("count"))
        return groups.agg(
            lit(",".join(key)).alias("candidate"),
            zeroifnull(F.sum(rejected_count)).alias("rejected_records"),
            count(group_size).alias("key_count"),
            count_if(group_size > 1).alias("shared_keys"),
            zeroifnull(F.max(group_size)).alias("largest_group"),
            zeroifnull(F.sum(group_size - 1)).alias("lost_records"),
        )

    return reduce(
        DataFrame.union, (profile_key(parse_names(key)) for key in candidates)
    )
