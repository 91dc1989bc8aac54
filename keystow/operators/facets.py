"""Facet aggregations: document and distinct user counts per keyword value and per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    lit,
    nullif,
    row_number,
)

from keystow.functions.names import column
from keystow.functions.times import parse_date


def _distinct_values(values: Column) -> Column:
    return array_except(values, array(lit(None)))


def _counts(user_col: str) -> list[Column]:
    """Return the document count and distinct user count aggregates.

    The distinct count shuffles by group and user first, so large groups do not cause task skew.
    """
    known_user = nullif(column(user_col).cast("string"), lit(""))
    return [
        count("*").alias("doc_count"),
        count_distinct(known_user).alias("user_count"),
    ]


def property_facets(
    documents: DataFrame,
    group_col: str,
    properties_col: str,
    user_col: str,
    size: int = 10,
) -> DataFrame:
    """Return the top ``size`` values by document count, per group and key of a map of arrays."""
    keep_cols = column(group_col), column(user_col)
    values = documents.select(
        *keep_cols, explode(column(properties_col)).alias("property", "values")
    )
    values = values.select(
        *keep_cols, "property", explode(_distinct_values("values")).alias("value")
    )
    counts = values.groupBy(column(group_col), "property", "value").agg(
        *_counts(user_col)
    )
    window = Window.partitionBy(column(group_col), "property").orderBy(
        desc("doc_count"), "value"
    )
    ranked = counts.withColumn("facet_rank", row_number().over(window))
    return ranked.filter(col("facet_rank") <= size)


def date_histogram(
    documents: DataFrame, date_col: str, labels_col: str, user_col: str
) -> DataFrame:
    """Count documents and users per ``day`` and ``label``, grouping missing values under null."""
    with_day = documents.withColumn("day", parse_date(column(date_col)).cast("date"))
    label = explode_outer(_distinct_values(column(labels_col))).alias("label")
    return (
        with_day.select("day", column(user_col), label)
        .groupBy("day", "label")
        .agg(*_counts(user_col))
    )
