"""Normalize columns to the types that a search index supports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import DecimalType, StructField

from keystow.functions import times
from keystow.functions.names import column, require_columns

# Column metadata key for the field type to declare in the index mapping.
MAPPING_METADATA_KEY = "mapping"
DATE_SUFFIX = "__date"


def is_rewritten(field: StructField) -> bool:
    """Return whether normalization changes the column."""
    return isinstance(field.dataType, (*times.DATE_TYPES, DecimalType))


def normalize_column(field: StructField, keep_null_dates: bool = False) -> Column:
    """Return the expression that normalizes a single column. See ``normalize_types``."""
    value = column(field.name)
    if isinstance(field.dataType, times.DATE_TYPES):
        timestamp = times.as_timestamp_ntz(value, field.dataType)
        if not keep_null_dates:
            timestamp = coalesce(timestamp, times.epoch())
        return times.format_moment(timestamp).alias(
            field.name, metadata={MAPPING_METADATA_KEY: "date"}
        )
    if isinstance(field.dataType, DecimalType):
        return value.cast("double").alias(
            field.name, metadata={MAPPING_METADATA_KEY: "double"}
        )
    return value


def normalize_types(df: DataFrame, keep_null_dates: bool = False) -> DataFrame:
    """Convert top-level dates and timestamps to millisecond strings, and decimals to doubles.

    Null dates default to the epoch unless ``keep_null_dates`` is set. Nested values are left
    unchanged. Each converted column records its mapping type in its metadata.
    """
    return df.select([normalize_column(field, keep_null_dates) for field in df.schema])


def parse_date_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse the given columns as timestamps. Invalid dates become null."""
    require_columns(df, column_names, "date")

    def to_timestamp(field: StructField) -> Column:
        if isinstance(field.dataType, times.DATE_TYPES):
            return times.as_timestamp_ntz(column(field.name), field.dataType)
        return times.parse_date(column(field.name).cast("string"))

    return df.withColumns(
        {name: to_timestamp(df.schema[name]) for name in column_names}
    )


def date_suffix_columns(df: DataFrame) -> list[str]:
    """Return the top-level column names that end in ``__date``."""
    return [name for name in df.columns if name.endswith(DATE_SUFFIX)]


def parse_date_suffix_columns(df: DataFrame) -> DataFrame:
    """Parse the columns returned by ``date_suffix_columns`` as timestamps."""
    return parse_date_columns(df, date_suffix_columns(df))
