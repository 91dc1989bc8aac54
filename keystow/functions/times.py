"""Date conversions: indexes store millisecond-precision strings, cells store epoch milliseconds.

A ``moment`` argument is a ``timestamp_ntz`` interpreted as UTC. These expressions avoid
``date_format`` and ``unix_millis``, which convert through the session time zone and shift
timestamps that fall in one of its daylight saving (DST) gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    rpad,
    split_part,
    substring_index,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
DATE_TYPES = (*TIMESTAMP_TYPES, DateType)

# Formats accepted by an index's date fields.
DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "epoch_millis",
)

# Inclusive epoch millisecond bounds for the years 1 to 9999.
EARLIEST_MILLIS = -62_135_596_800_000
LATEST_MILLIS = 253_402_300_799_999

_MILLIS_PER_DAY = 86_400_000

INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,3})?)?\z"


def epoch() -> Column:
    """Return the Unix epoch, 1970-01-01 00:00:00, as a ``timestamp_ntz``."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def as_timestamp_ntz(value: Column, data_type: DataType) -> Column:
    """Convert a date or either timestamp type to a UTC ``timestamp_ntz``. Dates map to midnight."""
    if isinstance(data_type, TimestampType):
        return epoch() + expr("INTERVAL '0.000001' SECOND") * unix_micros(value)
    return value.cast("timestamp_ntz")


def as_timestamp_ltz(moment: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, Spark's default timestamp type."""
    return timestamp_seconds((moment - epoch()).cast("decimal(20,6)"))


def format_moment(moment: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating rather than rounding to milliseconds."""
    text = moment.cast("string")
    fraction = split_part(text, lit("."), lit(2))
    return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 3, "0"))


def epoch_millis(moment: Column) -> Column:
    """Convert to epoch milliseconds, rounding down even for timestamps before 1970."""
    day = moment.cast("date")
    # Casting an interval to long gives whole seconds, so multiply by 1000 first for milliseconds.
    millis_of_day = ((moment - day.cast("timestamp_ntz")) * 1000).cast("long")
    return unix_date(day).cast("long") * _MILLIS_PER_DAY + millis_of_day


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``."""
    return epoch() + expr("INTERVAL '0.001' SECOND") * millis


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds as a UTC ``timestamp_ntz``; null if invalid or outside years 1-9999."""
    millis = text.try_cast("long")
    is_valid = text.rlike(INTEGER_PATTERN) & millis.between(
        EARLIEST_MILLIS, LATEST_MILLIS
    )
    return when(is_valid, from_epoch_millis(millis))


def parse_date(text: Column) -> Column:
    """Parse a string in one of ``DATE_FORMATS`` as a UTC ``timestamp_ntz``; null if invalid.

    Parsing is strict: whitespace is not trimmed, fields must be zero-padded ASCII digits, the date
    must exist, and a bare integer is always read as epoch milliseconds.
    """
    parsed_datetime = when(
        text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz")
    )
    return parsed_datetime.otherwise(parse_epoch_millis(text))


def date_form(text: Column, parsed: Column) -> Column:
    """Return a label for the format that ``parse_date`` matched, or for why parsing failed."""
    return (
        when(text.isNull(), "missing")
        .when(parsed.isNull(), "invalid")
        .when(text.contains("."), "millis")
        .when(text.contains(":"), "seconds")
        .when(text.rlike(INTEGER_PATTERN), "epoch")
        .otherwise("day")
    )
