"""Value serialization and parsing: cell values, JSON and row fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    lit,
    map_entries,
    sort_array,
    to_json,
    try_parse_json,
    try_to_binary,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from keystow.functions import times
from keystow.functions.names import quoted

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

# Set explicitly so that the output does not depend on the session config.
_JSON_OPTIONS = {"ignoreNullFields": "true", "timeZone": "UTC"}


def json_text(value: Column) -> Column:
    """Serialize to compact JSON, omitting null fields but keeping null elements and map values."""
    return to_json(value, _JSON_OPTIONS)


def plain_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string: UTC for timestamps, hex for binary, JSON for nested types."""
    if isinstance(data_type, times.TIMESTAMP_TYPES):
        return times.as_timestamp_ntz(value, data_type).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, NESTED_TYPES):
        return json_text(value)
    # With ANSI mode off, a plain cast would format small decimals in scientific notation.
    return value.try_cast("string")


def cell_text(value: Column, data_type: DataType) -> Column:
    """Serialize a cell: '' for null, epoch milliseconds for timestamps, else ``plain_text``."""
    if isinstance(data_type, times.TIMESTAMP_TYPES):
        text = times.epoch_millis(times.as_timestamp_ntz(value, data_type)).cast(
            "string"
        )
    else:
        text = plain_text(value, data_type)
    return coalesce(text, lit(""))


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Deserialize ``cell_text`` output. Return null if it is empty or invalid for the type."""
    if isinstance(data_type, TimestampNTZType):
        return times.parse_epoch_millis(text)
    if isinstance(data_type, TimestampType):
        return times.as_timestamp_ltz(times.parse_epoch_millis(text))
    if isinstance(data_type, IntegralType):
        return when(text.rlike(times.INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return when(text.rlike(_decimal_pattern(data_type)), text.try_cast(data_type))
    if isinstance(data_type, BinaryType):
        value = try_to_binary(text, lit("hex"))
    elif isinstance(data_type, NESTED_TYPES):
        value = when(
            try_parse_json(text).isNotNull(), from_json(text, data_type, _JSON_OPTIONS)
        )
    else:
        value = text.try_cast(data_type)
    return when(text != "", value)


def _decimal_pattern(data_type: DecimalType) -> str:
    """Build a regex matching plain decimal numbers that fit the type without rounding."""
    integer_digits = max(data_type.precision - data_type.scale, 1)
    fraction = rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
    return rf"\A-?[0-9]{{1,{integer_digits}}}{fraction}\z"


def sorted_entries(mapping: Column) -> Column:
    """Return a map's entries sorted by key. Unlike a map, the result is comparable and sortable."""
    return sort_array(map_entries(mapping))


def fingerprint(schema: StructType, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns in the schema, deterministic across task retries."""
    hash_args = [str(seed)] if seed else []
    for field in schema:
        name = quoted(field.name)
        # xxhash64 skips nulls, so hash a null flag per column to capture their positions.
        hash_args += [*_hashable_sql_exprs(name, field.dataType), f"isnull({name})"]
    return expr(f"xxhash64({', '.join(hash_args)})")


def _hashable_sql_exprs(value: str, data_type: DataType) -> list[str]:
    """Return hashable SQL expressions for a value, since Spark cannot hash maps or variants."""
    if isinstance(data_type, MapType):
        value_exprs = _hashable_sql_exprs(
            f"map_values({value})", ArrayType(data_type.valueType)
        )
        return [f"map_keys({value})", *value_exprs]
    type_string = data_type.simpleString()
    return [
        (
            f"string({value})"
            if "map<" in type_string or "variant" in type_string
            else value
        )
    ]
