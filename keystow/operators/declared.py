"""Validate and conform rows to a declared schema, including the nullability of nested fields."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    exists,
    expr,
    lit,
    map_values,
    raise_error,
    spark_partition_id,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StructType,
    TimestampType,
)

from keystow.functions import times
from keystow.functions.names import column, require_columns
from keystow.operators.screening import ValidationResult, screen


def all_required(data_type: DataType) -> DataType:
    """Return the type with every struct field, array element and map value made non-nullable."""
    if isinstance(data_type, StructType):
        required = StructType()
        for field in data_type:
            required.add(field.name, all_required(field.dataType), nullable=False)
        return required
    if isinstance(data_type, ArrayType):
        return ArrayType(all_required(data_type.elementType), containsNull=False)
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, all_required(data_type.valueType), False)
    return data_type


def validate_required_fields(df: DataFrame, schema: StructType) -> ValidationResult:
    """Reject rows that have a null where the schema requires a value."""
    require_columns(df, schema.names, "declared")
    violations = {
        f"null in {f.name}": _violates_nullability(
            column(f.name), f.dataType, f.nullable
        )
        for f in schema
    }
    return screen(df, violations)


def _violates_nullability(value: Column, data_type: DataType, optional: bool) -> Column:
    if isinstance(data_type, StructType):
        field_violations = [
            _violates_nullability(value[f.name], f.dataType, f.nullable)
            for f in data_type
        ]
        nested_violation = reduce(operator.or_, field_violations)
    elif isinstance(data_type, ArrayType):
        nested_violation = exists(
            value,
            lambda x: _violates_nullability(
                x, data_type.elementType, data_type.containsNull
            ),
        )
    elif isinstance(data_type, MapType):
        values_type = ArrayType(data_type.valueType, data_type.valueContainsNull)
        nested_violation = _violates_nullability(
            map_values(value), values_type, optional=True
        )
    else:
        nested_violation = lit(False)
    return (
        value.isNotNull() & nested_violation
        if optional
        else value.isNull() | nested_violation
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, applying its types and nullability. Time conversions use UTC."""
    require_columns(df, schema.names, "declared")
    return df.select(
        [
            _conform_column(
                column(f.name), df.schema[f.name].dataType, f.dataType, f.nullable
            ).alias(f.name)
            for f in schema
        ]
    )


def _conform_column(
    value: Column, source_type: DataType, target_type: DataType, optional: bool
) -> Column:
    if isinstance(target_type, StructType):
        fields = [
            _conform_column(
                value[f.name], source_type[f.name].dataType, f.dataType, f.nullable
            ).alias(f.name)
            for f in target_type
        ]
        conformed = when(value.isNotNull(), struct(*fields))
    elif isinstance(target_type, ArrayType):
        nested_args = (
            source_type.elementType,
            target_type.elementType,
            target_type.containsNull,
        )
        conformed = transform(
            value, lambda element: _conform_column(element, *nested_args)
        )
    elif isinstance(target_type, MapType):
        nested_args = (
            source_type.valueType,
            target_type.valueType,
            target_type.valueContainsNull,
        )
        with_cast_keys = transform_keys(
            value, lambda key, _: key.cast(target_type.keyType)
        )
        conformed = transform_values(
            with_cast_keys, lambda _, entry: _conform_column(entry, *nested_args)
        )
    elif isinstance(source_type, times.DATE_TYPES) and source_type != target_type:
        ts_ntz = times.as_timestamp_ntz(value, source_type)
        conformed = (
            times.as_timestamp_ltz(ts_ntz)
            if target_type == TimestampType()
            else ts_ntz.cast(target_type)
        )
    else:
        conformed = value.cast(target_type)
    # Spark writes a field as required if and only if it can prove the expression is never null.
    if optional:
        # Force a nullable result with an always-true condition that the optimiser cannot fold.
        return when(spark_partition_id() >= 0, conformed)
    # The placeholder makes the result non-nullable. It is never used, since a null raises first.
    null_error = raise_error("null in a required field").cast(target_type)
    return coalesce(conformed, null_error, _placeholder(target_type))


def _placeholder(data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return struct(*(_placeholder(f.dataType).alias(f.name) for f in data_type))
    if isinstance(data_type, ArrayType):
        return array(_placeholder(data_type.elementType))
    if isinstance(data_type, MapType):
        return create_map(
            _placeholder(data_type.keyType), _placeholder(data_type.valueType)
        )
    if isinstance(data_type, times.DATE_TYPES):
        return expr(f"{data_type.simpleString()} '1970-01-01'")
    if isinstance(data_type, DecimalType):
        return expr(f"0.{'0' * data_type.scale}BD").cast(data_type)
    return lit(b"") if isinstance(data_type, BinaryType) else lit(0).cast(data_type)
