"""Index field types: schema evolution across loads and explicit mapping declarations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from keystow.errors import LoadRefused
from keystow.functions.names import column
from keystow.functions.times import DATE_FORMATS, DATE_TYPES
from keystow.functions.values import plain_text
from keystow.operators.normalize import MAPPING_METADATA_KEY


def field_type(dtype: DataType) -> str:
    """Return the index field type for a Spark type. Arrays map to their element type."""
    if isinstance(dtype, ArrayType):
        return field_type(dtype.elementType)
    for name, spark_types in (
        ("date", DATE_TYPES),
        ("double", FractionalType),
        ("long", IntegralType),
        ("text", StringType),
        ("object", (StructType, MapType)),
    ):
        if isinstance(dtype, spark_types):
            return name
    return dtype.simpleString()


def merge_schemas(
    existing: StructType, incoming: StructType, path: str = ""
) -> StructType:
    """Merge the existing and incoming schemas into one that is compatible with both.

    New fields are appended at any nesting level, and numeric types are widened. Raises
    ``LoadRefused`` if a field has incompatible types or its names differ only in case.
    """
    fields = {field.name.lower(): field for field in existing}
    for new in incoming:
        old = fields.get(new.name.lower(), new)
        name = path + new.name
        if old.name != new.name:
            raise LoadRefused(
                f"field {name} differs only in case from the index's {old.name}"
            )
        if _is_date(old) != _is_date(new):
            raise _type_conflict_error(name, _type_name(old), _type_name(new))
        dtype = _merge_types(old.dataType, new.dataType, name)
        metadata = {**new.metadata, **old.metadata}
        fields[new.name.lower()] = StructField(new.name, dtype, True, metadata)
    return StructType(list(fields.values()))


def union_with_schema_evolution(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union two DataFrames using the schema from ``merge_schemas``. Missing fields become null."""
    schema = merge_schemas(existing.schema, incoming.schema)

    def widen_types(df: DataFrame) -> DataFrame:
        types = {field.name: field.dataType.simpleString() for field in df.schema}
        if all(schema[name].dataType.simpleString() == types[name] for name in types):
            return df
        return df.to(StructType([schema[name] for name in types]))

    return widen_types(existing).unionByName(
        widen_types(incoming), allowMissingColumns=True
    )


def union_any(first: DataFrame, second: DataFrame) -> DataFrame:
    """Like ``union_with_schema_evolution``, but cast columns with conflicting types to string."""

    def cast_to_string(df: DataFrame, field: StructField, name: str) -> DataFrame:
        return df.withColumn(name, plain_text(column(field.name), field.dataType))

    second_fields = {field.name.lower(): field for field in second.schema}
    for field in first.schema:
        other = second_fields.get(field.name.lower(), field)
        try:
            merge_schemas(StructType([field]), StructType([other]))
        except LoadRefused:
            first, second = cast_to_string(first, field, field.name), cast_to_string(
                second, other, field.name
            )
    return union_with_schema_evolution(first, second)


def _merge_types(old: DataType, new: DataType, name: str) -> DataType:
    def both_are(type_class: type) -> bool:
        return isinstance(old, type_class) and isinstance(new, type_class)

    if both_are(StructType):
        return merge_schemas(old, new, f"{name}.")
    if both_are(ArrayType):
        return ArrayType(_merge_types(old.elementType, new.elementType, name))
    if both_are(MapType) and old.keyType == new.keyType:
        return MapType(old.keyType, _merge_types(old.valueType, new.valueType, name))
    if old == new:
        return old
    if both_are(IntegralType):
        return LongType()
    if {old.typeName(), new.typeName()} == {"float", "double"}:
        return DoubleType()
    raise _type_conflict_error(name, old.simpleString(), new.simpleString())


def _is_date(field: StructField) -> bool:
    return field.metadata.get(MAPPING_METADATA_KEY) == "date"


def _type_name(field: StructField) -> str:
    return "date" if _is_date(field) else field.dataType.simpleString()


def _type_conflict_error(name: str, old: str, new: str) -> LoadRefused:
    return LoadRefused(f"field {name} is {old} in the index but {new} in the input")


def declared_mappings(
    schema: StructType, analyzers: Mapping[str, Sequence[str]]
) -> dict:
    """Build explicit mapping properties for fields whose type the search server cannot infer."""
    mappings = {}
    for field in schema:
        if field.name in analyzers:
            subfields = {
                name: {"type": "text", "analyzer": name}
                for name in analyzers[field.name]
            }
            subfields["keyword"] = {"type": "keyword"}
            mappings[field.name] = {"type": "text", "fields": subfields}
        elif _is_date(field):
            mappings[field.name] = {"type": "date", "format": "||".join(DATE_FORMATS)}
        elif MAPPING_METADATA_KEY in field.metadata:
            mappings[field.name] = {"type": field.metadata[MAPPING_METADATA_KEY]}
    return mappings
