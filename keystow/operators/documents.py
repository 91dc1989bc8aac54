"""Convert input rows to documents: an ``_id`` followed by the normalised fields."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, struct
from pyspark.sql.types import BinaryType, NullType, StructType

from keystow.errors import LoadRefused
from keystow.functions.ids import composite_id
from keystow.functions.names import Names, column, columns, parse_names
from keystow.functions.values import json_text
from keystow.operators.normalize import normalize_column
from keystow.operators.screening import ValidationResult, validate_keys

ID_COLUMN = "_id"
# Document field that stores a copy of the composite id.
COMPOSITE_ID_FIELD = "uniqueId"

# Maps each write strategy to the search server's bulk API action.
_BULK_ACTIONS = {"skip": "create", "replace": "index", "upsert": "update"}


def to_documents(
    df: DataFrame,
    key: Names = None,
    safe_ids: bool = False,
    keep_null_dates: bool | Collection[str] = False,
) -> ValidationResult:
    """Assign each row an id and normalise its fields. Rows with an invalid key are rejected.

    * A single-column key is used as the id, after normalisation.
    * A composite key is hashed before normalisation, and the hash is also stored as ``uniqueId``.
    * Without a key, each row gets a random id. Materialise the result before reusing it.

    Rows with duplicate ids are kept for a later merge to resolve. ``keep_null_dates`` is either
    a flag for all date columns or a collection of column names.
    """
    key = parse_names(key)
    accepted, rejected = validate_keys(df, key)
    id_cols = [ID_COLUMN, COMPOSITE_ID_FIELD] if len(key) > 1 else [ID_COLUMN]
    reject_reserved_columns(df, *id_cols)

    doc_id = document_id(df.schema, key, safe_ids) if key else expr("uuid()")
    typed_fields = [
        field for field in df.schema if not isinstance(field.dataType, NullType)
    ]
    nullable_cols = df.columns if keep_null_dates is True else keep_null_dates or ()
    fields = [
        normalize_column(field, field.name in nullable_cols) for field in typed_fields
    ]
    return ValidationResult(
        accepted.select(*map(doc_id.alias, id_cols), *fields), rejected
    )


def document_id(schema: StructType, key: Sequence[str], safe: bool = False) -> Column:
    """Build the document id expression for rows with a valid key."""
    if len(key) > 1:
        doc_id = composite_id(schema, key, safe)
    elif isinstance(schema[key[0]].dataType, BinaryType):
        doc_id = F.hex(column(key[0]))
    else:
        doc_id = normalize_column(schema[key[0]]).cast("string")
    # Make the id non-nullable so Spark does not recompute it for a null check before a join.
    return coalesce(doc_id, lit(""))


def reject_reserved_columns(df: DataFrame, *reserved: str) -> None:
    """Raise ``LoadRefused`` if the input uses a column name reserved by the loader."""
    reserved_lower = {name.lower() for name in reserved}
    conflicts = [name for name in df.columns if name.lower() in reserved_lower]
    if conflicts:
        raise LoadRefused(
            f"the input uses column names that the loader reserves: {conflicts}"
        )


def _body(documents: DataFrame) -> Column:
    return struct(*columns(name for name in documents.columns if name != ID_COLUMN))


def to_json_lines(documents: DataFrame) -> DataFrame:
    """Serialise each document's fields as one line of JSON in a ``value`` column."""
    return documents.select(json_text(_body(documents)).alias("value"))


def to_bulk_requests(documents: DataFrame, index_name: str, strategy: str) -> DataFrame:
    """Serialise each document as the action and body lines of a search server bulk request.

    Both lines share one ``value``, so they stay together regardless of partitioning.
    """
    metadata = struct(lit(index_name).alias("_index"), col(ID_COLUMN))
    action = struct(metadata.alias(_BULK_ACTIONS[strategy]))
    body = _body(documents)
    if strategy == "upsert":
        body = struct(body.alias("doc"), lit(True).alias("doc_as_upsert"))
    return documents.select(
        concat_ws("\n", json_text(action), json_text(body)).alias("value")
    )
