"""Validate rows and quarantine invalid ones, so that one bad row does not fail a load."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, lit, when
from pyspark.sql.types import BinaryType, StringType, StructType

from keystow.errors import LoadRefused
from keystow.functions.names import column, require_columns
from keystow.functions.values import NESTED_TYPES

REASON_COLUMN = "_reason"


class ValidationResult(NamedTuple):
    """Input rows split into disjoint accepted and rejected sets. Rejected rows get a ``_reason``."""

    accepted: DataFrame
    rejected: DataFrame


def screen(df: DataFrame, reject_conditions: Mapping[str, Column]) -> ValidationResult:
    """Reject rows by named conditions, which must never be null. The first match is the reason."""
    is_invalid = reduce(operator.or_, reject_conditions.values(), lit(False))
    reasons = [
        when(condition, reason) for reason, condition in reject_conditions.items()
    ]
    rejected = df.filter(is_invalid).withColumn(
        REASON_COLUMN, coalesce(*reasons, lit(""))
    )
    return ValidationResult(df.filter(~is_invalid), rejected)


def invalid_key_conditions(schema: StructType, key: Sequence[str]) -> dict[str, Column]:
    """Return a null-or-empty check for each key column, keyed by rejection reason."""
    conditions = {}
    for name in key:
        value = column(name)
        is_missing = value.isNull()
        if isinstance(schema[name].dataType, StringType):
            is_missing |= value == ""
        elif isinstance(schema[name].dataType, BinaryType):
            is_missing |= length(value) == 0
        conditions[f"missing {name}"] = is_missing
    return conditions


def has_valid_key(schema: StructType, key: Sequence[str]) -> Column:
    """Return a predicate that is true when no key column is null or empty."""
    return ~reduce(operator.or_, invalid_key_conditions(schema, key).values())


def validate_keys(df: DataFrame, key: Sequence[str]) -> ValidationResult:
    """Check that the key columns exist and are not nested, then reject rows with an invalid key."""
    require_columns(df, key, "key")
    nested_columns = [
        name for name in key if isinstance(df.schema[name].dataType, NESTED_TYPES)
    ]
    if nested_columns:
        raise LoadRefused(f"nested columns cannot be part of a key: {nested_columns}")
    return screen(df, invalid_key_conditions(df.schema, key))
