"""Document ids derived from key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, md5
from pyspark.sql.types import StructType

from keystow.functions.names import column
from keystow.functions.values import plain_text


def key_text(
    schema: StructType, key_columns: Sequence[str], safe: bool = False
) -> Column:
    """Concatenate the key columns into one string, or return null if any of them is null.

    By default there is no separator, so (1, 23) and (12, 3) collide. This default is kept for
    compatibility with the ids in existing indexes. With ``safe``, each value is prefixed with
    its length and a colon, so distinct keys never collide.
    """
    parts = [plain_text(column(name), schema[name].dataType) for name in key_columns]
    if safe:
        parts = [concat(length(part).cast("string"), lit(":"), part) for part in parts]
    return concat(*parts)


def composite_id(
    schema: StructType, key_columns: Sequence[str], safe: bool = False
) -> Column:
    """Return the MD5 of ``key_text`` as lowercase hex."""
    return md5(key_text(schema, key_columns, safe))
