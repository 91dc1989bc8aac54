"""Schema reports from Parquet footers, read on the executors without scanning the data."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, collect_set, lit, sort_array
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "file": pa.string(),
        "column_path": pa.string(),
        "column_no": pa.int32(),
        "data_type": pa.string(),
        "physical_type": pa.string(),
        "repetition": pa.string(),
        "repeat_depth": pa.int32(),
        "row_count": pa.int64(),
    }
)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Spark reads an unsigned integer as the next wider signed type.
_UNSIGNED_TYPES = {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"}


def read_leaf_columns(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """Return one row per file and leaf column for the given files or directories.

    ``column_path`` appends the field name for a struct, ``element`` for a list, and ``key`` or
    ``value`` for a map. ``repeat_depth`` counts the lists and maps enclosing the leaf.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listings = [
        reader.load(str(path)).select(lit(name).alias("dataset"), "_metadata.file_path")
        for name, path in datasets.items()
    ]
    # Coalesce because each large file gets its own task, which is wasteful for a footer read.
    files = reduce(DataFrame.union, listings).coalesce(
        4 * spark.sparkContext.defaultParallelism
    )
    return files.mapInArrow(_read_footers, from_arrow_schema(_LEAF_SCHEMA))


def aggregate_leaf_columns(leaves: DataFrame) -> DataFrame:
    """Aggregate the output of ``read_leaf_columns`` by dataset and leaf column.

    If file schemas differ, ``data_type`` joins their types with ``|`` and ``column_no`` is the
    lowest column position.
    """
    return leaves.groupBy("dataset", "column_path").agg(
        F.min("column_no").alias("column_no"),
        array_join(sort_array(collect_set("data_type")), "|").alias("data_type"),
        F.max("repeat_depth").alias("repeat_depth"),
        F.sum("row_count").alias("row_count"),
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            leaves = list(_read_footer_leaves(file["dataset"], file["file_path"]))
            yield pa.RecordBatch.from_pylist(leaves, _LEAF_SCHEMA)


def _read_footer_leaves(dataset: str, uri: str) -> Iterator[dict]:
    # Hadoop leaves non-ASCII characters unescaped, which Arrow does not accept.
    parts = urlsplit(quote(uri, safe=":/@%"))
    scheme = _ARROW_SCHEMES.get(parts.scheme, parts.scheme)
    filesystem, path = pyarrow.fs.FileSystem.from_uri(
        parts._replace(scheme=scheme).geturl()
    )
    footer = pq.read_metadata(path, filesystem=filesystem)
    leaves = (
        (column_no, *leaf)
        for column_no, field in enumerate(footer.schema.to_arrow_schema())
        for leaf in _leaves(field, field.name, 0)
    )
    for leaf_no, (column_no, column_path, depth, field) in enumerate(leaves):
        physical_type = footer.schema.column(leaf_no).physical_type
        yield {
            "dataset": dataset,
            "file": uri,
            "column_path": column_path,
            "column_no": column_no,
            "data_type": (
                "timestamp" if physical_type == "INT96" else _to_spark_type(field.type)
            ),
            "physical_type": physical_type,
            "repetition": "optional" if field.nullable else "required",
            "repeat_depth": depth,
            "row_count": footer.num_rows,
        }


def _leaves(
    field: pa.Field, path: str, depth: int
) -> Iterator[tuple[str, int, pa.Field]]:
    """Yield ``(path, depth, field)`` for each leaf column of a field, in storage order."""
    arrow_type = field.type
    if pa.types.is_struct(arrow_type):
        for child in arrow_type:
            yield from _leaves(child, f"{path}.{child.name}", depth)
    elif pa.types.is_map(arrow_type):
        yield from _leaves(arrow_type.key_field, f"{path}.key", depth + 1)
        yield from _leaves(arrow_type.item_field, f"{path}.value", depth + 1)
    elif pa.types.is_nested(arrow_type):
        yield from _leaves(arrow_type.value_field, f"{path}.element", depth + 1)
    else:
        yield path, depth, field


def _to_spark_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_unsigned_integer(arrow_type):
        return _UNSIGNED_TYPES[arrow_type.bit_width]
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return f"unsupported: {arrow_type}"
