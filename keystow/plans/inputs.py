"""Readers and key columns for the jobs' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keystow.functions.values import sorted_entries
from keystow.operators.dictionary import Dictionary
from keystow.operators.documents import COMPOSITE_ID_FIELD, ID_COLUMN, document_id
from keystow.operators.partitioning import deduplicate_by_key
from keystow.operators.screening import validate_keys
from keystow.sources.parquet import read_parquet

# Deduplication key for each table. Sources can redeliver rows; rows sharing this ID are duplicates.
RECORD_IDS = {
    "people": "record_id",
    "people_updates": "record_id",
    "search_log": "log_id",
    "stored_cells": "cell_id",
    "kv_pairs": "pair_id",
    "nested_records": "change_id",
    "nested_lists": "entry_id",
}

PERSON_KEY = ("name", "birthday")
PERSON_DETAILS = ("age", "amount", "description")
SEARCH_CONTENT = (
    "query",
    "uid",
    "country",
    "province",
    "city",
    "sttime",
    "properties",
    "intension",
)
# Sort columns for a cell's versions. The version that sorts last is the current one.
CELL_VERSION = ("written_at", "cell_id")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all rows of a table, including duplicates."""
    return read_parquet(spark, table_path(data_dir, table_name))


def records(
    spark: SparkSession, data_dir: str, table_name: str, *fields: str
) -> DataFrame:
    """Read a table's record ID and the given fields (default: all), deduplicated by record ID."""
    df = table(spark, data_dir, table_name)
    id_column = RECORD_IDS[table_name]
    return deduplicate_by_key(
        df.select(id_column, *fields) if fields else df, id_column
    )


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str, field: str
) -> DataFrame:
    """Read deduplicated records with the record ID as ``doc`` and the given field as ``text``."""
    return records(spark, data_dir, table_name, field).toDF("doc", "text")


def lexicon(spark: SparkSession, data_dir: str) -> Dictionary:
    """Load the segmentation dictionary."""
    return Dictionary(table(spark, data_dir, "lexicon"))


def with_person_id(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid person key and add the composite ``doc_id``."""
    valid_df = validate_keys(df, PERSON_KEY).accepted
    return valid_df.withColumn("doc_id", document_id(df.schema, PERSON_KEY))


def format_for_report(df: DataFrame) -> DataFrame:
    """Keep a single ID column, ``doc_id``, and convert maps to sorted entries for comparison."""
    map_columns = [name for name, dtype in df.dtypes if dtype.startswith("map<")]
    df = df.withColumns({name: sorted_entries(col(name)) for name in map_columns})
    return df.withColumnRenamed(ID_COLUMN, "doc_id").drop(COMPOSITE_ID_FIELD)
