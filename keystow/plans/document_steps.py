"""Standalone jobs for each index load step: ID generation, type normalisation and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from keystow.functions import times
from keystow.operators import merge, normalize, upsert
from keystow.operators.documents import ID_COLUMN, to_documents
from keystow.plans.inputs import (
    PERSON_KEY,
    SEARCH_CONTENT,
    format_for_report,
    records,
    table,
    with_person_id,
)


def _read_export_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the latest export document per name, and all updates as incoming documents."""
    export_df, updates_df = (
        to_documents(
            table(spark, data_dir, name), "name", keep_null_dates=True
        ).accepted
        for name in ("people", "people_updates")
    )
    return merge.get_latest_per_key(export_df, ID_COLUMN, "record_id"), updates_df


def id_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each nested change record's document ID by casting its key column to a string."""
    changes_df = records(spark, data_dir, "nested_records", "id")
    return format_for_report(to_documents(changes_df, "id").accepted)


def id_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each export record's composite key (name, birthday) into ``uniqueId``."""
    people_df = records(spark, data_dir, "people", *PERSON_KEY)
    return to_documents(people_df, PERSON_KEY).accepted.drop(ID_COLUMN)


def id_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique random ID to every key/value pair, including duplicates."""
    return format_for_report(to_documents(table(spark, data_dir, "kv_pairs")).accepted)


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the update columns to index-compatible types."""
    return normalize.normalize_types(records(spark, data_dir, "people_updates"))


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format birthdays as millisecond-precision strings for indexing; nulls become the epoch."""
    return normalize.normalize_types(records(spark, data_dir, "people", "birthday"))


def decimal_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each decimal amount to the nearest double, the type stored in documents."""
    return normalize.normalize_types(records(spark, data_dir, "people", "amount"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each search's client time as a date field and report its format or failure reason."""
    sttime_col = col("sttime")
    parsed_col = col("parsed")
    searches_df = records(spark, data_dir, "search_log", "sttime")
    return searches_df.withColumn("parsed", times.parse_date(sttime_col)).select(
        "log_id",
        "sttime",
        times.date_form(sttime_col, parsed_col).alias("date_form"),
        times.epoch_millis(parsed_col).alias("epoch_ms"),
    )


def date_suffix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the updates' ``*__date`` string columns as timestamps."""
    return normalize.parse_date_suffix_columns(
        records(spark, data_dir, "people_updates")
    )


def key_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates whose person ID already exists in the export."""
    incoming_df = with_person_id(
        records(spark, data_dir, "people_updates", "batch_no", *PERSON_KEY)
    )
    stored_df = with_person_id(table(spark, data_dir, "people"))
    matched_df = merge.filter_existing_keys(incoming_df, stored_df, "doc_id")
    return matched_df.select("record_id", "doc_id", "batch_no", "name")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and retried searches, ignoring map entry order."""
    deduplicated_df = merge.distinct_rows(
        table(spark, data_dir, "search_log"),
        SEARCH_CONTENT,
        first_log_id=F.min("log_id"),
        row_count=count("*"),
    )
    return format_for_report(
        deduplicated_df.select("first_log_id", *SEARCH_CONTENT, "row_count")
    )


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pair for each row key, treating null keys as one group."""
    return merge.get_latest_per_key(
        table(spark, data_dir, "kv_pairs"), "rowkey", "pair_id"
    )


def merge_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an insert-only merge of the updates into the export by name."""
    return format_for_report(
        merge.merge_skip(
            *_read_export_and_updates(spark, data_dir), ID_COLUMN, "record_id"
        )
    )


def merge_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of the updates into the export by name, fully replacing matched documents."""
    return format_for_report(
        merge.merge_replace(
            *_read_export_and_updates(spark, data_dir), ID_COLUMN, "record_id"
        )
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert by name in which null dates do not overwrite existing values."""
    return format_for_report(
        upsert.merge_upsert(
            *_read_export_and_updates(spark, data_dir), ID_COLUMN, "record_id"
        )
    )
