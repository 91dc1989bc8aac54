"""End-to-end jobs that load input files into a search index as documents and terms."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keystow import loaders
from keystow.operators.documents import ID_COLUMN
from keystow.operators.screening import REASON_COLUMN
from keystow.plans.inputs import (
    PERSON_KEY,
    RECORD_IDS,
    format_for_report,
    table,
    table_path,
)
from keystow.sources.search_index import IndexOptions, SearchIndex
from keystow.sources.target import Delivery
from keystow.workspace import new_folder_path

_EXPORT_THEN_UPDATES = ("people", "people_updates")


def _build_index(
    spark: SparkSession, data_dir: str, *names: str, **options
) -> SearchIndex:
    """Load each table into a new index; within a load, an ID's latest record takes precedence."""
    root = new_folder_path(spark, "indexes")
    for name in names:
        source_path = table_path(data_dir, name)
        loaders.load_index(
            spark, source_path, root, names[0], order_by=RECORD_IDS[name], **options
        )
    return SearchIndex(spark, root, names[0])


def load_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an index of updates from the full export, dropping existing documents and fields."""
    root = new_folder_path(spark, "indexes")
    options = {"key": "name,birthday", "strategy": "skip", "order_by": "record_id"}
    loaders.load_index(
        spark, table_path(data_dir, "people_updates"), root, "Test", **options
    )
    export_path = table_path(data_dir, "people")
    index = loaders.load_index(
        spark, export_path, root, "Test", recreate=True, **options
    )
    return format_for_report(index.documents())


def load_index_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the export, then insert new people from the updates, skipping existing IDs."""
    index = _build_index(
        spark, data_dir, *_EXPORT_THEN_UPDATES, key=PERSON_KEY, strategy="skip"
    )
    return format_for_report(index.documents())


def load_index_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the export, then load the updates, fully replacing matched documents."""
    return format_for_report(
        _build_index(spark, data_dir, *_EXPORT_THEN_UPDATES, key=PERSON_KEY).documents()
    )


def load_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert partial updates into the export by name, keeping the latest value of each field."""
    index = _build_index(
        spark, data_dir, *_EXPORT_THEN_UPDATES, key="name", strategy="upsert"
    )
    return format_for_report(index.documents())


def load_index_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export and the updates without a key, generating a document ID for every row."""
    return format_for_report(
        _build_index(
            spark, data_dir, *_EXPORT_THEN_UPDATES, strategy="skip"
        ).documents()
    )


def load_index_analyzed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load people with n-gram and dictionary analysers, and return every stored term."""
    index = _build_index(
        spark,
        data_dir,
        "people",
        key="name",
        analysers="name:ngram,description:ik_max_word,description:ik_smart",
        dictionary=table(spark, data_dir, "lexicon"),
    )
    return format_for_report(index.terms())


def load_index_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each user's latest search, including its map and array fields."""
    return format_for_report(
        _build_index(spark, data_dir, "search_log", key="uid").documents()
    )


def load_index_upsert_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches of nested records, merging maps and structs by key and replacing arrays."""
    changes_df = table(spark, data_dir, "nested_records")
    index = SearchIndex(spark, new_folder_path(spark, "indexes"), "nested_records")
    options = IndexOptions(key="id", strategy="upsert", order_by="change_id")
    loaders.load_backlog(index, changes_df, "nested_records", "batch_no", options)
    return format_for_report(
        index.documents().select(ID_COLUMN, "str", "mp", "lst", "strct", "part_key")
    )


def load_batches_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume a load of the update backlog, and count the loads that wrote each ID."""
    root = new_folder_path(spark, "indexes")
    people_df, updates_df = (
        table(spark, data_dir, name) for name in _EXPORT_THEN_UPDATES
    )
    options = IndexOptions(key=PERSON_KEY, strategy="replace", order_by="record_id")

    def load_pending_batches(stop_after: int | None = None) -> SearchIndex:
        index = SearchIndex(spark, root, "people")
        index.load(people_df, options, delivery=Delivery("people", 0))
        loaders.load_backlog(
            index, updates_df, "people_updates", "batch_no", options, stop_after
        )
        return index

    load_pending_batches(stop_after=1)
    fields = "record_id", "batch_no", "name", "age", "description", "load_count"
    return format_for_report(
        load_pending_batches().documents(counted=True).select(ID_COLUMN, *fields)
    )


def index_date_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an index with the ``__date`` suffix rule, which later upserts apply automatically."""
    index = SearchIndex(spark, new_folder_path(spark, "indexes"), "people")
    people_df, updates_df = (
        table(spark, data_dir, name) for name in _EXPORT_THEN_UPDATES
    )
    options = IndexOptions(key="name", strategy="upsert", order_by="record_id")
    index.load(people_df, replace(options, date_suffix=True))
    loaders.load_backlog(index, updates_df, "people_updates", "batch_no", options)
    fields = "record_id", "batch_no", "joined__date", "seen__date"
    return format_for_report(index.documents().select(ID_COLUMN, *fields))


def terms_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace documents in an analysed index and return the added and removed description terms."""
    options = IndexOptions(
        key="name", analysers="description:keyword", order_by="record_id"
    )
    index = SearchIndex(spark, new_folder_path(spark, "indexes"), "people")
    index.load(table(spark, data_dir, "people"), options)
    initial_snapshot = index.snapshot()
    index.load(
        table(spark, data_dir, "people_updates"), replace(options, strategy="replace")
    )
    changes_df = index.term_changes(since=initial_snapshot).filter(
        col("field") == "description"
    )
    return format_for_report(changes_df.drop("field"))


def index_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each catalogue entry by ``entry_id``, including its two-level nested arrays."""
    return format_for_report(
        _build_index(spark, data_dir, "nested_lists", key="entry_id").documents()
    )


def index_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate an index with a new key and typed date fields, changes that a merge would reject."""
    index = _build_index(spark, data_dir, "people_updates", key="name")
    options = IndexOptions(
        key=PERSON_KEY,
        order_by="record_id",
        safe_ids=True,
        keep_null_dates=True,
        date_suffix=True,
    )
    index.load(table(spark, data_dir, "people_updates"), options, recreate=True)
    return format_for_report(index.documents())


def index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an index's loads into one, preserving its documents and their load counts."""
    index = _build_index(spark, data_dir, *_EXPORT_THEN_UPDATES, key="name")
    index.compact()
    return format_for_report(index.documents(counted=True))


def index_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined by two loads, with rejection reasons for upstream correction."""
    index = _build_index(spark, data_dir, *_EXPORT_THEN_UPDATES, key=PERSON_KEY)
    reason_col = col(REASON_COLUMN).alias("reason")
    return index.quarantine().select("record_id", "batch_no", *PERSON_KEY, reason_col)
