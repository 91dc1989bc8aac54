"""Pre-load audits covering key quality, load impact and target sizing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keystow.operators import key_audits, load_audits, sizing
from keystow.operators.documents import ID_COLUMN, to_documents
from keystow.operators.linking import linked_groups
from keystow.plans.inputs import (
    PERSON_DETAILS,
    PERSON_KEY,
    RECORD_IDS,
    format_for_report,
    records,
    table,
    with_person_id,
)
from keystow.sources.id_summary import IdSummary
from keystow.sources.output import Output


def id_composite_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each part-supplier pair's default ID, which can collide, to a collision-safe ID."""
    return key_audits.safe_id_map(
        table(spark, data_dir, "lineitem"), "l_partkey,l_suppkey"
    )


def id_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID collisions that would merge unrelated line items, for each of two candidate keys."""
    line_items = table(spark, data_dir, "lineitem")
    audits = [
        key_audits.find_id_collisions(line_items, key).select(
            lit(key).alias("key_columns"), "*"
        )
        for key in ("l_partkey,l_suppkey", "l_orderkey,l_partkey")
    ]
    column_renames = {"key_count": "pair_count", "keys": "pairs"}
    return reduce(DataFrame.union, audits).withColumnsRenamed(column_renames)


def key_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List people with conflicting export records, and the record that a load would keep."""
    people = with_person_id(records(spark, data_dir, "people"))
    return key_audits.find_key_conflicts(people, "doc_id", "record_id", PERSON_DETAILS)


def key_candidate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four candidate search log keys by the records each would reject or overwrite."""
    searches = table(spark, data_dir, "search_log").select(
        "log_id", "uid", "sttime", "query"
    )
    candidate_keys = ["log_id", "uid", "uid,sttime", "uid,sttime,query"]
    return key_audits.profile_keys(searches.distinct(), candidate_keys)


def linked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group person IDs linked by shared IP addresses, since they may belong to the same person."""
    updates = with_person_id(table(spark, data_dir, "people_updates"))
    return linked_groups(updates, "doc_id", "ip")


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that each batch of updates would make to an index of the export."""
    people = table(spark, data_dir, "people")
    updates = table(spark, data_dir, "people_updates")
    return load_audits.dry_run(people, updates, PERSON_KEY, "batch_no")


def index_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the net changes from applying updates as replacements, so only those go downstream."""
    stored, incoming = (
        to_documents(table(spark, data_dir, name), PERSON_KEY).accepted
        for name in ("people", "people_updates")
    )
    return format_for_report(
        load_audits.change_feed(
            stored, incoming, ID_COLUMN, "record_id", PERSON_DETAILS
        )
    )


def index_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field mappings of three indexes and count the documents populating each field."""
    coverage_dfs = [
        load_audits.field_coverage(
            table(spark, data_dir, name), RECORD_IDS[name]
        ).select(lit(name).alias("index_name"), "*")
        for name in ("people_updates", "search_log", "nested_records")
    ]
    return reduce(DataFrame.union, coverage_dfs)


def normalization_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates and amounts in the updates that would not round-trip exactly through an index."""
    return load_audits.find_normalization_losses(
        table(spark, data_dir, "people_updates"), "record_id"
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the search log's keyword fields, per day and overall."""
    searches = table(spark, data_dir, "search_log")
    day = col("received_at").cast("date")
    return sizing.estimate_field_cardinality(searches, "uid,query,city,sttime", day)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, queries and cities that would be hot keys, at a threshold of 1% of writes."""
    return sizing.find_hot_keys(
        table(spark, data_dir, "search_log"), "uid,query,city", share=0.01
    )


def approx_key_exists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check which update IDs may already exist, using only a stored summary of the export's IDs.

    The summary is built unless ``output`` already contains one.
    """
    summary_output = Output(spark, output, "id_summary")
    if not summary_output.current():
        people = with_person_id(table(spark, data_dir, "people"))
        with summary_output.replacing() as summary_dir:
            IdSummary(spark, summary_dir).build(people, "doc_id")
    summary = IdSummary(spark, summary_output.current())
    return summary.screen(
        with_person_id(table(spark, data_dir, "people_updates")), "doc_id"
    )


def approx_row_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row size percentiles per column family of the cell dump, including old versions."""
    return sizing.compute_row_size_stats(
        table(spark, data_dir, "stored_cells"), "cell_id"
    )


def row_key_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row keys that pre-split the key-value table into 16 near-equal ranges."""
    return sizing.compute_split_points(
        table(spark, data_dir, "kv_pairs"), "rowkey", ranges=16
    )
