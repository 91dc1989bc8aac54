"""Jobs that write, read and inspect Parquet datasets, JSON exports and catalog tables.

Jobs that accept an ``output`` path overwrite any previous run's output there; see ``Output``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, get_json_object, lit
from pyspark.sql.types import StructType

from keystow.loaders import split_deliveries
from keystow.operators.declared import all_required, validate_required_fields
from keystow.operators.documents import ID_COLUMN, to_json_lines, to_documents
from keystow.operators.nesting import flatten_list, nest_lists
from keystow.operators.upsert import compute_upserted_rows
from keystow.plans.inputs import format_for_report, records, table, table_path
from keystow.session import run_concurrently
from keystow.sources import footers
from keystow.sources.catalog import CatalogTable
from keystow.sources.exports import export_documents
from keystow.sources.output import Output
from keystow.sources.parquet import (
    create_declared_schema_writer,
    read_parquet,
    create_staging_writer,
)
from keystow.workspace import materialize, new_folder_path, generate_unique_name

_DECLARED_PERSON = "name string, birthday date, age int not null, description string"
_SEARCHES = """query string, uid string, country string, province string, city string,
    sttime string, properties map<string,array<string>>, intension array<string>"""
_NESTED_RECORDS = """id bigint, str string, mp map<string,string>, lst array<string>,
    strct struct<a:string,b:string>, part_key string"""


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export as the loaders do, using the schema stored in its Parquet files."""
    return read_parquet(spark, table_path(data_dir, "people"))


def parquet_scan_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export and the wider updates from one landing directory, merging their schemas."""
    landing_dir = new_folder_path(spark, "landing")
    for name in ("people", "people_updates"):
        create_staging_writer(table(spark, data_dir, name)).mode("append").save(
            landing_dir
        )
    merged_df = read_parquet(spark, landing_dir)
    leading_cols = ["record_id", "batch_no", "updated_at"]
    return merged_df.select(
        *leading_cols, *(name for name in merged_df.columns if name not in leading_cols)
    )


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite previously staged updates with the export's person columns."""
    staging_dir = new_folder_path(spark, "staged")
    create_staging_writer(table(spark, data_dir, "people_updates")).save(staging_dir)
    people_df = table(spark, data_dir, "people")
    create_staging_writer(people_df, "name,birthday,age,description,amount").mode(
        "overwrite"
    ).save(staging_dir)
    return read_parquet(spark, staging_dir)


def parquet_declared_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the updates with a non-nullable ``age`` column, quarantining rows with a null age."""
    schema = StructType.fromDDL(_DECLARED_PERSON)
    valid_df, rejected_df = validate_required_fields(
        table(spark, data_dir, "people_updates"), schema
    )
    with Output(spark, output, "declared").replacing() as output_dir:
        run_concurrently(
            spark,
            lambda: create_declared_schema_writer(valid_df, schema).save(
                f"{output_dir}/people"
            ),
            lambda: create_staging_writer(rejected_df).save(f"{output_dir}/quarantine"),
        )
    return read_parquet(spark, f"{output_dir}/people")


def parquet_nested_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's property keys and values as two-level arrays with non-nullable fields."""
    properties_df = (
        table(spark, data_dir, "search_log")
        .select(col("uid").alias("a"), explode("properties").alias("b", "values"))
        .select("a", "b", explode("values").alias("c"))
        .dropna()
    )
    users_df = nest_lists(
        properties_df, "a", [("nest_array1", "b"), ("nest_array2", "c")]
    )
    with Output(spark, output, "nested_lists").replacing() as output_dir:
        create_declared_schema_writer(users_df, all_required(users_df.schema)).save(
            output_dir
        )
    return read_parquet(spark, output_dir)


def flatten_nested_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalogue to one row per trim, keeping entries and series with no trims."""
    series_df = flatten_list(
        records(spark, data_dir, "nested_lists"), "nest_array1", "b_pos"
    )
    return flatten_list(series_df, "nest_array2", "c_pos")


def parquet_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise per-file leaf column metadata for five datasets and aggregate it by dataset."""
    names = ("people", "people_updates", "search_log", "nested_records", "nested_lists")
    leaf_columns_df = footers.read_leaf_columns(
        spark, {name: table_path(data_dir, name) for name in names}
    )
    return footers.aggregate_leaf_columns(materialize(leaf_columns_df, "schema_detail"))


def document_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the search log as JSON Lines for a search server and read it back."""
    documents_df = to_documents(
        records(spark, data_dir, "search_log"), "log_id"
    ).accepted
    with Output(spark, output, "json_export").replacing() as output_dir:
        to_json_lines(documents_df).write.text(output_dir)
    lines_df = spark.read.text(output_dir).toDF("document")
    return lines_df.select(
        get_json_object("document", "$.log_id").alias("doc_id"), "document"
    )


def bulk_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the updates as one bulk upsert request per name, and read the requests back.

    The export configures an n-gram analyser for ``name`` and quarantines rows without a name.
    """
    incoming_df, rejected_df = to_documents(
        table(spark, data_dir, "people_updates"), "name"
    )
    changes_df = compute_upserted_rows(None, incoming_df, ID_COLUMN, "record_id")
    output_dir = export_documents(
        changes_df,
        "people",
        output,
        "upsert",
        {"name": ["ngram"]},
        rejected_df,
        replace=True,
    )
    # Each request spans two lines. Only the second has this suffix, so it delimits requests.
    request_suffix = '"doc_as_upsert":true}'
    requests_df = spark.read.text(
        f"{output_dir}/requests", lineSep=f"{request_suffix}\n"
    )
    return requests_df.select(concat("value", lit(request_suffix)).alias("request"))


def table_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a catalog table with map and array columns; table creation is idempotent."""
    catalog_table = CatalogTable(spark, generate_unique_name("searches"))
    location = new_folder_path(spark, "searches")
    catalog_table.create(_SEARCHES, location=location, if_absent=True)
    catalog_table.append(table(spark, data_dir, "search_log"))
    catalog_table.create(_SEARCHES, location=location, if_absent=True)
    return format_for_report(catalog_table.read())


def table_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a partitioned catalog table with map, array and struct columns."""
    catalog_table = CatalogTable(spark, generate_unique_name("records"))
    catalog_table.create(_NESTED_RECORDS, "part_key", new_folder_path(spark, "records"))
    catalog_table.append(table(spark, data_dir, "nested_records"))
    return format_for_report(catalog_table.read())


def table_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a catalog table in batches, overwriting only the partitions present in each batch."""
    catalog_table = CatalogTable(spark, generate_unique_name("changes"))
    schema = f"change_id bigint, batch_no int, {_NESTED_RECORDS}"
    catalog_table.create(schema, "part_key", new_folder_path(spark, "changes"))
    changes_df = table(spark, data_dir, "nested_records")
    for batch_df in split_deliveries(changes_df, "batch_no").values():
        catalog_table.replace_partitions(batch_df)
    return format_for_report(catalog_table.read())
