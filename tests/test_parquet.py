import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType, MapType, StructType

from keystow import LoadRefused
from keystow.operators.declared import all_required, validate_required_fields
from keystow.operators.documents import to_bulk_requests
from keystow.operators.nesting import flatten_list, nest_lists
from keystow.plans import index_loads_sql
from keystow.sources import footers
from keystow.sources.parquet import create_declared_schema_writer, read_parquet
from tests.support import list_parquet_files, collect_sorted_rows, run_sql

SAMPLE_VALUES_BY_TYPE = {
    "string": "",
    "int": 0,
    "double": 0.5,
    "boolean": False,
    "binary": b"",
    "date": date(1960, 1, 1),
    "timestamp": datetime(2000, 1, 1, tzinfo=UTC),
    "timestamp_ntz": datetime(2000, 1, 1),
    "decimal(38,18)": Decimal(1),
    "decimal(2,2)": Decimal("0.5"),
    "decimal(3,0)": Decimal(5),
    "map<string,array<int>>": {"k": [1]},
    "array<struct<b:string,inner:array<struct<c:string>>>>": [
        ("b", [("c",)]),
        ("", []),
    ],
}


def leaves_in(spark, directory, *columns):
    return sorted(
        set(
            collect_sorted_rows(
                footers.read_leaf_columns(spark, {"d": directory}), *columns
            )
        )
    )


def test_every_type_can_be_declared_required(spark, tmp_path):
    schema = ", ".join(
        f"c{i} {data_type}" for i, data_type in enumerate(SAMPLE_VALUES_BY_TYPE)
    )
    df = spark.createDataFrame([tuple(SAMPLE_VALUES_BY_TYPE.values())], schema)
    create_declared_schema_writer(df, all_required(df.schema)).save(
        str(tmp_path / "out")
    )
    assert "optional" not in str(pq.ParquetFile(list_parquet_files(tmp_path)[0]).schema)
    assert spark.read.parquet(str(tmp_path / "out")).collect() == df.collect()


def test_declared_schema_writer_uses_v2_encodings_and_utc_dates(spark, tmp_path):
    df = spark.range(2000).selectExpr(
        "id AS age", "timestamp_seconds(-1) AS born", "0 AS other"
    )
    schema = StructType.fromDDL("born date, age int not null")
    create_declared_schema_writer(df.coalesce(1), schema).save(str(tmp_path / "out"))
    leaf_columns = leaves_in(
        spark, tmp_path, "column_path", "physical_type", "repetition"
    )
    assert leaf_columns == [("age", "INT32", "required"), ("born", "INT32", "optional")]
    file = pq.ParquetFile(list_parquet_files(tmp_path)[0])
    assert "DELTA_BINARY_PACKED" in file.metadata.row_group(0).column(1).encodings
    assert set(file.read()["born"].to_pylist()) == {date(1969, 12, 31)}


def test_null_in_required_field_is_rejected_or_fails_write(spark, tmp_path):
    values = [[("x",)], [], None, [None], [(None,)]]
    df = spark.createDataFrame(
        enumerate(values), "n int, items array<struct<c:string>>"
    )
    schema = all_required(df.schema)
    valid_df, rejected_df = validate_required_fields(df, schema)
    assert collect_sorted_rows(valid_df, "n") == [(0,), (1,)]
    assert collect_sorted_rows(rejected_df, "n", "_reason") == [
        (n, "null in items") for n in (2, 3, 4)
    ]
    with pytest.raises(Exception, match="null in a required field"):
        create_declared_schema_writer(df.filter("n = 4"), schema).save(
            str(tmp_path / "out")
        )


def test_nest_then_flatten_returns_distinct_rows(spark):
    df = spark.range(300).selectExpr("id % 3 AS a", "id % 4 AS b", "id % 10 AS c")
    nested_df = nest_lists(df, "a", [("outer", "b"), ("inner", "c")])
    flattened_df = flatten_list(
        flatten_list(nested_df, "outer", "b_pos"), "inner", "c_pos"
    )
    assert collect_sorted_rows(flattened_df, "a", "b", "c") == collect_sorted_rows(
        df.distinct()
    )


def test_schema_report_shows_schema_drift_across_files(spark, tmp_path):
    dataset_dir = tmp_path / "50% of 数据 #1"
    (dataset_dir / "day=1").mkdir(parents=True)
    pq.write_table(
        pa.table({"a": pa.array([1, 2], pa.uint32())}), dataset_dir / "day=1/x.parquet"
    )
    drifted_table = pa.table(
        {"at": [datetime(2000, 1, 1)], "a": pa.array(["x"]).dictionary_encode()}
    )
    pq.write_table(
        drifted_table, dataset_dir / "y y.parquet", use_deprecated_int96_timestamps=True
    )
    (dataset_dir / "_SUCCESS").touch()
    assert collect_sorted_rows(
        footers.aggregate_leaf_columns(
            footers.read_leaf_columns(spark, {"d": dataset_dir})
        )
    ) == [
        ("d", "a", 0, "bigint|string", 0, 3),
        ("d", "at", 0, "timestamp", 0, 1),
    ]


@pytest.mark.job("parquet_schema_report")
def test_schema_report_matches_spark_schema(spark, result, data_dir):
    def get_leaf_columns(path, data_type, depth):
        if isinstance(data_type, StructType):
            return [
                leaf
                for f in data_type
                for leaf in get_leaf_columns(f"{path}.{f.name}", f.dataType, depth)
            ]
        if isinstance(data_type, ArrayType):
            return get_leaf_columns(f"{path}.element", data_type.elementType, depth + 1)
        if isinstance(data_type, MapType):
            key_leaves = get_leaf_columns(f"{path}.key", data_type.keyType, depth + 1)
            return key_leaves + get_leaf_columns(
                f"{path}.value", data_type.valueType, depth + 1
            )
        return [(path, data_type.simpleString(), depth)]

    expected = []
    for table_name in (
        "people",
        "people_updates",
        "search_log",
        "nested_records",
        "nested_lists",
    ):
        df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        row_count = df.count()
        for ordinal, field in enumerate(df.schema):
            for path, data_type, depth in get_leaf_columns(
                field.name, field.dataType, 0
            ):
                expected.append(
                    (table_name, path, ordinal, data_type, depth, row_count)
                )
    assert collect_sorted_rows(result) == sorted(expected)


@pytest.mark.parametrize(
    ("strategy", "action"), [("skip", "create"), ("replace", "index")]
)
def test_bulk_request_action_matches_strategy(spark, strategy, action):
    documents_df = spark.createDataFrame(
        [("7", "a\nb", None)], "_id string, text string, n int"
    )
    lines = to_bulk_requests(documents_df, "test", strategy).first().value.split("\n")
    action_metadata = {"_index": "test", "_id": "7"}
    assert [json.loads(line) for line in lines] == [
        {action: action_metadata},
        {"text": "a\nb"},
    ]


@pytest.mark.job("bulk_export")
def test_parsed_bulk_export_matches_merged_updates(result, data_dir):
    statement = index_loads_sql.upsert_by_name_sql(
        "(FROM people LIMIT 0)", keep_null_dates=False
    )
    expected = {
        row.pop("doc_id"): row for row in run_sql(statement, data_dir).to_pylist()
    }
    requests = collect_sorted_rows(result)
    assert len(requests) == len(expected)
    for (request,) in requests:
        action, body = map(json.loads, request.split("\n"))
        fields = expected.pop(action["update"]["_id"])
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        assert body == {"doc": non_null_fields, "doc_as_upsert": True}


def test_read_parquet_rejects_type_conflict_and_reports_column(spark, tmp_path):
    for value in ("1", "1L"):
        spark.sql(f"SELECT 'x' AS k, {value} AS `a b`").write.mode("append").parquet(
            str(tmp_path)
        )
    with pytest.raises(
        LoadRefused, match="column a b is (int or bigint|bigint or int)$"
    ):
        read_parquet(spark, tmp_path)
