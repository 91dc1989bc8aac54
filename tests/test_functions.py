from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from keystow.functions import text, times, values
from keystow.functions.ids import composite_id, key_text
from keystow.functions.names import column, parse_names
from tests.support import settings


def apply_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [result for (result,) in df.select(function(col("x"))).collect()]


@pytest.mark.parametrize(
    ("given", "expected"),
    [(None, []), ("  ", []), ("a", ["a"]), ("a, b", ["a", "b"]), (("a,b",), ["a,b"])],
)
def test_parse_names(given, expected):
    assert parse_names(given) == expected


def test_timestamps_floor_to_milliseconds_before_and_after_epoch(spark):
    timestamps = [
        datetime(2024, 1, 1, 0, 0, 7, 179_975),
        datetime(1969, 12, 31, 23, 59, 59, 999_900),
    ]
    assert apply_column_function(
        spark, times.format_moment, timestamps, "timestamp_ntz"
    ) == [
        "2024-01-01 00:00:07.179",
        "1969-12-31 23:59:59.999",
    ]
    assert apply_column_function(
        spark, times.epoch_millis, timestamps, "timestamp_ntz"
    ) == [1704067207179, -1]


def test_dates_parse_strictly(spark):
    valid = [
        "1995-02-05",
        "791942400000",
        "1995-02-05 00:00:00",
        "1995-02-05 00:00:00.0",
    ]
    invalid = [
        None,
        "junk",
        "1995-02-30",
        "1995-2-5",
        "1995-02-05T01:02:03",
        "1995-02-05\n",
    ]
    expected = [datetime(1995, 2, 5)] * len(valid) + [None] * len(invalid)
    assert apply_column_function(spark, times.parse_date, valid + invalid) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cell_serialization_round_trips_all_types(spark, ansi):
    cases = {
        "timestamp": (datetime(2024, 3, 10, 2, 30, tzinfo=UTC), "1710037800000"),
        "timestamp_ntz": (datetime(2024, 3, 10, 2, 30), "1710037800000"),
        "date": (date(1995, 2, 5), "1995-02-05"),
        "decimal(38,18)": (Decimal("1E-18"), "0.000000000000000001"),
        "decimal(5,0)": (Decimal(-12), "-12"),
        "double": (1e7, "1.0E7"),
        "boolean": (True, "true"),
        "tinyint": (-3, "-3"),
        "binary": (b"\x00\xff", "00FF"),
        "array<int>": ([1, None], "[1,null]"),
        "map<string,int>": ({"k": None}, '{"k":null}'),
        "struct<a:int,b:string>": ((None, "\n"), '{"b":"\\n"}'),
    }
    schema = ", ".join(f"`{data_type}` {data_type}" for data_type in cases)
    rows = [[value for value, _ in cases.values()], [None] * len(cases)]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        typed_df = spark.createDataFrame(rows, schema)

        def transform_columns(df, function):
            columns = [
                function(column(field.name), field.dataType)
                for field in typed_df.schema
            ]
            return df.select(columns).toDF(*cases)

        serialized_df = transform_columns(typed_df, values.cell_text)
        expected = [[cell for _, cell in cases.values()], [""] * len(cases)]
        assert [list(row) for row in serialized_df.collect()] == expected
        assert (
            transform_columns(serialized_df, values.parse_cell).collect()
            == typed_df.collect()
        )


def test_safe_key_encoding_avoids_default_id_collisions(spark):
    keys_df = spark.createDataFrame([(1, 23), (12, 3)], "a int, b int")
    assert keys_df.select(composite_id(keys_df.schema, "ab")).distinct().count() == 1
    safe_keys_df = keys_df.select(key_text(keys_df.schema, "ab", safe=True))
    assert [value for (value,) in safe_keys_df.collect()] == ["1:12:23", "2:121:3"]


def test_timestamp_and_timestamp_ntz_produce_same_key_text(spark):
    naive_ts = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    utc_ts = naive_ts.replace(tzinfo=UTC)
    df = spark.createDataFrame([(naive_ts, utc_ts)], "a timestamp_ntz, b timestamp")
    assert (
        df.select(key_text(df.schema, "ab")).first()[0] == "2024-03-10 02:30:00.25" * 2
    )


def test_fingerprint_distinguishes_null_positions_and_supports_nested_maps(spark):
    rows = [("x", None, None), (None, "x", None), ("x", None, {"k": [{"j": 1}]})]
    df = spark.createDataFrame(
        rows, "a string, b string, c map<string,array<map<string,int>>>"
    )
    assert df.select(values.fingerprint(df.schema)).distinct().count() == 3


def test_tokenisers(spark):
    expected = [["red", "café", "2", "ab", "数", "据"], [], None]
    assert (
        apply_column_function(spark, text.words, ["Red café-2 ab数据！", "_ '", None])
        == expected
    )
    assert apply_column_function(spark, text.keyword, ["A b", "", None]) == [
        ["A b"],
        [""],
        None,
    ]
    assert apply_column_function(
        spark, lambda x: text.ngrams(x, 2), ["A\n𠅂", "A"]
    ) == [["A\n", "\n𠅂"], []]
    bigrams = apply_column_function(
        spark, lambda x: text.bigrams(text.words(x)), ["a b c", "a", ""]
    )
    assert bigrams == [["a b", "b c"], [], []]
