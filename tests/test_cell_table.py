from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from keystow import CellTable, Delivery, LoadRefused, load_cells
from keystow.operators.cells import CELL_COLUMNS
from keystow.sources.cell_table import CELL_SCHEMA
from tests.support import (
    list_parquet_files,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def table(spark, tmp_path):
    return CellTable(spark, str(tmp_path), "test")


def test_loads_file_into_default_column_family(spark, people, tmp_path):
    people.write.parquet(str(tmp_path / "input"))
    table = load_cells(spark, tmp_path / "input", tmp_path, "test", "name", family=" ")
    assert table.families() == ["uc"]
    assert table.cells().count() == 16
    assert collect_sorted_rows(
        table.cells().filter("row_key = '甲'"), "family", "qualifier", "value"
    ) == [
        ("uc", "age", "31"),
        ("uc", "birthday", "791942400000"),
        ("uc", "decimal", "1.000000000000000000"),
        ("uc", "description", "数据分析"),
    ]


def test_put_overwrites_only_specified_cells(spark, table):
    table.put_rows(
        spark.createDataFrame([(7, 1, 2, 3)], "k int, a int, b int, c int"), "k"
    )
    table.put_rows(spark.createDataFrame([(7, 9, None)], "k int, a int, b int"), "k")
    expected = [("7", "uc", "a", "9"), ("7", "uc", "b", ""), ("7", "uc", "c", "3")]
    assert collect_sorted_rows(table.cells(), *CELL_COLUMNS) == expected
    table.compact()
    assert collect_sorted_rows(table.cells(), *CELL_COLUMNS) == expected
    assert "Join" not in get_physical_plan(table.cells())


@pytest.mark.parametrize(
    ("schema", "family", "message"),
    [
        ("other int, v int", None, "missing"),
        ("k int", None, "no column besides"),
        ("k array<int>, v int", None, "nested"),
        ("k int, v int", "a,b", "one family"),
    ],
)
def test_rejects_invalid_puts_before_writing(spark, table, schema, family, message):
    with pytest.raises(LoadRefused, match=message):
        table.put_rows(spark.createDataFrame([], schema), "k", family)
    assert not table.exists()


@pytest.mark.parametrize("name", ["", "..", ".hidden", "a/b", "a b"])
def test_rejects_invalid_table_names(spark, tmp_path, name):
    with pytest.raises(LoadRefused):
        CellTable(spark, str(tmp_path), name)


def test_tables_in_different_namespaces_are_isolated(spark, table, people, tmp_path):
    namespaced_table = CellTable(spark, str(tmp_path), f"crm:{table.name}")
    namespaced_table.put_rows(people, "name")
    assert namespaced_table.cells().count() == 16
    assert not table.exists()


def test_existing_table_preserves_column_families(table, people):
    table.create("a, 01")
    table.create("other")
    assert table.families() == ["a", "01"]
    assert table.cells().isEmpty()
    with pytest.raises(LoadRefused, match="declares the families"):
        table.put_rows(people, "name")


def test_invalid_cells_are_quarantined(spark, table):
    written_at = datetime(2024, 1, 1)
    cells = [
        ("r", "01", "q", None, written_at),
        ("", "01", "q", "a", written_at),
        ("r", "1", "q", "b", written_at),
    ]
    table.create("01")
    table.put_cells(
        spark.createDataFrame([*cells, ("r", None, "q", "c", written_at)], CELL_SCHEMA)
    )
    assert collect_sorted_rows(table.cells()) == [("r", "01", "q", "", written_at)]
    assert collect_sorted_rows(table.quarantine(), "value", "_reason") == [
        ("a", "missing row_key"),
        ("b", "undeclared family"),
        ("c", "undeclared family"),
    ]


def test_put_pairs_uses_fixed_family_and_qualifier(spark, table):
    pairs = [(1, "2024/3/7-a", "old"), (2, "2024/3/7-a", None), (3, "", "lost")]
    table.put_pairs(
        spark.createDataFrame(pairs, "n int, k string, v string"), "k", "v", "n"
    )
    expected = [("2024/3/7-a", "column_family", "column_qualifier", "")]
    assert collect_sorted_rows(table.cells(), *CELL_COLUMNS) == expected
    assert collect_sorted_rows(table.quarantine(), "v") == [("lost",)]


def test_files_are_partitioned_by_family_with_sorted_disjoint_key_ranges(
    spark, table, tmp_path
):
    df = spark.range(3000).selectExpr("md5(string(id)) AS k", "id AS z", "id AS a")
    table.create("x,y")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.put_rows(df, "k", "x")
        table.put_rows(df, "k", "y")
        table.compact()
    partition_dirs = list(tmp_path.glob("test/cells/*/family=*"))
    assert len(partition_dirs) == 4
    for partition_dir in partition_dirs:
        cells_per_file = [
            pq.ParquetFile(path).read().to_pylist()
            for path in list_parquet_files(partition_dir)
        ]
        keys = [
            (cell["row_key"], cell["qualifier"])
            for cells in cells_per_file
            for cell in cells
        ]
        assert len(cells_per_file) > 1
        assert all(key < next_key for key, next_key in pairwise(keys))


def test_versions_compare_numerically_across_loads(spark, table):
    for rows in (
        [("a", 10, "new"), ("b", 9, "old")],
        [("a", 9, "late"), ("b", 10, None)],
    ):
        table.put_rows(
            spark.createDataFrame(rows, "k string, n int, v string"), "k", version="n"
        )
    values_df = table.cells().filter("qualifier = 'v'")
    assert collect_sorted_rows(values_df, "row_key", "value") == [
        ("a", "new"),
        ("b", ""),
    ]


def test_put_is_atomic_and_idempotent(spark, table, stop_before_publishing):
    def put(batch_id):
        df = spark.createDataFrame([("k", batch_id)], "k string, v int")
        table.put_rows(df, "k", delivery=Delivery("feed", batch_id))
        return collect_sorted_rows(table.cells(), "value")

    put(1)
    with stop_before_publishing():
        put(2)
    assert collect_sorted_rows(table.cells(), "value") == [("1",)]
    assert put(2) == put(1) == [("2",)]


def test_restore_supports_many_column_families(spark, table):
    cell_exprs = (
        "'r' AS row_key",
        "string(id) AS family",
        "'q' AS qualifier",
        "'old' AS value",
    )
    dump_df = spark.range(1002).selectExpr(
        *cell_exprs, "timestamp_ntz'2024-01-01' AS written_at"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.restore(dump_df.filter("family <> '1001'"))
    assert len(table.families()) == 1001

    update_df = spark.sql("SELECT 'r' AS k, 'new' AS q")
    table.put_rows(update_df, "k", "1000")
    with pytest.raises(LoadRefused, match="declares the families"):
        table.put_rows(update_df, "k", "1001")
    table.put_cells(dump_df.filter("family IN ('5', '1001')"))
    assert collect_sorted_rows(table.quarantine(), "family", "_reason") == [
        ("1001", "undeclared family")
    ]
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "2000"}
    ):
        assert collect_sorted_rows(table.cells().groupBy("value").count()) == [
            ("new", 1),
            ("old", 1000),
        ]
