import pytest
from pyspark.errors import AnalysisException

from keystow import CatalogTable, LoadRefused
from keystow.workspace import generate_unique_name
from tests.support import list_parquet_files, collect_sorted_rows

SCHEMA = "part string, n int"


@pytest.fixture
def table(spark, tmp_path):
    table = CatalogTable(spark, generate_unique_name("test"))
    table.create(SCHEMA, partition_by="part", location=str(tmp_path / "it's here"))
    table.append(
        spark.createDataFrame([("01", 1), ("1", 2), ("a/b", 3), ("", 4)], SCHEMA)
    )
    return table


def test_create_existing_table_raises_or_is_noop(table):
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        table.create("other int")
    table.create("other int", if_absent=True)
    assert collect_sorted_rows(table.read()) == [
        (1, "01"),
        (2, "1"),
        (3, "a/b"),
        (4, None),
    ]


def test_catalog_registers_one_partition_per_value(spark, table):
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 4


def test_replace_partitions_preserves_files_in_other_partitions(spark, table, tmp_path):
    original_files = list_parquet_files(tmp_path / "it's here/part=1")
    table.replace_partitions(
        spark.createDataFrame([("01", 5), (None, 6), ("new", 7)], SCHEMA)
    )
    assert collect_sorted_rows(table.read()) == [
        (2, "1"),
        (3, "a/b"),
        (5, "01"),
        (6, None),
        (7, "new"),
    ]
    assert list_parquet_files(tmp_path / "it's here/part=1") == original_files != []


def test_replace_partitions_rejects_table_that_overwrite_would_truncate(spark):
    table = CatalogTable(spark, generate_unique_name("foreign"))
    df = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    df.write.partitionBy("part").saveAsTable(table.name)
    with pytest.raises(LoadRefused):
        table.replace_partitions(df.filter("part = 'a'"))
    assert table.read().count() == 2
