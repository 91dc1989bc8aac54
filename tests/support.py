"""Shared test helpers."""

from __future__ import annotations

import importlib
import re
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keystow.session import run_concurrently, get_session

# Floating-point aggregates whose rounding errors may differ between Spark and DuckDB.
_COMPUTED_COLUMNS = ("score", "cohesion")

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session with task retries and a non-UTC time zone that must not affect results."""
    spark = get_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "4g",
            # Many tests run the same plans, so enlarge the codegen cache.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    if isinstance(df, pa.Table):
        rows = zip(*(df[name].to_pylist() for name in columns or df.column_names))
    else:
        rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        rows, key=lambda row: [(value is None, _to_sortable(value)) for value in row]
    )


def _to_sortable(value):
    return repr(value) if isinstance(value, (list, dict, tuple, type(None))) else value


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_table_rows(data_dir: Path, name: str) -> list[dict]:
    """Read a table's rows with PyArrow, bypassing Spark."""
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def list_parquet_files(directory) -> list[Path]:
    """Recursively list the Parquet files in a local directory, sorted by path."""
    return sorted(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))


def run_job(job, spark: SparkSession, data_dir: Path) -> pa.Table:
    """Return a job's rows, asserting its plan has no Cartesian product, nested loop join or row-wise Python UDF."""
    result_df = job(spark, str(data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    return result_df.toArrow()


def assert_jobs_match_sql(spark: SparkSession, data_dir: Path, *jobs) -> None:
    """Run the jobs concurrently and assert that each matches its reference SQL."""

    def compare(job) -> None:
        try:
            assert_same_rows(
                run_job(job, spark, data_dir), run_sql(get_reference_sql(job), data_dir)
            )
        except AssertionError as error:
            error.add_note(f"in the job {job.__name__}")
            raise

    run_concurrently(spark, *(partial(compare, job) for job in jobs))


def get_reference_sql(job) -> str | None:
    """Return the SQL that defines a job's expected result, or None if it has none."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run DuckDB SQL with a view for each table in ``data_dir``."""
    return _connect_duckdb(Path(data_dir)).cursor().sql(statement).to_arrow_table()


@cache
def _connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, including duplicate counts but ignoring row order."""
    assert _normalize_type(actual.schema) == _normalize_type(expected.schema)
    projection = ", ".join(
        f"printf('%.10g', {name})" if name in _COMPUTED_COLUMNS else f'"{name}"'
        for name in actual.column_names
    )
    with duckdb.cursor() as cursor:
        actual_rel, expected_rel = (
            cursor.from_arrow(table).project(projection) for table in (actual, expected)
        )
        surplus = actual_rel.except_(expected_rel).fetchall()
        missing = expected_rel.except_(actual_rel).fetchall()
    assert not (surplus or missing), (
        f"{len(surplus)} surplus rows, such as {surplus[:2]!s:.600}; "
        f"{len(missing)} missing rows, such as {missing[:2]!s:.600}"
    )


def _normalize_type(data_type):
    if isinstance(data_type, (pa.Schema, pa.StructType)):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    return (
        ("list", _normalize_type(data_type.value_type))
        if pa.types.is_list(data_type)
        else str(data_type)
    )
