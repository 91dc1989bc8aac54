import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from keystow.plans.catalogue import get_all_jobs
from keystow.sources.target import Load
from tests.odd_tables import write_empty_tables, write_odd_tables
from tests.support import run_job, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the test tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["shared", "odd", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> Path:
    """Parametrize tests over the shared, small edge-case, and empty datasets."""
    shared = data_root / "sf0.01"
    if request.param == "shared":
        return shared
    write = write_odd_tables if request.param == "odd" else write_empty_tables
    return write(tmp_path_factory.mktemp(request.param), like=shared)


@pytest.fixture(scope="session")
def finished_jobs(request, spark, data_dir):
    """Run the jobs for all selected tests concurrently, since one job leaves most cores idle."""
    markers = [
        marker for item in request.session.items for marker in item.iter_markers("job")
    ]
    names = dict.fromkeys(marker.args[0] for marker in markers)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, get_all_jobs()[name], spark, data_dir)
            for name in names
        }


@pytest.fixture
def result(request, finished_jobs):
    """Return the output of the job named in the test's `job` marker as an Arrow table."""
    return finished_jobs[request.node.get_closest_marker("job").args[0]].result()


@pytest.fixture
def people(spark):
    """Return a DataFrame of five sample person records, including one duplicate."""
    birthday_1 = datetime(1995, 2, 5)
    birthday_2 = datetime(1994, 3, 10)
    rows = [("甲", birthday_1, 31, "数据分析", Decimal(1))]
    rows += [
        (name, birthday_2, 32, "文本检索", Decimal(1))
        for name in ("乙", "乙", "乙1", "乙2")
    ]
    schema = "name string, birthday timestamp_ntz, age int, description string, decimal dec(38,18)"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Provide a context manager that fails the next load after writing but before publishing."""

    def raise_interrupted(*_):
        raise InterruptedError("stopped by the test")

    @contextmanager
    def simulate_publish_failure():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Load, "publish", raise_interrupted)
            yield

    return simulate_publish_failure
