"""Check that each job with reference SQL exactly matches DuckDB's result on the same tables."""

import pyarrow as pa
import pytest

from keystow.plans.catalogue import get_all_jobs
from tests.support import assert_same_rows, run_sql, get_reference_sql

STATEMENTS = [
    pytest.param(get_reference_sql(job), marks=pytest.mark.job(name), id=name)
    for name, job in get_all_jobs().items()
    if get_reference_sql(job)
]


@pytest.mark.parametrize("statement", STATEMENTS)
def test_job_matches_reference_sql(result, data_dir, statement):
    assert_same_rows(result, run_sql(statement, data_dir))


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 2], [1, 2, 2]),
        (["", "a"], [None, "a"]),
        (["a"], ["a "]),
        (["é"], ["e\u0301"]),
        ([0.1 + 0.2], [0.3]),
        ([[], [1]], [None, [1]]),
        ([[1, 2]], [[2, 1]]),
        ([{"a": None}, {"a": 1}], [None, {"a": 1}]),
    ],
)
def test_assert_same_rows_detects_subtle_differences(one, other):
    assert_same_rows(pa.table({"x": one}), pa.table({"x": one[::-1]}))
    with pytest.raises(AssertionError, match="surplus"):
        assert_same_rows(pa.table({"x": one}), pa.table({"x": other}))
