"""Generated IDs are random, so check that they are unique and compare only the other columns."""

import pytest

from keystow.plans.sql_parts import normalize_person_rows
from tests.support import assert_same_rows, run_sql

ALL_PEOPLE_SQL = f"""
FROM {normalize_person_rows("people", "birthday")}
UNION ALL BY NAME FROM {normalize_person_rows("people_updates", "birthday", "updated_at")}
"""


@pytest.mark.parametrize(
    "statement",
    [
        pytest.param(
            ALL_PEOPLE_SQL, marks=pytest.mark.job("load_index_keyless"), id="stored"
        ),
        pytest.param(
            "FROM kv_pairs", marks=pytest.mark.job("id_generated"), id="computed"
        ),
    ],
)
def test_each_row_becomes_document_with_unique_id(result, data_dir, statement):
    assert len(set(filter(None, result["doc_id"].to_pylist()))) == len(result)
    assert_same_rows(result.drop_columns("doc_id"), run_sql(statement, data_dir))
