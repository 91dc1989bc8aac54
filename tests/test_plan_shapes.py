"""Physical plan checks for pruning, filter pushdown, join strategies and shuffles."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import size

from keystow import CellTable
from keystow.operators import cells, merge, partitioning
from keystow.plans import searches, text_analysis
from keystow.plans.inputs import table
from keystow.workspace import materialize
from tests.support import get_physical_plan, settings


@pytest.fixture
def small(data_root):
    return str(data_root / "sf0.001")


def get_shuffle_keys(df):
    """Return the hash partitioning columns of each shuffle in the physical plan."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def test_skip_strategy_reads_only_target_key_column(spark, small):
    target_df = table(spark, small, "people")
    source_df = table(spark, small, "people_updates")
    plan = get_physical_plan(
        merge.get_new_rows(target_df, source_df, "name", "record_id")
    )
    assert "ReadSchema: struct<name:string>" in plan
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_max_by", plan)


def test_cells_to_rows_pushes_down_filter_and_shuffles_once(spark, small):
    schema = table(spark, small, "people").select("age", "amount").schema
    rows_df = cells.cells_to_rows(table(spark, small, "stored_cells"), "uc", schema)
    assert "EqualTo(family,uc)" in get_physical_plan(rows_df)
    assert get_shuffle_keys(rows_df) == ["row_key"]


def test_family_filter_prunes_partitions_on_both_sides_of_merge(
    spark, people, tmp_path
):
    cell_table = CellTable(spark, str(tmp_path), "people")
    cell_table.create("a,b")
    people_df = materialize(people, "people")
    for family in "ab":
        cell_table.put_rows(people_df, "name", family)
    plan = get_physical_plan(cell_table.cells().filter("family = 'a'"))
    assert len(re.findall(r"PartitionFilters: \[[^]]* = a\)", plan)) == plan.count(
        "FileScan"
    )


def test_replaced_keys_are_broadcast_only_within_row_limit(
    spark, tmp_path, monkeypatch
):
    cell_table = CellTable(spark, str(tmp_path), "numbers")
    for _ in range(2):
        cell_table.put_rows(spark.range(100).selectExpr("id", "0 AS zero"), "id")
    assert "BroadcastHashJoin" in get_physical_plan(cell_table.cells())
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", 99)
    assert "SortMergeJoin" in get_physical_plan(cell_table.cells())
    assert cell_table.cells().count() == 100


def test_array_elements_count_towards_broadcast_limit(spark, monkeypatch):
    arrays_df = materialize(
        spark.range(10).selectExpr("id", "array_repeat(0, 10) AS zeros"), "lists"
    )
    for broadcast_limit, expected_join in (
        (100, "BroadcastHashJoin"),
        (99, "SortMergeJoin"),
    ):
        monkeypatch.setattr(partitioning, "BROADCAST_ROWS", broadcast_limit)
        joined_df = partitioning.join_skewed(
            spark.range(20), arrays_df, ["id"], "left", size("zeros")
        )
        assert expected_join in get_physical_plan(joined_df)
        assert joined_df.count() == 20


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (text_analysis.terms_ngram, ["record_id"]),
        (text_analysis.terms_dictionary_longest, ["log_id"]),
        (searches.search_phrase, ["record_id"]),
        # The first shuffle is result-sized: one partial aggregate per document and phrase.
        (searches.search_substring, ["word, doc", "record_id"]),
        (searches.search_ranked, ["search_id", "doc"]),
    ],
)
def test_term_occurrences_are_not_shuffled(spark, small, job, expected):
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        result_df = job(spark, small)
        assert get_shuffle_keys(result_df) == expected
        assert get_physical_plan(result_df).count("ArrowEvalPython") <= 1


def test_inverted_index_is_stored_sorted_by_term_and_block(spark, small):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = sorted(searches.posting_lists(spark, small).inputFiles())
    blocks = [block for file in files for block in pq.read_table(file).to_pylist()]
    keys = [(block["term"].encode(), block["block_no"]) for block in blocks]
    assert len(files) > 1
    assert all(key < next_key for key, next_key in pairwise(keys))
