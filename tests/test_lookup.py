"""Check that the cost of an incremental load does not grow with the size of the target table.

The tests deliberately corrupt stored files. If a load still succeeds, it skipped the corrupt data.
"""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from keystow import CellTable, IndexOptions, SearchIndex
from keystow.operators import bloom, partitioning, search
from keystow.sources import search_index
from keystow.sources.lookup import KeyLookup
from keystow.workspace import materialize
from tests.support import (
    NO_BROADCAST_CONF,
    list_parquet_files,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

# Use small input partitions and disable AQE coalescing so a few thousand rows act as a large table.
MANY_FILES_CONF = {
    "spark.sql.files.maxPartitionBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
KEYED_INDEX_OPTIONS = IndexOptions(key="k")


@pytest.fixture(autouse=True)
def many_files(spark):
    with settings(spark, MANY_FILES_CONF):
        yield


@pytest.fixture(scope="module")
def export(spark):
    column_exprs = "string(id) AS k", "sha2(string(id), 512) AS text", "1 AS n"
    return materialize(spark.range(4000).selectExpr(*column_exprs), "export")


@pytest.fixture
def index(spark, tmp_path):
    return SearchIndex(spark, str(tmp_path), "test")


def delivery(spark, *keys, text="null", n=2):
    values = ", ".join(f"('{key}', string({text}), {n})" for key in keys)
    return spark.sql(f"VALUES {values} AS delivery(k, text, n)")


def corrupt_unmatched_files(
    directory, key_col: str, payload_col: str, lookup_keys: set[str]
) -> int:
    """Corrupt `payload_col` in files containing none of `lookup_keys` and return the file count."""
    files = [(path, pq.ParquetFile(path)) for path in list_parquet_files(directory)]
    unmatched_files = [
        entry
        for entry in files
        if not lookup_keys & set(entry[1].read()[key_col].to_pylist())
    ]
    for path, file in unmatched_files:
        chunk = file.metadata.row_group(0).column(
            file.schema_arrow.names.index(payload_col)
        )
        with path.open("r+b") as stream:
            stream.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
            stream.write(b"\xff" * chunk.total_compressed_size)
        path.with_name(f".{path.name}.crc").unlink()
    return len(unmatched_files)


def test_upsert_reads_only_matching_buckets(spark, index, export, tmp_path):
    index.load(export, KEYED_INDEX_OPTIONS)
    assert len(list(tmp_path.glob("test/documents/*/_bucket=*/*.parquet"))) == 8
    assert (
        corrupt_unmatched_files(tmp_path / "test/documents", "_id", "_id", {"7", "8"})
        >= 6
    )
    index.load(delivery(spark, 7, 8), replace(KEYED_INDEX_OPTIONS, strategy="upsert"))

    snapshot = index.snapshot()
    written_df = snapshot.scan("documents", snapshot.loads("documents")[-1:])
    expected_df = export.filter("k IN ('7', '8')").selectExpr("k", "text", "2")
    assert collect_sorted_rows(written_df, "k", "text", "n") == collect_sorted_rows(
        expected_df
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        index.documents().collect()


@pytest.mark.parametrize("strategy", ["replace", "skip", "upsert"])
def test_merge_writes_one_file_per_bucket(spark, index, export, tmp_path, strategy):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        for batch_df in (export.filter("int(k) < 2000"), export):
            index.load(batch_df, replace(KEYED_INDEX_OPTIONS, strategy=strategy))
    bucket_dirs = [
        path.parent for path in list_parquet_files(tmp_path / "test/documents")
    ]
    assert len(bucket_dirs) == len(set(bucket_dirs)) == 16


def test_payload_is_read_only_from_files_with_matching_ids(
    spark, index, export, tmp_path
):
    options = replace(KEYED_INDEX_OPTIONS, strategy="upsert", analysers="text:keyword")
    for predicate in ("int(k) < 2000", "int(k) >= 2000"):
        index.load(export.filter(predicate), options)
    keys = {str(key) for key in range(10)}
    previous_snapshot = index.snapshot()
    assert (
        corrupt_unmatched_files(tmp_path / "test/documents", "_id", "text", keys) >= 8
    )
    assert corrupt_unmatched_files(tmp_path / "test/terms", "_id", "terms", keys) >= 8

    index.load(delivery(spark, *keys, "new", text="'changed'"), options)
    change_counts_df = (
        index.term_changes(previous_snapshot)
        .filter("field = 'text'")
        .groupBy("action")
        .count()
    )
    assert collect_sorted_rows(change_counts_df) == [("add", 11), ("remove", 10)]


def test_versioned_put_reads_values_only_from_files_with_matching_row_keys(
    spark, export, tmp_path
):
    table = CellTable(spark, str(tmp_path), "test")
    table.put_rows(export, "k", version="n")
    assert (
        corrupt_unmatched_files(tmp_path / "test/cells", "row_key", "value", {"7"}) >= 6
    )
    for version, expected_count in ((0, 2), (2, 4)):
        previous_snapshot = table.snapshot()
        table.put_rows(delivery(spark, 7, "new", n=version), "k", version="n")
        assert table.rows_written_since(previous_snapshot)["cells"] == expected_count


def test_lookup_is_batched_when_keys_exceed_bloom_filter_capacity(
    spark, index, export, monkeypatch
):
    index.load(export, KEYED_INDEX_OPTIONS)
    monkeypatch.setattr(bloom, "BROADCAST_BLOCKS", 4)
    keys_df = spark.range(0, 4000, 25).selectExpr("string(id) AS _id")
    candidates_df = index.snapshot().current(
        "documents", ["_id"], among=KeyLookup(keys_df, "_id")
    )
    assert "Exchange" not in get_physical_plan(candidates_df)
    assert set(collect_sorted_rows(keys_df)) <= set(
        collect_sorted_rows(candidates_df, "_id")
    )
    assert candidates_df.count() < 200


def test_read_shuffles_only_potentially_replaced_documents(spark, index, export):
    index.load(export, KEYED_INDEX_OPTIONS)
    index.load(delivery(spark, 7, "new"), KEYED_INDEX_OPTIONS)
    with settings(spark, NO_BROADCAST_CONF):
        documents_df = index.documents()
        assert collect_sorted_rows(documents_df.groupBy("n").count()) == [
            (1, 3999),
            (2, 2),
        ]
        plan = get_physical_plan(documents_df)
    # One side of the join contains only IDs. The other is pre-filtered on the replaced IDs.
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(_(?:id|later).*\n(.*)", plan
    )
    assert len(shuffle_inputs) == 2
    assert "LeftSemi" in shuffle_inputs[0] and "text" not in shuffle_inputs[1]


def test_broadcast_threshold_applies_to_replaced_keys_after_filtering(
    spark, index, export, monkeypatch
):
    for _ in range(2):
        index.load(export, KEYED_INDEX_OPTIONS)
    lookup = KeyLookup(spark.range(20).selectExpr("string(id) AS _id"), "_id")
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", 19)
    plan = get_physical_plan(
        index.snapshot().current("documents", ["_id"], among=lookup)
    )
    assert re.findall(r"(\w+Join) .*LeftAnti", plan) == ["SortMergeJoin"]


def test_bucketing_is_stable_across_compaction_and_shuffle_partition_counts(
    spark, index, export
):
    options = replace(
        KEYED_INDEX_OPTIONS, strategy="upsert", analysers="k:keyword", searchable="k"
    )
    index.load(export, KEYED_INDEX_OPTIONS)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        index.load(
            export.filter("int(k) % 2 = 0").selectExpr("k", "text", "5 AS n"), options
        )
    for _ in ("as loaded", "compacted"):
        index.load(delivery(spark, 6, 7, text="'x'", n="int(null)"), options)
        assert collect_sorted_rows(
            index.documents().filter("text = 'x'"), "k", "n"
        ) == [("6", 5), ("7", 1)]
        index.compact()
    assert index.documents().count() == index.terms().count() / 2 == 4000
    assert collect_sorted_rows(
        index.postings("k", spark.sql("SELECT '6' AS term"))
    ) == [("6", "6", [0])]


def test_search_prunes_field_partitions_and_pushes_down_terms(
    spark, index, monkeypatch
):
    def create_text_df(**text_by_key):
        return spark.createDataFrame(list(text_by_key.items()), "k string, text string")

    index.load(
        create_text_df(a="red car", b="red red red car", c="car red"),
        KEYED_INDEX_OPTIONS,
    )
    index.load(
        create_text_df(a="blue car", d=None),
        replace(KEYED_INDEX_OPTIONS, searchable="text,k"),
    )
    index.load(create_text_df(c="Red car, red car"), KEYED_INDEX_OPTIONS)
    phrases = ["red car", "red red", "car", "", None, "green"]
    queries_df = spark.createDataFrame(
        list(enumerate(phrases)), "search_id int, phrase string"
    )
    expected_df = search.search_phrase(
        index.documents().selectExpr("_id AS doc", "text"), queries_df
    )

    pushdown_df = index.postings("text", search.extract_query_terms(queries_df))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        scans = [
            line
            for line in get_physical_plan(pushdown_df).splitlines()
            if "/postings/" in line
        ]
    pruned_scan_pattern = (
        r"PartitionFilters: \[[^]]*field#\d+ = text.*PushedFilters: \[In\(term"
    )
    assert scans and all(re.search(pruned_scan_pattern, scan) for scan in scans)
    monkeypatch.setattr(search_index, "PUSHED_TERMS", 1)
    for postings_df in (
        pushdown_df,
        index.postings("text", search.extract_query_terms(queries_df)),
    ):
        assert collect_sorted_rows(
            search.search_postings(postings_df, queries_df)
        ) == collect_sorted_rows(expected_df)
