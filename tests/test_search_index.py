import os
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import Row
from pyspark.sql.functions import col, lit

from keystow import (
    ConcurrentLoad,
    Delivery,
    IndexOptions,
    LoadRefused,
    SearchIndex,
    load_backlog,
    load_index,
)
from keystow.operators.analysis import analyze_fields
from keystow.sources.target import Load
from tests.support import list_parquet_files, collect_sorted_rows

KEYED_INDEX_OPTIONS = IndexOptions(key="k")


@pytest.fixture
def index(spark, tmp_path):
    return SearchIndex(spark, str(tmp_path), "Test")


def create_text_df(spark, **text_by_key):
    return spark.createDataFrame(list(text_by_key.items()), "k string, text string")


def get_load_counts(index):
    return collect_sorted_rows(index.documents(counted=True), "_id", "load_count")


def test_loads_file_with_composite_key(spark, people, tmp_path):
    people.write.parquet(str(tmp_path / "input"))
    options = {"key": "name,birthday", "strategy": "skip", "recreate": True}
    index = load_index(spark, tmp_path / "input", tmp_path, "Test", **options)

    assert (tmp_path / "test").is_dir()
    assert collect_sorted_rows(index.documents(), "name", "uniqueId") == [
        ("乙", "bd395d68192dbe9bdb4ebafd1437b6b3"),
        ("乙1", "3fcc2ff4c1c2cdbb6093d204f63e5ffa"),
        ("乙2", "b9ef39a03cd180cac10ae46173c4ad90"),
        ("甲", "e079f92f191ed899023cf4fa2941c0f1"),
    ]
    document = index.documents().filter("name = '甲' AND _id = uniqueId").first()
    assert (document.birthday, document.decimal) == ("1995-02-05 00:00:00.000", 1.0)
    formats = "yyyy-MM-dd HH:mm:ss.SSS||yyyy-MM-dd HH:mm:ss||yyyy-MM-dd||epoch_millis"
    assert index.mappings() == {
        "birthday": {"type": "date", "format": formats},
        "decimal": {"type": "double"},
    }


@pytest.mark.parametrize("name", ["absent", "."])
def test_rejects_input_without_parquet_files(spark, tmp_path, name):
    with pytest.raises(LoadRefused, match="no Parquet files"):
        load_index(spark, tmp_path / name, tmp_path, "test")


def test_accepts_relative_path_or_uri_as_root(spark, tmp_path):
    root = tmp_path / "our data=1"
    for expected_count, root_path in enumerate(
        [os.path.relpath(root), f"file://{root}/"], 1
    ):
        index = SearchIndex(spark, root_path, ".test")
        index.load(create_text_df(spark, a="x"))
        assert index.documents().count() == expected_count


@pytest.mark.parametrize("name", ["_a", "-a", "+a", "a b", "", ".", "..", "a/b", "a\n"])
def test_rejects_invalid_index_names(spark, tmp_path, name):
    with pytest.raises(LoadRefused, match="invalid index name"):
        SearchIndex(spark, str(tmp_path), name)


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"key": "Name,age,city"}, r"\['Name', 'city'\]"),
        ({"key": "name", "order_by": "when"}, "ordering"),
        ({"strategy": "Skip"}, "unknown strategy"),
        ({"key": "name", "version": "number"}, "version columns missing"),
        ({"searchable": "age"}, "only string columns"),
        (
            {"key": "name", "strategy": "upsert", "version": "description"},
            "whole numbers",
        ),
        ({"analysers": "name"}, "field:analyser"),
        ({"analysers": ".name:ngram"}, "field:analyser"),
        ({"analysers": "name:ngram,"}, "field:analyser"),
        ({"analysers": "name:stemmer"}, "unknown analyser"),
        ({"analysers": "age:ngram"}, "only string columns"),
        ({"analysers": "missing:ngram"}, "missing"),
        ({"analysers": "name:ik_smart"}, "need a dictionary"),
    ],
)
def test_rejects_invalid_options_before_writing(
    index, people, tmp_path, options, message
):
    with pytest.raises(LoadRefused, match=message):
        index.load(people, IndexOptions(**options), recreate=True)
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("name", ["_id", "UniqueID", "_load", "_reason", "_versions"])
def test_rejects_reserved_column_names(index, people, name):
    with pytest.raises(LoadRefused, match="reserves"):
        index.load(people.withColumn(name, lit(1)), IndexOptions(key="name,age"))


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [("skip", (1, 2)), ("upsert", (9, 2)), ("replace", (9, None)), (" ", (9, None))],
)
def test_merge_strategies(spark, index, strategy, expected):
    schema = "k int, a int, b int"
    options = replace(KEYED_INDEX_OPTIONS, strategy=strategy)
    index.load(spark.createDataFrame([(1, 1, 2), (2, 5, 5)], schema), options)
    for _ in range(2):
        index.load(spark.createDataFrame([(1, 9, None), (3, 7, None)], schema), options)
        documents = collect_sorted_rows(index.documents(), "_id", "a", "b")
        assert documents == [("1", *expected), ("2", 5, 5), ("3", 7, None)]


@pytest.mark.parametrize("strategy", ["replace", "skip", "upsert"])
def test_supports_special_column_names(spark, index, strategy):
    columns = ["the key", "a.b", "back`tick", "select", "count"]
    columns += ["_value", "_order", "_version", "_last"]
    df = spark.createDataFrame([["k", *"12345678"]], columns)
    options = IndexOptions(
        ["the key"], strategy, analysers=["a.b:ngram"], order_by=["a.b"]
    )
    index.load(df, options)
    index.load(df, options)
    assert index.documents().columns == ["_id", *columns]
    assert collect_sorted_rows(index.documents()) == [("k", "k", *"12345678")]


def test_rejects_mixed_composite_id_formats(index, people):
    index.load(people, IndexOptions(key="name,age", safe_ids=True))
    with pytest.raises(LoadRefused, match="safe_ids=True"):
        index.load(people, IndexOptions(key="name,age"))
    index.load(people, IndexOptions(key="name,age"), recreate=True)


def test_normalises_date_key_and_quarantines_null_key(spark, index):
    index.load(
        spark.createDataFrame([(date(1995, 2, 5), 1), (None, 2)], "k date, v int"),
        KEYED_INDEX_OPTIONS,
    )
    assert collect_sorted_rows(index.documents(), "_id") == [
        ("1995-02-05 00:00:00.000",)
    ]
    assert collect_sorted_rows(index.quarantine(), "v", "_reason") == [(2, "missing k")]


def test_quarantine_accepts_loads_with_different_schemas(spark, index):
    index.load(
        spark.createDataFrame([(None, 1, date(2000, 1, 1))], "k int, n int, d date"),
        KEYED_INDEX_OPTIONS,
    )
    widened_rows = [(None, 2**40, datetime(2001, 1, 1), "x")]
    index.load(
        spark.createDataFrame(widened_rows, "k int, n long, d timestamp_ntz, s string"),
        KEYED_INDEX_OPTIONS,
    )
    assert collect_sorted_rows(index.quarantine(), "n", "s") == [
        (1, None),
        (2**40, "x"),
    ]


@pytest.mark.parametrize("strategy", ["replace", "upsert"])
def test_schema_evolution_adds_nested_fields_and_widens_numeric_types(
    spark, index, strategy
):
    options = replace(KEYED_INDEX_OPTIONS, strategy=strategy)
    initial_schema = (
        "k int, n int, f float, s struct<a:int>, m map<string,struct<a:int>>"
    )
    evolved_schema = (
        "k int, n long, f double, s struct<b:string,a:int>, m map<string,struct<b:int>>"
    )
    index.load(
        spark.createDataFrame([(1, 1, 0.5, (1,), {"x": (1,)})], initial_schema), options
    )
    index.load(
        spark.createDataFrame([(2, 2**40, 0.1, ("b", 2), {"x": (2,)})], evolved_schema),
        options,
    )
    assert collect_sorted_rows(index.documents(), "n", "f", "s", "m") == [
        (1, 0.5, Row(a=1, b=None), {"x": Row(a=1, b=None)}),
        (2**40, 0.1, Row(a=2, b="b"), {"x": Row(a=None, b=2)}),
    ]


@pytest.mark.parametrize(
    "field", ["age string", "birthday string", "description date", "AGE int"]
)
def test_rejects_schema_conflict_before_writing(spark, index, people, tmp_path, field):
    index.load(people, IndexOptions(key="name"))
    files = sorted(tmp_path.rglob("*"))
    with pytest.raises(LoadRefused, match=field.split()[0]):
        index.load(
            spark.createDataFrame([], f"name string, {field}"), IndexOptions(key="name")
        )
    assert sorted(tmp_path.rglob("*")) == files


def test_generated_ids_are_stable_and_reruns_are_idempotent(
    index, people, stop_before_publishing
):
    keyless_options = IndexOptions(key=" ", strategy="skip")
    index.load(people, keyless_options)
    initial_documents = collect_sorted_rows(index.documents())
    with stop_before_publishing():
        index.load(people, keyless_options, delivery=Delivery("export", 2))
    for _ in range(2):
        index.load(people, keyless_options, delivery=Delivery("export", 2))
    documents = collect_sorted_rows(index.documents())
    assert len({document[0] for document in documents}) == len(documents) == 10
    assert set(initial_documents) < set(documents)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, index):
    def fail_first_attempts(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    df = spark.range(500).selectExpr("string(id) AS text")
    flaky_df = df.mapInArrow(fail_first_attempts, df.schema)
    index.load(flaky_df, IndexOptions(analysers="text:keyword"))
    assert collect_sorted_rows(index.documents(), "text") == collect_sorted_rows(df)
    terms_df = index.terms().filter("field = 'text'")
    assert collect_sorted_rows(terms_df, "_id", "term") == collect_sorted_rows(
        index.documents()
    )


def test_task_failure_preserves_existing_index(spark, index):
    index.load(create_text_df(spark, a="old"), KEYED_INDEX_OPTIONS)
    failing_df = create_text_df(spark, a="1", b="x").withColumn(
        "number", col("text").cast("int")
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        index.load(failing_df, KEYED_INDEX_OPTIONS, recreate=True)
    assert collect_sorted_rows(index.documents()) == [("a", "a", "old")]


def test_interrupted_load_keeps_documents_and_terms_consistent(
    spark, index, stop_before_publishing
):
    def get_texts_and_terms():
        return set(collect_sorted_rows(index.documents(), "text")), set(
            collect_sorted_rows(index.terms(), "term")
        )

    index.load(
        create_text_df(spark, a="old"),
        replace(KEYED_INDEX_OPTIONS, analysers="text:keyword"),
    )
    with stop_before_publishing():
        index.load(create_text_df(spark, a="new"), KEYED_INDEX_OPTIONS)
    assert get_texts_and_terms() == ({("old",)}, {("old",)})
    assert index.unused_folders() == []

    index.load(create_text_df(spark, a="new"), KEYED_INDEX_OPTIONS)
    assert get_texts_and_terms() == ({("new",)}, {("new",)})
    assert len(index.unused_folders()) == 3


def test_only_first_concurrent_load_to_commit_succeeds(spark, index):
    stale_load = Load(index.snapshot())
    index.load(create_text_df(spark, a="fast"), KEYED_INDEX_OPTIONS)
    with pytest.raises(ConcurrentLoad):
        stale_load.publish()
    assert collect_sorted_rows(index.documents(), "text") == [("fast",)]


def test_terms_stay_in_sync_with_documents_across_merge_strategies(spark, index):
    index.load(create_text_df(spark, a="one", b="two", c="three"), KEYED_INDEX_OPTIONS)
    index.load(
        create_text_df(spark, a="uno"),
        replace(KEYED_INDEX_OPTIONS, analysers="text:ngram"),
    )
    initial_snapshot = index.snapshot()
    initial_terms = set(collect_sorted_rows(index.terms()))
    index.load(
        create_text_df(spark, a="ignored", d="four"),
        replace(KEYED_INDEX_OPTIONS, strategy="skip"),
    )
    index.load(create_text_df(spark, b=None), KEYED_INDEX_OPTIONS)
    index.load(
        create_text_df(spark, c=None, d="vier"),
        replace(KEYED_INDEX_OPTIONS, strategy="upsert"),
    )

    for _ in ("as loaded", "compacted"):
        documents_df = index.documents()
        assert collect_sorted_rows(documents_df, "text") == [
            ("three",),
            ("uno",),
            ("vier",),
            (None,),
        ]
        terms = collect_sorted_rows(index.terms())
        assert terms == collect_sorted_rows(
            analyze_fields(documents_df, {"text": ["ngram"]})
        )
        assert set(collect_sorted_rows(index.term_changes(initial_snapshot))) == {
            *((*term, "add") for term in set(terms) - initial_terms),
            *((*term, "remove") for term in initial_terms - set(terms)),
        }
        assert get_load_counts(index) == [("a", 2), ("b", 2), ("c", 2), ("d", 2)]
        index.compact()
    assert set(index.mappings()["text"]["fields"]) == {"keyword", "ngram"}


@pytest.mark.parametrize("count", [100, 400])
def test_term_changes_partition_size_stays_bounded(spark, index, monkeypatch, count):
    def load(word):
        text_by_key = {f"doc {i}": f"same {f'{word} ' * 20}" for i in range(count)}
        index.load(
            create_text_df(spark, **text_by_key),
            replace(KEYED_INDEX_OPTIONS, analysers="text:keyword"),
        )

    monkeypatch.setattr(
        "keystow.operators.analysis.COMPARED_PER_TASK", 1000, raising=False
    )
    load("old")
    initial_snapshot = index.snapshot()
    load("new")
    changes_df = index.term_changes(initial_snapshot).filter("field = 'text'")
    rows = collect_sorted_rows(
        changes_df.selectExpr("term", "action", "spark_partition_id()")
    )
    expected = {("old", "remove"): 20 * count, ("new", "add"): 20 * count}
    assert Counter(row[:2] for row in rows) == expected
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 2000


def test_reanalyses_all_documents_only_when_dictionary_changes(spark, index):
    def load(words, **text_by_key):
        dictionary_df = words and spark.createDataFrame(
            [(word,) for word in words], "word string"
        )
        options = replace(
            KEYED_INDEX_OPTIONS, analysers="text:ik_smart", dictionary=dictionary_df
        )
        index.load(create_text_df(spark, **text_by_key), options)
        terms = collect_sorted_rows(
            index.terms().filter("field = 'text.ik_smart'"), "term"
        )
        return len(index.snapshot().loads("terms")), [term for (term,) in terms]

    assert load(["数据"], a="数据分析") == (1, ["数据"])
    assert load(None, b="数据") == (2, ["数据", "数据"])
    assert load(["数据", "数据"], c="分析") == (3, ["数据", "数据"])
    assert load(["分析"], d="") == (1, ["分析", "分析"])


def test_incremental_load_writes_only_incoming_documents(spark, index, tmp_path):
    index.load(spark.range(1000).toDF("k"), KEYED_INDEX_OPTIONS)
    files_before = set(list_parquet_files(tmp_path / "test/documents"))
    index.load(
        spark.range(3).toDF("k"), replace(KEYED_INDEX_OPTIONS, strategy="upsert")
    )
    files_after = set(list_parquet_files(tmp_path / "test/documents"))
    assert files_before < files_after
    assert spark.read.parquet(*map(str, files_after - files_before)).count() == 3


def test_backlog_resumes_after_interruption(spark, index, stop_before_publishing):
    df = spark.createDataFrame(
        [(3, "a"), (1, "a"), (2, "a"), (2, "b")], "n int, k string"
    )
    assert load_backlog(index, df, "feed", "n", KEYED_INDEX_OPTIONS, stop_after=1) == [
        1
    ]
    with stop_before_publishing():
        load_backlog(index, df, "feed", "n", KEYED_INDEX_OPTIONS)
    assert collect_sorted_rows(index.documents(), "k", "n") == [("a", 1)]
    assert load_backlog(index, df, "feed", "n", KEYED_INDEX_OPTIONS) == [2, 3]
    assert load_backlog(index, df, "feed", "n", KEYED_INDEX_OPTIONS) == []
    assert collect_sorted_rows(index.documents(), "k", "n") == [("a", 3), ("b", 2)]
    assert get_load_counts(index) == [("a", 3), ("b", 1)]


def test_backlog_loads_late_arriving_delivery(spark, index):
    df = spark.range(9).selectExpr("int(id) AS n", "id AS k")
    on_time_deliveries = [0, 1, 2, 4, 5, 6, 7, 8]
    assert (
        load_backlog(index, df.filter("n <> 3"), "feed", "n", KEYED_INDEX_OPTIONS)
        == on_time_deliveries
    )
    assert load_backlog(index, df, "feed", "n", KEYED_INDEX_OPTIONS) == [3]
    assert collect_sorted_rows(index.documents()) == [(str(n), n, n) for n in range(9)]


@pytest.mark.parametrize("strategy", ["replace", "upsert"])
def test_order_by_uses_full_timestamp_precision(spark, index, strategy):
    df = spark.range(900).selectExpr("id % 3 AS k", "timestamp_micros(id) AS at", "id")
    index.load(df, IndexOptions(key="k", strategy=strategy, order_by="at"))
    expected = [(str(k), k, "1970-01-01 00:00:00.000", 897 + k) for k in range(3)]
    assert collect_sorted_rows(index.documents()) == expected


@pytest.mark.parametrize("strategy", ["replace", "upsert"])
def test_preserves_uncommon_data_types(spark, index, strategy):
    column_exprs = (
        "true AS flag",
        "parse_json('[1]') AS free",
        "INTERVAL 1 DAY AS span",
        "NULL AS void",
    )
    df = spark.sql("VALUES (x'0A'), (x'') AS keys(k)").selectExpr("k", *column_exprs)
    for _ in range(2):
        index.load(df, replace(KEYED_INDEX_OPTIONS, strategy=strategy))
    documents_df = index.documents().selectExpr(
        "_id", "flag", "string(free)", "int(span)"
    )
    assert collect_sorted_rows(documents_df) == [("0A", True, "[1]", 1)]
    assert collect_sorted_rows(index.quarantine(), "_load_no") == [(1,), (2,)]


@pytest.mark.parametrize("key", ["age,name", "name", None])
def test_changing_key_requires_recreating_index(index, people, key):
    index.load(people, IndexOptions(key="name,age"))
    with pytest.raises(LoadRefused, match="has the key"):
        index.load(people, IndexOptions(key=key))
    index.load(people, IndexOptions(key=key), recreate=True)


def test_date_suffix_persists_across_loads_and_invalid_dates_stay_null(spark, index):
    index.load(
        spark.sql("SELECT 1 AS k, 'junk' AS x__date"),
        replace(KEYED_INDEX_OPTIONS, date_suffix=True),
    )
    index.load(
        spark.sql("SELECT 2 AS k, '2024-03-01' AS x__date, '1500' AS y__date"),
        KEYED_INDEX_OPTIONS,
    )
    assert collect_sorted_rows(index.documents(), "k", "x__date", "y__date") == [
        (1, None, None),
        (2, "2024-03-01 00:00:00.000", "1970-01-01 00:00:01.500"),
    ]
    assert index.mappings()["y__date"]["type"] == "date"


def create_change_df(spark, version, value, optional_value=None):
    return spark.createDataFrame(
        [("a", version, value, optional_value)], "k string, n int, v string, gap string"
    )


def test_rejects_version_column_not_declared_in_first_load(spark, index, tmp_path):
    index.load(create_change_df(spark, 10, "new"), KEYED_INDEX_OPTIONS)
    files = sorted(tmp_path.rglob("*"))
    with pytest.raises(LoadRefused, match="declare the version"):
        index.load(
            create_change_df(spark, 5, "late"),
            replace(KEYED_INDEX_OPTIONS, strategy="upsert", version="n"),
        )
    assert sorted(tmp_path.rglob("*")) == files


def test_stale_versions_do_not_overwrite_newer_values(spark, index):
    def load_and_collect(strategy, *values):
        index.load(
            create_change_df(spark, *values),
            replace(KEYED_INDEX_OPTIONS, strategy=strategy),
        )
        return collect_sorted_rows(index.documents(), "n", "v", "gap")

    index.load(
        create_change_df(spark, 10, "new"), replace(KEYED_INDEX_OPTIONS, version="n")
    )
    assert load_and_collect("upsert", 5, "late", "five") == [(10, "new", "five")]
    assert load_and_collect("upsert", 7, "late", "seven") == [(10, "new", "seven")]
    assert (
        load_and_collect("replace", 9, "late")
        == load_and_collect("replace", None, "x")
        == [(10, "new", "seven")]
    )
    assert (
        load_and_collect("replace", 12, "newer")
        == load_and_collect("upsert", 11, "late")
        == [(12, "newer", None)]
    )
    with pytest.raises(LoadRefused, match="version columns missing"):
        index.load(
            create_change_df(spark, 1, "x").drop("n"),
            replace(KEYED_INDEX_OPTIONS, strategy="upsert"),
        )
