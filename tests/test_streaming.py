"""Check that streams reach the same final state regardless of batching, replays and failures."""

import os
from datetime import date

import pytest
from pyspark.sql.functions import rand

from keystow import IndexOptions, SearchIndex
from keystow.plans import streams
from keystow.streaming import landing
from keystow.streaming.daily import DailyTable, DailyTermCounts
from keystow.streaming.sinks import with_compaction, create_index_sink
from tests.odd_tables import write_odd_tables
from tests.support import assert_jobs_match_sql, list_parquet_files, collect_sorted_rows

SCHEMA = "k string, n int"


@pytest.fixture
def land(spark, tmp_path):
    def write_to_landing(*rows):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(
            str(tmp_path / "landing")
        )

    return write_to_landing


@pytest.fixture
def run(spark, tmp_path):
    def run_stream(load_batch, checkpoint="checkpoint"):
        stream_df = landing.read_landing(spark, tmp_path / "landing", SCHEMA)
        landing.start_loading(
            stream_df, load_batch, tmp_path / checkpoint
        ).awaitTermination()

    return run_stream


@pytest.fixture
def index(spark, tmp_path):
    return SearchIndex(spark, str(tmp_path), "test")


def test_rows_and_duplicates_can_arrive_in_any_batch(
    spark, data_root, tmp_path, monkeypatch
):
    def replay_in_random_batches(spark, source, load_batch, path, fields):
        spark.read.parquet(source).repartition(4, rand(seed=1)).write.parquet(
            f"{path}/files"
        )
        landing.replay_table(
            spark, f"{path}/files", load_batch, path, fields, batch_bytes=1
        )

    monkeypatch.setattr(streams, "replay_table", replay_in_random_batches)
    assert_jobs_match_sql(
        spark,
        write_odd_tables(tmp_path, like=data_root / "sf0.001", seed=2),
        streams.stream_index_upsert,
        streams.stream_cells_put,
        streams.stream_table_append,
        streams.stream_term_counts,
    )


def test_batch_failing_before_commit_is_not_lost(
    land, run, index, stop_before_publishing
):
    land(("a", 1))
    with stop_before_publishing():
        run(create_index_sink(index, IndexOptions()))
    assert not index.exists()
    land(("b", 2))
    run(create_index_sink(index, IndexOptions()))
    assert collect_sorted_rows(index.documents(), "k") == [("a",), ("b",)]


def test_batch_failing_after_commit_is_not_duplicated(land, run, index):
    load_batch = create_index_sink(index, IndexOptions())

    def load_then_fail(batch_df, delivery):
        load_batch(batch_df, delivery)
        raise InterruptedError("stopped by the test")

    land(("a", 1))
    with pytest.raises(Exception, match="stopped by the test"):
        run(load_then_fail)
    run(load_batch)
    assert collect_sorted_rows(index.documents(), "k") == [("a",)]


def test_batches_from_new_checkpoint_are_not_skipped(land, run, index):
    load_batch = create_index_sink(index, IndexOptions(key="k"))
    land(("a", 1))
    run(load_batch)
    land(("b", 2), (None, 3))
    run(load_batch, checkpoint="another")
    assert collect_sorted_rows(index.documents(), "k") == [("a",), ("b",)]
    assert collect_sorted_rows(index.quarantine(), "n") == [(3,)]


@pytest.mark.parametrize(("strategy", "winner"), [("skip", 1), ("replace", 3)])
def test_deliveries_in_one_batch_match_sequential_loads(
    land, run, index, strategy, winner
):
    land(("a", 2), ("a", 1), ("a", 3))
    run(create_index_sink(index, IndexOptions("k", strategy), delivery_column="n"))
    assert collect_sorted_rows(index.documents(), "n") == [(winner,)]


def test_running_stream_updates_target_after_each_batch(spark, tmp_path, land, index):
    land(("a", 1))
    stream_df = landing.read_landing(spark, tmp_path / "landing", SCHEMA)
    load_batch = create_index_sink(index, IndexOptions(key="k"))
    query = landing.start_loading(
        stream_df, load_batch, tmp_path / "checkpoint", "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(index.documents(), "n") == [(1,)]
        land(("a", 2))
        query.processAllAvailable()
        assert collect_sorted_rows(index.documents(), "n") == [(2,)]
    finally:
        query.stop()


def test_daily_table_preserves_nested_columns_and_quarantines_invalid_rows(
    spark, tmp_path
):
    table = DailyTable(spark, str(tmp_path / "daily"), "k", "day")
    schema = "k int, tags map<string,array<string>>, day string"
    table.append(spark.createDataFrame([(1, {"a": [None]}, "2024-03-01")], schema))
    table.append(
        spark.createDataFrame([(None, "2024-03-01"), (2, "")], "k int, day string")
    )
    assert collect_sorted_rows(table.read()) == [(1, {"a": [None]}, "2024-03-01")]
    assert collect_sorted_rows(table.quarantine(), "_reason") == [
        ("missing day",),
        ("missing k",),
    ]
    assert list(tmp_path.glob("daily/records/*/day=2024-03-01"))


def test_term_counts_deduplicate_documents_after_compaction(spark, tmp_path):
    counts = DailyTermCounts(spark, str(tmp_path / "counts"), "k", "day", "text")
    for keys in ([1], [1, 2], [2, 3]):
        counts.compact()
        counts.append(
            spark.createDataFrame([(k, "d", "a A") for k in keys], ["k", "day", "text"])
        )
    assert collect_sorted_rows(counts.read()) == [("d", "a", 3, 6)]


def test_append_reads_existing_keys_only_from_matching_day_partitions(spark, tmp_path):
    def create_records_df(*rows):
        return spark.createDataFrame(
            [(k, date(2024, 3, day)) for k, day in rows], ["k", "day"]
        )

    table = DailyTable(spark, str(tmp_path), "k", "day")
    table.append(create_records_df((1, 1), (2, 2)))
    # Corrupt the other day's partition so that any read of it fails.
    for path in tmp_path.glob("records/*/day=2024-03-02/*.parquet"):
        path.write_bytes(b"x" * path.stat().st_size)
    table.append(create_records_df((1, 1), (3, 1)))
    assert collect_sorted_rows(table.read().filter("day = '2024-03-01'"), "k") == [
        (1,),
        (3,),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


@pytest.mark.parametrize("files", [4, 9])
def test_replay_table_streams_in_place_in_bounded_batches_and_resumes(
    spark, tmp_path, files
):
    spark.range(0, 10 * files, 1, files).write.parquet(str(tmp_path / "table"))
    paths = list_parquet_files(tmp_path / "table")
    os.utime(paths[-1], (1e9, 1e9))
    rows_by_delivery = {}
    failures = [InterruptedError("stopped by the test")]

    def load_batch(batch_df, delivery):
        if delivery.number == 2 and failures:
            raise failures.pop()
        assert delivery not in rows_by_delivery
        rows_by_delivery[delivery] = collect_sorted_rows(batch_df)

    def replay():
        batch_bytes = paths[0].stat().st_size * 3 // 2
        landing.replay_table(
            spark, tmp_path / "table", load_batch, tmp_path, batch_bytes=batch_bytes
        )

    with pytest.raises(Exception, match="stopped by the test"):
        replay()
    replay()
    assert len(rows_by_delivery) == files
    assert sorted(sum(rows_by_delivery.values(), [])) == [
        (n,) for n in range(10 * files)
    ]
    assert list_parquet_files(tmp_path) == paths


def test_compacting_sink_keeps_load_count_bounded(land, run, index):
    load_batch = with_compaction(
        create_index_sink(index, IndexOptions(key="k")), index, 2
    )
    load_counts = []
    for i in range(4):
        land(("a", i))
        run(load_batch)
        load_counts.append(len(index.snapshot().loads("documents")))
    assert load_counts == [1, 2, 1, 2]
    assert collect_sorted_rows(index.documents(), "n") == [(3,)]
