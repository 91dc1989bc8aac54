"""Check that approximate results stay within their stated error bounds of the exact values."""

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from keystow.operators import sizing
from keystow.sources.id_summary import IdSummary
from tests.support import collect_sorted_rows, read_table_rows


@pytest.mark.job("approx_field_cardinality")
def test_field_cardinality(result, data_dir):
    fields = ("uid", "query", "city", "sttime")
    distinct_values = defaultdict(set, {(field, "all"): set() for field in fields})
    for row in read_table_rows(data_dir, "search_log"):
        for field in fields:
            for period in (row["received_at"].date().isoformat(), "all"):
                distinct_values[field, period].add(row[field])
    estimates = collect_sorted_rows(result)
    assert [row[:2] for row in estimates] == sorted(distinct_values)
    for field, period, estimate in estimates:
        assert estimate == pytest.approx(
            len(distinct_values[field, period] - {None}), rel=0.05, abs=2
        )


def test_cardinality_counts_empty_strings_and_ignores_nulls(spark):
    df = spark.createDataFrame([("", None)], "blank string, absent string")
    estimates_df = sizing.estimate_field_cardinality(
        df, "blank,absent", lit("day")
    ).filter("period = 'all'")
    assert collect_sorted_rows(estimates_df, "field", "distinct_estimate") == [
        ("absent", 0),
        ("blank", 1),
    ]


def assert_hot_keys(hot_keys, exact_counts, total_rows):
    estimates = {
        (field, value): estimate
        for field, value, estimate in collect_sorted_rows(hot_keys)
    }
    assert {
        key for key, count in exact_counts.items() if count >= total_rows / 100
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= total_rows / 200
        assert abs(estimate - exact_counts[key]) <= total_rows / 200


@pytest.mark.job("approx_hot_keys")
def test_hot_keys(result, data_dir):
    rows = read_table_rows(data_dir, "search_log")
    exact_counts = Counter(
        (f, row[f]) for row in rows for f in ("uid", "query", "city") if row[f]
    )
    assert_hot_keys(result, exact_counts, len(rows))


def test_hot_keys_at_threshold_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 100 < 40 THEN id % 100 WHEN id % 250 = 99 THEN -1 ELSE id END AS k"
    df = spark.range(300_000).selectExpr(key_expr)
    exact_counts = Counter(("k", str(k)) for k in df.toArrow()["k"].to_pylist())
    assert_hot_keys(sizing.find_hot_keys(df, "k"), exact_counts, 300_000)


@pytest.mark.job("approx_row_sizes")
def test_row_sizes(result, data_dir):
    sizes_by_family = defaultdict(Counter)
    for cell in {
        row["cell_id"]: row for row in read_table_rows(data_dir, "stored_cells")
    }.values():
        text = cell["row_key"] + cell["family"] + cell["qualifier"] + cell["value"]
        sizes_by_family[cell["family"]][cell["row_key"]] += len(text.encode())
    report = collect_sorted_rows(result)
    assert [row[0] for row in report] == sorted(sizes_by_family)
    for family, row_count, *percentiles, max_size in report:
        sizes = sorted(sizes_by_family[family].values())
        assert (row_count, max_size) == (len(sizes), sizes[-1])
        for quantile, size in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= row_count / 500 + 1
            )


def assert_even_splits(splits, keys):
    keys, splits = sorted(
        key.encode() for key in set(keys) if key
    ), collect_sorted_rows(splits)
    assert [split_number for split_number, _ in splits] == list(
        range(1, 16) if keys else ()
    )
    ranks = [keys.index(key.encode()) + 1 for _, key in splits]
    assert ranks == sorted(ranks)
    for split_number, rank in enumerate(ranks, 1):
        assert abs(rank - len(keys) * split_number / 16) <= len(keys) / 100 + 1


@pytest.mark.job("row_key_split_points")
def test_split_points(result, data_dir):
    keys = [row["rowkey"] for row in read_table_rows(data_dir, "kv_pairs")]
    assert_even_splits(result, keys)


@pytest.mark.parametrize("size", [1, 2, 17, 100_000])
def test_split_points_for_small_and_large_key_sets(spark, size):
    df = spark.range(size).selectExpr("string(id) AS k")
    assert_even_splits(sizing.compute_split_points(df, "k"), map(str, range(size)))


@pytest.mark.job("approx_key_exists")
def test_id_summary_has_no_false_negatives_and_few_false_positives(result, data_dir):
    def compute_doc_ids(table_name):
        keys = [
            (row["name"], row["birthday"])
            for row in read_table_rows(data_dir, table_name)
        ]
        key_strings = (
            f"{name}{birthday:%Y-%m-%d %H:%M:%S.%f}"
            for name, birthday in keys
            if name and birthday
        )
        return {
            hashlib.md5(text.rstrip("0").rstrip(".").encode()).hexdigest()
            for text in key_strings
        }

    stored_ids = compute_doc_ids("people")
    incoming_ids = compute_doc_ids("people_updates")
    membership = collect_sorted_rows(result)
    assert [doc_id for doc_id, _ in membership] == sorted(incoming_ids)
    candidate_ids = {doc_id for doc_id, maybe_present in membership if maybe_present}
    assert stored_ids & incoming_ids <= candidate_ids
    assert len(candidate_ids - stored_ids) <= 0.02 * len(incoming_ids - stored_ids) + 3


@pytest.mark.parametrize("size", [0, 1, 300, 50_000])
def test_persisted_id_summary_is_compact_and_reusable(spark, tmp_path, size):
    IdSummary(spark, str(tmp_path / "ids")).build(
        spark.range(size).union(spark.range(size)), "id"
    )
    assert (
        sum(path.stat().st_size for path in (tmp_path / "ids").iterdir())
        <= 4 * size + 4096
    )

    membership_df = IdSummary(spark, str(tmp_path / "ids")).screen(
        spark.range(size + 20_000), "id"
    )
    candidate_ids = set(
        membership_df.filter("maybe_present").toArrow()["id"].to_pylist()
    )
    assert candidate_ids >= set(range(size))
    assert len(candidate_ids) - size < 0.01 * 20_000
