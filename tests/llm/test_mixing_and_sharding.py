import heapq
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, length

from keystow.llm.mixing import Mixture, MixtureConfig
from keystow.llm.prefix_sums import with_row_number, with_running_total
from keystow.llm.sharding import assign_shards, allocate_to_least_loaded, write_shards
from tests.llm import plain
from tests.llm.corpus import generate_text
from tests.support import (
    NO_BROADCAST_CONF,
    list_parquet_files,
    collect_sorted_rows,
    settings,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture(scope="module")
def rows():
    """Return skewed documents: about half share one source, and a fifth are duplicates of one row."""
    rng = random.Random(0)
    sources = rng.choices(["hot", "warm", "cold", None], [6, 2, 1, 1], k=240)
    rows = [
        (n, generate_text(rng, rng.randrange(12)), source)
        for n, source in enumerate(sources)
    ]
    return rows + [(999, " three\tlittle  words ", "copies")] * 60


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_running_totals_and_row_numbers_span_partitions(spark):
    df = spark.range(400).selectExpr(
        "greatest(id % 5, 2) AS part", "id", "id % 7 AS value"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        totals_df = with_running_total(df, "part", ["id"], "value", "before")
        actual = collect_sorted_rows(
            with_row_number(totals_df, "part", ["id"], "place"),
            "part",
            "id",
            "before",
            "place",
        )
    for part in (2, 3, 4):
        _, ids, running_totals, row_numbers = zip(
            *(row for row in actual if row[0] == part)
        )
        assert (
            list(running_totals)
            == list(accumulate((n % 7 for n in ids), initial=0))[:-1]
        )
        assert list(row_numbers) == list(range(len(ids)))


@pytest.mark.parametrize("scale, epochs", [("0.6", 1), ("1.7", 3), ("9", 2)])
def test_mixed_documents_match_word_budget(spark, rows, docs, scale, epochs):
    weights = {"hot": 1, "warm": 9, None: 1, "copies": 1}
    input_word_counts = Counter()
    mixed_word_counts = Counter()
    for _, text, source in rows:
        input_word_counts[source] += len(text.split())
    targets = plain.compute_mix_targets(
        input_word_counts, Counter(weights), Fraction(scale), epochs
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        mixed = (
            Mixture(docs, MixtureConfig(weights, float(scale), epochs))
            .documents()
            .collect()
        )
    originals = {doc_id: text for doc_id, text, _ in rows}
    for doc_id, text, source in mixed:
        assert text.strip() and originals[doc_id].startswith(text)
        mixed_word_counts[source] += len(text.split())
    assert all(
        abs(mixed_word_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_targets_match_reference_for_many_skewed_sources(spark):
    rng = random.Random(0)
    sources = [None, "", *(f"{rng.choice('aZé～😀')}{number}" for number in range(600))]
    rows = [
        (n, "word " * int(rng.expovariate(0.02)), source)
        for n, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = plain.compute_production_targets(
        [dict(zip(docs.columns, row)) for row in rows]
    )[1]
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = Mixture(docs, MixtureConfig((5, 2, 1), 1.5, 2)).amounts().collect()
    assert len(actual) == len(sources)
    for row in actual:
        assert row.target == pytest.approx(float(targets[row.source]))
        assert abs(row.taken - row.target) <= 0.5


def test_mixture_depends_on_seed_but_not_partitioning(spark, docs):
    def collect_amounts(docs, seed):
        return collect_sorted_rows(
            Mixture(docs, MixtureConfig((1, 2), 0.5, seed=seed)).amounts()
        )

    with settings(spark, MANY_PARTITIONS_CONF | NO_BROADCAST_CONF):
        repartitioned_amounts = collect_amounts(docs.repartition(5), seed=1)
    assert (
        repartitioned_amounts
        == collect_amounts(docs, seed=1)
        != collect_amounts(docs, seed=2)
    )


@pytest.mark.parametrize(
    "arguments", [((),), ((0, 0),), ((2, -1),), ((1,), -1), ((1,), 1, 0)]
)
def test_rejects_invalid_mixture_config(arguments):
    with pytest.raises(ValueError):
        MixtureConfig(*arguments)


@hypothesis_settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=6),
    st.integers(1, 12),
    st.integers(0, 90),
)
def test_batch_allocation_matches_sequential_allocation(loads, size, count):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    reference_heap, expected = list(heap), Counter()
    for _ in range(count):
        load, shard = reference_heap[0]
        heapq.heapreplace(reference_heap, (load + size, shard))
        expected[shard] += 1
    assert allocate_to_least_loaded(heap, size, count) == expected
    assert sorted(heap) == sorted(reference_heap)


def test_sharding_preserves_rows_and_is_independent_of_partitioning(
    spark, rows, docs, tmp_path
):
    def shard_by_source(docs):
        return assign_shards(docs, 3, col("source"), length("text"))

    with settings(spark, MANY_PARTITIONS_CONF | NO_BROADCAST_CONF):
        repartitioned_rows = collect_sorted_rows(shard_by_source(docs.repartition(5)))
    stored_df = write_shards(
        shard_by_source(docs), str(tmp_path / "shards"), contiguous=True
    )
    assert (
        collect_sorted_rows(stored_df, *docs.columns, "shard", "slot")
        == repartitioned_rows
    )
    assert Counter(row[:3] for row in repartitioned_rows) == Counter(rows)
    assert len({(source, shard) for _, _, source, shard, _ in repartitioned_rows}) == 5
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    for path in list_parquet_files(tmp_path):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_mixing_and_sharding_are_deterministic_under_task_retries(docs):
    def fail_first_attempts(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    def collect_results(docs):
        mixed_df = Mixture(docs, MixtureConfig((1, 2), 0.7)).documents()
        return collect_sorted_rows(mixed_df), collect_sorted_rows(
            assign_shards(docs, 3, col("text"), length("text"))
        )

    assert collect_results(
        docs.mapInArrow(fail_first_attempts, docs.schema)
    ) == collect_results(docs)
