"""Force the code paths for large or skewed data to run on small datasets."""

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from keystow.operators import bloom, linking
from keystow.operators.partitioning import join_skewed
from keystow.operators.postings import posting_lists
from keystow.plans import (
    audits,
    document_steps,
    index_loads,
    searches,
    streams,
    text_analysis,
)
from keystow.sources import lookup, target
from tests.support import (
    NO_BROADCAST_CONF,
    assert_jobs_match_sql,
    collect_sorted_rows,
    settings,
)

LARGE_SCALE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


def test_jobs_match_sql_with_large_scale_conf(spark, data_root):
    assert_jobs_match_sql(
        spark,
        data_root / "sf0.001",
        audits.linked_identities,
        document_steps.key_exists,
        index_loads.load_index_analyzed,
        searches.posting_lists,
        searches.search_phrase,
        searches.search_ranked,
        searches.search_substring,
        text_analysis.new_word_discovery,
        text_analysis.term_statistics,
        text_analysis.terms_ngram,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_distributes_hot_keys_and_matches_regular_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS k"
    skewed_df = spark.range(6000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 6000, 2).selectExpr(
        "int(id) AS k", "explode(array(1, 2)) AS v"
    )
    joined_df = join_skewed(skewed_df, lookup_df, ["k"], how)
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == Counter(
        skewed_df.join(lookup_df, "k", how).collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 0.3 * len(rows)


def test_prefiltering_target_preserves_results(spark, data_root, monkeypatch):
    for module in (lookup, target):
        monkeypatch.setattr(module, "dwarfs", lambda table, batch: True)
    assert_jobs_match_sql(
        spark,
        data_root / "sf0.001",
        index_loads.load_index_skip,
        index_loads.load_index_upsert_nested,
        index_loads.terms_refresh,
        streams.stream_cells_put,
        streams.stream_table_append,
    )


def test_large_table_is_prefiltered_unless_bloom_filter_is_too_large(
    spark, monkeypatch
):
    target_df = spark.range(100_000)
    batch_df = spark.range(0, 100_000, 100).selectExpr("int(id) AS id")
    key_lookup = lookup.KeyLookup(batch_df, "id")
    assert key_lookup.keys_in(target_df, buckets={}) is target_df
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        candidate_ids = {
            row.id for row in key_lookup.keys_in(target_df, buckets={}).collect()
        }
        monkeypatch.setattr(bloom, "BROADCAST_BLOCKS", 10)
        assert key_lookup.keys_in(target_df, buckets={}) is target_df
    assert candidate_ids >= set(range(0, 100_000, 100))
    assert len(candidate_ids) < 1500


def test_posting_blocks_of_hot_term_are_contiguous_across_partitions(spark):
    text_expr = "repeat('a ', int(id % 3 + 1)) AS text"
    documents_df = spark.range(1000).selectExpr("id * id AS doc", text_expr)
    blocks = posting_lists(documents_df, block_size=7).collect()
    assert [block.block_no for block in blocks] == list(range(143))
    assert [len(block.docs) for block in blocks] == [7] * 142 + [6]
    postings = [pair for block in blocks for pair in zip(block.docs, block.term_counts)]
    assert postings == [(n * n, n % 3 + 1) for n in range(1000)]


def reference_groups(edges):
    neighbours = defaultdict(set)
    for doc, address in edges:
        neighbours[doc].add(address or doc)
        neighbours[address or doc].add(doc)
    groups = {}
    for start, _ in edges:
        visited, frontier = set(), {start} - groups.keys()
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
        docs = [node for node in visited if isinstance(node, int)]
        groups.update({doc: (doc, min(docs), len(docs)) for doc in docs})
    return sorted(groups.values())


def test_connected_components_converge_quickly_on_long_chains_and_hubs(
    spark, monkeypatch
):
    rng = random.Random(1)
    edges = [(doc, f"chain {doc + offset}") for doc in range(500) for offset in (0, 1)]
    edges += [(doc, "gateway") for doc in range(1000, 1600)]
    edges += [
        (rng.randrange(2000, 2300), f"home {rng.randrange(300)}") for _ in range(300)
    ]
    edges += [(3000, None), (3001, None), (3002, ""), (3003, "")]

    materialize_spy = Mock(wraps=linking.materialize)
    monkeypatch.setattr(linking, "materialize", materialize_spy)
    edges_df = spark.createDataFrame(edges, "doc int, address string")
    groups_df = linking.linked_groups(edges_df, "doc", "address", edges_per_step=50)
    assert collect_sorted_rows(groups_df) == reference_groups(edges)
    assert [call.args[1] for call in materialize_spy.mock_calls].count("labels") <= 20
