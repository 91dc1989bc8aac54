import random
from itertools import combinations

import numpy as np
import pytest

from keystow.llm import simhash
from keystow.llm.components import with_component_id
from keystow.llm.embedding_dedup import find_embedding_duplicates
from tests.llm import plain
from tests.llm.corpus import generate_text
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}


@pytest.mark.parametrize("width", [1, 3, 5])
def test_simhash_fingerprints_match_reference(width):
    for text in (
        "",
        "a",
        "A b",
        "a b c d",
        "a\xa0B\x1cÄ\vc",
        generate_text(random.Random(0), 70_000),
    ):
        assert simhash.fingerprint(text.encode(), width) == plain.simhash(text, width)


@pytest.mark.parametrize(
    "distance, crowded", [(0, 99), (1, 99), (2, 9999), (2, 4), (3, 20)]
)
def test_simhash_index_matches_brute_force_regardless_of_bucket_splits(
    spark, distance, crowded
):
    rng = random.Random(distance)

    def flip_bits(value, bits):
        return value ^ sum(1 << bit for bit in bits)

    centre, chain = rng.getrandbits(64), [0]
    fingerprints = {
        flip_bits(centre, rng.sample(range(0, 64, 3), rng.randint(1, 5)))
        for _ in range(250)
    }
    while len(chain) < 60:
        chain.append(flip_bits(chain[-1], rng.sample(range(64), rng.randint(1, 3))))
    for byte_indices in combinations(range(8), max(distance, 1)):
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            fingerprint,
            flip_bits(fingerprint, [8 * i + rng.randrange(8) for i in byte_indices]),
        }
    fingerprints = [*fingerprints, *chain, centre, centre]

    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame(list(enumerate(nodes)), "id long, node long")
    with settings(spark, SMALL_BATCH_CONF):
        components_df = with_component_id(
            nodes_df, simhash.find_near_duplicate_edges(nodes_df, distance, crowded)
        )
    expected_components = plain.find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )
    assert collect_sorted_rows(components_df, "id", "component_id") == list(
        enumerate(map(min, expected_components))
    )


def test_deduplicates_large_group_of_identical_rows(spark):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, 9), {"a": 1}) for doc_id in range(60)]
    schema = "doc_id int, text string, node map<string,int>"
    docs = spark.createDataFrame(rows + rows[:1] * 40, schema)
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(simhash.drop_near_duplicates(docs)) == rows


@pytest.mark.parametrize(
    "width, threshold, tile_rows", [(3, 0.995, 16), (24, 0.98, 300), (6, 0.9, 999)]
)
def test_embedding_dedup_with_tiling_and_pruning_matches_brute_force(
    spark, width, threshold, tile_rows
):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(150, width))
    cluster_ids = np.append(rng.integers(150, size=500), np.zeros(250, int))
    vectors = np.float32(centres[cluster_ids] + 0.13 * rng.normal(size=(750, width)))
    vectors[-40:] = vectors[-41]
    labels = np.int64(rng.random(750) < 0.15)
    rows = list(zip(range(750), vectors.tolist(), labels.tolist()))

    unit_vectors = vectors / np.linalg.norm(np.float64(vectors), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    expected_components = plain.find_connected_components(
        range(750), lambda i, j: adjacency[i, j]
    )
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    with settings(spark, SMALL_BATCH_CONF | (NO_BROADCAST_CONF if width == 3 else {})):
        actual = collect_sorted_rows(
            find_embedding_duplicates(df, threshold, tile_rows=tile_rows)
        )
    assert actual == list(
        zip(range(750), adjacency.sum(axis=1) - 1, map(min, expected_components))
    )


def test_similarity_threshold_uses_double_precision(spark):
    # Cosine similarity to the first vector is exactly 49 / 50 for the second, and just below for the third.
    vectors = [
        [2.0**999, 0.0, 0.0, 0.0],
        [49.0, 9.0, 3.0, 3.0],
        [49.0, -9.0, -3.0, -3.000000001],
    ]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id int, embedding array<double>"
    )
    assert collect_sorted_rows(find_embedding_duplicates(df, within=None)) == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
    ]
