"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. The index
maps (position, byte) to a posting list of fingerprints. Pairs in the same list are candidates;
those with at least ``8 - d`` matching bytes are then verified by Hamming distance.

A single posting list would hold 1/256 of the corpus, so the index is split into buckets. A bucket
holds the fingerprints that match under a mask of byte pairs, and the masks guarantee that every
near-duplicate pair shares a bucket. Hot buckets are split again by all ``8 - d`` byte masks that
extend their own, which limits them to ``256 ** d`` fingerprints. No pairs are missed.

Exact duplicates share a fingerprint and are indexed once, and each task emits only a spanning
forest of its edges, so clusters of exact or near duplicates do not produce an edge for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode, lit, struct, when

from keystow.functions.names import column
from keystow.llm.batches import register_pickle_by_value
from keystow.llm.components import with_component, with_component_id
from keystow.llm.expressions import text_or_empty
from keystow.llm.rows import ROW_KEY, join_original_rows, row_key, unpack_rows
from keystow.operators.linking import least_connected
from keystow.operators.partitioning import join_skewed
from keystow.workspace import materialize

register_pickle_by_value(__name__)

HASH_SEED = 42
# Buckets with more fingerprints than this are split.
HOT_BUCKET_THRESHOLD = 2048

_FINGERPRINT_BYTES = 8
_HASHES_PER_BATCH = 60_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (as a long) and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` (0 to 3) are connected, and each connected
    component is labeled with its minimum id. Null text and text without words have fingerprint 0
    and are matched as usual. Rows with null ids are matched too but never supply a component id.
    Duplicate rows are preserved, other columns are dropped, and empty input returns no rows.
    """
    nodes_df = _compute_fingerprints(
        docs, shingle_words, text_column, column(id_column).alias("id")
    )
    components_df = with_component_id(
        nodes_df, find_near_duplicate_edges(nodes_df, max_distance)
    )
    return components_df.select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row from each group found by ``simhash_groups``.

    The row with the smallest id is kept (nulls last), with ties broken by row hash.
    """
    passthrough = column(id_column).alias("id"), row_key(docs)
    nodes_df = _compute_fingerprints(docs, shingle_words, text_column, *passthrough)
    sort_key = struct(col("id").isNull(), "id", ROW_KEY)
    canonical_df = (
        with_component(nodes_df, find_near_duplicate_edges(nodes_df, max_distance))
        .groupBy("component")
        .agg(F.min(sort_key)[ROW_KEY].alias(ROW_KEY))
    )
    return unpack_rows(
        join_original_rows(
            materialize(canonical_df.select(ROW_KEY), "keepers"), docs, nodes_df
        )
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicate_edges(
    nodes_df: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return materialized edges (``a``, ``b``) spanning each cluster of similar ``node`` values."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    bucketed_df = _assign_buckets(
        nodes_df.select("node").distinct(), _masks(2, max_distance)
    )
    bucket_sizes = bucketed_df.groupBy("mask", "cell").count()
    hot_buckets = materialize(
        bucket_sizes.filter(col("count") > hot_bucket_threshold), "crowded_cells"
    )
    if not hot_buckets.isEmpty():
        mask = col("mask")
        refined_masks = F.filter(
            _masks(1, max_distance), lambda m: m.bitwiseAND(mask) == mask
        )
        bucketed_df = _assign_buckets(
            join_skewed(bucketed_df, hot_buckets, ["mask", "cell"], "left"),
            when(col("count").isNull(), array(mask)).otherwise(refined_masks),
        ).distinct()
    sorted_df = bucketed_df.repartition("mask", "cell").sortWithinPartitions(
        "mask", "cell"
    )
    edges_df = sorted_df.mapInArrow(
        partial(_search_buckets, max_distance=max_distance), "a long, b long"
    )
    return materialize(edges_df, "links")


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, text_column: str, *passthrough: Column
) -> DataFrame:
    """Materialize the passthrough columns with each text's fingerprint as ``node``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    node = fingerprint_udf(text_or_empty(text_column).cast("binary")).alias("node")
    return materialize(docs.select(*passthrough, node), "fingerprints")


def _masks(block_bytes: int, max_distance: int) -> Column:
    """Return all masks omitting ``max_distance`` byte blocks; near duplicates match under one."""
    blocks = [
        (256**block_bytes - 1) << 8 * start
        for start in range(0, _FINGERPRINT_BYTES, block_bytes)
    ]
    masks = [
        sum(selected) for selected in combinations(blocks, len(blocks) - max_distance)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast("array<long>")


def _assign_buckets(nodes_df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = nodes_df.select("node", explode(masks).alias("mask"))
    return exploded_df.withColumn("cell", col("node").bitwiseAND(col("mask")))


def _search_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for mask, nodes in _iter_complete_buckets(batches):
        roots = least_connected(
            _near_duplicate_pairs(nodes, mask, max_distance), len(nodes)
        )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Regroup sorted batches into chunks of complete buckets that share a mask."""
    masks = nodes = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"].to_numpy())
        nodes = np.append(nodes, batch["node"].to_numpy())
        in_last_bucket = (masks == masks[-1]) & (nodes & masks == nodes[-1] & masks[-1])
        for mask in np.unique(masks[~in_last_bucket]):
            yield int(mask), nodes[~in_last_bucket & (masks == mask)]
        masks = masks[in_last_bucket]
        nodes = nodes[in_last_bucket]
    if len(nodes):
        yield int(masks[0]), nodes


def _near_duplicate_pairs(
    nodes: np.ndarray, mask: int, max_distance: int
) -> np.ndarray:
    """Return the index pairs of near-duplicate fingerprints in each bucket as a (2, n) array."""
    bucket_ids = np.unique(nodes & mask, return_inverse=True)[1]
    node_bytes = nodes.astype("<i8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    # Near duplicates match in one of any d + 1 bytes. Bytes outside the mask give shorter lists.
    positions = sorted(
        range(_FINGERPRINT_BYTES), key=lambda position: mask >> 8 * position & 1
    )
    verified_pairs = [np.empty((2, 0), np.int64)]
    for position in positions[: max_distance + 1]:
        for pairs in _iter_pairs_within_lists(
            bucket_ids * 256 + node_bytes[:, position]
        ):
            matching_bytes = np.count_nonzero(
                node_bytes[pairs[0]] == node_bytes[pairs[1]], axis=1
            )
            pairs = pairs[:, matching_bytes >= _FINGERPRINT_BYTES - max_distance]
            distance = np.bitwise_count(
                (nodes[pairs[0]] ^ nodes[pairs[1]]).view(np.uint64)
            )
            verified_pairs.append(pairs[:, distance <= max_distance])
    return np.concatenate(verified_pairs, axis=1)


def _iter_pairs_within_lists(list_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all index pairs within each posting list, one offset at a time across all lists."""
    order = np.argsort(list_ids)
    list_ids = np.append(list_ids[order], -1)
    left, offset = np.arange(len(order)), 1
    while (left := left[list_ids[left] == list_ids[left + offset]]).size:
        yield np.stack([order[left], order[left + offset]])
        offset += 1
