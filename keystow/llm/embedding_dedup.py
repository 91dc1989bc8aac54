"""Near-duplicate embedding detection using exact, tiled cosine similarity with PCA-based pruning.

Unit vectors are rotated so that the leading dimensions capture most of their variance. Cosine
similarity is bounded above by the dot product over the leading dimensions plus the product of the
residual norms, so most pairs are pruned after a fraction of the dimensions. The remaining
candidates are verified on the original vectors in double precision. The choice of axes affects
only performance.

Each group is sorted along the first axis and split into tiles of bounded size. A task compares a
pair of tiles, and pairs too far apart on that axis are skipped. Identical vectors are deduplicated
before comparison, and a task emits link counts and a spanning forest instead of all pairs. The
search is exact, so its cost is still quadratic in group size when no direction dominates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from keystow.functions.names import column
from keystow.llm.batches import register_pickle_by_value
from keystow.llm.components import with_component_id
from keystow.llm.prefix_sums import with_row_number
from keystow.operators.linking import least_connected
from keystow.operators.partitioning import join_skewed, get_shuffle_partitions
from keystow.workspace import materialize

register_pickle_by_value(__name__)

# Skip PCA above this dimension to bound the size of the covariance matrix and broadcast rotation.
_MAX_PCA_DIM = 4096
# Maximum number of vector elements per tile, and number of rows a task compares at a time.
_ELEMENTS_PER_TILE = 1 << 22
_BLOCK_ROWS = 256
# Per-dimension tolerance for the pruning bounds, which are computed in single precision.
_TOLERANCE = 1e-6


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = "label",
    tile_rows: int | None = None,
) -> DataFrame:
    """Find near duplicates, returning the id, ``n_links`` and ``component_id`` of each input row.

    Two rows match if their cosine similarity is at least ``threshold``, their vectors have the same
    dimension and they share a value in the ``within`` column, if given. ``n_links`` counts the
    other rows matched directly, and ``component_id`` is the minimum id in the connected component.

    A row never matches if its ``within`` value is null, or if its vector is null, empty, all zeros,
    or contains a null or non-finite value. Duplicate rows match each other. A row with a null id
    can match but never supplies a component's id. Other columns are dropped, and empty input
    returns no rows.

    ``tile_rows`` affects only performance, and by default is derived from the input size.
    """
    if not -1 <= threshold <= 1 or (tile_rows or 1) < 1:
        raise ValueError(
            "threshold must be between -1 and 1, and a tile must hold a row"
        )
    keyed_vectors = _with_group_and_node(df, id_column, vector_column, within)
    distinct_vectors = materialize(
        keyed_vectors.filter(col("node").isNotNull())
        .groupBy("node", "group", "vector")
        .agg(count("*").alias("copies")),
        "vectors",
    )
    dim_counts = distinct_vectors.groupBy("group.width").count()
    num_vectors, max_dim, most_common_dim = dim_counts.agg(
        F.sum("count"), F.max("width"), max_by("width", "count")
    ).first()
    use_pca = num_vectors and most_common_dim <= _MAX_PCA_DIM
    sc = df.sparkSession.sparkContext
    axes = sc.broadcast(
        _principal_axes(distinct_vectors, most_common_dim) if use_pca else None
    )
    tile_rows = tile_rows or _choose_tile_rows(
        num_vectors or 0, max_dim or 1, get_shuffle_partitions(distinct_vectors)
    )
    matches = materialize(
        _compare_tile_pairs(
            _assign_tiles(distinct_vectors, axes, tile_rows), axes, threshold
        ),
        "vector_links",
    )

    duplicate_counts = distinct_vectors.select(
        "node", (col("copies") - 1).alias("links")
    )
    degrees = (
        duplicate_counts.union(matches.select("node", "links"))
        .groupBy("node")
        .sum("links")
    )
    members = join_skewed(
        materialize(keyed_vectors.select("id", "node"), "members"),
        degrees.toDF("node", "links").filter(col("links") > 0),
        ["node"],
        "left",
    )
    spanning_edges = (
        matches.filter(col("node") != col("root")).select("node", "root").toDF("a", "b")
    )
    return with_component_id(members, spanning_edges).select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        "component_id",
    )


def _with_group_and_node(
    df: DataFrame, id_column: str, vector_column: str, within: str | None
) -> DataFrame:
    """Add the blocking key ``group`` and, if the row can match, a 128-bit hash as ``node``."""
    label = column(within) if within else lit(0)
    vector = column(vector_column)
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    is_valid = (
        label.isNotNull() & forall(vector, is_finite) & exists(vector, lambda x: x != 0)
    )
    node = concat_ws(
        "-", *(F.hex(xxhash64(lit(seed), label, vector)) for seed in (1, 2))
    )
    return df.select(
        column(id_column).alias("id"),
        when(is_valid, node).alias("node"),
        struct(label.alias("label"), array_size(vector).alias("width")).alias("group"),
        vector.alias("vector"),
    )


def _choose_tile_rows(num_vectors: int, dim: int, num_partitions: int) -> int:
    """Scale the tile size with the input, since a vector is shuffled once per paired tile.

    Tiles stay small enough for a group with a third of all vectors to fill every partition.
    """
    target_tiles = 3 * math.sqrt(8 * num_partitions)
    return max(
        1,
        min(
            max(8 * _BLOCK_ROWS, int(num_vectors / target_tiles)),
            _ELEMENTS_PER_TILE // dim,
        ),
    )


def _principal_axes(distinct_vectors: DataFrame, dim: int) -> np.ndarray:
    """Run PCA on vectors of dimension ``dim`` and return the top half of the axes as columns."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.insert(
                _l2_normalize(_to_matrix(batch["vector"])), 0, 1, axis=1
            )
            moments += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(moments.size), "sum": moments.ravel()})

    vectors = distinct_vectors.filter(col("group.width") == dim).select("vector")
    cell_sums = (
        vectors.mapInArrow(accumulate_moments, "cell long, sum double")
        .groupBy("cell")
        .sum("sum")
    )
    moments = (
        cell_sums.toArrow().sort_by("cell")[1].to_numpy().reshape(dim + 1, dim + 1)
    )
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    return np.linalg.eigh(scatter)[1][:, ::-1][:, : _num_leading_axes(dim)].copy()


def _num_leading_axes(dim: int) -> int:
    return math.ceil(dim / 2)


def _project_leading_axes(
    vectors: np.ndarray, axes: np.ndarray | None, num_axes: int
) -> np.ndarray:
    """Return the unit vectors' leading coordinates, projected onto ``axes`` if dimensions match."""
    unit_vectors = _l2_normalize(vectors)
    can_project = axes is not None and len(axes) == unit_vectors.shape[1]
    return (
        unit_vectors @ axes[:, :num_axes] if can_project else unit_vectors[:, :num_axes]
    ).astype(np.float32)


def _assign_tiles(
    distinct_vectors: DataFrame, axes: Broadcast, tile_rows: int
) -> DataFrame:
    """Add each vector's first-axis ``position``, its ``rank`` in the group and its ``tile``."""

    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for dim in np.unique(dims):
                sub_batch = batch.filter(dims == dim)
                positions = _project_leading_axes(
                    _to_matrix(sub_batch["vector"]), axes.value, 1
                ).ravel()
                yield sub_batch.append_column("position", pa.array(positions))

    schema = distinct_vectors.withColumn("position", lit(None).cast("float")).schema
    ranked = with_row_number(
        distinct_vectors.mapInArrow(add_positions, schema),
        "group",
        ["position", "node"],
        "rank",
    )
    return ranked.withColumn("tile", floor(col("rank") / tile_rows))


def _candidate_tile_ranges(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each tile's range of same-group tiles within the search radius on the first axis.

    This is a binned range join, with bins one eighth of the radius wide. A tile is indexed under
    the bins it overlaps and probes all bins within the radius of those, so pairing is symmetric.
    """
    bins_per_radius = 8
    bin_width = (math.sqrt(2 - 2 * threshold) + 1e-3) / bins_per_radius
    tile_bounds = tiles.groupBy("group", "tile").agg(
        floor(F.min("position") / bin_width).alias("low"),
        floor(F.max("position") / bin_width).alias("high"),
    )

    def explode_bins(margin: int) -> DataFrame:
        bins = sequence(col("low") - margin, col("high") + margin)
        return tile_bounds.select("group", "tile", explode(bins).alias("step"))

    tile_range_by_bin = (
        explode_bins(0).groupBy("group", "step").agg(F.min("tile"), F.max("tile"))
    )
    return (
        explode_bins(bins_per_radius)
        .join(
            tile_range_by_bin.toDF("group", "step", "first", "last"), ["group", "step"]
        )
        .groupBy("group", "tile")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _compare_tile_pairs(
    tiles: DataFrame, axes: Broadcast, threshold: float
) -> DataFrame:
    """For each tile pair, return every matched ``node`` with its local ``links`` and ``root``."""

    def compare_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank").combine_chunks()
        tile_ids = table["tile"].to_numpy()
        copies = table["copies"].to_numpy()
        vectors = _rescale_vectors(_to_matrix(table["vector"].chunk(0)))
        projected = _project_leading_axes(
            vectors, axes.value, _num_leading_axes(vectors.shape[1])
        )
        degrees = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for left_idx, right_idx in _block_pairs(
            np.count_nonzero(tile_ids == tile_ids[0]), len(table)
        ):
            pairs = similar_pairs(vectors, projected, left_idx, right_idx, threshold)
            np.add.at(degrees, pairs, copies[pairs[::-1]])
            if np.any(roots[pairs[0]] != roots[pairs[1]]):
                roots = least_connected(roots[pairs], len(roots))[roots]
        nodes = table["node"]
        return pa.table(
            {"node": nodes, "links": degrees, "root": nodes.take(roots)}
        ).filter(degrees > 0)

    tile_ranges = materialize(_candidate_tile_ranges(tiles, threshold), "meetings")
    replicated = join_skewed(
        tiles, tile_ranges, ["group", "tile"], entries=1
    ).withColumn("partner", explode(sequence("first", "last")))
    pair_key = struct("group", least("tile", "partner"), greatest("tile", "partner"))
    return (
        replicated.withColumn("meeting", pair_key)
        .select("meeting", "node", "rank", "tile", "copies", "vector")
        .groupBy("meeting")
        .applyInArrow(compare_pair, "node string, links long, root string")
    )


def _block_pairs(
    first_tile_rows: int, total_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of cache-sized index blocks across two tiles, or within a single tile."""
    for left_start in range(0, first_tile_rows, _BLOCK_ROWS):
        left_idx = np.arange(left_start, min(left_start + _BLOCK_ROWS, first_tile_rows))
        for right_start in range(
            left_start if first_tile_rows == total_rows else first_tile_rows,
            total_rows,
            _BLOCK_ROWS,
        ):
            yield left_idx, np.arange(
                right_start, min(right_start + _BLOCK_ROWS, total_rows)
            )


def similar_pairs(
    vectors: np.ndarray,
    projected: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a (2, n) array of the index pairs, left < right, that meet the cosine threshold."""
    tolerance = _TOLERANCE * vectors.shape[1]
    dot_products = np.zeros((len(left_idx), len(right_idx)), np.float32)
    start = 0
    for stop in sorted(
        {math.ceil(projected.shape[1] / divisor) for divisor in (4, 2, 1)}
    ):
        left = projected[left_idx, :stop]
        right = projected[right_idx, :stop]
        dot_products += left[:, start:] @ right[:, start:].T
        residual = np.outer(
            _suffix_norms(left, tolerance), _suffix_norms(right, tolerance)
        )
        is_candidate = dot_products + residual >= threshold - tolerance
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        if not rows.any():
            return np.empty((2, 0), np.int64)
        left_idx = left_idx[rows]
        right_idx = right_idx[columns]
        dot_products = dot_products[rows][:, columns]
        start = stop
    left = vectors[left_idx]
    right = vectors[right_idx]
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    rows, columns = np.nonzero(
        (left @ right.T / norms >= threshold) & (left_idx[:, None] < right_idx)
    )
    return np.stack([left_idx[rows], right_idx[columns]])


def _suffix_norms(prefixes: np.ndarray, tolerance: float) -> np.ndarray:
    """Return an upper bound on each unit vector's residual norm, given its leading coordinates."""
    return np.sqrt(
        np.maximum(1 + tolerance - np.einsum("ij,ij->i", prefixes, prefixes), 0)
    )


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, which is exact and avoids overflow on squaring."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
