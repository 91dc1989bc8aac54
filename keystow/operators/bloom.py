"""A blocked Bloom filter stored as a DataFrame, with few false positives and no false negatives.

Each key sets bits in a single block, so building the filter is an aggregation and probing it is an
equi-join. It can therefore stay distributed, or be broadcast when it is small enough.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from keystow.functions.names import column

# One 40-byte row per 16 keys is 2.5 bytes per key, for a false positive rate of about 0.15%.
KEYS_PER_BLOCK = 16
BLOCK_COLUMNS = ("_block_no", "_bits_0", "_bits_1", "_bits_2", "_bits_3")

# Maximum number of blocks to broadcast: 80 MB, enough for 32 million keys.
BROADCAST_BLOCKS = 2_000_000


def required_block_count(df: DataFrame, key: Sequence[str]) -> int:
    """Estimate the number of blocks needed for the distinct keys in ``df``."""
    (approx_key_count,) = df.agg(approx_count_distinct(_hash_key(key, "block"))).first()
    return _block_count_for_keys(approx_key_count)


def fits_broadcast(key_count: int) -> bool:
    """Return whether a filter for ``key_count`` keys is small enough to broadcast."""
    return _block_count_for_keys(key_count) <= BROADCAST_BLOCKS


def build_bloom_filter(
    df: DataFrame, key: Sequence[str], block_count: int
) -> DataFrame:
    """Build a Bloom filter with at most ``block_count`` rows of ``BLOCK_COLUMNS``."""
    bits = [bit_or(mask).alias(name) for name, mask in _masks(key).items()]
    return df.groupBy(_block_index(key, block_count).alias("_block_no")).agg(*bits)


def might_contain(key: Sequence[str], block_count: int) -> Column:
    """Return a join condition matching a row to its block if its key may be in the filter."""
    bits_set = [
        col(name).bitwiseAND(mask) == mask for name, mask in _masks(key).items()
    ]
    return reduce(
        operator.and_, bits_set, col("_block_no") == _block_index(key, block_count)
    )


def bloom_semi_join(
    table: DataFrame, keys: DataFrame, key: Sequence[str], key_count: int
) -> DataFrame:
    """Return the rows of ``table`` whose key may be in ``keys``, without shuffling ``table``.

    If a filter for ``key_count`` keys is too large to broadcast, all rows are returned.
    """
    return (
        _bloom_join(table, keys, key, key_count, "left_semi")
        if fits_broadcast(key_count)
        else table
    )


def bloom_anti_join(
    table: DataFrame, keys: DataFrame, key: Sequence[str], key_count: int
) -> DataFrame:
    """Return the rows that ``bloom_semi_join`` drops, whose keys are definitely not in ``keys``."""
    if not fits_broadcast(key_count):
        return table.filter(lit(False))
    return _bloom_join(table, keys, key, key_count, "left_anti")


def _bloom_join(
    table: DataFrame, keys: DataFrame, key: Sequence[str], key_count: int, how: str
) -> DataFrame:
    block_count = _block_count_for_keys(key_count)
    bloom_filter = broadcast(build_bloom_filter(keys, key, block_count))
    return table.join(bloom_filter, might_contain(key, block_count), how)


def _block_count_for_keys(key_count: int) -> int:
    return max(1, math.ceil(key_count / KEYS_PER_BLOCK))


def _hash_key(key: Sequence[str], salt: str) -> Column:
    return xxhash64(lit(salt), *(column(name).cast("string") for name in key))


def _block_index(key: Sequence[str], block_count: int) -> Column:
    return pmod(_hash_key(key, "block"), lit(block_count))


def _masks(key: Sequence[str]) -> dict[str, Column]:
    """Return a mask per block word, setting two bits from successive 6-bit slices of a second hash."""
    key_hash = _hash_key(key, "bits")

    def bit_mask(slice_index: int) -> Column:
        bit_index = shiftright(key_hash, 6 * slice_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", expr("1L"), bit_index)

    return {
        name: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, name in enumerate(BLOCK_COLUMNS[1:])
    }
