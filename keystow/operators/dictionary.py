"""Dictionary-based word segmentation for text without spaces between words."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from keystow.functions.names import column, columns, quoted
from keystow.operators.matching import (
    SegmentationRule,
    build_trie,
    segment_with_matches,
    segment_with_trie,
)
from keystow.operators.partitioning import join_skewed

# A trie takes at most 25 bytes per character, so a broadcast stays under 100 MB.
MAX_BROADCAST_CHARS = 4_000_000

_SEGMENTS_SCHEMA = "struct<terms:array<string>,positions:array<int>>"
_CHUNK_LENGTH = 32


class Dictionary:
    """A segmentation dictionary built from the distinct non-empty values of a ``word`` column.

    Matching is exact, including case and whitespace. An optional integer ``weight`` column is
    used by the ``heaviest_cover`` rule.

    A dictionary of up to ``broadcast_characters`` characters is broadcast, so texts are matched
    without a shuffle. A larger dictionary stays distributed and is joined with the texts.
    """

    def __init__(
        self, words: DataFrame, broadcast_characters: int = MAX_BROADCAST_CHARS
    ):
        weight = col("weight") if "weight" in words.columns else lit(0)
        self._entries = words.filter(col("word") != "").select(
            make_valid_utf8("word").alias("word"), weight.cast("long").alias("weight")
        )
        self._broadcast_characters = broadcast_characters

    @property
    def words(self) -> DataFrame:
        """The distinct words in the dictionary."""
        return self._entries.select("word").distinct()

    def segment(
        self, texts: DataFrame, text_col: str, **rules: SegmentationRule
    ) -> DataFrame:
        """Add one struct column per rule, holding the selected ``terms`` and their ``positions``.

        Positions are zero-based code point offsets. Null text produces two empty arrays.
        """
        text = coalesce(make_valid_utf8(column(text_col)), lit(""))
        if self._size.characters <= self._broadcast_characters:
            segmented = texts.withColumn(
                "_segments", _make_trie_udf(self._trie, rules)(text)
            )
        else:
            matched = self._join_matches(texts, text)
            segmented = matched.withColumn(
                "_segments", _make_matches_udf(rules)(text, "_matches")
            )
        return segmented.select(*columns(texts.columns), "_segments.*")

    @cached_property
    def _size(self) -> Row:
        length = F.length("word")
        return self._entries.agg(
            coalesce(F.sum(length), lit(0)).alias("characters"),
            coalesce(F.max(length), lit(1)).alias("longest"),
        ).first()

    @cached_property
    def _trie(self) -> Broadcast:
        entries = self._entries.toArrow()
        pairs = sorted(zip(entries["word"].to_pylist(), entries["weight"].to_pylist()))
        return self._entries.sparkSession.sparkContext.broadcast(build_trie(pairs))

    def _join_matches(self, texts: DataFrame, text: Column) -> DataFrame:
        """Add a ``_matches`` column by joining the texts with the dictionary.

        The two-character prefix at each offset determines the candidate word lengths, so only a
        few substrings per offset are looked up.
        """
        words = self._entries.groupBy("word").agg(F.max("weight").alias("weight"))
        words = words.withColumn("length", F.length("word"))
        lengths_by_prefix = (
            words.filter(col("length") > 1)
            .groupBy(substring("word", 1, 2).alias("head"))
            .agg(collect_set("length").alias("lengths"))
        )
        texts = texts.withColumn("_text_id", unhex(sha2(text, 256)))
        distinct_texts = texts.select("_text_id", text.alias("text")).distinct()
        offsets = _explode_lookahead_windows(distinct_texts, self._size.longest)
        offsets = offsets.withColumn("head", substring("ahead", 1, 2))
        candidate_lengths = array_prepend(coalesce("lengths", array()), 1)
        candidates = (
            join_skewed(offsets, lengths_by_prefix, ["head"], "left")
            .withColumn("length", explode(candidate_lengths))
            .withColumn("word", substring("ahead", 1, col("length")))
            .select("_text_id", "position", "length", "word")
        )
        match = struct("position", "length", "weight")
        matches = (
            join_skewed(candidates, words, ["word", "length"])
            .groupBy("_text_id")
            .agg(sort_array(collect_list(match)).alias("_matches"))
        )
        joined = join_skewed(texts, matches, ["_text_id"], "left").drop("_text_id")
        return joined.withColumn("_matches", coalesce("_matches", array()))


def _explode_lookahead_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per text offset, with up to ``window_size`` characters starting there.

    ``substring`` scans from the start of its input, so long texts are first split into short
    overlapping chunks.
    """
    step = _CHUNK_LENGTH
    chunk_pattern = lit(f"(?s)(?=(.{{1,{step + window_size - 1}}})).{{1,{step}}}")
    chunks = posexplode(regexp_extract_all("text", chunk_pattern, 1)).alias(
        "piece_no", "piece"
    )
    chunk_positions = explode(sequence(lit(1), least(lit(step), F.length("piece"))))
    return (
        texts.select("_text_id", chunks)
        .withColumn("place", chunk_positions)
        .select(
            "_text_id",
            (col("piece_no") * step + col("place") - 1).alias("position"),
            substring("piece", col("place"), window_size).alias("ahead"),
        )
    )


def _make_trie_udf(
    trie: Broadcast, rules: Mapping[str, SegmentationRule]
) -> Callable[..., Column]:
    def segment(texts: pa.Array) -> pa.Array:
        return segment_with_trie(texts, trie.value, rules)

    return _as_udf(segment, rules)


def _make_matches_udf(rules: Mapping[str, SegmentationRule]) -> Callable[..., Column]:
    def segment(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return segment_with_matches(texts, matches, rules)

    return _as_udf(segment, rules)


def _as_udf(
    segment: Callable[..., pa.Array], rules: Mapping[str, SegmentationRule]
) -> Callable[..., Column]:
    fields_ddl = ", ".join(f"{quoted(name)}: {_SEGMENTS_SCHEMA}" for name in rules)
    # Mark the UDF nondeterministic so the optimiser does not copy it into every filter on its result.
    return arrow_udf(segment, f"struct<{fields_ddl}>").asNondeterministic()
