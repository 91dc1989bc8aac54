"""Weighted source mixing with exact word budgets.

Each source gets a word budget, which is filled with full epochs first. For the remainder, the
source's documents are ordered pseudo-randomly by hash, and a distributed running total of their
sizes finds the cutoff where the budget is exhausted. The cutoff table has one row per source, so
applying the mixture does not shuffle the texts unless there are too many sources to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    try_element_at,
    when,
    xxhash64,
)

from keystow.functions.names import column
from keystow.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    null_safe_key,
    matches,
    text_or_empty,
)
from keystow.llm.prefix_sums import with_row_number, with_running_total
from keystow.llm.rows import ROW, unpack_rows, pack_row
from keystow.operators.partitioning import join_skewed
from keystow.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing the sources of a corpus.

    ``weights`` maps sources to weights. The key None refers to the null source, and unlisted
    sources get weight 0. A sequence of weights is instead cycled over the sources in code-point
    order, nulls last. The total budget is ``scale`` times the corpus word count, split by weight.
    Each source is capped at ``max_epochs`` times its own word count, and any excess budget is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=0) < 0 or not any(weights):
            raise ValueError("weights must not be negative, and one must be positive")
        if self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "scale must not be negative, and max_epochs must be at least 1"
            )


class Mixture:
    """A sampling plan for one corpus, with text sizes measured in words.

    Null texts and texts without words are never sampled. Rows with a null source are grouped as
    one source. Null ids are allowed, duplicate rows count as separate documents, and empty input
    returns no rows. The result is deterministic for given rows and seed, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: MixtureConfig,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._id_column = id_column
        self._text_column = text_column
        text = text_or_empty(text_column)
        key_columns = (
            null_safe_key(source_column).alias("source"),
            xxhash64(lit(config.seed), column(id_column), text).alias("key"),
        )
        size = count_matches(text, WORD_PATTERN).alias("size")
        self._sizes = materialize(
            docs.select(column(id_column).alias("id"), *key_columns, size), "sizes"
        )
        self._rows = docs.filter(text.rlike(WORD_PATTERN)).select(
            pack_row(), *key_columns
        )
        self._cuts = materialize(_cuts(self._sizes, config), "cuts")

    def amounts(self) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

        ``taken`` is the number of words the row contributes to the mixture, including repeats. It
        sums per source to that source's ``target``, rounded to the nearest word.
        """
        sampled_words = col("passes") * col("size") + col("tail")
        return self._with_passes(self._sizes).select(
            col("id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            col("source.name").alias("source"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns, once per epoch that includes them.

        The document at each source's cutoff is truncated after the last word within the budget.
        """
        epochs = (col("passes") + (col("tail") > 0).cast("int")).cast("int")
        repeated_df = self._with_passes(self._rows).select(
            ROW, "passes", "tail", posexplode(array_repeat(lit(0), epochs))
        )
        text = col(ROW)[self._text_column]
        leading_words = F.slice(
            matches(text, rf"\G\s*+{WORD_PATTERN}"), 1, col("tail").cast("int")
        )
        sampled_text = when(col("pos") < col("passes"), text).otherwise(
            array_join(leading_words, "")
        )
        return unpack_rows(repeated_df, {self._text_column: sampled_text})

    def _with_passes(self, df: DataFrame) -> DataFrame:
        """Add each row's number of full ``passes`` and its partial-pass word count (``tail``)."""
        joined_df = join_skewed(df, self._cuts, ["source"], entries=1)
        is_at_cutoff = col("key").eqNullSafe(col("cut_key"))
        ranked_df = joined_df.withColumn("turn", lit(0))
        if not self._cuts.filter(col("cut_copies") > 1).isEmpty():
            # Duplicate rows share a key, but only need a tie-breaker at the cutoff.
            tied_df = with_row_number(
                joined_df.filter(is_at_cutoff), "source", (), "turn"
            )
            ranked_df = ranked_df.filter(~is_at_cutoff).unionByName(tied_df)
        remaining_words = greatest(
            col("cut_words") - col("turn") * col("cut_size"), lit(0)
        )
        fits_budget = (col("key") < col("cut_key")) | (
            is_at_cutoff & (remaining_words >= col("cut_size"))
        )
        return ranked_df.withColumns(
            {
                "passes": col("epochs") + when(fits_budget, 1).otherwise(0),
                "tail": when(is_at_cutoff & ~fits_budget, remaining_words).otherwise(0),
            }
        )


def _cuts(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's full ``epochs``, partial-epoch cutoff key and budget left at that key."""
    targets_df = _allocate_word_budgets(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    budgets_df = materialize(
        targets_df.withColumns(
            {"epochs": floor(budget / epoch_size), "rest": budget % epoch_size}
        ),
        "budgets",
    )
    key_totals_df = sizes_df.groupBy("source", "key").agg(
        F.sum("size").alias("words"),
        F.max("size").alias("size"),
        count("*").alias("copies"),
    )
    running_totals_df = with_running_total(
        key_totals_df, "source", ["key"], "words", "before"
    )
    remaining_words = col("rest") - col("before")
    cutoffs_df = (
        join_skewed(running_totals_df, budgets_df, ["source"], entries=1)
        .filter((remaining_words >= 0) & (remaining_words < col("words")))
        .select(
            "source",
            col("key").alias("cut_key"),
            col("size").alias("cut_size"),
            col("copies").alias("cut_copies"),
            remaining_words.alias("cut_words"),
        )
    )
    return budgets_df.drop("rest").join(cutoffs_df, "source", "left")


def _allocate_word_budgets(sources_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate budgets in proportion to weight, capped at each source's capacity (water-filling)."""
    weight = col("weight")
    capacity = when(weight > 0, config.max_epochs * col("source_size")).otherwise(0)
    capacities_df = materialize(
        _with_weights(sources_df, config.weights).withColumn("room", capacity),
        "sources",
    )
    target = least(
        col("room").cast("double"),
        weight * _solve_words_per_weight(capacities_df, config.scale),
    )
    return capacities_df.select("source", "source_size", target.alias("target"))


def _solve_words_per_weight(capacities_df: DataFrame, scale: float) -> float:
    """Solve for the words per unit of weight, redistributing excess budget from capped sources.

    This is Newton's method on a concave, piecewise linear sum, so it converges to the exact value
    in a logarithmic number of iterations. Each iteration collects one row per distinct configured
    weight, regardless of the number of sources.
    """
    words_per_weight, weight = 0.0, col("weight")
    while True:
        uncapped_weight = (
            when(col("room") > weight * words_per_weight, weight)
            .otherwise(0)
            .alias("weight")
        )
        aggregates = count("*"), F.sum("source_size"), F.sum("room")
        summary_df = capacities_df.groupBy(uncapped_weight).agg(*aggregates)
        groups = summary_df.toDF("weight", "sources", "words", "room").collect()
        capped_words = sum(group.room for group in groups if not group.weight)
        remaining_words = scale * sum(group.words for group in groups) - capped_words
        remaining_weight = math.fsum(group.weight * group.sources for group in groups)
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add each source's ``weight``."""
    name = col("source.name")
    if isinstance(weights, Mapping):
        weights_by_name = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(weights_by_name)), lit(list(weights_by_name.values()))
        )
        mapped_weight = try_element_at(weight_map.cast("map<string,double>"), name)
        weight = when(name.isNull(), weights.get(None)).otherwise(mapped_weight)
        return sources_df.withColumn("weight", coalesce(weight, lit(0.0)))
    keyed_df = sources_df.withColumns({"all": lit(0), "unnamed": name.isNull()})
    weight_index = (col("place") % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return with_row_number(keyed_df, "all", ["unnamed", "source"], "place").withColumn(
        "weight", weight
    )
