"""Segmentation dictionary maintenance: usage statistics, pruning and new word discovery.

``documents`` has one row per ``doc`` with its ``text``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    least,
    lit,
    nullif,
    posexplode,
    substring,
    when,
)

from keystow.functions.text import han_runs, ngrams
from keystow.operators.dictionary import Dictionary
from keystow.operators.matching import (
    every_match,
    longest_matches,
    matched_stretches,
    with_neighbours,
)
from keystow.operators.partitioning import join_skewed
from keystow.session import run_concurrently
from keystow.workspace import checkpoint, materialize


def compute_word_usage(documents: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute usage counts for each dictionary word.

    ``found_count`` counts all occurrences, ``doc_count`` the documents containing the word, and
    ``taken_count`` the times it is selected as a longest match.
    """
    segmented = dictionary.segment(
        documents, "text", found=every_match, taken=longest_matches
    )
    terms_by_metric = {
        "found_count": col("found.terms"),
        "doc_count": array_distinct("found.terms"),
        "taken_count": col("taken.terms"),
    }
    counts = (
        segmented.select(
            posexplode(array(*terms_by_metric.values())).alias("kind", "words")
        )
        .select("kind", explode_outer("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                count_if(col("kind") == i).alias(name)
                for i, name in enumerate(terms_by_metric)
            )
        )
    )
    return dictionary.words.join(counts, "word", "left").fillna(0)


def find_affected_documents(
    documents: DataFrame, old: Dictionary, new: Dictionary
) -> DataFrame:
    """Return the documents whose longest-match terms differ, with ``old_terms`` and ``new_terms``."""
    segmented = old.segment(documents, "text", old=longest_matches)
    segmented = new.segment(segmented, "text", new=longest_matches)
    return segmented.select(
        "doc", col("old.terms").alias("old_terms"), col("new.terms").alias("new_terms")
    ).filter(col("old_terms") != col("new_terms"))


def _count_distinct_chunks(documents: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Split texts at boundaries that no word spans and return each distinct chunk's ``count``.

    For this dictionary or any subset of it, segmenting the chunks yields the same words as
    segmenting the full texts, so iterative jobs only need to scan the texts once.
    """
    segmented = dictionary.segment(documents, "text", stretches=matched_stretches)
    chunks = segmented.select(explode("stretches.terms").alias("text"))
    return materialize(chunks.groupBy("text").count(), "stretches")


def _count_longest_matches(stretches: DataFrame, dictionary: Dictionary) -> DataFrame:
    matches = (
        dictionary.segment(stretches, "text", taken=longest_matches)
        .select(explode("taken.terms").alias("word"), "count")
        .unionByName(dictionary.words.withColumn("count", lit(0)))
    )
    return matches.groupBy("word").agg(F.sum("count").alias("taken_count"))


def prune_dictionary(
    documents: DataFrame, dictionary: Dictionary, least_taken: int
) -> DataFrame:
    """Drop words with fewer than ``least_taken`` longest matches and resegment until convergence.

    Returns each word with its ``dropped_round`` (null if retained) and its last ``taken_count``.
    """
    chunk_counts = _count_distinct_chunks(documents, dictionary)
    is_rare = col("taken_count") < least_taken
    dropped_dfs = []
    for round_number in count(1):
        counts = materialize(
            _count_longest_matches(chunk_counts, dictionary), "word_counts"
        )
        dropped_round = when(is_rare, round_number).alias("dropped_round")
        round_results = counts.select("word", dropped_round, "taken_count")
        if counts.filter(is_rare).isEmpty():
            return reduce(DataFrame.union, dropped_dfs, round_results)
        dropped_dfs.append(round_results.filter(is_rare))
        dictionary = Dictionary(counts.filter(~is_rare))


def discover_words(
    documents: DataFrame,
    dictionary: Dictionary,
    longest: int = 4,
    least_count: int = 5,
    least_cohesion: float = 50,
    least_neighbours: int = 3,
) -> DataFrame:
    """Find out-of-vocabulary Han n-grams that are likely to be words.

    A candidate must be frequent (``word_count``), occur far more often than expected from its two
    parts at every split point (``cohesion``), and have many distinct adjacent characters
    (``left_kinds`` and ``right_kinds``). Each n-gram length has its own count table, so joins read
    only the length they need. Adjacent characters are counted last, for cohesive candidates only.
    """
    spark = documents.sparkSession
    sizes = range(1, longest + 1)
    texts = checkpoint(documents.select(han_runs("text").alias("runs")))
    ngram_counts = run_concurrently(
        spark,
        *(partial(_find_frequent_ngrams, texts, size, least_count) for size in sizes),
    )
    ngrams_by_size = dict(zip(sizes, ngram_counts))
    total_chars = ngrams_by_size[1].agg(F.sum("word_count")).first()[0]

    filter_jobs = (
        partial(_filter_by_cohesion, ngrams_by_size, size, total_chars, least_cohesion)
        for size in sizes
    )
    candidates = materialize(
        reduce(DataFrame.union, run_concurrently(spark, *filter_jobs))
        .filter(col("cohesion").isNotNull())
        .join(dictionary.words, "word", "left_anti"),
        "cohesive",
    )
    neighbour_counts = _count_distinct_neighbours(texts, Dictionary(candidates))
    has_enough_neighbours = least("left_kinds", "right_kinds") >= least_neighbours
    return candidates.join(neighbour_counts.filter(has_enough_neighbours), "word")


def _find_frequent_ngrams(texts: DataFrame, size: int, least_count: int) -> DataFrame:
    """Return the ``word_count`` of each frequent n-gram of length ``size`` in ``runs``."""
    runs = texts.select(explode("runs").alias("text"))
    counts = (
        runs.select(explode(ngrams("text", size)).alias("word")).groupBy("word").count()
    )
    # A substring is at least as frequent as any n-gram containing it, so rare n-grams can be
    # pruned. Rare single characters are kept because they contribute to the total.
    if size > 1:
        counts = counts.filter(col("count") >= least_count)
    return materialize(counts.toDF("word", "word_count"), "ngrams")


def _filter_by_cohesion(
    frequent: Mapping[int, DataFrame],
    size: int,
    characters: int | None,
    least_cohesion: float,
) -> DataFrame:
    """Keep the frequent n-grams of length ``size`` that meet ``least_cohesion`` at every split.

    Single characters have a null ``cohesion``. Each split is checked only for n-grams that passed
    the previous ones. Single-character splits go first, as they need one shuffle join, not two.
    """
    words = frequent[size].withColumn("cohesion", lit(None).cast("double"))
    for split_pos in sorted(range(1, size), key=lambda pos: min(pos, size - pos)):
        for part_col, start, length in (
            ("head", 1, split_pos),
            ("tail", split_pos + 1, size - split_pos),
        ):
            words = words.withColumn(part_col, substring("word", start, length))
            counts = frequent[length].toDF(part_col, f"{part_col}_count")
            if length == 1:
                # Safe to broadcast at any corpus size: Unicode has about 100,000 Han characters.
                words = words.join(broadcast(counts), part_col)
            else:
                words = join_skewed(words, counts, [part_col])
        count_product = col("head_count").cast("double") * col("tail_count")
        split_cohesion = col("word_count").cast("double") * characters / count_product
        words = words.select(
            "word", "word_count", least("cohesion", split_cohesion).alias("cohesion")
        )
        words = materialize(
            words.filter(col("cohesion") >= least_cohesion), "candidates"
        )
    return words


def _count_distinct_neighbours(texts: DataFrame, candidates: Dictionary) -> DataFrame:
    """Count the distinct Han characters immediately before and immediately after each word."""
    padded_text = concat(lit(" "), array_join("runs", " "), lit(" "))
    han_texts = texts.select(padded_text.alias("text"))
    context = col("context")

    def count_distinct_chars(position: int) -> Column:
        return count_distinct(nullif(substring(context, position, 1), lit(" ")))

    return (
        candidates.segment(han_texts, "text", found=with_neighbours)
        .select(explode("found.terms").alias("context"))
        .groupBy(substring(context, 2, F.length(context) - 2).alias("word"))
        .agg(
            count_distinct_chars(1).alias("left_kinds"),
            count_distinct_chars(-1).alias("right_kinds"),
        )
    )
