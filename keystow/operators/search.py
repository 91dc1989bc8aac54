"""Batch search: evaluate a table of queries against a text field.

``documents`` has one row per ``doc`` with its ``text``, or with the ``terms`` produced by the
default analyzer, as stored in an index. ``searches`` has one row per ``search_id`` with its
``phrase``. The two are matched only through equi-joins on terms, never a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    array_size,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    log,
    make_valid_utf8,
    posexplode,
    reduce,
    row_number,
    size,
    transform,
    when,
)

from keystow.functions.text import bigrams, words
from keystow.operators.analysis import explode_terms_and_bigrams
from keystow.operators.dictionary import Dictionary
from keystow.operators.matching import every_match
from keystow.operators.partitioning import join_skewed, get_shuffle_partitions
from keystow.workspace import materialize

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def search_ranked(
    documents: DataFrame, searches: DataFrame, hits: int = 10
) -> DataFrame:
    """Return the top documents per search by BM25, with a 1-based ``hit_rank`` and ``score``.

    Texts are tokenized once, keeping only document lengths and query term frequencies. Each task
    limits its output to ``hits`` rows per search before the shuffle. Ranking uses the score rounded
    to six decimals, then ``doc``, so floating-point summation order cannot affect it.
    """
    query_terms = extract_query_terms(searches)
    # Add an empty sentinel term to every document; its postings provide the corpus statistics.
    sentinel_df = searches.sparkSession.range(0, 1, 1, 1).select(lit("").alias("term"))
    term = explode(array_append("terms", "")).alias("term")
    occurrences = _tokenize_documents(documents).select(
        "doc", array_size("terms").alias("length"), term
    )
    matched_terms = join_skewed(
        occurrences,
        query_terms.select("term").union(sentinel_df),
        ["term"],
        "left_semi",
    )
    postings = materialize(
        matched_terms.groupBy("doc", "length", "term").count(), "searched_postings"
    )
    term_stats = _with_corpus_statistics(query_terms, postings)

    tf = col("count")
    relative_length = col("length") / col("mean_length")
    saturation = (
        (BM25_K1 + 1) * tf / (tf + BM25_K1 * (1 - BM25_B + BM25_B * relative_length))
    )
    scores = (
        join_skewed(
            postings.repartition(get_shuffle_partitions(postings), "doc"),
            term_stats,
            ["term"],
        )
        .groupBy("search_id", "doc")
        .agg(F.sum(col("idf") * saturation).alias("score"))
    )
    scaled_score = floor(col("score") * 1e6 + 0.5)
    rank = row_number().over(
        Window.partitionBy("search_id").orderBy(scaled_score.desc(), "doc")
    )
    ranked = scores.select("search_id", "doc", rank.alias("hit_rank"), "score")
    return ranked.filter(col("hit_rank") <= hits)


def extract_query_terms(searches: DataFrame) -> DataFrame:
    """Return one row per ``search_id`` and distinct ``term`` in its phrase."""
    return searches.select(
        "search_id", explode(array_distinct(words("phrase"))).alias("term")
    )


def _with_corpus_statistics(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the query terms found in the corpus, with ``idf`` and the document ``mean_length``."""
    counts = postings.groupBy("term").agg(
        count_if(col("length") > 0).alias("df"), F.sum("length").alias("length")
    )
    is_sentinel = col("term") == ""
    counts = materialize(counts.join(query_terms, "term", "left"), "search_terms")
    doc_count, total_length = counts.filter(is_sentinel).select(
        "df", "length"
    ).first() or (0, 0)
    doc_freq = col("df")
    return counts.filter(~is_sentinel).select(
        "search_id",
        "term",
        log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"),
        lit(total_length / doc_count if doc_count else 1.0).alias("mean_length"),
    )


def search_phrase(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Find exact phrase matches, returning ``match_count`` and ``first_position`` (in terms).

    The join key is the bigram, which is far more selective than a single term. Each hit implies a
    start position for the phrase, and a position matches if every part of the phrase implies it.
    """
    terms = col("terms")
    parts = when(array_size(terms) == 1, terms).otherwise(bigrams(terms))
    query_parts = (
        searches.select("search_id", words("phrase").alias("terms"))
        .select("search_id", parts.alias("parts"))
        .select(
            "search_id",
            array_size("parts").alias("part_count"),
            posexplode("parts").alias("offset", "part"),
        )
    )
    doc_parts = explode_terms_and_bigrams(_tokenize_documents(documents), "doc")
    start = (col("position") - col("offset")).alias("position")
    hits_by_start = join_skewed(doc_parts, query_parts, ["part"]).groupBy(
        "search_id", "doc", "part_count", start
    )
    return _aggregate_matches(
        hits_by_start.count().filter(col("count") == col("part_count")), "search_id"
    )


def search_postings(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Like ``search_phrase``, but on stored postings (``doc``, ``term`` and ``positions``).

    Subtracting a term's offset in the phrase from its positions gives candidate start positions.
    A document's matches are the intersection of these lists across all terms of the phrase.
    """
    tokenized_queries = searches.select("search_id", words("phrase").alias("terms"))
    query_terms = tokenized_queries.select(
        "search_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    starts = transform("positions", lambda position: position - col("offset"))
    common_starts = reduce(
        "starts", col("starts")[0], lambda acc, x: array_intersect(acc, x)
    )
    matches = (
        join_skewed(postings, query_terms, ["term"])
        .groupBy("search_id", "doc")
        .agg(collect_list(starts).alias("starts"), F.max("length").alias("length"))
        .filter(size("starts") == col("length"))
        .select("search_id", "doc", explode(common_starts).alias("position"))
    )
    return _aggregate_matches(matches, "search_id")


def search_substring(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Find literal substrings, returning ``match_count`` and ``first_position`` (in code points).

    Requires the ``text`` column. The phrases are used as a dictionary, so each text is scanned once.
    """
    phrases = searches.select("search_id", make_valid_utf8("phrase").alias("word"))
    segmented = Dictionary(phrases).segment(documents, "text", found=every_match)
    occurrences = inline(arrays_zip("found.terms", "found.positions")).alias(
        "word", "position"
    )
    matches = _aggregate_matches(segmented.select("doc", occurrences), "word")
    return join_skewed(matches, phrases, ["word"]).select(
        "search_id", "doc", "match_count", "first_position"
    )


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    terms = "terms" if "terms" in documents.columns else words("text").alias("terms")
    return documents.select("doc", terms)


def _aggregate_matches(matches: DataFrame, query_col: str) -> DataFrame:
    return matches.groupBy(query_col, "doc").agg(
        count("*").alias("match_count"), F.min("position").alias("first_position")
    )
