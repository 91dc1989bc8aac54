"""Standalone text analysis jobs and maintenance jobs for the segmentation dictionary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    inline,
    length,
    posexplode,
    zeroifnull,
)

from keystow.functions.text import keyword, words
from keystow.operators import analysis, segmenter, vocabulary
from keystow.operators.dictionary import Dictionary
from keystow.operators.matching import every_match, longest_matches
from keystow.operators.partitioning import repartition_small_scan
from keystow.plans.inputs import lexicon, records, table, read_texts
from keystow.sources.output import Output
from keystow.workspace import materialize

# Pruning keeps words that segmentation selects at least once per this many documents, and at
# least twice overall.
_DOCUMENTS_PER_USE = 10_000


def _read_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "people", "description")


def analyze_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the names and IP addresses in the updates into terms for each field and subfield."""
    updates = records(spark, data_dir, "people_updates", "name", "ip")
    analysers = analysis.parse_analysers("name:ngram,ip:keyword")
    return analysis.analyze_fields(updates, analysers, key="record_id")


def terms_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each search query as a single keyword term."""
    searches = records(spark, data_dir, "search_log", "query")
    terms = posexplode(keyword(col("query"))).alias("position", "term")
    return searches.select("log_id", terms).select("log_id", "term", "position")


def terms_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize long documents with the default analyser and return term counts and positions."""
    documents = repartition_small_scan(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return analysis.term_positions(documents, "doc_id", words(col("text")))


def terms_ngram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description into character unigrams and bigrams, with their offsets."""
    terms = analysis.ngram_positions(_read_descriptions(spark, data_dir), "doc", "text")
    return terms.withColumnRenamed("doc", "record_id")


def terms_dictionary_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each query into all of its dictionary matches, including overlapping ones."""
    queries = read_texts(spark, data_dir, "search_log", "query")
    segmented = lexicon(spark, data_dir).segment(queries, "text", found=every_match)
    occurrences = inline(arrays_zip("found.terms", "found.positions"))
    return segmented.select("doc", occurrences).toDF("log_id", "term", "position")


def terms_dictionary_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each query by longest dictionary match and count the unmatched characters."""
    queries = read_texts(spark, data_dir, "search_log", "query")
    segmented = lexicon(spark, data_dir).segment(queries, "text", taken=longest_matches)
    skipped_chars = zeroifnull(length("text")) - length(array_join("taken.terms", ""))
    return segmented.select(
        col("doc").alias("log_id"), "taken.*", skipped_chars.alias("skipped_chars")
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term statistics for the query field and its keyword subfield."""
    searches = records(spark, data_dir, "search_log", "query")
    field_terms = analysis.term_lists(searches, {"query": ["keyword"]}, key="log_id")
    return analysis.term_statistics(field_terms, "field", col("terms"))


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences in the descriptions and how often segmentation selects it."""
    return vocabulary.compute_word_usage(
        _read_descriptions(spark, data_dir), lexicon(spark, data_dir)
    )


def dictionary_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the descriptions to reindex after adding the custom words to the core dictionary."""
    entries = table(spark, data_dir, "lexicon")
    core = Dictionary(entries.filter(col("origin") == "core"))
    extended = Dictionary(entries)
    affected_docs = vocabulary.find_affected_documents(
        _read_descriptions(spark, data_dir), core, extended
    )
    return affected_docs.withColumnRenamed("doc", "record_id")


def dictionary_prune(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prune words rarely used in the descriptions, save the dictionary and return per-word results."""
    descriptions = _read_descriptions(spark, data_dir)
    min_usage_count = max(2, math.ceil(descriptions.count() / _DOCUMENTS_PER_USE))
    pruning_results = vocabulary.prune_dictionary(
        descriptions, lexicon(spark, data_dir), min_usage_count
    )
    retained_words = pruning_results.filter(col("dropped_round").isNull()).select(
        "word"
    )
    with Output(spark, output, "pruned_dictionary").replacing() as output_dir:
        retained_words.write.parquet(output_dir)
    return pruning_results


def new_word_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate dictionary words from character n-gram statistics of the descriptions."""
    return vocabulary.discover_words(
        _read_descriptions(spark, data_dir), lexicon(spark, data_dir)
    )


def learned_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a word model on the descriptions and return the most likely segmentation of each."""
    descriptions = materialize(_read_descriptions(spark, data_dir), "descriptions")
    model = segmenter.train_word_model(descriptions, lexicon(spark, data_dir))
    return segmenter.segment(descriptions, model).withColumnRenamed("doc", "record_id")
