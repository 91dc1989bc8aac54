"""Search, faceting, classification and tagging jobs over the loaded data."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, md5, size, substring, when

from keystow.operators import classifier, facets, postings, search, tagger
from keystow.plans.inputs import records, table, read_texts
from keystow.sources.files import Folder
from keystow.sources.output import Output
from keystow.sources.parquet import read_parquet
from keystow.sources.search_index import IndexOptions, SearchIndex
from keystow.workspace import materialize, new_folder_path

log = logging.getLogger(__name__)


def _run_saved_searches(spark: SparkSession, data_dir: str, method) -> DataFrame:
    descriptions = read_texts(spark, data_dir, "people", "description")
    hits = method(descriptions, table(spark, data_dir, "saved_searches"))
    return hits.withColumnRenamed("doc", "record_id")


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten descriptions by BM25 score for each saved search."""
    return _run_saved_searches(spark, data_dir, search.search_ranked)


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search as a phrase query against the descriptions."""
    return _run_saved_searches(spark, data_dir, search.search_phrase)


def search_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the descriptions that contain a saved search as an exact substring."""
    return _run_saved_searches(spark, data_dir, search.search_substring)


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches as phrase queries against the stored postings of an updated index."""
    index = SearchIndex(spark, new_folder_path(spark, "indexes"), "people")
    options = IndexOptions(key="name", searchable="description", order_by="record_id")
    for table_name in ("people", "people_updates"):
        index.load(table(spark, data_dir, table_name), options)
    saved_searches = table(spark, data_dir, "saved_searches")
    matched_postings = index.postings(
        "description", search.extract_query_terms(saved_searches)
    )
    return search.search_postings(matched_postings, saved_searches).withColumnRenamed(
        "doc", "doc_id"
    )


def posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index of the queries, sorted by term, in blocks of 128 postings."""
    blocks = postings.posting_lists(read_texts(spark, data_dir, "search_log", "query"))
    sorted_blocks = blocks.withColumnRenamed("docs", "log_ids").orderBy(
        "term", "block_no"
    )
    return materialize(sorted_blocks, "inverted_index")


def property_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facet counts for the top ten values of each search property per province."""
    searches = records(spark, data_dir, "search_log", "province", "properties", "uid")
    return facets.property_facets(searches, "province", "properties", "uid", size=10)


def date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and distinct users by intent and client-side event date."""
    searches = records(spark, data_dir, "search_log", "sttime", "intension", "uid")
    histogram = facets.date_histogram(searches, "sttime", "intension", "uid")
    return histogram.withColumnsRenamed({"day": "search_day", "label": "intent"})


def intent_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the query text and predict the primary intent of every search.

    The model is saved with its test accuracy. If ``output`` already contains a model, it is reused.
    """
    label = get("intension", 0).alias("label")
    searches = _train_test_split(
        spark, data_dir, label, when(label.isNull(), "unlabelled")
    )
    return _train_and_predict(
        searches,
        Output(spark, output, "intent_model"),
        classifier.train,
        classifier.predict,
        lambda test_predictions: {"accuracy": classifier.accuracy(test_predictions)},
    )


def property_tagger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a tagger for brands, series and other properties in queries, and tag every search.

    The model is saved with its test precision and recall. If ``output`` already contains a model,
    it is reused.
    """
    tags = tagger.extract_tags("properties").alias("tags")
    searches = _train_test_split(
        spark, data_dir, tags, when(size(tags) == 0, "untagged")
    )
    model_output = Output(spark, output, "tag_model")
    return _train_and_predict(
        searches,
        model_output,
        tagger.train,
        tagger.predict,
        tagger.precision_and_recall,
    )


def _train_test_split(
    spark: SparkSession, data_dir: str, truth: Column, without_truth: Column
) -> DataFrame:
    """Split searches by a hash of the query, so that no test query leaks into the training set."""
    is_test = substring(md5("query"), 1, 1).isin("0", "1", "2")
    split = without_truth.when(is_test, "test").otherwise("train").alias("split")
    searches = table(spark, data_dir, "search_log").filter(col("query") != "")
    examples = searches.select("log_id", split, truth, col("query").alias("text"))
    return materialize(examples.distinct(), "split_searches")


def _train_and_predict(
    searches: DataFrame,
    model_output: Output,
    train: Callable[[DataFrame], DataFrame],
    predict: Callable[[DataFrame, DataFrame], DataFrame],
    score: Callable[[DataFrame], dict],
) -> DataFrame:
    spark = searches.sparkSession
    if model_dir := model_output.current():
        return predict(searches, read_parquet(spark, model_dir)).drop("text")
    with model_output.replacing() as model_dir:
        model = train(searches.filter(col("split") == "train"))
        model.write.parquet(model_dir)
        predictions = predict(
            searches, spark.read.schema(model.schema).parquet(model_dir)
        )
        metrics = score(predictions.filter(col("split") == "test"))
        report = json.dumps({f"test_{name}": value for name, value in metrics.items()})
        Folder(spark, model_dir).create_text("_report.json", report)
    log.info("model stored in %s: %s", model_dir, report)
    return predictions.drop("text")
