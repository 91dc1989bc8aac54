"""Tag short texts with the property values they mention, such as brands and series.

The model is a lookup table mapping a lowercased ``word`` to a tag's ``key`` and most common
spelling. Candidates come from the training tag values, and a candidate is kept only if most texts
that contain it have its tag. Texts do not need spaces between words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lower,
    map_entries,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
)

from keystow.operators.dictionary import Dictionary
from keystow.operators.matching import every_match
from keystow.operators.partitioning import join_skewed, deduplicate_by_key
from keystow.workspace import materialize

# A word predicts a tag if more than this fraction of the training texts containing it have the tag.
LEAST_RELIABILITY = 0.5


def extract_tags(properties: Column | str) -> Column:
    """Flatten a map of arrays into sorted, distinct pairs of ``key`` and non-empty ``value``."""

    def entry_to_tags(entry: Column) -> Column:
        values = F.filter(coalesce(entry["value"], array()), lambda value: value != "")
        return transform(
            values,
            lambda value: struct(entry["key"].alias("key"), value.alias("value")),
        )

    tags = flatten(transform(map_entries(properties), entry_to_tags))
    return coalesce(sort_array(array_distinct(tags)), array())


def train(examples: DataFrame) -> DataFrame:
    """Train a model of ``word``, ``key`` and ``value`` from the ``text`` and ``tags`` columns.

    Each distinct text counts once, so frequent texts do not dominate. A tag is weighted by the
    fraction of the text's rows that have it, so a noisy label on one of those rows is not learned.
    """
    examples = _with_digest(examples)
    texts = materialize(
        examples.groupBy("_digest", "text").agg(count("*").alias("rows")),
        "tagged_texts",
    )
    spellings = (
        examples.select("_digest", lower("text").alias("lowered"), inline("tags"))
        .filter(F.col("lowered").contains(lower("value")))
        .groupBy("_digest", "key", "value")
        .count()
        .join(texts.drop("text"), "_digest")
        .groupBy(lower("value").alias("word"), "key", "value")
        # Sum decimals rather than doubles so that the result does not depend on row order.
        .agg(
            F.sum((F.col("count") / F.col("rows")).cast("decimal(7,6)")).alias(
                "support"
            )
        )
    )
    canonical_value = F.max(struct("support", "value"))["value"].alias("value")
    candidates = materialize(
        spellings.groupBy("word", "key").agg(
            canonical_value, F.sum("support").alias("support")
        ),
        "tag_values",
    )
    doc_freqs = _find_word_matches(texts, candidates).groupBy("word").count()
    is_reliable = F.col("support") > LEAST_RELIABILITY * F.col("count")
    return (
        candidates.join(doc_freqs, "word")
        .filter(is_reliable)
        .select("word", "key", "value")
    )


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add the sorted ``predicted`` tags for each row's ``text``, scanning each distinct text once."""
    rows = _with_digest(rows)
    texts = deduplicate_by_key(rows.select("_digest", "text"), "_digest")
    predictions = (
        join_skewed(_find_word_matches(texts, model), model, ["word"])
        .groupBy("_digest")
        .agg(sort_array(collect_set(struct("key", "value"))).alias("predicted"))
    )
    tagged = join_skewed(
        rows, materialize(predictions, "predicted_tags"), ["_digest"], "left"
    )
    return tagged.withColumn("predicted", coalesce("predicted", array())).drop(
        "_digest"
    )


def precision_and_recall(tagged: DataFrame) -> dict[str, float | None]:
    """Return micro-averaged precision and recall of ``predicted`` vs. ``tags``; None if undefined."""
    true_positives = F.sum(size(array_intersect("predicted", "tags")))
    denominators = {"precision": "predicted", "recall": "tags"}
    metrics = [
        try_divide(true_positives, F.sum(size(col))).alias(name)
        for name, col in denominators.items()
    ]
    return tagged.agg(*metrics).first().asDict()


def _with_digest(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_digest", unhex(sha2("text", 256)))


def _find_word_matches(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return one row per text digest and distinct ``word`` in that text, ignoring case."""
    lowercased = texts.select("_digest", lower("text").alias("text"))
    matched = Dictionary(words.select("word")).segment(
        lowercased, "text", found=every_match
    )
    return matched.select(
        "_digest", explode(array_distinct("found.terms")).alias("word")
    )
