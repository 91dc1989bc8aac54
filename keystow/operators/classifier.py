"""Classify short texts using unigram and bigram features.

The model is a table with one row per feature (``cue``), holding its most frequent label and a weight
for how reliably it predicts that label. Training is an aggregation and prediction is a join, so
neither the vocabulary nor the label set has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    explode,
    lit,
    sha2,
    struct,
    unhex,
)

from keystow.functions.text import bigrams, words
from keystow.operators.partitioning import join_skewed, deduplicate_by_key
from keystow.workspace import materialize

# Smoothing pseudocount added to each feature's total count to down-weight rare features.
DOUBT = 2
# Exponent applied to confidence so that one strong feature can outweigh many weak ones.
SHARPNESS = 3

# Bias feature present in every text. It predicts the most frequent label.
_ANY_TEXT = ""


def train(examples: DataFrame) -> DataFrame:
    """Train a model of ``cue``, ``label`` and ``weight`` from columns ``text`` and ``label``.

    Each distinct text counts once, with its most frequent label, so repeated texts do not
    dominate and occasional mislabelled examples are outvoted.
    """
    label_counts = (
        examples.dropna(subset=["text", "label"]).groupBy("text", "label").count()
    )
    texts = label_counts.groupBy("text").agg(_argmax_label("count").alias("label"))
    confidence = F.max("count") / (F.sum("count") + DOUBT)
    return (
        _extract_features(texts, "label")
        .groupBy("cue", "label")
        .count()
        .groupBy("cue")
        .agg(
            _argmax_label("count").alias("label"),
            (confidence**SHARPNESS).alias("weight"),
        )
    )


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted`` label column, which is null if ``text`` is null or the model is empty.

    Each distinct text is scored once. Features are keyed by its digest, as texts can be very long.
    """
    rows = rows.withColumn("_digest", unhex(sha2("text", 256)))
    texts = deduplicate_by_key(rows.select("_digest", "text"), "_digest")
    predictions = (
        join_skewed(_extract_features(texts, "_digest"), model, ["cue"])
        .groupBy("_digest", "label")
        # Sum scaled integers because a floating-point sum depends on row order.
        .agg(F.sum((col("weight") * 1e9).cast("long")).alias("support"))
        .groupBy("_digest")
        .agg(_argmax_label("support").alias("predicted"))
    )
    predictions = materialize(predictions, "predictions")
    return join_skewed(rows, predictions, ["_digest"], "left").drop("_digest")


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of rows where ``predicted`` equals ``label``, or None for empty input."""
    is_correct = col("predicted").eqNullSafe(col("label"))
    return predictions.agg(avg(is_correct.cast("int"))).first()[0]


def _extract_features(texts: DataFrame, keep_col: str) -> DataFrame:
    terms = col("terms")
    features = array_distinct(concat(array(lit(_ANY_TEXT)), terms, bigrams(terms)))
    tokenised = texts.select(keep_col, words("text").alias("terms"))
    return tokenised.select(keep_col, explode(features).alias("cue"))


def _argmax_label(score_col: str) -> Column:
    return F.max(struct(score_col, "label"))["label"]
