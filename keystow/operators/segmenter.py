"""Unsupervised word segmentation, for cases that longest matching gets wrong.

Longest matching always prefers the leftmost of two overlapping words and cannot detect
out-of-vocabulary words. This segmenter instead splits a text into its most likely word sequence.
Training is iterative: segment all texts, count the tokens, and merge frequently adjacent tokens
into new words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    log,
    regexp_extract_all,
    substring_index,
)

from keystow.operators.analysis import explode_terms_and_bigrams
from keystow.operators.dictionary import Dictionary
from keystow.operators.matching import heaviest_cover
from keystow.operators.partitioning import join_skewed
from keystow.workspace import materialize

# Minimum ratio of observed to expected frequency for merging two adjacent tokens into a word.
MIN_LIFT = 10

# Additive smoothing for word counts and for characters not covered by any word.
_UNSEEN_WORD_PSEUDOCOUNT = 0.5
_UNKNOWN_CHAR_PSEUDOCOUNT = 0.1
# Weights are log-probabilities scaled to integers so that their sums are exact.
_WEIGHT_SCALE = 1000

# The model covers only Han text, since other scripts already delimit their words.
_TERM_PATTERN = r"(?U)\p{IsHan}+|[\p{L}\p{N}\p{M}&&[^\p{IsHan}]]+|\S"
_HAN_WORD = r"\A\p{IsHan}+\z"
_HAN_WORD_OR_PAIR = r"\A[\p{IsHan} ]+\z"


def train_word_model(
    documents: DataFrame, dictionary: Dictionary, num_iterations: int = 3
) -> DataFrame:
    """Train a model that assigns a ``weight`` to each known or learned Han ``word``."""
    known_words = dictionary.words.filter(col("word").rlike(_HAN_WORD))
    # The initial weights favor covering as much text as possible with the fewest words.
    model = known_words.withColumn("weight", 5 * length("word") - 4)
    for _ in range(num_iterations):
        counts = _count_tokens_and_pairs(segment(documents, model))
        token_counts = counts.filter(~col("word").contains(" "))
        total_tokens = token_counts.agg(F.sum("count")).first()[0] or 1
        new_words = _select_new_words(
            counts.filter(col("word").contains(" ")), token_counts, total_tokens
        )
        word_counts = (
            known_words.withColumn("count", lit(0)).union(token_counts).union(new_words)
        )

        word_log_prob = log((F.sum("count") + _UNSEEN_WORD_PSEUDOCOUNT) / total_tokens)
        unknown_chars_log_prob = length("word") * log(
            lit(_UNKNOWN_CHAR_PSEUDOCOUNT / total_tokens)
        )
        weight = (
            ((word_log_prob - unknown_chars_log_prob) * _WEIGHT_SCALE)
            .cast("long")
            .alias("weight")
        )
        model = materialize(word_counts.groupBy("word").agg(weight), "word_model")
    return model


def segment(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Split each ``doc`` into ``terms`` that cover its entire text except whitespace.

    Consecutive Han characters not covered by any word are emitted as a single unknown word.
    """
    segmented = Dictionary(model).segment(documents, "text", pieces=heaviest_cover)
    terms = regexp_extract_all(array_join("pieces.terms", " "), lit(_TERM_PATTERN), 0)
    return segmented.select("doc", terms.alias("terms"))


def _count_tokens_and_pairs(segmented: DataFrame) -> DataFrame:
    """Count the Han tokens and space-joined adjacent pairs that occur more than once."""
    occurrences = explode_terms_and_bigrams(segmented).withColumnRenamed("part", "word")
    counts = (
        occurrences.filter(col("word").rlike(_HAN_WORD_OR_PAIR)).groupBy("word").count()
    )
    return materialize(counts.filter(col("count") > 1), "piece_counts")


def _select_new_words(
    pairs: DataFrame, token_counts: DataFrame, total_tokens: int
) -> DataFrame:
    """Merge the pairs whose saving in description length exceeds the cost of a new entry."""
    for side, index in (("first", 1), ("second", -1)):
        pairs = pairs.withColumn(side, substring_index("word", " ", index))
        pairs = join_skewed(pairs, token_counts.toDF(side, f"{side}_count"), [side])
    expected_prob = (
        col("first_count") / total_tokens * col("second_count") / total_tokens
    )
    lift = col("count") / total_tokens / expected_prob
    gain = col("count") * (log(lift) - 1)
    cost = -log(expected_prob)
    selected_pairs = pairs.filter((lift >= MIN_LIFT) & (gain > cost))
    return selected_pairs.select(concat("first", "second").alias("word"), "count")
