"""Language identification using unigram models that marginalise over all segmentations.

All languages share one public subword vocabulary, and each has its own piece probabilities. The
likelihood of a text is the sum over all of its segmentations, computed with the forward algorithm.
The probabilities are fitted by expectation maximisation (EM) on the same lattices.

Texts are pre-tokenised into lower-cased runs of letters, each prefixed with a space. Pieces never
cross word boundaries, so a text's likelihood is the product of its word likelihoods and each
distinct word is scored only once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    get,
    lit,
    octet_length,
)

from keystow.functions.names import column
from keystow.llm.batches import (
    byte_lengths,
    register_pickle_by_value,
    slice_by_size,
    split_batches,
)
from keystow.llm.expressions import to_valid_utf8
from keystow.llm.piece_lattice import Lattice, Trie, build_trie
from keystow.llm.rows import hash_fraction
from keystow.workspace import materialize

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_TEXT_BYTES_PER_BATCH = 16 << 20
_LATTICE_CELLS_PER_BATCH = 1 << 19
# Longer words are scored at inference time but excluded from training.
_MAX_TRAINING_WORD_LENGTH = 1024
# Smoothing weights for interpolating with the cross-language mean and a uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 1e-2, 1e-4


class LanguageModel(NamedTuple):
    """Per-language log priors and a log probability matrix of shape (pieces, languages)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: Trie

    def arrays(self) -> dict[str, np.ndarray]:
        """Convert the model, including its vocabulary, to named arrays for storage."""
        return {
            "languages": np.array(self.languages, str),
            "log_priors": self.log_priors,
            "log_probabilities": self.log_probabilities,
            "trie_steps": self.trie[0].to_numpy(),
            "trie_pieces": self.trie[1],
        }

    @classmethod
    def of(cls, arrays: Mapping[str, np.ndarray]) -> LanguageModel:
        """Rebuild a model from the output of ``arrays``."""
        languages = arrays["languages"].tolist()
        trie = pd.Index(arrays["trie_steps"]), arrays["trie_pieces"]
        return cls(languages, arrays["log_priors"], arrays["log_probabilities"], trie)


def fit_languages(
    examples: DataFrame,
    pieces: Sequence[bytes],
    texts_per_language: int = 10_000,
    iterations: int = 3,
    max_languages: int = 512,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities for each non-null label, computing counts on the executors.

    A language whose approximate distinct text count exceeds ``texts_per_language`` is downsampled
    to about that size by text hash. Duplicates count once in both the sample and the priors, so
    they cannot dominate a language's training data. The model is broadcast and takes 4 bytes per
    piece per language, so more than ``max_languages`` labels raises ``ValueError``.
    """
    label = column(label_column).cast("string").alias("label")
    labelled_df = examples.select(
        label, to_valid_utf8(text_column).alias("text")
    ).dropna(subset="label")
    counts_df = labelled_df.groupBy("label").agg(approx_count_distinct("text"))
    counts_by_label = dict(counts_df.limit(max_languages + 1).collect())
    if len(counts_by_label) > max_languages:
        raise ValueError(
            f"{label_column} has more than max_languages={max_languages} values"
        )
    languages = sorted(counts_by_label)
    trie = build_trie(pieces)
    text_counts = np.array(
        [counts_by_label[language] for language in languages], np.float64
    )
    log_probabilities = _smoothed_log_probabilities(
        np.ones((len(pieces), len(languages)))
    )
    if languages:
        language_index = array_position(lit(languages), col("label")).cast("int") - 1
        sample_rate = get(
            lit((texts_per_language / text_counts).tolist()), language_index
        )
        sample_df = labelled_df.where(hash_fraction("text") < sample_rate)
        texts_df = sample_df.select(language_index.alias("language"), "text").distinct()
        words_df = materialize(_word_counts(texts_df), "language_words")
        for _ in range(iterations):
            log_probabilities = _smoothed_log_probabilities(
                _expected_counts(words_df, log_probabilities, trie)
            )
    return LanguageModel(
        languages, np.log(text_counts / text_counts.sum()), log_probabilities, trie
    )


def predict_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, predicted language (``lang_pred``) and its posterior (``score``).

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Ties are broken by language name, ascending. Null and duplicate ids are
    preserved, other columns are dropped, and empty input returns no rows. Texts of any length are
    scored without truncation or a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            labels, scores = _classify(
                batch["text"], LanguageModel(*broadcast_model.value)
            )
            yield pa.record_batch(
                {"id": batch["id"], "lang_pred": labels, "score": scores}
            )

    texts_df = docs.select(
        column(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    schema = f"id {texts_df.dtypes[0][1]}, lang_pred string, score double"
    return texts_df.mapInArrow(predict, schema).withColumnRenamed("id", id_column)


def _words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each occurrence."""
    letters = pc.replace_substring_regex(texts.cast(pa.string()), r"[^\pL\pM ]+", " ")
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.utf8_lower(letters))
    )
    encoded = word_lists.flatten().dictionary_encode()
    prefixed_words = pc.binary_join_element_wise(" ", encoded.dictionary, "")
    return (
        prefixed_words,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).to_numpy(),
    )


def _classify(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, np.ndarray]:
    labels = pa.array([UNDETERMINED, *model.languages])
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if not model.languages or not has_letters.any():
        return pa.repeat(labels[0], len(texts)), np.zeros(len(texts))
    words, word_indices, text_indices = _words(texts)
    chunks = slice_by_size(
        byte_lengths(words), _LATTICE_CELLS_PER_BATCH // len(model.languages)
    )
    word_scores = np.empty((len(model.languages), len(words)), np.float32)
    for chunk in chunks:
        lattice = Lattice(words[chunk], model.trie)
        word_scores[:, chunk] = lattice.log_likelihoods(model.log_probabilities).T
    text_scores = [
        np.bincount(text_indices, scores[word_indices], len(texts))
        for scores in word_scores
    ]
    log_joint = np.array(text_scores) + model.log_priors[:, None]
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    return (
        labels.take((log_joint.argmax(axis=0) + 1) * has_letters),
        posterior.round(6) * has_letters,
    )


def _word_counts(sample_df: DataFrame) -> DataFrame:
    """Count occurrences by ``language`` and ``word``, shuffling only per-batch partial counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            for language, rows in _split_by_language(batch):
                words, word_indices, _ = _words(rows["text"])
                languages = np.full(len(words), language, np.int32)
                counts = np.bincount(word_indices)
                yield pa.record_batch(
                    {"language": languages, "word": words, "count": counts}
                )

    partial_counts_df = sample_df.mapInArrow(
        count_words, "language int, word string, count long"
    )
    valid_df = partial_counts_df.where(
        octet_length("word").between(2, _MAX_TRAINING_WORD_LENGTH)
    )
    return valid_df.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _expected_counts(
    words_df: DataFrame, log_probabilities: np.ndarray, trie: Trie
) -> np.ndarray:
    broadcast_model = words_df.sparkSession.sparkContext.broadcast(
        (log_probabilities, trie)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, piece_trie = broadcast_model.value
        counts = np.zeros(weights.shape)
        for batch in split_batches(batches, "word", _LATTICE_CELLS_PER_BATCH):
            for language, rows in _split_by_language(batch):
                lattice = Lattice(rows["word"], piece_trie)
                word_counts = rows["count"].to_numpy()
                counts[:, language] += lattice.expected_counts(
                    weights[:, language], word_counts
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.flat[flat_indices]}
        )

    totals_df = (
        words_df.mapInArrow(run_e_step, "cell long, count double")
        .groupBy("cell")
        .sum("count")
    )
    flat_indices, values = (array.to_numpy() for array in totals_df.toArrow().columns)
    broadcast_model.destroy()
    return np.bincount(flat_indices, values, log_probabilities.size).reshape(
        log_probabilities.shape
    )


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    languages = batch["language"].to_numpy()
    for language in np.unique(languages):
        yield language, batch.filter(languages == language)


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return smoothed log probabilities; pieces unseen in training score equally in all languages."""
    per_language = counts / np.maximum(counts.sum(axis=0), 1e-9)
    pooled = per_language.sum(axis=1, keepdims=True) / max(per_language.shape[1], 1)
    interpolated = (
        1 - _POOLED_SHARE - _UNIFORM_SHARE
    ) * per_language + _POOLED_SHARE * pooled
    return np.log(interpolated + _UNIFORM_SHARE / len(counts)).astype(np.float32)
