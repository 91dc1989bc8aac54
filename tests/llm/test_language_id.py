import math
import random

import numpy as np
import pyarrow as pa
import pytest

from keystow.llm.language_id import fit_languages, predict_languages
from keystow.llm.piece_lattice import Lattice, build_trie
from tests.llm.corpus import generate_text
from tests.support import get_physical_plan, collect_sorted_rows

PIECES = [
    bytes([byte]) for byte in range(256)
] + "ab ba aba abab bbb é".encode().split()
WORDS = ["a", "abab", "babbbabaé", "éé", "xyz"]


def enumerate_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture
def probabilities():
    return np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=2).T


@pytest.fixture
def lattice():
    return Lattice(pa.array(["skipped", *WORDS])[1:], build_trie(PIECES))


def test_forward_algorithm_sums_all_segmentations(lattice, probabilities):
    segmentations_per_word = (enumerate_segmentations(word.encode()) for word in WORDS)
    likelihoods = [
        sum(probabilities[ids].prod(axis=0) for ids in segmentations)
        for segmentations in segmentations_per_word
    ]
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )


def test_expected_counts_weight_segmentations_by_posterior(lattice, probabilities):
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts):
        segmentations = list(enumerate_segmentations(word.encode()))
        weights = np.array([probabilities[ids, 0].prod() for ids in segmentations])
        for ids, posterior in zip(segmentations, weights / weights.sum()):
            np.add.at(expected, ids, count * posterior)
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), counts
    ) == pytest.approx(expected)


def test_long_word_does_not_underflow():
    lattice = Lattice(pa.array(["x" * 5000]), build_trie(PIECES))
    uniform = np.full((len(PIECES), 1), -math.log(len(PIECES)))
    assert lattice.log_likelihoods(uniform)[0, 0] == pytest.approx(5000 * uniform[0, 0])


def test_prediction_uses_full_text_after_training_on_sample(spark):
    rng = random.Random(0)
    rows = [(generate_text(rng, 30, lang), lang) for lang in ["aa"] * 200 + ["bb"] * 10]
    model = fit_languages(
        spark.createDataFrame(rows, "text string, lang string"), PIECES, 20
    )
    mixed_text = generate_text(rng, 500, "aa") + " " + generate_text(rng, 3000, "bb")
    texts = enumerate([mixed_text, generate_text(rng, 5, "aa").upper(), "42"])
    predictions_df = predict_languages(
        spark.createDataFrame(texts, ["doc_id", "text"]), model
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert collect_sorted_rows(predictions_df) == [
        (0, "bb", 1.0),
        (1, "aa", 1.0),
        (2, "und", 0.0),
    ]


def test_duplicates_do_not_skew_sample_or_priors(spark):
    rng = random.Random(0)
    rows = [(generate_text(rng, 30, lang), lang) for lang in ["aa", "bb"] * 10]
    baseline_model, duplicates_model = (
        fit_languages(
            spark.createDataFrame(examples, "text string, lang string"), PIECES, 20, 1
        )
        for examples in (rows, rows + rows[:1] * 5000)
    )
    assert duplicates_model.log_priors == pytest.approx(baseline_model.log_priors)
    assert duplicates_model.log_probabilities == pytest.approx(
        baseline_model.log_probabilities
    )


def test_ties_missing_labels_and_too_many_labels(spark):
    rows = [(1, "same text", "y"), (2, "same text", "x")]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    tied_model = fit_languages(docs_df, PIECES, iterations=1)
    assert collect_sorted_rows(predict_languages(docs_df, tied_model)) == [
        (1, "x", 0.5),
        (2, "x", 0.5),
    ]
    empty_model = fit_languages(docs_df.filter("false"), PIECES)
    assert (
        collect_sorted_rows(predict_languages(docs_df, empty_model), "lang_pred")
        == [("und",)] * 2
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(docs_df, PIECES, max_languages=1)
