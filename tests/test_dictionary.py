import math
import random
from collections import Counter
from itertools import accumulate, count, pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_max, lit, repeat, size

from keystow.operators import matching, segmenter, vocabulary
from keystow.operators.dictionary import Dictionary
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    read_table_rows,
)

ALPHABET = "ab𠅂\0"
WORDS = st.text(ALPHABET, min_size=1, max_size=4)
WORD_FREQUENCIES = st.dictionaries(WORDS, st.integers(1, 9), max_size=8)
TEXT_LISTS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=5)
fast_settings = hypothesis_settings(database=None, deadline=None, max_examples=200)


def find_all_matches(text, words):
    matches = (
        (word, pos)
        for pos in range(len(text))
        for word in words
        if text.startswith(word, pos)
    )
    return sorted(matches, key=lambda match: (match[1], len(match[0])))


def find_longest_matches(text, words, max_word_length=50):
    matches, pos = [], 0
    while pos < len(text):
        candidates = (
            text[pos : pos + length] for length in range(max_word_length, 0, -1)
        )
        word = next((candidate for candidate in candidates if candidate in words), None)
        if word:
            matches.append((word, pos))
        pos += len(word or "?")
    return matches


def to_term_position_pairs(segments):
    return list(zip(segments["terms"], segments["positions"]))


def segment_texts(texts, words, rule):
    trie = matching.build_trie(words.items())
    segmented = matching.segment_with_trie(pa.array(texts), trie, {"picked": rule})
    return [to_term_position_pairs(row["picked"]) for row in segmented.tolist()]


def create_dictionary(spark, words, **options):
    return Dictionary(
        spark.createDataFrame([(word,) for word in words], "word string"), **options
    )


@fast_settings
@given(TEXT_LISTS, WORD_FREQUENCIES)
def test_matching_rules_agree_with_brute_force(texts, words):
    assert segment_texts(texts, words, matching.every_match) == [
        find_all_matches(t, words) for t in texts
    ]
    expected = [find_longest_matches(text, words) for text in texts]
    assert segment_texts(texts, words, matching.longest_matches) == expected
    for spans, expected_matches in zip(
        segment_texts(texts, words, matching.matched_stretches), expected
    ):
        span_matches = [
            (w, start + pos)
            for s, start in spans
            for w, pos in find_longest_matches(s, words)
        ]
        assert span_matches == expected_matches


@fast_settings
@given(TEXT_LISTS, WORD_FREQUENCIES)
def test_max_weight_segmentation_is_lossless_and_optimal(texts, words):
    def compute_max_weight(text):
        weights = [
            words[word] + compute_max_weight(text[len(word) :])
            for word in words
            if text.startswith(word)
        ]
        return max([compute_max_weight(text[1:]), *weights]) if text else 0

    for text, segments in zip(
        texts, segment_texts(texts, words, matching.heaviest_cover)
    ):
        assert "".join(term for term, _ in segments) == text
        assert sum(words.get(term, 0) for term, _ in segments) == compute_max_weight(
            text
        )


@pytest.mark.parametrize("fits", [True, False], ids=["broadcast", "joined"])
def test_broadcast_and_join_strategies_find_same_matches(spark, fits):
    rng = random.Random(1)

    def random_text(max_length):
        return "".join(rng.choices("ab𠅂\n", k=rng.randint(1, max_length)))

    words = {"a", random_text(2) * 20, *(random_text(5) for _ in range(25))}
    texts = [
        None,
        "",
        "a",
        "c" * 31 + max(words, key=len),
        *(random_text(150) for _ in range(20)),
    ]
    texts += [texts[-1]] * 20
    dictionary = create_dictionary(
        spark, [None, "", *words, *words], broadcast_characters=fits * 1000
    )
    with settings(spark, NO_BROADCAST_CONF):
        segmented_df = dictionary.segment(
            spark.createDataFrame(enumerate(texts), "doc int, text string"),
            "text",
            found=matching.every_match,
            taken=matching.longest_matches,
        )
        rows = segmented_df.collect()
        assert ("Join" not in get_physical_plan(segmented_df)) == fits
    assert len(rows) == len(texts)
    for row in rows:
        assert to_term_position_pairs(row.found) == find_all_matches(
            row.text or "", words
        )
        assert to_term_position_pairs(row.taken) == find_longest_matches(
            row.text or "", words
        )


def test_long_text_is_segmented_without_truncation(spark):
    texts_df = spark.range(0, 3, 1, 1).select(
        repeat(lit("数据分析"), 200_000).alias("text")
    )
    dictionary = create_dictionary(spark, ["数据", "据分", "分析"])
    segmented_df = dictionary.segment(texts_df, "text", taken=matching.longest_matches)
    stats_df = segmented_df.select(size("taken.terms"), array_max("taken.positions"))
    assert collect_sorted_rows(stats_df) == [(400_000, 799_998)] * 3


def reference_prune_words(texts, words, least):
    results = []
    max_word_length = max(map(len, words), default=1)
    for iteration in count(1):
        match_counts = Counter(
            word
            for text in texts
            for word, _ in find_longest_matches(text, words, max_word_length)
        )
        dropped = {word for word in words if match_counts[word] < least}
        if not dropped:
            return sorted(
                results + [(word, None, match_counts[word]) for word in words]
            )
        results += [(word, iteration, match_counts[word]) for word in dropped]
        words = words - dropped


def test_pruning_one_word_can_push_another_below_threshold(spark):
    texts = ["abcd", "cd", "bc", "bc"]
    words = {"ab", "bc", "cd", "zz"}
    documents_df = spark.createDataFrame(enumerate(texts), "doc int, text string")
    results = collect_sorted_rows(
        vocabulary.prune_dictionary(
            documents_df, create_dictionary(spark, words), least_taken=2
        )
    )
    assert results == [("ab", 1, 1), ("bc", None, 3), ("cd", 2, 1), ("zz", 1, 0)]


def descriptions(data_dir):
    return {
        row["record_id"]: row["description"] or ""
        for row in read_table_rows(data_dir, "people")
    }


@pytest.mark.job("dictionary_prune")
def test_pruning_matches_full_resegmentation(result, data_dir):
    texts = list(descriptions(data_dir).values())
    words = {row["word"] for row in read_table_rows(data_dir, "lexicon") if row["word"]}
    expected = reference_prune_words(
        texts, words, least=max(2, math.ceil(len(texts) / 10_000))
    )
    assert collect_sorted_rows(result) == expected


@pytest.mark.job("learned_segmentation")
def test_learned_segmentation_preserves_non_whitespace_text(result, data_dir):
    whitespace = regex.compile(r"\p{White_Space}")
    expected = [
        (doc, whitespace.sub("", text)) for doc, text in descriptions(data_dir).items()
    ]
    assert [
        (doc, "".join(terms)) for doc, terms in collect_sorted_rows(result)
    ] == sorted(expected)


def test_learned_segmenter_outperforms_longest_match_on_held_out_text(spark):
    rng = random.Random(1)
    alphabet = [chr(0x4E00 + offset) for offset in range(120)]
    lengths = (rng.choice([1, 2, 2, 2, 3, 4]) for _ in range(400))
    words = list(
        dict.fromkeys("".join(rng.choices(alphabet, k=length)) for length in lengths)
    )
    weights = [1 / (rank + 10) for rank in range(len(words))]
    sentences = [rng.choices(words, weights, k=12) for _ in range(2500)]
    # Simulate a noisy dictionary: omit every fifth word and add many spurious entries.
    dictionary_words = {word for rank, word in enumerate(words) if rank % 5}
    dictionary_words |= {"".join(rng.choices(alphabet, k=2)) for _ in range(1500)}

    texts = [(doc, "".join(sentence)) for doc, sentence in enumerate(sentences)]
    train_df = spark.createDataFrame(texts[300:], ["doc", "text"])
    held_out_df = spark.createDataFrame(texts[:300], ["doc", "text"])
    model = segmenter.train_word_model(
        train_df, create_dictionary(spark, dictionary_words)
    )

    def to_spans(terms_by_doc):
        return {
            (doc, *span)
            for doc, terms in terms_by_doc
            for span in pairwise(accumulate(map(len, terms), initial=0))
        }

    def f1_score(predicted_spans):
        return (
            2
            * len(predicted_spans & true_spans)
            / (len(predicted_spans) + len(true_spans))
        )

    true_spans = to_spans(enumerate(sentences[:300]))
    learned_f1 = f1_score(to_spans(segmenter.segment(held_out_df, model).collect()))
    greedy_matches = [
        (doc, *match)
        for doc, text in texts[:300]
        for match in find_longest_matches(text, dictionary_words)
    ]
    greedy_f1 = f1_score(
        {(doc, pos, pos + len(word)) for doc, word, pos in greedy_matches}
    )
    assert learned_f1 > 0.9
    assert learned_f1 > greedy_f1 + 0.1
