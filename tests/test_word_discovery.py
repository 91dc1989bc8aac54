"""Tests for word discovery from character n-gram statistics, using synthetic text."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest
import regex
from pyspark.sql.functions import spark_partition_id

from keystow.operators import vocabulary
from keystow.operators.dictionary import Dictionary
from keystow.plans import text_analysis
from keystow.workspace import checkpoint
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def run_word_discovery(spark, rows, known_words=(), **thresholds):
    documents_df = spark.createDataFrame(rows, "doc int, text string")
    words_df = spark.createDataFrame([(word,) for word in known_words], "word string")
    return vocabulary.discover_words(documents_df, Dictionary(words_df), **thresholds)


def reference_discover_words(
    rows, known_words, longest, least_count, least_cohesion, least_neighbours
):
    han_runs = [
        run for _, text in rows for run in regex.findall(r"\p{Han}+", text or "")
    ]
    counts = Counter(
        run[start : start + size]
        for run in han_runs
        for size in range(1, longest + 2)
        for start in range(len(run) - size + 1)
    )
    left_neighbours = Counter(ngram[1:] for ngram in counts)
    right_neighbours = Counter(ngram[:-1] for ngram in counts)
    total_chars = sum(map(len, han_runs))
    discovered_words = []
    for word, count in counts.items():
        if (
            1 < len(word) <= longest
            and count >= least_count
            and word not in known_words
        ):
            max_split_product = max(
                counts[word[:split]] * counts[word[split:]]
                for split in range(1, len(word))
            )
            cohesion = count * total_chars / max_split_product
            if (
                cohesion >= least_cohesion
                and min(left_neighbours[word], right_neighbours[word])
                >= least_neighbours
            ):
                discovered_words.append(
                    (
                        word,
                        count,
                        cohesion,
                        left_neighbours[word],
                        right_neighbours[word],
                    )
                )
    return sorted(discovered_words)


@pytest.mark.parametrize(
    ("longest", "changes"), [(1, {}), (4, NO_BROADCAST_CONF), (5, {})]
)
def test_discovered_words_match_reference_on_edge_cases(spark, longest, changes):
    rng = random.Random(1)
    han_chars = [chr(0x4E00 + offset) for offset in range(30)] + ["𠅂"]
    words = ["".join(rng.choices(han_chars, k=1 + i % 5)) for i in range(40)]
    rows = [
        (doc, "".join(rng.choices([*words, " ", "a", "\n"], k=9))) for doc in range(200)
    ]
    rows += [rows[0]] * 50 + [
        (None, words[3]),
        (1, None),
        (2, ""),
        (3, "no Han"),
        (4, "罕见"),
    ]
    known_words = [None, "", *words[:5], words[1]]
    thresholds = {
        "longest": longest,
        "least_count": 3,
        "least_cohesion": 8,
        "least_neighbours": 2,
    }
    expected = reference_discover_words(rows, known_words, **thresholds)
    assert {len(row[0]) for row in expected} == set(range(2, longest + 1))
    with settings(spark, changes):
        assert (
            collect_sorted_rows(
                run_word_discovery(spark, rows, known_words, **thresholds)
            )
            == expected
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, ""), (1, "no Han")]])
def test_returns_no_words_without_han_text(spark, rows):
    assert collect_sorted_rows(run_word_discovery(spark, rows)) == []


def test_neighbour_search_does_not_reshuffle_records(spark, data_root):
    plan = get_physical_plan(
        text_analysis.new_word_discovery(spark, str(data_root / "sf0.001"))
    )
    assert "hashpartitioning(record_id" not in plan


def test_shuffle_joins_exclude_single_characters_and_pruned_candidates(
    spark, monkeypatch
):
    join_spy = Mock(wraps=vocabulary.join_skewed)
    monkeypatch.setattr(vocabulary, "join_skewed", join_spy)
    # Every split of these n-grams has a cohesion of 4, so the first split prunes them.
    assert (
        collect_sorted_rows(
            run_word_discovery(spark, [(doc, "甲乙丙丁") for doc in range(5)])
        )
        == []
    )
    joined_words = [
        word
        for call in join_spy.mock_calls
        for (word,) in collect_sorted_rows(call.args[0], "word")
    ]
    assert sorted(joined_words) == sorted(["甲乙丙", "乙丙丁", "甲乙丙丁"])
    for call in join_spy.mock_calls:
        assert {len(ngram) for ngram, _ in collect_sorted_rows(call.args[1])} in (
            {2},
            {3},
        )


def test_checkpoint_preserves_partitioning(spark):
    df = spark.range(0, 100, 1, 20).withColumn("task", spark_partition_id())
    assert collect_sorted_rows(
        checkpoint(df).withColumn("task", spark_partition_id())
    ) == collect_sorted_rows(df)
