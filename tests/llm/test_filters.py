"""Tests for quality rules, boilerplate removal and licence scans. Junk texts are synthetic."""

import random
import re
import string
import unicodedata
from fractions import Fraction
from itertools import accumulate
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from keystow.llm import licenses, quality
from keystow.llm.expressions import lower_ascii
from keystow.llm.license_templates import Template
from keystow.llm.licenses import containment_join, scan_licenses
from keystow.llm.line_dedup import extract_host, remove_boilerplate
from tests.llm import plain
from tests.llm.corpus import generate_text
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_each_rule_sets_its_own_bit_and_policies_need_only_the_ledger(spark):
    words = generate_text(random.Random(0), 120).split()
    lines = [" ".join(words[start : start + 6]) for start in range(0, 120, 6)]
    texts = {
        "": "\n".join(lines),
        "few_words": lines[0],
        "repeated_words": " ".join(words * 2),
        "symbols": " # ".join(lines),
        "word_length": " ".join(word * 4 for word in words),
        "few_letters": " ".join(word + "1234" for word in words),
        "shouting": " ".join(words).upper(),
        "duplicate_lines": "\n".join(f"{line}\n{'x' * 30}" for line in lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "... \n".join(lines),
        "broken_encoding": "\N{REPLACEMENT CHARACTER} ".join(lines),
        "few_words,shouting": lines[0].upper(),
    }
    ledger_df = quality.quality_ledger(documents(spark, texts.values()))
    ledger_df = spark.createDataFrame(ledger_df.toArrow())
    assert collect_sorted_rows(
        quality.apply_policy(ledger_df), "doc_id", "failed_rules"
    ) == list(enumerate(texts))
    rejected_df = quality.apply_policy(ledger_df, quality.MINIMAL_POLICY).filter(
        "NOT kept"
    )
    assert collect_sorted_rows(rejected_df, "doc_id", "policy") == [
        (1, "1"),
        (2, "1"),
        (11, "1"),
    ]
    ablations = {
        rule: metrics
        for rule, *metrics in collect_sorted_rows(quality.rule_ablations(ledger_df))
    }
    assert ablations["shouting"] == [2, 1, 120, quality.RULE_BITS["few_words"], 0]
    assert ablations["repeated_words"] == [1, 1, 240, 0, 0]
    with pytest.raises(ValueError, match="unknown"):
        quality.Policy("3", ("no_such_rule",))


def test_repeated_ngram_counts_match_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab  \n", k=rng.randrange(80))) for _ in range(400)]
    actual = collect_sorted_rows(quality.quality_ledger(documents(spark, texts)))
    assert [row[1:6] for row in actual] == [
        plain.compute_base_metrics(text)[:5] for text in texts
    ]


def test_character_and_ellipsis_counts_match_reference(spark):
    def compute_expected_metrics(text):
        categories = [unicodedata.category(character) for character in text]
        lines = [line.rstrip(string.whitespace) for line in text.split("\n")]
        return (
            *plain.compute_base_metrics(text)[:3],
            sum(category[0] in "LM" for category in categories),
            categories.count("Lu"),
            sum(line.endswith(("...", "…")) for line in lines),
            text.count("\N{REPLACEMENT CHARACTER}"),
        )

    rng = random.Random(0)
    special_chars = "\u0301\ufffd\xa0\x1c\x85\0"
    alphabet = [*"aéZÄǅʰ字𠀀😀7#<.…", "...", *special_chars, *string.whitespace]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)]
    ledger_df = quality.quality_ledger(documents(spark, texts))
    columns = "n_words word_chars n_symbols n_letters n_capitals n_ellipsis_lines n_replacements"
    actual = collect_sorted_rows(ledger_df, "doc_id", *columns.split())
    assert [row[1:] for row in actual] == list(map(compute_expected_metrics, texts))


def test_quality_filter_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, data_root
):
    docs_df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = get_physical_plan(quality.filter_by_quality(docs_df))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("arrays_zip") == 1


def test_policy_decisions_match_quality_labels(spark, data_root):
    docs_df, labels_df = (
        spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    decisions_df = quality.apply_policy(quality.quality_ledger(docs_df)).filter(
        "n_words >= 50"
    )
    pairs = collect_sorted_rows(
        decisions_df.join(labels_df, "doc_id"), "kept", "quality"
    )
    assert pairs and all(is_kept == label for is_kept, label in pairs)


@pytest.mark.parametrize(
    "changes", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"]
)
def test_boilerplate_frequency_threshold_applies_per_host(spark, changes):
    footers = [" Menu\r\n\nMenu"] * 4 + ["Even"] * 3 + [""] * 3
    big_host_texts = [f"own {n}\n{footer}" for n, footer in enumerate(footers)]
    rows = [
        (f"https://reader@Big.example:8080/{n}", text)
        for n, text in enumerate(big_host_texts)
    ]
    rows += [("http://small.example/?q=//big.example", "Menu")] * 2 + [
        ("no host", "Same")
    ] * 3
    pages_df = spark.createDataFrame([*rows, (None, None)], "url string, text string")
    with settings(spark, changes):
        cleaned = collect_sorted_rows(
            remove_boilerplate(pages_df, extract_host(col("url")), 0.3, counted=True)
        )
    assert [row[1:] for row in cleaned] == [
        *[("Menu", 1, 0)] * 2,
        *[(f"own {n}\n", 4, 2) for n in range(4)],
        *[(text, 2, 0) for text in big_host_texts[4:]],
        *[("", 1, 1)] * 3,
        (None, 0, 0),
    ]


def test_removes_large_number_of_boilerplate_lines(spark):
    boilerplate = "\n".join(map(str, range(50_000)))
    pages_df = documents(spark, [f"{boilerplate}\nown {n}" for n in range(3)])
    assert collect_sorted_rows(remove_boilerplate(pages_df, lit("site"))) == [
        (n, f"own {n}") for n in range(3)
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_containment_join_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(threshold)
    template_tokens = [
        set(rng.sample("abcdefghijklmnop", rng.randint(1, 10))) for _ in range(12)
    ]
    vocabulary = sorted(set().union(*template_tokens))
    weights = range(1, len(vocabulary) + 1)
    blocks = [
        set(rng.choices(vocabulary, weights, k=rng.randrange(25))) for _ in range(300)
    ]
    rows = [(block_id, list(block)) for block_id, block in enumerate(blocks)]
    joined_df = containment_join(
        spark.createDataFrame(rows, "block int, tokens array<string>"),
        [Template("label", "family", " ".join(words)) for words in template_tokens],
        float(threshold),
    )
    assert collect_sorted_rows(joined_df, "block", "template", "overlap") == [
        (block_id, template_id, len(block & words))
        for block_id, block in enumerate(blocks)
        for template_id, words in enumerate(template_tokens)
        if len(block & words) >= Fraction(threshold) * len(words)
    ]


def test_detects_reworded_and_wrapped_notices_with_offsets(spark):
    texts = [
        "Two words.\n\n # This library is free software; you may redistribute it and/or\n"
        " # modify it under the terms of the GNU Lesser General Public\n"
        " # License as published by the Free Software Foundation.\nAll rights reserved.",
        "Licensed under CC BY-NC 4.0.",
        "Released under the BSD license.\nAll is well. Rights are not.\nSeats are reserved.",
    ]
    scanned_df = scan_licenses(documents(spark, texts))
    assert not re.search("Python|Arrow", get_physical_plan(scanned_df))
    actual = sorted(scanned_df.collect())
    labels = [row.labels for row in actual]
    assert labels == [["all-rights-reserved", "lgpl"], ["cc-by", "cc-by-nc"], []]
    assert [notice[:3] for notice in actual[0].notices] == (
        [(2, 30, "lgpl"), (32, 3, "all-rights-reserved")]
    )
    assert 0.9 <= actual[0].notices[0].containment < 1


def test_license_scan_scales_linearly_with_blocks_and_mentions(spark):
    text = "cc by.\n" * 100_000 + "All rights reserved"
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert (len(row.mentions), row.mentions[-1].word) == (100_000, 199_998)
    assert [notice.word for notice in row.notices] == [200_000]


def test_license_scan_flattens_words_only_for_candidate_documents(spark, monkeypatch):
    materialize_spy = Mock(wraps=licenses.materialize)
    monkeypatch.setattr(licenses, "materialize", materialize_spy)
    scan_licenses(documents(spark, ["Some text"]))
    plan = get_physical_plan(materialize_spy.call_args.args[0])
    assert re.search(
        r"CASE WHEN \(*array_contains.* THEN flatten\(split#\d+\) END AS words#", plan
    )
    assert plan.count("split(") == plan.count("regexp_extract_all(") == 1
    assert plan.count("translate(") == plan.count("ELSE translate(")


def test_only_ascii_letters_are_lowercased(spark):
    texts = [
        "",
        "MIT License",
        "ÉCOLE Σ İ \N{KELVIN SIGN} 𐐀 AZ",
        "".join(map(chr, range(128))),
    ]
    lowercased_df = documents(spark, [*texts, None]).select(
        "doc_id", lower_ascii(col("text"))
    )
    assert collect_sorted_rows(lowercased_df) == list(
        enumerate([*map(plain.lower_ascii, texts), None])
    )


def test_license_scan_splits_words_on_non_alphanumeric_ascii(spark):
    texts = [
        f"MIT{chr(code_point)}License" for code_point in [*range(256), 0x212A, 0x1F600]
    ]
    words_per_doc = list(map(plain.license_words, texts))
    assert collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "n_words", "labels"
    ) == [
        (doc_id, len(words), ["mit"] if len(words) == 2 else [])
        for doc_id, words in enumerate(words_per_doc)
    ]


def test_notice_offsets_are_correct_for_any_block_count(spark):
    blocks = [
        f"All rights reserved{' so' * n}." if n % 3 else "..." for n in range(1, 35)
    ]
    texts = ["\n".join(blocks[:count]) for count in range(len(blocks) + 1)]
    sizes = [len(plain.license_words(block)) for block in blocks]
    spans = list(zip(accumulate(sizes, initial=0), sizes))
    for count, notices in collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "notices"
    ):
        assert [notice[:2] for notice in notices] == [
            span for span in spans[:count] if span[1]
        ]


def test_phrases_match_independently_of_templates_and_may_overlap_or_span_blocks(spark):
    docs_df = documents(
        spark, ["La la.\nLA Été libre", "été libre", "libre Été", "WTFPL"]
    )
    phrases = {"la la": "la", "Été Libre": "ete", "wtfpl": "wtfpl"}
    assert collect_sorted_rows(
        scan_licenses(docs_df, phrases=phrases), "doc_id", "mentions"
    ) == [
        (0, [(0, "la"), (1, "la"), (3, "ete")]),
        (1, []),
        (2, []),
        (3, [(0, "wtfpl")]),
    ]
    assert (
        collect_sorted_rows(scan_licenses(docs_df, phrases={}), "mentions")
        == [([],)] * 4
    )


def test_license_scan_preserves_null_empty_duplicate_and_malformed_rows(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    rows = [
        (1, b"CC BY"),
        (1, b"CC BY"),
        (1, b""),
        (2, None),
        (None, b"\x80 MIT License A\xffB"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary")
    assert collect_sorted_rows(
        scan_licenses(docs_df), "doc_id", "n_words", "mentions", "score"
    ) == [
        (1, 0, [], 0),
        *[(1, 2, [(0, "cc-by")], 1)] * 2,
        (2, 0, [], 0),
        (None, 4, [(1, "mit")], 1),
    ]
    assert scan_licenses(docs_df.limit(0)).isEmpty()
