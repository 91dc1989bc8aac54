"""Validate the output of each pipeline stage against that stage's input."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from keystow.session import run_concurrently
from tests.llm import plain
from tests.llm.corpus import write_tables
from tests.support import read_table_rows


@pytest.fixture(scope="module")
def stages(spark, corpus_dir):
    """Run the pipeline once and map each stage name to its input and output rows."""
    tables = []

    def capture_input(stage):
        def run(spark, docs, sf_dir):
            tables.append(docs.toArrow())
            return stage(spark, docs, sf_dir)

        return run

    original_stages = corpus_pipeline.STAGES
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in original_stages],
        )
        tables.append(corpus_pipeline.run(spark, str(corpus_dir)).toArrow())
    assert all(table.column_names == tables[0].column_names for table in tables[:-1])
    assert len(tables[0]) == len(read_table_rows(corpus_dir, "documents"))
    rows = [table.to_pylist() for table in tables]
    return {name: (rows[i], rows[i + 1]) for i, (name, _) in enumerate(original_stages)}


def whole(rows) -> Counter:
    return Counter(tuple(row.values()) for row in rows)


def assert_mix_matches_targets(input_rows, mixed_rows) -> None:
    targets = plain.compute_production_targets(input_rows)[1]
    word_counts = plain.compute_production_targets(mixed_rows)[0]
    assert all(
        abs(word_counts[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_quality_rules_drop_low_quality_documents_and_preserve_the_rest(stages):
    def passes_quality_rules(text):
        word_count, _, symbol_count, *_, failed = plain.compute_base_metrics(text)
        return not failed and 10 * symbol_count <= word_count and not text.isupper()

    input_rows, filtered_rows = stages["quality_rules"]
    assert whole(filtered_rows) == whole(
        doc for doc in input_rows if passes_quality_rules(doc["text"])
    )


def test_line_dedup_removes_boilerplate_and_updates_n_chars(stages):
    input_rows, cleaned_rows = stages["line_dedup"]
    docs_per_source = Counter(doc["source"] for doc in input_rows)
    doc_frequency = Counter(
        (doc["source"], line)
        for doc in input_rows
        for line in {*doc["text"].split("\n")}
    )

    def remove_boilerplate(doc):
        max_frequency = max(2, 0.02 * docs_per_source[doc["source"]])
        lines = [
            line
            for line in doc["text"].split("\n")
            if doc_frequency[doc["source"], line] <= max_frequency
        ]
        return doc | {"text": "\n".join(lines), "n_chars": len("\n".join(lines))}

    assert whole(cleaned_rows) == whole(map(remove_boilerplate, input_rows))


def test_near_dedup_keeps_one_document_per_group(stages):
    input_rows, deduped_rows = stages["simhash_near_dedup"]
    groups = set(plain.find_near_duplicate_groups([doc["text"] for doc in input_rows]))
    min_ids = [
        plain.min_non_null(input_rows[member]["doc_id"] for member in group)
        for group in groups
    ]
    assert Counter(doc["doc_id"] for doc in deduped_rows) == Counter(min_ids)
    assert whole(deduped_rows) <= whole(input_rows)
    assert len(deduped_rows) < len(input_rows) or not input_rows


def test_source_mixing_meets_per_source_targets(stages):
    input_rows, mixed_rows = stages["source_mixing"]
    assert_mix_matches_targets(input_rows, mixed_rows)
    for doc in mixed_rows:
        originals = [
            input_doc["text"]
            for input_doc in input_rows
            if input_doc["doc_id"] == doc["doc_id"]
        ]
        assert any(text.startswith(doc["text"]) for text in originals)
        assert doc["n_chars"] == len(doc["text"])
    assert max(whole(mixed_rows).values(), default=0) <= 2


def test_bpe_encodes_every_mixed_row(stages):
    input_rows, encoded_rows = stages["byte_level_bpe"]
    encode = plain.public_encoding().encode_ordinary
    assert Counter((row["doc_id"], *row["ids"]) for row in encoded_rows) == (
        Counter((doc["doc_id"], *encode(doc["text"])) for doc in input_rows)
    )


def test_downstream_stages_handle_unfiltered_input(spark, tmp_path):
    docs = spark.read.parquet(str(write_tables(tmp_path) / "documents.parquet"))
    input_rows = read_table_rows(tmp_path, "documents")

    def run_stage(stage):
        return stage(spark, docs, str(tmp_path)).toArrow().to_pylist()

    runs = (partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES[1:])
    cleaned_rows, deduped_rows, mixed_rows, encoded_rows = run_concurrently(
        spark, *runs
    )
    assert len(cleaned_rows) == len(encoded_rows) == len(input_rows)
    assert [doc["n_chars"] for doc in cleaned_rows if doc["text"] is None] == [None] * 3
    assert len(deduped_rows) == len(
        set(plain.find_near_duplicate_groups([doc["text"] for doc in input_rows]))
    )
    assert whole(deduped_rows) <= whole(input_rows)
    assert_mix_matches_targets(input_rows, mixed_rows)
