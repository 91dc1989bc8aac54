"""Test every corpus job against a reference result on shared, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from keystow.llm import jobs
from keystow.llm.__main__ import main
from keystow.llm.license_templates import PHRASES
from tests.llm import plain
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_job,
    run_sql,
    get_reference_sql,
    read_table_rows,
)


@pytest.fixture(scope="module")
def result_of(spark, corpus_dir):
    with ThreadPoolExecutor(5) as pool:
        futures = {
            job: pool.submit(run_job, job, spark, corpus_dir) for job in jobs.JOBS
        }
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def docs(corpus_dir):
    return read_table_rows(corpus_dir, "documents")


def assert_rows(result, columns: str, expected) -> None:
    assert result.column_names[: len(columns.split())] == columns.split()
    assert Counter(collect_sorted_rows(result, *columns.split())) == Counter(expected)


@pytest.mark.parametrize("job", [jobs.boilerplate_removal, jobs.embedding_duplicates])
def test_jobs_match_reference_sql(job, result_of, corpus_dir):
    assert_same_rows(result_of(job), run_sql(get_reference_sql(job), corpus_dir))


def test_languages_are_predicted_for_held_out_documents(result_of, docs):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    actual = result_of(jobs.language_predictions).to_pylist()
    flags = [
        (row["doc_id"], row["held_out"], row["lang_pred"] != "und") for row in actual
    ]
    assert Counter(flags) == Counter(
        (
            doc["doc_id"],
            is_held_out(doc["doc_id"]),
            any(map(str.isalpha, doc["text"] or "")),
        )
        for doc in docs
    )
    assert {row["lang_pred"] for row in actual} <= {
        "und",
        *(doc["lang"] for doc in docs),
    } - {None}
    assert all(0 <= row["score"] <= 1 for row in actual)
    predictions = {(row["doc_id"], row["lang_pred"]) for row in actual}
    test_docs = [doc for doc in docs if is_held_out(doc["doc_id"]) and doc["lang"]]
    assert sum(
        (doc["doc_id"], doc["lang"]) in predictions for doc in test_docs
    ) >= 0.98 * len(test_docs)


def test_extracts_text_of_article_elements(result_of, corpus_dir):
    expected = [
        (
            page["page_id"],
            page["url"],
            text := plain.extract_article_text(page["html"]),
            len(text),
        )
        for page in read_table_rows(corpus_dir, "pages")
    ]
    assert_rows(result_of(jobs.page_texts), "page_id url text n_chars", expected)


def test_tokens_match_tiktoken_and_round_trip(result_of, docs):
    def compute_digests(text):
        token_ids = plain.public_encoding().encode_ordinary(text)
        contents = " ".join(map(str, token_ids)), text
        return len(token_ids), *(
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        )

    expected = [(doc["doc_id"], *compute_digests(doc["text"] or "")) for doc in docs]
    columns = "doc_id n_tokens ids_sha256 decoded_sha256"
    assert_rows(result_of(jobs.token_round_trip), columns, expected)


def test_shard_loads_match_greedy_scheduling(result_of, docs):
    result = result_of(jobs.balanced_shards)
    contents = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in contents
    ]
    assert_rows(result, "doc_id size text_crc32 law", expected)
    assert result["grown_shard"].null_count == len(docs)

    group_sizes = Counter()
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = [0] * 8
    for size, crc, shard, slot in collect_sorted_rows(
        result, "size", "text_crc32", "shard", "slot"
    ):
        group_sizes[size, crc] += size
        shards_by_group[size, crc].add(shard)
        slots_by_shard[shard].append(slot)
        loads[shard] += size
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert loads == plain.compute_shard_loads(list(group_sizes.values()), 8)


def test_license_scan_finds_every_phrase_occurrence(result_of, docs):
    def compute_phrase_metrics(text):
        words = plain.license_words(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        offset_bounds = min(starts, default=None), max(starts, default=None)
        return len(words), len(matches), *offset_bounds, ",".join(labels)

    result = result_of(jobs.license_scan)
    columns = "doc_id n_words n_base first_word last_word base_labels"
    assert_rows(
        result,
        columns,
        [(doc["doc_id"], *compute_phrase_metrics(doc["text"])) for doc in docs],
    )
    rights_reserved_ids = {
        doc["doc_id"] for doc in docs if "All rights reserved." in (doc["text"] or "")
    }
    for row in result.to_pylist():
        labels = [label for label in row["labels"].split(",") if label]
        assert labels == sorted({*labels, *filter(None, row["base_labels"].split(","))})
        assert ("all-rights-reserved" in labels) == (
            row["doc_id"] in rights_reserved_ids
        )
        assert 0.9 <= row["score"] <= 1 if labels else row["score"] == 0


def test_source_mix_meets_target_word_counts(result_of, docs):
    result = result_of(jobs.source_mix)
    sizes, targets = plain.compute_production_targets(docs)
    expected = [
        (d["doc_id"], len(plain.split_words(d["text"])), sizes[d["source"]])
        for d in docs
    ]
    assert_rows(result, "doc_id size source_size", expected)
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in result.to_pylist():
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
        truncated_docs[row["source"]] += row["taken"] not in (
            0,
            row["size"],
            2 * row["size"],
        )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_docs.values(), default=0) <= 1


def test_quality_metrics_and_policy_decisions(result_of, docs):
    result = result_of(jobs.quality_verdicts)
    columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    )
    assert_rows(
        result,
        columns,
        [(doc["doc_id"], *plain.compute_base_metrics(doc["text"])) for doc in docs],
    )
    failure_counts = Counter(result["failed_rules"].to_pylist())
    for row in result.to_pylist():
        assert row["kept"] == (not row["failed_rules"]) and not (
            row["kept"] and row["base_failed"]
        )
        failed_one_rule = row["failed_rules"] and "," not in row["failed_rules"]
        assert row["n_regained"] == (
            failure_counts[row["failed_rules"]] if failed_one_rule else None
        )


def test_simhash_groups_match_all_pairs_comparison(result_of, docs):
    groups = plain.find_near_duplicate_groups([doc["text"] for doc in docs])
    expected = [
        (
            doc["doc_id"],
            format(plain.simhash(doc["text"]), "016x"),
            plain.min_non_null(docs[member]["doc_id"] for member in group),
        )
        for doc, group in zip(docs, groups)
    ]
    assert_rows(
        result_of(jobs.simhash_duplicates), "doc_id fingerprint component_id", expected
    )


def test_cli_writes_job_output(spark, data_root, tmp_path):
    input_dir = data_root / "sf0.001"
    main(["token_round_trip", str(input_dir), str(tmp_path / "tokens.parquet")])
    assert len(read_table_rows(tmp_path, "tokens")) == len(
        read_table_rows(input_dir, "documents")
    )
