"""Check that named outputs are fully replaced and persisted models are reused."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keystow.operators import classifier, tagger
from keystow.plans import audits, datasets, searches, text_analysis
from keystow.sources.id_summary import IdSummary
from keystow.sources.output import Output
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    read_table_rows,
)


@pytest.fixture
def small(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def current(spark, tmp_path):
    return lambda: Path(Output(spark, str(tmp_path)).current())


@pytest.mark.parametrize(
    "job",
    [
        datasets.parquet_declared_schema,
        datasets.parquet_nested_lists,
        datasets.document_json,
    ],
)
def test_rerun_fully_replaces_previous_output(spark, small, tmp_path, current, job):
    job(spark, str(small.with_name("sf0.01")), str(tmp_path))
    result_df = job(spark, str(small), str(tmp_path))
    assert_same_rows(result_df.toArrow(), run_sql(get_reference_sql(job), small))
    assert all(str(current()) in file for file in result_df.inputFiles())


def test_failed_run_keeps_previous_output_current(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    assert output.current() is None
    with output.replacing() as first_run_path:
        pass
    with pytest.raises(InterruptedError), output.replacing():
        raise InterruptedError
    assert output.current() == first_run_path


def test_parquet_files_declare_required_fields(spark, small, tmp_path, current):
    datasets.parquet_declared_schema(spark, str(small), str(tmp_path))
    for path in list_parquet_files(current() / "people"):
        assert [field.name for field in pq.read_schema(path) if not field.nullable] == [
            "age"
        ]
    quarantined_ids = pq.read_table(current() / "quarantine")["record_id"].to_pylist()
    updates = read_table_rows(small, "people_updates")
    assert sorted(quarantined_ids) == sorted(
        row["record_id"] for row in updates if row["age"] is None
    )

    datasets.parquet_nested_lists(spark, str(small), str(tmp_path))
    schemas = [
        str(pq.ParquetFile(path).schema) for path in list_parquet_files(current())
    ]
    assert schemas and not any("optional" in schema for schema in schemas)


def test_bulk_export_accounts_for_all_rows_and_defines_analyser(
    spark, small, tmp_path, current
):
    requests = datasets.bulk_export(spark, str(small), str(tmp_path)).collect()
    names = [row["name"] for row in read_table_rows(small, "people_updates")]
    exported_names = [
        json.loads(request.split("\n")[1])["doc"]["name"] for (request,) in requests
    ]
    assert sorted(exported_names) == sorted(set(filter(None, names)))
    assert (
        len(pq.read_table(current() / "quarantine"))
        == sum(not name for name in names)
        > 0
    )

    mapping, index_settings = (
        json.loads((current() / name).read_text())
        for name in ("_mapping.json", "_settings.json")
    )
    analyser = mapping["properties"]["name"]["fields"]["ngram"]["analyzer"]
    tokenizer = index_settings["analysis"]["analyzer"][analyser]["tokenizer"]
    expected = {"type": "ngram", "min_gram": 1, "max_gram": 2}
    assert index_settings["analysis"]["tokenizer"][tokenizer] == expected
    assert mapping["properties"]["birthday"]["type"] == "date"


@pytest.mark.parametrize(
    ("job", "learner", "step"),
    [
        (searches.intent_classifier, classifier, "train"),
        (searches.property_tagger, tagger, "train"),
        (audits.approx_key_exists, IdSummary, "build"),
    ],
)
def test_rerun_reuses_persisted_artifacts(
    spark, small, tmp_path, monkeypatch, job, learner, step
):
    first_run_rows = collect_sorted_rows(job(spark, str(small), str(tmp_path)))
    monkeypatch.setattr(learner, step, None)
    assert collect_sorted_rows(job(spark, str(small), str(tmp_path))) == first_run_rows


def test_pruned_dictionary_is_written_to_named_output(spark, small, tmp_path, current):
    result_df = text_analysis.dictionary_prune(spark, str(small), str(tmp_path))
    retained_df = result_df.filter("dropped_round IS NULL")
    assert collect_sorted_rows(pq.read_table(current())) == collect_sorted_rows(
        retained_df, "word"
    )
