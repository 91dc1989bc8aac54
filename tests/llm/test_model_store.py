import numpy as np
import pytest

from keystow.llm import jobs
from keystow.llm.__main__ import main
from keystow.llm.html_extraction import train_labeller
from keystow.llm.model_store import load_or_fit
from tests.support import collect_sorted_rows


def refuse_to_fit(*_):
    raise InterruptedError("stopped by the test")


def test_language_predictions_reuse_stored_model(
    spark, data_root, tmp_path, monkeypatch
):
    input_dir = str(data_root / "sf0.001")
    store_dir = f"{tmp_path}/models"
    output_dir = f"{tmp_path}/first"
    main(["language_predictions", input_dir, output_dir, "--store", store_dir])
    monkeypatch.setattr(jobs, "fit_languages", refuse_to_fit)
    rerun_df = jobs.language_predictions(spark, input_dir, store=store_dir)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        spark.read.parquet(output_dir)
    )


def test_page_extraction_reuses_stored_model(spark, data_root, tmp_path, monkeypatch):
    input_dir = str(data_root / "sf0.001")
    store_dir = str(tmp_path)
    monkeypatch.setattr(
        jobs, "fit_labeller", lambda pages: train_labeller([], 50, 20, 0)
    )
    first_run_rows = collect_sorted_rows(jobs.page_texts(spark, input_dir, store_dir))
    monkeypatch.setattr(jobs, "fit_labeller", refuse_to_fit)
    assert (
        collect_sorted_rows(jobs.page_texts(spark, input_dir, store_dir))
        == first_run_rows
    )
    assert any(text for _, _, text, _ in first_run_rows)


def test_failed_fit_stores_nothing_and_models_are_keyed_by_name(spark, tmp_path):
    def get_weights(name, fit):
        return load_or_fit(spark, str(tmp_path), name, fit)["weights"].tolist()

    with pytest.raises(InterruptedError):
        get_weights("one", refuse_to_fit)
    assert get_weights("one", lambda: {"weights": np.ones(2)}) == [1, 1]
    assert get_weights("other", lambda: {"weights": np.array([], str)}) == []
    assert (get_weights("one", refuse_to_fit), get_weights("other", refuse_to_fit)) == (
        [1, 1],
        [],
    )
