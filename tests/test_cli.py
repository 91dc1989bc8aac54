import json
from pathlib import Path

import pytest

from keystow import CellTable, SearchIndex
from keystow.cli import main


@pytest.fixture
def source(people, tmp_path):
    people.write.parquet(str(tmp_path / "input"))
    return str(tmp_path / "input")


def test_index_and_compact_commands(spark, source, tmp_path, capsys):
    target_args = ["--root", str(tmp_path), "--name", "People"]
    load_args = [
        "index",
        source,
        *target_args,
        "--analysers",
        "name:ngram",
        "--delivery",
        "export:1",
    ]
    assert main(load_args) == main(load_args) == 0
    rows_written = [
        json.loads(line)["rows_written"]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert rows_written == [{"documents": 5, "quarantine": 0, "terms": 20}, {}]

    assert main(["compact", "index", *target_args]) == 0
    index = SearchIndex(spark, str(tmp_path), "people")
    assert capsys.readouterr().out.split() == index.unused_folders() != []
    assert index.documents().count() == 5
    assert "ngram" in index.mappings()["name"]["fields"]


def test_cells_command_requires_declared_column_family(spark, source, tmp_path, capsys):
    target_args = ["--root", str(tmp_path), "--name", "people"]
    assert main(["create-table", "a,b", *target_args]) == 0
    assert main(["cells", source, *target_args, "--row-key", "name"]) == 2
    assert "declares the families" in capsys.readouterr().err
    assert (
        main(["cells", source, *target_args, "--row-key", "name", "--family", "b"]) == 0
    )
    assert CellTable(spark, str(tmp_path), "people").cells().count() == 16


def test_export_commands(spark, source, tmp_path, capsys):
    def run_export(*args) -> Path:
        assert main(["export", *args]) == 0
        return Path(capsys.readouterr().out.splitlines()[-1])

    target_args = ["--root", str(tmp_path), "--name"]
    bulk_args = ["index", str(tmp_path / "bulk"), *target_args, "docs"]
    assert main(["export", *bulk_args]) == 2
    main(
        [
            "index",
            source,
            *target_args,
            "docs",
            "--key",
            "name",
            "--analysers",
            "name:ngram",
        ]
    )
    run_export(*bulk_args)
    assert main(["export", *bulk_args]) == 2
    export_dir = run_export(*bulk_args, "--strategy", "skip", "--replace")
    lines = [
        json.loads(line)
        for (line,) in spark.read.text(str(export_dir / "requests")).collect()
    ]
    assert [line["create"]["_id"] for line in lines[::2]] == [
        line["name"] for line in lines[1::2]
    ]
    assert len(lines) == 8
    mapping = json.loads((export_dir / "_mapping.json").read_text())
    assert mapping["properties"]["decimal"] == {"type": "double"}
    assert (
        "ngram"
        in json.loads((export_dir / "_settings.json").read_text())["analysis"][
            "analyzer"
        ]
    )

    main(["cells", source, *target_args, "rows", "--row-key", "name"])
    export_dir = run_export("cells", str(tmp_path / "bytes"), *target_args, "rows")
    cells = spark.read.parquet(str(export_dir)).drop("written_at").collect()
    assert ("甲".encode(), b"uc", b"age", b"31") in cells


def test_schema_jobs_and_run_commands(spark, source, data_root, tmp_path, capsys):
    assert main(["schema", source]) == main(["jobs"]) == 0
    stdout = capsys.readouterr().out
    assert "decimal(38,18)" in stdout
    assert "load_index_skip" in stdout

    output_path = str(tmp_path / "dates")
    assert (
        main(
            ["run", "parse_dates", str(data_root / "sf0.001"), "--output", output_path]
        )
        == 0
    )
    assert "date_form" in spark.read.parquet(output_path).columns

    store_args = [str(data_root / "sf0.001"), "--store", str(tmp_path / "json")]
    assert (
        main(["run", "parse_dates", *store_args]),
        main(["run", "document_json", *store_args]),
    ) == (2, 0)
    assert list(tmp_path.glob("json/run-*/*.txt"))
