"""Export documents or cells for loading into a server. Each export returns its output directory.

An export is written to a subdirectory of its path; see ``Output``. A path that already contains an
export is rejected unless ``replace`` is set.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from keystow.errors import LoadRefused
from keystow.operators.analysis import Analysers, analysis_settings
from keystow.operators.cells import cell_bytes
from keystow.operators.documents import to_bulk_requests
from keystow.operators.mappings import declared_mappings
from keystow.sources.cell_table import CellTable
from keystow.sources.files import Folder
from keystow.sources.output import Output
from keystow.sources.search_index import SearchIndex, resolve_strategy


def export_documents(
    documents: DataFrame,
    index_name: str,
    path: str | None,
    strategy: str | None = None,
    analysers: Analysers | None = None,
    rejected_df: DataFrame | None = None,
    replace: bool = False,
) -> str:
    """Write bulk ``requests``, and ``_settings.json`` and ``_mapping.json`` to send before them.

    Any ``rejected`` rows are kept beside them, in ``quarantine``.
    """
    spark = documents.sparkSession
    analysers = analysers or {}
    requests = to_bulk_requests(documents, index_name, resolve_strategy(strategy))
    metadata_files = {
        "_settings.json": analysis_settings(analysers),
        "_mapping.json": {"properties": declared_mappings(documents.schema, analysers)},
    }
    with _prepare_output(spark, path, replace).replacing() as folder:
        requests.write.text(f"{folder}/requests")
        if rejected_df is not None:
            rejected_df.write.parquet(f"{folder}/quarantine")
        for name, body in metadata_files.items():
            Folder(spark, folder).create_text(
                name, json.dumps(body, indent=1, ensure_ascii=False)
            )
    return folder


def export_index(
    index: SearchIndex, path: str, strategy: str | None = None, replace: bool = False
) -> str:
    """Export an index's current documents and analysers using ``export_documents``."""
    documents = index.documents()
    analysers = index.analysers()
    return export_documents(
        documents, index.name, path, strategy, analysers, replace=replace
    )


def export_cells(table: CellTable, path: str, replace: bool = False) -> str:
    """Write the current cells as Parquet, with key, family, qualifier and value as bytes."""
    with _prepare_output(table.spark, path, replace).replacing() as folder:
        cell_bytes(table.cells()).write.parquet(folder)
    return folder


def _prepare_output(spark: SparkSession, path: str | None, replace: bool) -> Output:
    output = Output(spark, path, "export")
    if output.current() and not replace:
        raise LoadRefused(f"{path} already holds an export; ask for it to be replaced")
    return output
