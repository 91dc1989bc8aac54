"""A versioned output directory in which each job run supersedes the previous one."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from keystow.sources.files import Folder
from keystow.workspace import new_folder_path

_COMPLETION_MARKER = "_finished"


class Output:
    """Job output stored at ``path``, or by default in a new subdirectory of the shared workspace.

    Each run writes to its own subdirectory and becomes current only on completion. Unlike with
    overwriting in place, a failed run leaves the previous output intact, and a mistyped path causes
    no data loss. Earlier runs stay on disk for a retention job to remove.
    """

    def __init__(self, spark: SparkSession, path: str | None, label: str = "output"):
        self.folder = Folder(spark, path or new_folder_path(spark, label))

    def current(self) -> str | None:
        """Return the directory of the latest completed run, if any."""
        run_id = self.folder.last_name(f"{_COMPLETION_MARKER}/run-*")
        return run_id and f"{self.folder.path}/{run_id}"

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new run directory to write to, and mark it current if the block succeeds."""
        last_run_id = self.folder.last_name(f"{_COMPLETION_MARKER}/run-*") or "run-0"
        run_id = f"run-{int(last_run_id.split('-')[1]) + 1:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder.path}/{run_id}"
        self.folder.create_folder(f"{_COMPLETION_MARKER}/{run_id}")
