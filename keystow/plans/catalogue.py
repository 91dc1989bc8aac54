"""Job registry used by the CLI to look up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keystow.plans import (
    audits,
    cell_loads,
    datasets,
    document_steps,
    index_loads,
    searches,
    streams,
    text_analysis,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    index_loads,
    cell_loads,
    streams,
    datasets,
    document_steps,
    audits,
    text_analysis,
    searches,
)


def get_all_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
