"""Command-line interface for the corpus jobs: ``python -m keystow.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from keystow.llm.jobs import JOBS
from keystow.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m keystow.llm")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(job.__name__, help=summary)
        subparser.add_argument("data_dir", help="folder of the job's tables")
        subparser.add_argument("output", help="new folder for the result")
        if "store" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--store", help="folder that keeps the model for later runs"
            )
        subparser.set_defaults(job=job, store=None)
    args = parser.parse_args(argv)
    job_kwargs = {"store": args.store} if args.store else {}
    args.job(get_session(args.master), args.data_dir, **job_kwargs).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
