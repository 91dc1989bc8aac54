"""Command-line interface: ``python -m keystow COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keystow import loaders
from keystow.errors import LoadRefused
from keystow.plans.catalogue import get_all_jobs
from keystow.session import get_session
from keystow.sources import exports, footers
from keystow.sources.cell_table import CellTable
from keystow.sources.parquet import read_parquet
from keystow.sources.search_index import SearchIndex
from keystow.sources.target import Delivery

_TARGET_CLASSES = {"index": SearchIndex, "cells": CellTable}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 if a load was refused."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_all_jobs().items():
            print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("keystow").setLevel(logging.INFO)
    try:
        args.action(get_session(args.master), args)
    except LoadRefused as exc:
        print(f"refused: {exc}", file=sys.stderr)
        return 2
    return 0


def _load_index(spark: SparkSession, args: argparse.Namespace) -> None:
    prev_snapshot = SearchIndex(spark, args.root, args.name).snapshot()
    index = loaders.load_index(
        spark,
        args.input,
        args.root,
        args.name,
        key=args.key,
        analysers=args.analysers,
        strategy=args.strategy,
        recreate=args.recreate,
        delivery=args.delivery,
        order_by=args.order_by,
        version=args.version,
        dictionary=read_parquet(spark, args.dictionary) if args.dictionary else None,
        safe_ids=args.safe_ids,
        keep_null_dates=args.keep_null_dates,
        date_suffix=args.date_suffix,
        searchable=args.searchable,
    )
    print(
        json.dumps(
            {
                "index": index.name,
                "rows_written": index.rows_written_since(prev_snapshot),
            }
        )
    )


def _load_cells(spark: SparkSession, args: argparse.Namespace) -> None:
    prev_snapshot = CellTable(spark, args.root, args.name).snapshot()
    table = loaders.load_cells(
        spark,
        args.input,
        args.root,
        args.name,
        row_key=args.row_key,
        family=args.family,
        order_by=args.order_by,
        version=args.version,
        delivery=args.delivery,
    )
    print(
        json.dumps(
            {
                "table": table.name,
                "rows_written": table.rows_written_since(prev_snapshot),
            }
        )
    )


def _create_table(spark: SparkSession, args: argparse.Namespace) -> None:
    CellTable(spark, args.root, args.name).create(args.families)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    target = _get_existing_target(spark, args)
    target.compact()
    print("\n".join(target.unused_folders()))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    target = _get_existing_target(spark, args)
    if isinstance(target, SearchIndex):
        print(exports.export_index(target, args.output, args.strategy, args.replace))
    else:
        print(exports.export_cells(target, args.output, args.replace))


def _get_existing_target(
    spark: SparkSession, args: argparse.Namespace
) -> SearchIndex | CellTable:
    target = _TARGET_CLASSES[args.kind](spark, args.root, args.name)
    if not target.exists():
        raise LoadRefused(f"{target.folder.path} has never been loaded")
    return target


def _describe_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    leaf_columns = footers.aggregate_leaf_columns(
        footers.read_leaf_columns(spark, {path: path for path in args.paths})
    )
    _write_or_show(leaf_columns.orderBy("dataset", "column_no", "column_path"), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_all_jobs()[args.job]
    job_kwargs = {"output": args.store} if args.store else {}
    if job_kwargs and "output" not in inspect.signature(job).parameters:
        raise LoadRefused(f"the job {args.job} stores nothing under a name")
    _write_or_show(job(spark, args.data_dir, **job_kwargs), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def _delivery(text: str) -> Delivery:
    source, _, number = text.rpartition(":")
    if not (source and number.isdecimal()):
        raise argparse.ArgumentTypeError("expected SOURCE:NUMBER, such as crm:20240301")
    return Delivery(source, int(number))


def _build_parser() -> argparse.ArgumentParser:
    target_options = argparse.ArgumentParser(add_help=False)
    target_options.add_argument(
        "--root", required=True, help="folder that holds the targets"
    )
    target_options.add_argument(
        "--name", required=True, help="name of the index or table"
    )

    load_options = argparse.ArgumentParser(add_help=False, parents=[target_options])
    load_options.add_argument("input", help="Parquet file or folder")
    load_options.add_argument(
        "--order-by", help="columns by which the last row of a key is chosen"
    )
    load_options.add_argument(
        "--version", help="whole-number column that orders changes across loads"
    )
    load_options.add_argument(
        "--delivery", type=_delivery, help="SOURCE:NUMBER, loaded at most once"
    )

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="new folder for the whole result as Parquet"
    )
    output_options.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="keystow", description=sys.modules["keystow"].__doc__
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    index_parser = add_command(
        "index", _load_index, "load Parquet into a search index", load_options
    )
    index_parser.add_argument(
        "--key", help="comma-separated id columns; none means generated ids"
    )
    index_parser.add_argument("--strategy", help="replace (default), skip or upsert")
    index_parser.add_argument(
        "--analysers", help="comma-separated field:analyser pairs"
    )
    index_parser.add_argument(
        "--searchable", help="comma-separated fields to store in term order"
    )
    index_parser.add_argument("--dictionary", help="Parquet with a column 'word'")
    index_parser.add_argument(
        "--recreate", action="store_true", help="discard what the index holds"
    )
    index_parser.add_argument(
        "--safe-ids", action="store_true", help="composite ids that cannot collide"
    )
    index_parser.add_argument(
        "--keep-null-dates", action="store_true", help="null rather than the epoch"
    )
    index_parser.add_argument(
        "--date-suffix", action="store_true", help="read *__date columns as dates"
    )

    cells_parser = add_command(
        "cells", _load_cells, "load Parquet into a wide-column table", load_options
    )
    cells_parser.add_argument(
        "--row-key", required=True, help="column that gives the row key"
    )
    cells_parser.add_argument("--family", help="column family; none means uc")

    create_parser = add_command(
        "create-table", _create_table, "declare a wide-column table", target_options
    )
    create_parser.add_argument("families", help="comma-separated column families")

    compact_parser = add_command(
        "compact",
        _compact,
        "fold all loads into one; list unused folders",
        target_options,
    )
    compact_parser.add_argument("kind", choices=_TARGET_CLASSES)

    export_parser = add_command(
        "export", _export, "write a target in the form its server takes", target_options
    )
    export_parser.add_argument("kind", choices=_TARGET_CLASSES)
    export_parser.add_argument(
        "output", help="folder for the export; the subfolder written is printed"
    )
    export_parser.add_argument(
        "--replace", action="store_true", help="supersede an earlier export"
    )
    export_parser.add_argument(
        "--strategy", help="what a search server is to do with ids that it has"
    )

    schema_parser = add_command(
        "schema",
        _describe_schema,
        "report the leaf columns of Parquet datasets",
        output_options,
    )
    schema_parser.add_argument("paths", nargs="+", help="Parquet files or folders")

    run_parser = add_command("run", _run_job, "run a ready-made job", output_options)
    run_parser.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="see the command 'jobs'"
    )
    run_parser.add_argument("data_dir", help="folder of the job's tables")
    run_parser.add_argument(
        "--store", help="folder for the job's own files, such as a model or an export"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser
