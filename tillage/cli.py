"""Command-line interface: ``python -m tillage list | run | refresh | extract | export``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillage.jobs import all_jobs
from tillage.plans.extract import extract
from tillage.plans.refresh import export_gold, refresh
from tillage.session import build_session
from tillage.sources.csv_exports import CsvFolder
from tillage.sources.database import Database, OperationalDatabases
from tillage.sources.folder import Source, SourceFolder
from tillage.sources.lake import Lake


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, function in all_jobs().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return
    if options.command == "run":
        job_params = inspect.signature(all_jobs()[options.job]).parameters
        for name in ("lake", "every"):
            if getattr(options, name) and name not in job_params:
                parser.error(f"{options.job} does not take --{name}")
        settable = {
            name: param
            for name, param in list(job_params.items())[2:]
            if name not in ("lake", "every")
        }
        if unknown := dict(options.set).keys() - settable.keys():
            parser.error(f"{options.job} has no parameter {', '.join(sorted(unknown))}")
        options.set = {
            name: int(text) if settable[name].annotation == "int" else text
            for name, text in options.set
        }

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    result = _run_command(spark, options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = (
        Lake(spark, options.lake, options.database, dict(options.layer))
        if options.lake
        else None
    )
    if options.command == "run":
        job_kwargs = {
            name: value
            for name, value in (("lake", lake), ("every", options.every))
            if value
        }
        return all_jobs()[options.job](
            spark, options.source, **job_kwargs, **options.set
        )
    if options.command == "export":
        return export_gold(lake, Database.from_environment("SERVING"))
    return {"refresh": refresh, "extract": extract}[options.command](
        _source(spark, options), lake
    )


def _source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.jdbc:
        return OperationalDatabases.from_environment(spark)
    return (
        CsvFolder(spark, options.csv)
        if options.csv
        else SourceFolder(spark, options.source)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    key_value_kwargs = {"action": "append", "type": _parse_key_value, "default": []}
    common.add_argument(
        "--database",
        default=Lake.database,
        help="catalog database for published tables",
    )
    common.add_argument(
        "--layer",
        metavar="LAYER=DIR",
        help="keep one layer outside the lake folder",
        **key_value_kwargs,
    )
    common.add_argument(
        "--output", metavar="DIR", help="write the result to this new Parquet folder"
    )
    common.add_argument(
        "--master", help="Spark master, unless the environment names one"
    )
    common.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **key_value_kwargs
    )

    parser = argparse.ArgumentParser(
        prog="tillage", description="Prize-draw and stock analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show all jobs")

    run = commands.add_parser("run", parents=[common], help="run one job")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument(
        "--source",
        metavar="DIR",
        required=True,
        help="folder of <table>.parquet sources",
    )
    run.add_argument(
        "--lake",
        metavar="DIR",
        help="where the job keeps its tables; by default a new scratch folder",
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, for example '5 minutes'",
    )
    run.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the job, such as zone=East or top=3",
        **key_value_kwargs,
    )

    for name, help_text in (
        ("refresh", "rebuild and publish all layers"),
        ("extract", "land the sources in bronze"),
    ):
        command = commands.add_parser(name, parents=[common], help=help_text)
        command.add_argument(
            "--lake", metavar="DIR", required=True, help="root folder of the layers"
        )
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--source", metavar="DIR", help="read <table>.parquet from this folder"
        )
        source_group.add_argument(
            "--csv", metavar="DIR", help="read <table>.csv from this folder"
        )
        source_group.add_argument(
            "--jdbc",
            action="store_true",
            help="read the databases named by TILLAGE_*DB_URL",
        )

    export = commands.add_parser(
        "export", parents=[common], help="copy gold to TILLAGE_SERVING_DB_URL"
    )
    export.add_argument(
        "--lake", metavar="DIR", required=True, help="root folder of the layers"
    )
    return parser
