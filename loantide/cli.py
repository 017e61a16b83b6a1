"""Command-line interface. Run ``python -m loantide``, or pass this package's ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loantide.errors import LoantideError
from loantide.plans.catalog import JOBS
from loantide.plans.forecast import read_forecast_history, get_forecaster_registry
from loantide.plans.intake import catalog_download
from loantide.plans.live import LIVE_REPORTS, build_live_report
from loantide.plans.month_end import STAGES, run_month_end
from loantide.session import build_session
from loantide.settings import Settings
from loantide.sources.filesystem import Location
from loantide.sources.warehouse import Warehouse, extract_warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loantide").setLevel(logging.INFO)
    try:
        result_df = options.execute(build_session(options.master), options)
    except LoantideError as error:
        print(f"loantide: {error}", file=sys.stderr)
        return 1
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)
    return 0


def _run_month_end(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_month_end(
        spark,
        options.input,
        options.output,
        options.as_of,
        options.settings,
        options.stop_after,
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    overrides = {"as_of": options.as_of, "output_dir": options.output}
    settings = replace(
        options.settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )
    return JOBS[options.job](spark, options.input, settings)


def _run_streaming_report(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    report = build_live_report(
        spark,
        options.report,
        options.input,
        replace(options.settings, output_dir=options.output),
    )
    if options.every:
        report.start(processingTime=options.every).awaitTermination()
    else:
        report.catch_up()
    return report.read()


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return extract_warehouse(
        spark, options.warehouse, options.into, options.first, options.last
    )


def _run_catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return catalog_download(
        spark, options.download, Settings(output_dir=options.output)
    )


def _list_models(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return get_forecaster_registry(Location(spark, options.output)).listing(
        options.settings.definition
    )


def _get_forecast_history(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return read_forecast_history(Location(spark, options.output))


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; leave unset under spark-submit"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    common_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )

    settings_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    settings_parser.add_argument(
        "--settings",
        type=_load_settings,
        default=Settings(),
        metavar="FILE",
        help="settings as TOML",
    )

    job_parser = argparse.ArgumentParser(add_help=False, parents=[settings_parser])
    job_parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="where the input tables are"
    )

    parser = argparse.ArgumentParser(
        prog="loantide", description="Retail credit-risk monitoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    month_end_parser = subparsers.add_parser(
        "month-end",
        parents=[job_parser],
        help="run or resume every stage up to the forecast",
    )
    month_end_parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where results are kept"
    )
    month_end_parser.add_argument(
        "--as-of",
        required=True,
        type=_parse_month,
        metavar="YYYY-MM",
        help="the last closed month",
    )
    month_end_parser.add_argument(
        "--stop-after",
        choices=STAGES,
        metavar="STAGE",
        help=f"one of: {', '.join(STAGES)}",
    )
    month_end_parser.set_defaults(execute=_run_month_end)

    run_parser = subparsers.add_parser("run", parents=[job_parser], help="run one job")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the jobs command"
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where results are kept; by default a new folder",
    )
    run_parser.add_argument(
        "--as-of", type=_parse_month, metavar="YYYY-MM", help="the last closed month"
    )
    run_parser.set_defaults(execute=_run_job)

    follow_parser = subparsers.add_parser(
        "follow",
        parents=[job_parser],
        help="fold newly added input files into a live report",
    )
    follow_parser.add_argument(
        "report",
        choices=LIVE_REPORTS,
        metavar="REPORT",
        help=f"one of: {', '.join(LIVE_REPORTS)}",
    )
    follow_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the report and its progress are kept",
    )
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching, as in '1 hour'; by default catch up and stop",
    )
    follow_parser.set_defaults(execute=_run_streaming_report)

    extract_parser = subparsers.add_parser(
        "extract",
        parents=[common_parser],
        help="pull a range of months out of the database",
    )
    extract_parser.add_argument(
        "--warehouse",
        required=True,
        type=_load_warehouse_config,
        metavar="FILE",
        help="connection as TOML",
    )
    extract_parser.add_argument(
        "--into", required=True, metavar="FOLDER", help="the input folder to fill"
    )
    extract_parser.add_argument(
        "--first", required=True, type=_parse_month, metavar="YYYY-MM"
    )
    extract_parser.add_argument(
        "--last", required=True, type=_parse_month, metavar="YYYY-MM"
    )
    extract_parser.set_defaults(execute=_run_extract)

    catalog_parser = subparsers.add_parser(
        "catalog",
        parents=[common_parser],
        help="load an indicator download and list its series",
    )
    catalog_parser.add_argument(
        "download", metavar="FILE", help="a CSV file of any size, or a folder of them"
    )
    catalog_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where results are kept; by default a new folder",
    )
    catalog_parser.set_defaults(execute=_run_catalog)

    models_parser = subparsers.add_parser(
        "models",
        parents=[settings_parser],
        help="list the stored forecasters and how they differ",
    )
    models_parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where results are kept"
    )
    models_parser.set_defaults(execute=_list_models)

    history_parser = subparsers.add_parser(
        "history",
        parents=[common_parser],
        help="list every forecast run with its model",
    )
    history_parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where results are kept"
    )
    history_parser.set_defaults(execute=_get_forecast_history)
    return parser


def _parse_month(text: str) -> date:
    try:
        return datetime.strptime(text, "%Y-%m").date()
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month such as 2020-02"
        ) from None


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_mapping(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _load_warehouse_config(path: str) -> Warehouse:
    try:
        return Warehouse.from_mapping(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None
