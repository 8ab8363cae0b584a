"""Run a job, report or stream from the command line.

Each command's arguments are derived from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from flapboard.jobs.station_list import ingest_station_list
from flapboard.jobs.status import health_snapshot
from flapboard.session import build_session
from flapboard.sources.narrowing import filter_by_period
from flapboard.sources.tables import open_tables
from flapboard.sources.warehouse import Warehouse
from flapboard.streaming.landing import Landing

EXIT_DEGRADED = 3
EXIT_PARTIAL = 4

# Maps a command to a SQL predicate and the exit code to return if any result row matches it.
_EXIT_CONDITIONS = {
    health_snapshot: ("status = 'degraded'", EXIT_DEGRADED),
    ingest_station_list: ("job_status = 'partial'", EXIT_PARTIAL),
}

_PACKAGES = ("jobs", "streaming", "plans", "models")
_CONVERTERS = {int: int, float: float, datetime: datetime.fromisoformat}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit code: 3 for degraded health, 4 for a partial ingest."""
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("flapboard").setLevel(logging.INFO)
    runner = options.pop("run")
    function = options.pop("function")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    return runner(spark or build_session(spark_conf), function, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function from :func:`discover_entry_points`."""
    parser = argparse.ArgumentParser(
        prog="flapboard", description=__doc__.splitlines()[0]
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in discover_entry_points():
        first_param, *other_params = inspect.signature(function).parameters.values()
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        if first_param.annotation is Landing:
            _add_stream_arguments(subparser)
            subparser.set_defaults(function=function, run=_run_stream)
        elif function.__module__.startswith("flapboard.plans."):
            _add_batch_arguments(subparser, other_params)
            _add_date_range_arguments(subparser)
            subparser.set_defaults(function=function, run=_run_report)
        else:
            _add_batch_arguments(subparser, other_params)
            subparser.set_defaults(function=function, run=_run_batch)
    return parser


def discover_entry_points() -> list[Callable]:
    """Find the public job, stream, report and model functions that can be run as commands."""
    modules = [
        import_module(f"flapboard.{package}.{module.name}")
        for package in _PACKAGES
        for module in iter_modules(import_module(f"flapboard.{package}").__path__)
    ]
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(function.__annotations__.values()), None)
        in (SparkSession, Landing)
    ]


def _add_batch_arguments(
    subparser: argparse.ArgumentParser, parameters: list[inspect.Parameter]
) -> None:
    for parameter in parameters:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
            continue
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            arg_options = {"action": "store_true"}
        elif typing.get_origin(param_type) is list:
            arg_options = {"nargs": "+", "type": typing.get_args(param_type)[0]}
        else:
            arg_options = {
                "type": _CONVERTERS.get(param_type, str),
                "help": "default: %(default)s",
            }
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(flag, default=parameter.default, **arg_options)
    subparser.add_argument(
        "--show", type=int, default=25, help="rows to print (default: 25)"
    )
    subparser.add_argument(
        "--output", help="write the whole result to this new folder instead"
    )
    subparser.add_argument(
        "--output-format", choices=("parquet", "csv", "json"), default="parquet"
    )


def _add_date_range_arguments(subparser: argparse.ArgumentParser) -> None:
    for flag, bound in (("--since", "first"), ("--until", "last")):
        help_text = f"the {bound} date of the stored departures and runs to use"
        subparser.add_argument(flag, type=date.fromisoformat, help=help_text)


def _add_stream_arguments(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("folder", help="where the Parquet files land")
    subparser.add_argument("warehouse")
    subparser.add_argument(
        "--interval", help="like '15 minutes'; default: work off and stop"
    )
    subparser.add_argument("--files-per-batch", type=int)


def _run_batch(
    spark: SparkSession,
    function: Callable[..., DataFrame],
    show: int,
    output: str | None,
    output_format: str,
    **arguments,
) -> int:
    result_df = function(spark, **arguments)
    if output:
        result_df.write.format(output_format).option("header", True).save(output)
    else:
        result_df.show(show, truncate=60)
    condition, exit_code = _EXIT_CONDITIONS.get(function, (None, 0))
    return exit_code if condition and not result_df.where(condition).isEmpty() else 0


def _run_report(
    spark: SparkSession,
    report: Callable[..., DataFrame],
    source: str,
    since: date | None,
    until: date | None,
    **arguments,
) -> int:
    tables = open_tables(spark, source)
    filtered_tables = (
        filter_by_period(tables, since, until) if since or until else tables
    )
    return _run_batch(spark, report, source=filtered_tables, **arguments)


def _run_stream(spark: SparkSession, start: Callable, warehouse: str, **landing) -> int:
    start(Landing(**landing), Warehouse(spark, warehouse)).awaitTermination()
    return 0
