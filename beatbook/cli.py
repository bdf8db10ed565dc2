"""Command-line interface. Each job is a subcommand, with its simple keyword arguments exposed as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans import (
    dashboard,
    database,
    evaluation,
    features,
    feed,
    ingest,
    insights,
    labelling,
    landing,
    maps,
    models,
    profiling,
    refresh,
    republish,
    retraining,
    samples,
    scoring,
    warehouse,
)
from beatbook.session import build_session
from beatbook.sources.jdbc import JdbcDatabase
from beatbook.streaming import bursts
from beatbook.streaming import extract as live_extract
from beatbook.streaming import feed as live_feed
from beatbook.streaming.running import Pace

JOB_MODULES = (
    *(
        refresh,
        landing,
        ingest,
        database,
        warehouse,
        republish,
        profiling,
        insights,
        maps,
        samples,
        features,
    ),
    *(
        models,
        retraining,
        labelling,
        scoring,
        evaluation,
        feed,
        dashboard,
        live_extract,
        live_feed,
        bursts,
    ),
)

_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[int]: {"type": int, "nargs": "+"},
}
_CONNECTION_HELP = (
    'JSON file with the "url" and further JDBC options of the %s database'
)


def _is_job(function: Callable) -> bool:
    """Check that a function is public, requires only a folder, file or database input, and returns a DataFrame."""
    signature = inspect.signature(function)
    required = [
        parameter.name
        for parameter in signature.parameters.values()
        if parameter.default is parameter.empty
    ]
    takes_input = required in (
        ["spark", "data_dir"],
        ["spark", "path"],
        ["source"],
        ["source", "table"],
    )
    return (
        takes_input
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        option = "--" + name.replace("_", "-")
        if name == "source":
            subparser.add_argument(name, help=_CONNECTION_HELP % "source")
        elif name == "serving":
            subparser.add_argument(option, help=_CONNECTION_HELP % "serving")
        elif name == "pace":
            subparser.add_argument(
                "--every",
                help="keep running with a batch at this interval, such as '1 minute'",
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=Pace().files_per_batch
            )
        elif (
            parameter.annotation in _OPTION_TYPES
            and parameter.default is parameter.empty
        ):
            subparser.add_argument(name)
        elif parameter.annotation in _OPTION_TYPES:
            help_text = None if parameter.default is None else "default: %(default)s"
            subparser.add_argument(
                option,
                default=parameter.default,
                help=help_text,
                **_OPTION_TYPES[parameter.annotation],
            )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder instead of showing it",
    )
    subparser.add_argument(
        "--show", metavar="ROWS", type=int, default=30, help="default: %(default)s"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="beatbook",
        description="Load, check, summarise and model incident records.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _connect(spark: SparkSession, settings_file: str) -> JdbcDatabase:
    """Load JDBC settings from a JSON file, which keeps passwords out of the process list and shell history."""
    options = json.loads(Path(settings_file).read_text())
    return JdbcDatabase(spark, options.pop("url"), options)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job_name, output_path, num_rows = (args.pop(key) for key in ("job", "save", "show"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("beatbook").setLevel(logging.INFO)

    spark = build_session(f"beatbook {job_name}")
    if "source" not in args:
        args["spark"] = spark
    if "every" in args:
        args["pace"] = Pace(args.pop("every"), args.pop("files_per_batch"))
    for connection_arg in ("source", "serving"):
        if args.get(connection_arg):
            args[connection_arg] = _connect(spark, args[connection_arg])

    result_df = discover_jobs()[job_name](**args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)
