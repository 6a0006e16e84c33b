"""Command-line interface: `run` starts a batch job or report, and `stream` starts a streaming job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from storeflow.errors import InvalidInputError
from storeflow.jobs import BATCH_JOBS, STREAM_JOBS, WAREHOUSE_JOBS
from storeflow.session import build_session
from storeflow.sources.inputs import Inputs
from storeflow.sources.outputs import Outputs
from storeflow.sources.warehouse import Warehouse
from storeflow.streaming.runtime import Feed

_RUNNABLE_JOBS = BATCH_JOBS | WAREHOUSE_JOBS
_OPTION_HELP = {
    "output_dir": "where the job writes its datasets; by default a new folder under spark.checkpoint.dir",
    "warehouse_dir": "the warehouse to change; by default a new one under spark.checkpoint.dir",
    "dimensions_dir": "where the stored dimensions are, if not in the input folder",
    "max_refused_share": "stop, and leave a table as it was, if more than this share of its delivery is refused",
    "load_id": "names the load's quarantine, and lets a second run finish the load if the first was stopped",
    "as_of": "the last day of history, as yyyy-mm-dd; by default the last day of regular trading",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("storeflow").setLevel(logging.INFO)
    try:
        options.start(
            build_session(
                f"storeflow {options.job}", options.master, dict(options.conf)
            ),
            options,
        )
    except InvalidInputError as error:
        parser.exit(1, f"storeflow: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="storeflow", description="Retail warehouse loads and analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, summary, jobs, add_options in (
        ("run", "run a batch job or report", _RUNNABLE_JOBS, _add_batch_options),
        (
            "stream",
            "keep a table current as files land",
            STREAM_JOBS,
            _add_stream_options,
        ),
    ):
        job_parsers = commands.add_parser(command, help=summary).add_subparsers(
            dest="job", required=True, metavar="JOB"
        )
        for name, job in jobs.items():
            doc = inspect.getdoc(job)
            job_parser = job_parsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            )
            add_options(job_parser, job)
            job_parser.add_argument(
                "--master", help="the Spark master, unless spark-submit names it"
            )
            job_parser.add_argument(
                "--conf",
                action="append",
                default=[],
                type=_parse_setting,
                metavar="NAME=VALUE",
                help="a Spark setting",
            )
    return parser


def _add_batch_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(start=_run_batch)
    parser.add_argument(
        "data_dir",
        help="the folder with the input tables or CSV files, or a loaded warehouse",
    )
    for name, default in _get_optional_parameters(job).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            type=str if default is None else type(default),
            help=_OPTION_HELP.get(name, "default: %(default)s"),
        )
    parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the whole result to DIR/JOB instead of showing its top",
    )
    parser.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="for --save; default: csv",
    )


def _add_stream_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(start=_run_stream)
    parser.add_argument("landing_dir", help="the folder in which the files land")
    parser.add_argument(
        "warehouse_dir", help="the warehouse that holds the job's table and checkpoint"
    )
    parser.add_argument(
        "--dimensions-dir", help="where the dimensions are, if not in the warehouse"
    )
    parser.add_argument(
        "--every",
        help="such as '1 minute'; without it, the job reads what has landed and ends",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=Feed.files_per_batch,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="split tables keyed by an id, so that a batch rewrites only a part",
    )


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _RUNNABLE_JOBS[options.job]
    result = job(
        spark,
        options.data_dir,
        **{name: getattr(options, name) for name in _get_optional_parameters(job)},
    )
    if options.save:
        outputs = Outputs(spark, options.save)
        write = outputs.csv if options.format == "csv" else outputs.parquet
        write(options.job, result)
    else:
        result.show(50, truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    feed = Feed(options.landing_dir, options.files_per_batch, options.every)
    dimensions = (
        Inputs(spark, options.dimensions_dir) if options.dimensions_dir else None
    )
    job = STREAM_JOBS[options.job](
        feed, Warehouse(spark, options.warehouse_dir, options.buckets), dimensions
    )
    job.run()
    job.result().show(50, truncate=False)


def _get_optional_parameters(job: Callable) -> dict[str, object]:
    """Return a batch job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} isn't of the form NAME=VALUE")
    return name, value
