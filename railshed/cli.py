"""Command-line interface for listing and running batch and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railshed.plans import (
    census,
    deliveries,
    evaluation,
    features,
    history,
    loads,
    modelling,
    ridership,
    stations,
    steps,
    stops,
)
from railshed.session import build_session
from railshed.sources.tables import read_table
from railshed.streaming.census import start_stop_census
from railshed.streaming.hourly import (
    start_daily_totals,
    start_drop_repeats,
    start_hourly_ridership,
)
from railshed.streaming.runner import read_stream
from railshed.streaming.scoring import start_score_metrics, start_station_scoring

_JOB_MODULES = (
    ridership,
    history,
    stops,
    census,
    stations,
    deliveries,
    loads,
    features,
    evaluation,
    modelling,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps each stream name to its start function and the table that defines its input schema.
STREAMS: dict[str, tuple[Callable[..., StreamingQuery], str]] = {
    "daily_totals": (start_daily_totals, "feed_hourly"),
    "hourly_ridership": (start_hourly_ridership, "feed_hourly"),
    "drop_repeats": (start_drop_repeats, "feed_hourly"),
    "stop_census": (start_stop_census, "stops"),
    "score_metrics": (start_score_metrics, "scored"),
    "station_scoring": (start_station_scoring, "station_table"),
}

# An option is exposed only for jobs that have a parameter of the same name.
_OPTIONS = {
    "output_dir": {"required": True, "help": "folder for what the job stores"},
    "model_dir": {"required": True, "help": "folder of a saved model"},
    "progress_dir": {
        "help": "folder in which every round of training is saved, to go on after a stop"
    },
    "week": {"type": date.fromisoformat, "help": "redo only the week of this date"},
    "period": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first day, and day after the last",
    },
    "limit": {"type": int, "help": "most rows to return"},
    "resume": {
        "action": "store_true",
        "help": "reuse a station table that is already finished",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
}


def _add_job_parser(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )
    for option in inspect.signature(job).parameters:
        if option in _OPTIONS:
            flag = "--" + option.replace("_", "-")
            job_parser.add_argument(flag, default=argparse.SUPPRESS, **_OPTIONS[option])
    return job_parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railshed", description=__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)

    batch_parser = subparsers.add_parser("run", help="run a batch job")
    batch_subparsers = batch_parser.add_subparsers(
        dest="job", metavar="JOB", required=True
    )
    for name, job in JOBS.items():
        job_parser = _add_job_parser(batch_subparsers, name, job)
        job_parser.add_argument("data_dir", help="folder of input tables")
        job_parser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )

    stream_parser = subparsers.add_parser(
        "stream", help="process the files that have arrived in a folder"
    )
    stream_subparsers = stream_parser.add_subparsers(
        dest="job", metavar="STREAM", required=True
    )
    for name, (start_query, table) in STREAMS.items():
        job_parser = _add_job_parser(stream_subparsers, name, start_query)
        job_parser.add_argument(
            "source_dir", help=f"folder in which {table} files arrive"
        )
        if start_query is start_stop_census:
            job_parser.add_argument(
                "--data-dir", required=True, help="folder with tracts and acs"
            )
    return parser


def _run_job(spark: SparkSession, arguments: argparse.Namespace, options: dict) -> None:
    result = JOBS[arguments.job](spark, arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(50, truncate=40)


def _run_stream(
    spark: SparkSession, arguments: argparse.Namespace, options: dict
) -> None:
    start_query, table = STREAMS[arguments.job]
    if start_query is start_stop_census:
        options |= {
            name: read_table(spark, arguments.data_dir, name)
            for name in ("tracts", "acs")
        }
    start_query(
        read_stream(spark, arguments.source_dir, table), **options
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default ``sys.argv``) and run the requested command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("railshed").setLevel(logging.INFO)
    options = {
        name: value for name, value in vars(arguments).items() if name in _OPTIONS
    }
    run = _run_job if arguments.kind == "run" else _run_stream
    run(build_session(f"railshed {arguments.job}"), arguments, options)
