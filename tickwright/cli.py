"""Command-line interface for running the applications and listing or running built-in jobs."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import SparkSession

from tickwright.app import run_app, run_producer
from tickwright.config import AppConfig, ConfigError
from tickwright.plans.registry import get_all_jobs
from tickwright.session import build_session

APPLICATIONS = {"produce": run_producer, "ingest": run_app}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickwright", description="Market trades on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, application in APPLICATIONS.items():
        app_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(application).replace("``", "")
        )
        app_parser.add_argument("config", help="a TOML settings file")
    jobs_parser = subparsers.add_parser(
        "jobs", help="List the ready-made jobs, or describe one."
    )
    jobs_parser.add_argument(
        "job", nargs="?", choices=get_all_jobs(), metavar="job", help="a job's name"
    )
    run_parser = subparsers.add_parser(
        "run", help="Run a ready-made job over a data folder."
    )
    run_parser.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="a name from the list of jobs",
    )
    run_parser.add_argument("data_dir", help="the folder of Parquet tables")
    run_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    session_factory: Callable[[], SparkSession] = build_session,
) -> None:
    """Parse the arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    if args.command == "jobs" and args.job:
        print(inspect.getdoc(get_all_jobs()[args.job]))
    elif args.command == "jobs":
        for name, job in get_all_jobs().items():
            print(f"{name:32}{_get_docstring_summary(job)}")
    elif args.command == "run":
        result_df = get_all_jobs()[args.job](session_factory(), args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=False)
    else:
        try:
            config = AppConfig.load(args.config)
            _run_until_stopped(APPLICATIONS[args.command], session_factory(), config)
        except ConfigError as error:
            parser.error(str(error))


def _run_until_stopped(
    application: Callable, spark: SparkSession, config: AppConfig
) -> None:
    """Run the application, stopping its streams and returning on SIGTERM."""
    stop_event = Event()
    previous_handler = signal.signal(
        signal.SIGTERM, lambda signum, frame: stop_event.set()
    )
    try:
        application(spark, config, stop_event)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
