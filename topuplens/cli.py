"""Command-line interface to list and run jobs, manage the monitor and maintain its tables."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql.types import StructType

from topuplens import filesystem
from topuplens.catalog import get_all_jobs
from topuplens.config import Deployment
from topuplens.operators.offsets import POSITIONS_SCHEMA
from topuplens.session import build_session
from topuplens.sinks.versioned import VersionedTable


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def position(text: str) -> tuple[str, int, int]:
    topic, partition, offset = text.rsplit(":", 2)
    return topic, int(partition), int(offset)


OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    datetime: instant,
    datetime | None: instant,
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("topuplens").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def run_job_cli(jobs: dict[str, Callable], program: str, description: str) -> None:
    """Execute the `run` command with a custom set of jobs."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    _add_jobs(parser, jobs)
    _run(parser.parse_args())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topuplens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name the jobs and their purposes").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job over the tables of a folder"
    )
    _add_jobs(run_parser, get_all_jobs())

    monitor_parser = subparsers.add_parser(
        "monitor", help="run the monitor as a file configures it"
    )
    monitor_parser.add_argument("config", help="a TOML file like monitor.example.toml")
    monitor_parser.add_argument(
        "--catch-up", action="store_true", help="stop at the log's present end"
    )
    monitor_parser.set_defaults(command=_monitor)

    reposition_parser = subparsers.add_parser(
        "reposition", help="set where a stopped monitor goes on reading"
    )
    reposition_parser.add_argument("config", help="the monitor's TOML file")
    reposition_parser.add_argument(
        "positions", nargs="+", type=position, metavar="topic:partition:offset"
    )
    reposition_parser.set_defaults(command=_reposition)

    compact_parser = subparsers.add_parser(
        "compact", help="merge the commits of a monitor's tables, even while it runs"
    )
    compact_parser.add_argument("config", help="the monitor's TOML file")
    compact_parser.set_defaults(command=_compact)

    superseded_parser = subparsers.add_parser(
        "superseded", help="name the folders that tables no longer need"
    )
    superseded_parser.add_argument(
        "tables", nargs="+", help="folders that hold commit=... folders"
    )
    superseded_parser.set_defaults(command=_superseded)
    return parser


def _add_jobs(parser: argparse.ArgumentParser, jobs: dict[str, Callable]) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        _add_job_options(subparsers.add_parser(name, description=job.__doc__), job)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--result", help="a new folder for the result; without it, rows are shown"
    )
    for parameter in _get_cli_parameters(job):
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=OPTION_TYPES[parameter.annotation],
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
        )
    parser.set_defaults(command=_run, job=job)


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job parameters after `spark` and `data_dir` whose types the CLI can parse."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        parameter for parameter in parameters if parameter.annotation in OPTION_TYPES
    ]


def _list(options: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:34}{job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = options.job
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_cli_parameters(job)
    }
    result_df = job(build_session(job.__name__), options.data, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=40)


def _reposition(options: argparse.Namespace) -> None:
    spark = build_session("reposition")
    positions = {position[:2]: position for position in options.positions}.values()
    Deployment.from_file(options.config).monitor(spark).reposition(
        spark.createDataFrame(positions, POSITIONS_SCHEMA)
    )


def _compact(options: argparse.Namespace) -> None:
    for table in (
        Deployment.from_file(options.config).monitor(build_session("compact")).tables()
    ):
        table.compact()


def _superseded(options: argparse.Namespace) -> None:
    spark = build_session("superseded")
    for path in options.tables:
        for commit_dir in VersionedTable(spark, path, StructType()).superseded():
            print(commit_dir)


def _monitor(options: argparse.Namespace) -> None:
    """Run the monitor. On a signal, or once the stop file exists, finish the current batch and stop."""
    deployment = Deployment.from_file(options.config)
    spark = build_session("recharge-monitor")
    with _trap_stop_signals() as stop_event:
        query = deployment.monitor(spark).start(
            deployment.batch_seconds, follow=not options.catch_up
        )
        while not query.awaitTermination(1):
            if stop_event.is_set() or (
                deployment.stop_file and filesystem.exists(spark, deployment.stop_file)
            ):
                query.stop()


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """Temporarily handle SIGINT and SIGTERM by setting the yielded event instead of exiting."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
