"""Command-line interface to poll the feeds, batch-load or stream landed responses, and run reports."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from citytide.loads.jobs import LOADS
from citytide.loads.polling import Poll, ingest_saved, poll_feeds, summarise_requests
from citytide.loads.runner import run_loads
from citytide.plans import (
    air,
    conditions,
    crowds,
    events,
    forecasts,
    guide,
    loading,
    models,
    polls,
    quality,
    records,
    responses,
    transfers,
    venues,
    views,
    weather,
)
from citytide.session import build_session
from citytide.sources.archive import save_responses
from citytide.sources.fetch import http_transport
from citytide.sources.layouts import FEEDS
from citytide.sources.tables import read_table
from citytide.streaming import boards, tables
from citytide.streaming.follow import Pace

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    guide,
    conditions,
    crowds,
    forecasts,
    events,
    venues,
    air,
    weather,
    models,
    quality,
    responses,
    records,
    views,
    loading,
    polls,
    transfers,
)
STREAMS = discover_jobs(tables, boards)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        lines = (
            f"{name:30} {inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in {**JOBS, **STREAMS}.items()
        )
        print("".join(lines).replace("``", ""), end="")
        return
    try:
        run_command = options.prepare(options)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citytide").setLevel(logging.INFO)
    try:
        spark = build_session(options.master)
        for name, value in options.conf:
            spark.conf.set(name, value)
        run_command(spark)
    except KeyboardInterrupt:
        parser.exit(130, "stopped\n")


def _poll(options: argparse.Namespace) -> Callable[[SparkSession], None]:
    urls = dict(options.feed)
    if unknown_feeds := sorted(set(urls) - set(FEEDS)):
        raise ValueError(f"unknown feeds: {', '.join(unknown_feeds)}")
    env_vars = {feed: f"CITYTIDE_{feed.upper()}_KEY" for feed in urls}
    if missing_vars := [name for name in env_vars.values() if name not in os.environ]:
        raise ValueError(f"set the credentials {', '.join(missing_vars)}")
    # The poller retries failed pages itself and writes both attempts to the landing table.
    transport = http_transport(
        urls, {feed: os.environ[name] for feed, name in env_vars.items()}, pause_s=None
    )
    poll_config = Poll(
        list(urls),
        concurrency=options.concurrency,
        **{"retry_after_s": 5, **dict(options.set)},
    )

    def run_command(spark: SparkSession) -> None:
        pages = poll_feeds(
            spark, options.data, options.landing or options.data, transport, poll_config
        )
        summarise_requests(pages).groupBy("feed", "complete").sum(
            "pages", "records"
        ).orderBy("feed", "complete").show()

    return run_command


def _save(options: argparse.Namespace) -> Callable[[SparkSession], None]:
    return lambda spark: save_responses(
        read_table(spark, options.data, f"{options.feed}_responses"), options.files
    )


def _ingest(options: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    return lambda spark: ingest_saved(
        spark, options.files, f"{options.feed}_responses", options.data
    )


def _load(options: argparse.Namespace) -> Callable[[SparkSession], None]:
    loads = [LOADS[name] for name in dict.fromkeys(options.jobs)]

    def run_command(spark: SparkSession) -> None:
        run_loads(
            spark,
            options.data,
            options.warehouse,
            loads,
            options.retry_after,
            options.strict,
        ).show()

    return run_command


def _stream(options: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    stream_options = Pace(options.every, options.files_per_batch)
    return _bind_job_arguments(
        STREAMS[options.job],
        options.data,
        warehouse=options.warehouse,
        pace=stream_options,
        **dict(options.set),
    )


def _run(options: argparse.Namespace) -> Callable[[SparkSession], None]:
    job = _bind_job_arguments(JOBS[options.job], options.data, **dict(options.set))
    if options.out:
        return lambda spark: job(spark).write.parquet(options.out)
    return lambda spark: job(spark).show(truncate=40)


def _bind_job_arguments(
    job: Job, data_dir: str, /, **kwargs: object
) -> Callable[[SparkSession], DataFrame]:
    """Bind arguments to the job, validating them against its signature before Spark starts."""
    inspect.signature(job).bind(None, data_dir, **kwargs)
    return lambda spark: job(spark, data_dir, **kwargs)


def _assignment(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="citytide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    def add_command(
        name: str, prepare: Callable, description: str, set_help: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(prepare=prepare)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--conf",
            type=_assignment,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a session setting",
        )
        if set_help:
            subparser.add_argument(
                "--set",
                type=_assignment,
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help=set_help,
            )
        return subparser

    poll_parser = add_command(
        "poll",
        _poll,
        "page the feeds to their ends and land the responses",
        "a field of the poll",
    )
    poll_parser.add_argument(
        "--feed",
        type=_assignment,
        action="append",
        required=True,
        metavar="FEED=BASE_URL",
    )
    poll_parser.add_argument(
        "--landing", help="folder of the landing tables (default: the data folder)"
    )
    poll_parser.add_argument(
        "--concurrency", type=int, default=8, help="requests under way at once"
    )

    for archive_parser in (
        add_command(
            "save",
            _save,
            "write a feed's landed responses to a new folder of text files",
        ),
        add_command(
            "ingest", _ingest, "land a folder of saved responses in the data folder"
        ),
    ):
        archive_parser.add_argument("feed", choices=FEEDS)
        archive_parser.add_argument(
            "--files", required=True, help="folder of the text files"
        )

    load_parser = add_command("load", _load, "load landed responses into a warehouse")
    load_parser.add_argument("--warehouse", required=True)
    load_parser.add_argument(
        "--jobs",
        nargs="+",
        choices=LOADS,
        default=list(LOADS),
        metavar="JOB",
        help=", ".join(LOADS),
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail a load if any of its responses is invalid",
    )
    load_parser.add_argument(
        "--retry-after", type=float, default=180, metavar="SECONDS"
    )

    stream_parser = add_command(
        "stream",
        _stream,
        "keep one table current as responses land",
        "a parameter of the job",
    )
    stream_parser.add_argument(
        "job", choices=STREAMS, metavar="JOB", help=", ".join(STREAMS)
    )
    stream_parser.add_argument("--warehouse", required=True)
    stream_parser.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=Pace.files_per_batch
    )

    run_parser = add_command(
        "run", _run, "run a report or a single job", "a parameter of the job"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the list command"
    )
    run_parser.add_argument(
        "--out",
        help="new folder for the whole result as Parquet (default: show the first rows)",
    )
    return parser
