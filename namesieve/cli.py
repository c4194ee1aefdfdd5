"""Screen customer feeds against a watchlist, or run one of the ready-made jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from namesieve.plans.catalog import JOBS
from namesieve.rules import STANDARD_RULES, MatchRules
from namesieve.run import ScreeningRun, run_screening
from namesieve.session import build_session
from namesieve.settings import load_settings, run_from_settings
from namesieve.sources.reports import PUBLISH_PREFIX
from namesieve.sources.staging import Source


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("namesieve").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="namesieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    screen = subparsers.add_parser(
        "screen", help="run a screening and write its report"
    )
    screen.set_defaults(command=_screen_command)
    screen.add_argument(
        "--feed",
        action="append",
        required=True,
        type=_parse_feed_arg,
        metavar="NAME=PATH",
    )
    screen.add_argument("--watchlist", required=True, metavar="PATH")
    screen.add_argument(
        "--format", default="csv", help="csv, parquet, orc, json or table"
    )
    screen.add_argument(
        "--output", required=True, help="folder for the tables and the report"
    )
    screen.add_argument("--publish-to", help="shared location to copy the report to")
    screen.add_argument(
        "--publish-prefix", default=PUBLISH_PREFIX, help="folder below that"
    )
    screen.add_argument("--ordered", action="store_true", help="sort the report stably")
    screen.add_argument("--threshold", type=int, default=STANDARD_RULES.threshold)
    screen.add_argument(
        "--ignore-dob", action="store_true", help="no boost for the birth date"
    )
    screen.add_argument(
        "--ignore-nationality", action="store_true", help="nor for nationality"
    )
    screen.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO time; by default now"
    )

    run = subparsers.add_parser(
        "run", help="run a screening that a settings file describes"
    )
    run.set_defaults(command=_run_command)
    run.add_argument(
        "settings", help="TOML or JSON file with each source's format and columns"
    )

    job = subparsers.add_parser(
        "job", help="run a ready-made job over a folder of Parquet tables"
    )
    job.set_defaults(command=_job_command)
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument("--data", required=True, help="folder of the input tables")
    job.add_argument("--work-dir", help="folder for the tables that the job keeps")
    job.add_argument(
        "--output", help="new folder for the result; without it, show the first rows"
    )

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_command
    )
    return parser


def _parse_feed_arg(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not name or not location:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, got {text!r}")
    return name, location


def _screen_command(arguments: argparse.Namespace) -> None:
    run = run_screening(
        build_session(),
        {name: Source(location, arguments.format) for name, location in arguments.feed},
        Source(arguments.watchlist, arguments.format),
        arguments.output,
        publish_to=arguments.publish_to,
        publish_prefix=arguments.publish_prefix,
        ordered=arguments.ordered,
        rules=MatchRules(
            arguments.threshold,
            not arguments.ignore_dob,
            not arguments.ignore_nationality,
        ),
        run_time=arguments.run_time,
    )
    _print_output_path(run)


def _run_command(arguments: argparse.Namespace) -> None:
    _print_output_path(
        run_from_settings(build_session(), load_settings(arguments.settings))
    )


def _print_output_path(run: ScreeningRun) -> None:
    run.log_summary()
    print(run.publication.path if run.publication else run.report_path)


def _job_command(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.name]
    options = {"work_dir": arguments.work_dir} if arguments.work_dir else {}
    if options and "work_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{arguments.name} keeps no tables, so it takes no --work-dir."
        )
    result = job(build_session(), arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _list_command(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
