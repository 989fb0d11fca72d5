"""Command-line interface: one subcommand per job, with its keyword-only parameters as flags."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from cratewise.functions.dates import Period
from cratewise.jobs import Job, discover_jobs
from cratewise.session import build_session
from cratewise.streaming.runner import StreamOptions

_SHARED_OPTIONS = {
    "namespace": "the schema, or catalog.schema, that holds the job's tables",
    "seed": "the same seed gives the same rows",
    "scale": "the size to generate; if left out, that of the given tables",
    "period": "the days to cover, as FIRST..LAST",
    "as_of": "the day that counts as today",
    "state_dir": "a shared folder to resume from; if left out, the job starts from nothing",
    "inbox": "the folder in which files arrive; if left out, the data folder's own table",
    "batch_bytes": "the most bytes of files that one batch takes, beyond its first file",
    "state_partitions": "how many parts the state is split into for good; if left out, the shuffle partitions",
    "every": "keep running and look for new files this often, such as '30 seconds'",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line, and show or write its result."""
    args = build_parser(jobs).parse_args(argv)
    result_df = args.job(build_session(), args.data_dir, **_get_job_options(args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs`` (default: all), using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="cratewise", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or discover_jobs()).items()):
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise show this many rows"
        )
        for option in _flatten_options(job):
            subparser.add_argument(
                "--" + option.name.replace("_", "-"),
                type=_get_type_parser(option.annotation),
                default=option.default,
                help=f"{_SHARED_OPTIONS.get(option.name, '')} (default: {_format_value(option.default)})",
            )
    return parser


def _keyword_options(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _flatten_options(job: Job) -> Iterator[inspect.Parameter]:
    for option in _keyword_options(job):
        if option.annotation is StreamOptions:
            yield from inspect.signature(StreamOptions).parameters.values()
        else:
            yield option


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    def get_value(option: inspect.Parameter) -> object:
        if option.annotation is StreamOptions:
            return StreamOptions(
                *(getattr(args, f.name) for f in dataclasses.fields(StreamOptions))
            )
        return getattr(args, option.name)

    return {option.name: get_value(option) for option in _keyword_options(args.job)}


def _get_type_parser(annotation: object) -> Callable[[str], object]:
    """Return the function that parses a command-line value into the annotated type."""
    if get_origin(annotation) is UnionType:
        [annotation] = [
            member for member in get_args(annotation) if member is not NoneType
        ]
    parsers = {
        date: date.fromisoformat,
        tuple[date, ...]: _parse_dates,
        Period: _period,
        bool: _parse_bool,
    }
    return parsers.get(annotation, annotation)


def _parse_dates(text: str) -> tuple[date, ...]:
    return tuple(map(date.fromisoformat, text.split(",")))


def _period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..")))


def _parse_bool(text: str) -> bool:
    return bool(("false", "true").index(text.lower()))


def _format_value(value: object) -> str:
    if isinstance(value, Period):
        return f"{value.start}..{value.end}"
    return ",".join(map(str, value)) if isinstance(value, tuple) else str(value)
