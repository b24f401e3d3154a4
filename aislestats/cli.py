"""CLI with one subcommand per job and options generated from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType

from aislestats.catalog import JOBS
from aislestats.periods import Period
from aislestats.session import build_session
from aislestats.streaming.runner import Pace

log = logging.getLogger(__name__)

_ARG_PARSERS = {date: date.fromisoformat, Period: Period.parse}
_ARG_METAVARS = {date: "YYYY-MM-DD", Period: "FIRST..LAST"}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the selected job and return the exit code: 0 on success, 1 on failure."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    output_path = options.pop("save_as")
    num_rows = options.pop("show")
    spark_conf = dict(options.pop("conf"))
    if "files_per_batch" in options:
        options["pace"] = Pace(
            options.pop("files_per_batch"), options.pop("poll_seconds")
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = jobs[job_name](build_session(spark_conf), data_dir, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(num_rows, truncate=60)
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="aislestats")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save-as", metavar="PATH", help="write the rows as a Parquet table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="or print N rows"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        _add_job_options(subparser, job)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + name.replace("_", "-")
        arg_type = parameter.annotation
        if isinstance(arg_type, UnionType):
            arg_type = typing.get_args(arg_type)[0]
        default = date.today() if name == "run_day" else parameter.default

        if arg_type is Pace:
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--poll-seconds", type=int, help="keep looking, this often"
            )
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(arg_type) is Sequence:
            parser.add_argument(flag, nargs="+", default=default)
        else:
            parser.add_argument(
                flag,
                type=_ARG_PARSERS.get(arg_type, arg_type),
                default=default,
                metavar=_ARG_METAVARS.get(arg_type),
                help=None if default is None else f"default: {default}",
            )
