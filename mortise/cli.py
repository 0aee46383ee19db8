"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from mortise.jobs import Job, get_all_jobs
from mortise.session import build_session
from mortise.sources.store import Store


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _get_arg_converter(annotation: type) -> Callable[[str], object]:
    arg_type = next(iter(get_args(annotation)), annotation)
    return _day if arg_type is date else getattr(arg_type, "fromisoformat", arg_type)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="mortise", description="Run one of the jobs.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input_dir", help="the folder with the input tables")
        subparser.add_argument(
            "output_dir", nargs="?", help="where tables and the result are written"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_get_arg_converter(parameter.annotation),
                    nargs="*" if get_origin(parameter.annotation) is tuple else None,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and write its result, or show the first rows if no output directory is given."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = args.pop("job")
    output_dir = args.pop("output_dir")
    if "output_dir" in inspect.signature(job).parameters:
        args["output_dir"] = output_dir
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mortise").setLevel(logging.INFO)

    spark = build_session(
        settings=dict(pair.split("=", 1) for pair in args.pop("conf"))
    )
    result_df = job(spark, **args)
    if output_dir:
        Store(spark, output_dir).write(f"results/{job.__name__}", result_df)
    else:
        result_df.show(truncate=60)
