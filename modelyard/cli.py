"""Command-line interface: `python -m modelyard JOB DATA_DIR [--output-dir DIR] [options]`.

A job's keyword-only parameters become its options. Dataclass fields are set with dot notation,
for example `--learner.trees 200`.
"""

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.catalog import JOBS
from modelyard.session import build_session
from modelyard.sources.store import Store


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif arg_type in (int, float, str):
        kwargs = {"type": arg_type, "metavar": arg_type.__name__.upper()}
    else:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag, dest=name, default=default, help="default: %(default)s", **kwargs
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="modelyard", description="Run one modelyard job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(function=job)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--output-dir", help="where to keep the result and all other outputs"
        )
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.default):
                for field, value in dataclasses.asdict(option.default).items():
                    _add_option(subparser, f"{option.name}.{field}", type(value), value)
            elif option.default is None:
                _add_option(
                    subparser, option.name, typing.get_args(option.annotation)[0], None
                )
            else:
                _add_option(
                    subparser, option.name, type(option.default), option.default
                )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and, if an output directory is set, write its `result` table there."""
    job, arg_values, kwargs = args.function, vars(args), {}
    for option in _get_job_options(job):
        if dataclasses.is_dataclass(option.default):
            fields = {
                f: arg_values[f"{option.name}.{f}"]
                for f in dataclasses.asdict(option.default)
            }
            kwargs[option.name] = dataclasses.replace(option.default, **fields)
        else:
            kwargs[option.name] = arg_values[option.name]
    if "output_dir" in inspect.signature(job).parameters:
        kwargs["output_dir"] = args.output_dir
    result_df = job(spark, args.data_dir, **kwargs)
    if args.output_dir:
        return Store(spark, args.output_dir).write_table("result", result_df)
    return result_df


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    run(build_session(f"modelyard {args.job}"), args).show()
