"""Run a job from the command line: ``python -m fieldbench JOB --data DIR [--output DIR] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from fieldbench.plans import (
    crawl,
    gas,
    health,
    houses,
    images,
    landing,
    matrices,
    offers,
    pages,
    players,
    reviews,
    scores,
    ticks,
)
from fieldbench.session import build_session
from fieldbench.sources.files import escape_glob_path
from fieldbench.streaming import incremental

_JOB_MODULES = (
    gas,
    ticks,
    houses,
    players,
    health,
    scores,
    offers,
    reviews,
    pages,
    crawl,
    landing,
    images,
    matrices,
    incremental,
)
_JOB_INPUT_SIGNATURES = (["spark", "data_dir"], ["spark", "csv_path"])
# Parameter names that jobs use for the input table directory. File-based jobs take a file path instead.
_DATA_DIR_PARAMS = {"data_dir", "sf_dir"}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that take ``spark`` followed by ``data_dir`` or ``csv_path``."""
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] in _JOB_INPUT_SIGNATURES
    }


def main(
    argv: Sequence[str] | None = None,
    available: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    available = available or discover_jobs()
    options = vars(_build_parser(available).parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data", None)
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fieldbench").setLevel(logging.INFO)

    spark, job = build_session(), available[job_name]
    parameters = inspect.signature(job).parameters
    job_args = [spark, data_dir] if _reads_tables(job) else [spark]
    if "output_dir" in parameters:
        result_df = job(*job_args, output_dir=output_dir, **options)
    else:
        result_df = job(*job_args, **options)
        if output_dir:
            result_df.write.parquet(f"{output_dir}/result")
            result_df = spark.read.schema(result_df.schema).parquet(
                f"{escape_glob_path(output_dir)}/result"
            )
    result_df.show()


def _build_parser(
    available: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each additional job parameter."""
    parser = argparse.ArgumentParser(
        prog="fieldbench", description="Run a job and show its first rows."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in available.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        if _reads_tables(job):
            subparser.add_argument(
                "--data",
                default=".",
                help="folder of the input tables; default: the current one",
            )
        subparser.add_argument("--output", help="folder for the results")
        for parameter in list(inspect.signature(job).parameters.values())[
            1 + _reads_tables(job) :
        ]:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(option, required=True)
            elif isinstance(default, bool):
                subparser.add_argument(option, action="store_true")
            elif isinstance(default, tuple):
                subparser.add_argument(
                    option,
                    nargs="*",
                    default=default,
                    help="default: " + " ".join(default),
                )
            elif default is not None:
                subparser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def _reads_tables(job: Callable[..., DataFrame]) -> bool:
    return not _DATA_DIR_PARAMS.isdisjoint(inspect.signature(job).parameters)
