"""Command-line interface: ``python -m stayatlas JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from stayatlas import plans, streaming
from stayatlas.session import build_session

Job = Callable[..., DataFrame]

HOTEL_JOBS = (plans, streaming)


def find_jobs(packages: Sequence[ModuleType] = HOTEL_JOBS) -> dict[str, Job]:
    """Find public functions in ``packages`` whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for package in packages:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(func).parameters)[:2]
                if (
                    leading_params == ["spark", "data_dir"]
                    and func.__module__ == module.name
                ):
                    jobs[name] = func
    return {name: job for name, job in sorted(jobs.items()) if not name.startswith("_")}


def build_parser(
    packages: Sequence[ModuleType] = HOTEL_JOBS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per scalar parameter."""
    parser = argparse.ArgumentParser(prog="stayatlas")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", help="new folder for the result; by default it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif arg_type in (str, int, float) and default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    elif arg_type in (str, int, float):
        parser.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = HOTEL_JOBS
) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stayatlas").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=40)
