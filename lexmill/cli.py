"""Command-line interface: ``lexmill JOB DATA_DIR [options]``. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from pkgutil import iter_modules
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame

from lexmill import jobs
from lexmill.session import build_session

Job = Callable[..., DataFrame]

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
    Sequence[float]: {"nargs": "+", "type": float},
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules in ``lexmill.jobs``, keyed by name."""
    names = [module.name for module in iter_modules(jobs.__path__)]
    modules = [
        import_module(f"{jobs.__name__}.{name}")
        for name in names
        if name != "inputs" and not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(available: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="lexmill", description="Text analytics jobs for Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (available or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for param in inspect.signature(job).parameters.values():
            if (
                param.kind is param.KEYWORD_ONLY
                and _get_argparse_kwargs(param) is not None
            ):
                _add_option(subparser, param)
    return parser


def _get_argparse_kwargs(param: inspect.Parameter) -> dict | None:
    """Return the argparse kwargs for the parameter's first supported type, or None if it has none."""
    annotation = param.annotation
    types = get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    return next(
        (
            _ARGPARSE_KWARGS_BY_TYPE[type_]
            for type_ in types
            if type_ in _ARGPARSE_KWARGS_BY_TYPE
        ),
        None,
    )


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    kwargs = (
        {"required": True}
        if param.default is param.empty
        else {
            "default": param.default,
            "help": "default: %(default)s",
        }
    )
    parser.add_argument(
        f"--{param.name.replace('_', '-')}", **kwargs, **_get_argparse_kwargs(param)
    )


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run a job and show its result or write it to Parquet."""
    options = vars(build_parser(available).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lexmill").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
