"""Command-line interface that runs a job by name and exposes its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import (
    evaluation,
    experiments,
    ingest,
    preparation,
    profiling,
    recommending,
    splits,
    training,
    tuning,
    updates,
)
from shelfrank.runtime import start_session
from shelfrank.schemas import SCHEMAS
from shelfrank.sources.sinks import write_parquet
from shelfrank.sources.tables import table_path
from shelfrank.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MAX_DISPLAY_ROWS = 40
_JOB_MODULES = (
    ingest,
    profiling,
    preparation,
    splits,
    training,
    recommending,
    evaluation,
    tuning,
    experiments,
    updates,
    streaming,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_arguments(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> argparse.Namespace:
    """Parse the job name, input tables and job options from the command line."""
    parser = argparse.ArgumentParser("shelfrank", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--data", metavar="FOLDER", help="the folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="one table's own path",
        )
        subparser.add_argument(
            "--output-dir",
            required=True,
            metavar="FOLDER",
            help="where results are written",
        )
        subparser.add_argument(
            "--show", action="store_true", help="print the first rows of the result"
        )
        for option, (type_hint, default) in _get_job_options(job).items():
            _add_option(subparser, option, type_hint, default)
    return parser.parse_args(argv)


def run_job(
    spark: SparkSession, args: argparse.Namespace, tables: Iterable[str] = SCHEMAS
) -> DataFrame:
    """Run the selected job, writing its result to ``<job>.parquet`` unless it writes its own output."""
    job, values = args.function, vars(args)
    table_paths = (
        {name: table_path(args.data, name) for name in tables} if args.data else {}
    )
    table_paths.update(args.table)
    options = {
        name: _get_option_value(values, name, default)
        for name, (_, default) in _get_job_options(job).items()
    }
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, table_paths, output_dir=args.output_dir, **options)
    return write_parquet(
        job(spark, table_paths, **options), table_path(args.output_dir, args.job)
    )


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    tables: Iterable[str] = SCHEMAS,
) -> None:
    """Run a job from ``modules`` in a new session. ``tables`` lists the table names to resolve under ``--data``."""
    args = parse_arguments(argv, modules)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    with start_session(f"shelfrank {args.job}") as spark:
        result = run_job(spark, args, tables)
        if args.show:
            result.show(_MAX_DISPLAY_ROWS)


def _get_job_options(job: Job) -> dict[str, tuple[Any, Any]]:
    """Return the type hint and default of each optional keyword-only parameter, excluding ``output_dir``."""
    type_hints = get_type_hints(job)
    defaults = job.__kwdefaults__ or {}
    return {
        name: (type_hints[name], default)
        for name, default in defaults.items()
        if name != "output_dir"
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    """Add a CLI option. A dataclass expands to one option per field, such as ``--settings.rank``."""
    if is_dataclass(default):
        for field, field_type in get_type_hints(type_hint).items():
            _add_option(parser, f"{name}.{field}", field_type, getattr(default, field))
        return
    value_type = (get_args(type_hint) or (type_hint,))[0]
    parser.add_argument(
        "--" + name.replace("_", "-"),
        dest=name,
        type=value_type,
        nargs="+" if get_origin(type_hint) is tuple else None,
        default=default,
        metavar=value_type.__name__.upper(),
        help=f"default: {default}",
    )


def _get_option_value(args: dict[str, Any], name: str, default: Any) -> Any:
    if is_dataclass(default):
        return replace(
            default,
            **{
                f.name: _get_option_value(args, f"{name}.{f.name}", None)
                for f in fields(default)
            },
        )
    return tuple(args[name]) if isinstance(args[name], list) else args[name]
