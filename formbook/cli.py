"""Run a job: python -m formbook JOB --data FOLDER --output FOLDER"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import fields, replace
from typing import Any

from pyspark.sql import DataFrame

from formbook.catalog import jobs
from formbook.features.sets import FEATURE_SETS
from formbook.models.learners import LEARNERS
from formbook.models.recipe import GRIDS, Recipe
from formbook.models.stacking import StackerSettings
from formbook.schema import TABLE_FIELDS
from formbook.session import build_session
from formbook.sources.tables import resolve_table_source
from formbook.sources.versions import save_table

_COMPONENT_REGISTRIES = {
    "feature_set": FEATURE_SETS,
    "learner": LEARNERS,
    "grid": GRIDS,
}


def main(
    argv: Sequence[str] | None = None,
    known: Mapping[str, Callable] | None = None,
    tables: Iterable[str] = TABLE_FIELDS,
) -> None:
    """Run a job from ``known`` (default: the racing jobs). ``tables`` lists the available input tables."""
    known = known or jobs()
    parser = _build_parser(known)
    args = parser.parse_args(argv)
    job = known[args.job]
    try:
        job_kwargs = _build_job_kwargs(job, args, tables)
    except (TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")

    result = job(build_session(args.master, dict(args.conf)), **job_kwargs)
    if isinstance(result, DataFrame):
        if args.output:
            result = save_table(result, f"{args.output}/result")
        result.show(args.show)


def _build_parser(known: Mapping[str, Callable]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(known.items())
    )
    parser = argparse.ArgumentParser(
        prog="formbook",
        description=__doc__,
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    key_value_opts = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("job", choices=known, metavar="JOB")
    parser.add_argument(
        "--data", metavar="FOLDER", help="the folder holding <table>.parquet"
    )
    parser.add_argument(
        "--table",
        help="the location of one table, such as race_cards=today.csv",
        **key_value_opts,
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where to write the job's tables and its result",
    )
    parser.add_argument(
        "--set",
        help="an option of the job or a field of its recipe, as JSON or text",
        **key_value_opts,
    )
    parser.add_argument("--conf", help="a Spark setting", **key_value_opts)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    return parser


def _build_job_kwargs(
    job: Callable, args: argparse.Namespace, tables: Iterable[str]
) -> dict[str, Any]:
    """Build the job's keyword arguments and validate them before a Spark session is started."""
    signature = inspect.signature(job)
    kwargs = {name: _parse_json_or_text(value) for name, value in args.set}
    if "stacking" in kwargs:
        kwargs["stacking"] = StackerSettings(**kwargs["stacking"])
    if "recipe" in signature.parameters:
        overrides = {
            field.name: kwargs.pop(field.name)
            for field in fields(Recipe)
            if field.name in kwargs
        }
        kwargs["recipe"] = replace(
            signature.parameters["recipe"].default,
            **_resolve_named_components(overrides),
        )
    if "data" in signature.parameters:
        default_sources = (
            {table: resolve_table_source(args.data, table) for table in tables}
            if args.data
            else {}
        )
        kwargs["data"] = default_sources | dict(args.table)
    if "output" in signature.parameters and args.output:
        kwargs["output"] = args.output
    signature.bind(None, **kwargs)
    return kwargs


def _resolve_named_components(overrides: dict[str, Any]) -> dict[str, Any]:
    for field, registry in _COMPONENT_REGISTRIES.items():
        if isinstance(overrides.get(field), str):
            if overrides[field] not in registry:
                raise ValueError(f"{field} must be one of {', '.join(registry)}")
            overrides[field] = registry[overrides[field]]
    return overrides


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _parse_json_or_text(value: str) -> Any:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value
