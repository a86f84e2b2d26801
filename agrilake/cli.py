"""Command-line interface with one subcommand per job and one option per keyword-only job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from agrilake.functions.times import as_instant
from agrilake.plans.archive import queries as archive
from agrilake.plans.cache import queries as cache
from agrilake.plans.graph import queries as graph
from agrilake.plans.handhelds import queries as handhelds
from agrilake.plans.health import queries as health
from agrilake.plans.insights import queries as insights
from agrilake.plans.lake import queries as lake
from agrilake.plans.migration import queries as migration
from agrilake.plans.readings import queries as readings
from agrilake.plans.stations import queries as stations
from agrilake.session import build_session
from agrilake.streaming import queries as streams

_MODULES = (
    stations,
    archive,
    migration,
    readings,
    handhelds,
    graph,
    lake,
    cache,
    insights,
    health,
    streams,
)
_ARG_PARSERS = {datetime: as_instant, date: date.fromisoformat}
_OPTION_HELP = {
    "root": "the warehouse folder; without it, nothing is kept",
    "as_of": "the run time, as ISO time with zone (default: %(default)s)",
    "loads": "into how many successive loads the input is cut (default: %(default)s)",
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function in a `queries` module with a `data_dir` parameter."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "data_dir" in inspect.signature(function).parameters
    }


def _argparse_kwargs(annotation) -> dict:
    """Return the `add_argument` kwargs for a type annotation. Dataclasses are parsed from JSON objects."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if get_origin(annotation) is Sequence:
        return {"nargs": "*", **_argparse_kwargs(get_args(annotation)[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if is_dataclass(annotation):
        return {"type": lambda text: annotation(**json.loads(text)), "metavar": "JSON"}
    return {"type": _ARG_PARSERS.get(annotation, annotation)}


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "agrilake", description="Spark jobs for farm sensor and weather data."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, 20 rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
                    **_argparse_kwargs(parameter.annotation),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a job with report logging enabled, then write or show its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("agrilake").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
