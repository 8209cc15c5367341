"""Command-line interface: list jobs or source tables, or run a job with JSON settings."""

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from paylens.catalog import SECTIONS, index_jobs_by_name
from paylens.plans.studies import STUDIES
from paylens.runtime import build_session
from paylens.settings import SettingsError, Study, require
from paylens.sources.files import Folder
from paylens.sources.outputs import Outputs
from paylens.sources.tables import is_jdbc_source, list_tables

PREVIEW_ROWS = 20


def _apply_override(default: object, override: object) -> object:
    """Apply a JSON override to a default setting. Objects are merged recursively, changing only the given fields."""
    if isinstance(default, Study) and isinstance(override, str):
        require(
            override in STUDIES,
            f"no standard study for {override!r}; choose from {list(STUDIES)}",
        )
        return STUDIES[override]
    if dataclasses.is_dataclass(default):
        return dataclasses.replace(
            default, **_resolve_overrides(vars(default), override)
        )
    if isinstance(default, datetime.date):
        return datetime.date.fromisoformat(override)
    return override


def _resolve_overrides(defaults: Mapping, overrides: Mapping) -> dict:
    require(
        isinstance(overrides, Mapping),
        f"expected an object with some of {list(defaults)}, not {overrides!r}",
    )
    unknown_keys = sorted(set(overrides) - set(defaults))
    require(
        not unknown_keys,
        f"unknown settings {unknown_keys}; choose from {list(defaults)}",
    )
    return {
        name: _apply_override(defaults[name], value)
        for name, value in overrides.items()
    }


def default_settings(job: Callable) -> dict:
    """Return a job's optional parameters and their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _list_jobs(sections: Mapping[str, Sequence[Callable]]) -> None:
    for section, jobs in sections.items():
        print(section)
        for job in jobs:
            print(f"  {job.__name__:<31}{inspect.getdoc(job).splitlines()[0]}")


def _describe(job: Callable) -> None:
    print(inspect.getdoc(job))
    for name, default in default_settings(job).items():
        value = (
            dataclasses.asdict(default)
            if dataclasses.is_dataclass(default)
            else default
        )
        print(f"  {name}: {json.dumps(value, default=str)}")


def _run(job: Callable, args: argparse.Namespace) -> None:
    defaults = default_settings(job)
    settings_json = (
        args.settings
        if args.settings.lstrip().startswith("{")
        else Path(args.settings).read_text()
    )
    settings = _resolve_overrides(defaults, json.loads(settings_json))
    if "store" in defaults:
        require(
            args.store,
            f"{job.__name__} keeps tables between runs; name their folder with --store",
        )
        settings["store"] = args.store
    if "output" in defaults:
        settings["output"] = args.output

    spark = build_session(args.master)
    require(
        is_jdbc_source(args.source) or Folder(spark, args.source).exists(),
        f"{args.source} does not exist",
    )
    require(
        not args.output or not Folder(spark, args.output).entries(),
        f"{args.output} is not empty",
    )
    result_df = job(spark, args.source, **settings)
    if args.output:
        result_df = Outputs(spark, args.output, job.__name__).table("result", result_df)
    result_df.show(PREVIEW_ROWS)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paylens", description="Pay-equity analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and its settings"
    )
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    tables_parser = subparsers.add_parser("tables", help="list the tables in a source")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", help="one of the names that 'list' shows")
    for subparser in (run_parser, tables_parser):
        subparser.add_argument(
            "--source",
            required=True,
            help="the folder with the input tables, or a JDBC address",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    run_parser.add_argument(
        "--output", help="a new folder for the result, exports and reports"
    )
    run_parser.add_argument(
        "--store", help="the folder in which loads and streams keep their tables"
    )
    run_parser.add_argument(
        "--settings",
        default="{}",
        help="a JSON object, or the path of a file that holds one",
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    sections: Mapping[str, Sequence[Callable]] = SECTIONS,
) -> None:
    """Run a CLI command against the jobs in ``sections``, which defaults to the pay analytics jobs."""
    parser = _parser()
    jobs = index_jobs_by_name(sections)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("paylens").setLevel(logging.INFO)
    try:
        require(
            "job" not in args or args.job in jobs, "no such job; 'list' shows them all"
        )
        if args.command == "list":
            _list_jobs(sections)
        elif args.command == "tables":
            print(*list_tables(build_session(args.master), args.source), sep="\n")
        elif args.command == "describe":
            _describe(jobs[args.job])
        else:
            _run(jobs[args.job], args)
    except (
        SettingsError,
        FileNotFoundError,
        FileExistsError,
        json.JSONDecodeError,
    ) as error:
        parser.error(str(error))
