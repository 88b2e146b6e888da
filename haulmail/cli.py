"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from haulmail.catalog import Job, discover_jobs
from haulmail.plans.saved import SavedEnrichment
from haulmail.session import build_session
from haulmail.settings import Settings, Thresholds
from haulmail.sources.flat_files import write_by_suffix
from haulmail.sources.warehouse import CatalogWarehouse, Source, open_source

_MULTI_VALUE = "several"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    is_multi_job = options["command"] == _MULTI_VALUE
    job_names = options["jobs"] if is_multi_job else [options["command"]]
    try:
        kwargs_by_job = {
            name: _build_job_kwargs(jobs[name], options) for name in job_names
        }
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("haulmail").setLevel(logging.INFO)
    spark = build_session(options["master"], dict(options["conf"]))
    source = _resolve_source(spark, options)
    if is_multi_job:
        source = open_source(spark, source)
    for name, job_kwargs in kwargs_by_job.items():
        output = options["output"]
        if is_multi_job:
            output = (
                f"{output}/{name}"
                if _accepts_output(jobs[name])
                else f"{output}/{name}.parquet"
            )
        _run_job(jobs[name], spark, source, job_kwargs, output)


def _resolve_source(spark: SparkSession, options: Mapping[str, Any]) -> Source:
    if options["from_saved"]:
        settings = Settings(**_build_job_kwargs(Settings, options))
        return SavedEnrichment(spark, options["from_saved"], settings)
    return options["source"] or CatalogWarehouse(spark, options["catalog"])


def _run_job(
    job: Job,
    spark: SparkSession,
    source: Source,
    job_kwargs: dict[str, Any],
    output: str | None,
) -> None:
    if output is None:
        job(spark, source, **job_kwargs).show(truncate=60)
    elif _accepts_output(job):
        job(spark, source, output=output, **job_kwargs)
    else:
        write_by_suffix(job(spark, source, **job_kwargs), output)


def _accepts_output(job: Job) -> bool:
    return "output" in inspect.signature(job).parameters


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters
    return [
        param
        for name, param in params.items()
        if name not in ("spark", "source", "output")
    ]


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    source_group = common.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder that holds the tables as <name>.parquet"
    )
    source_group.add_argument(
        "--catalog", metavar="NAMESPACE", help="namespace that holds the tables"
    )
    source_group.add_argument(
        "--from-saved", metavar="FOLDER", help="output of save_enrichment"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )

    parser = argparse.ArgumentParser(
        prog="haulmail", description="Freight mail analytics."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    add_command = partial(
        subparsers.add_parser,
        parents=[common],
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        job_parser = add_command(name, help=summary, description=docstring)
        job_parser.add_argument(
            "--output", help="where to write; without it, show the first rows"
        )
        for param in _get_job_parameters(job):
            _add_option(job_parser, param.name, param.annotation, param.default)

    multi_job_parser = add_command(
        _MULTI_VALUE, help="Run several jobs on one search of the mail."
    )
    multi_job_parser.add_argument("jobs", nargs="+", choices=jobs, metavar="JOB")
    multi_job_parser.add_argument(
        "--output", required=True, help="folder to hold one output per job"
    )
    _add_option(multi_job_parser, "settings", Settings, None)
    _add_option(multi_job_parser, "thresholds", Thresholds, None)
    return parser


def _add_option(parser: Any, name: str, param_type: Any, default: object) -> None:
    """Add a CLI option for a parameter, or one option per field if it is a dataclass."""
    if dataclasses.is_dataclass(param_type):
        group = parser.add_argument_group(name, inspect.getdoc(param_type))
        for field in dataclasses.fields(param_type):
            _add_option(group, field.name, field.type, field.default)
        return
    if isinstance(param_type, UnionType):
        param_type = (
            _parse_optional_int if param_type == int | None else get_args(param_type)[0]
        )
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is tuple:
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    elif get_origin(param_type) is Mapping:
        kwargs = {"type": _parse_key_value, "nargs": "+", "metavar": "NAME=VALUE"}
        default = None
    else:
        kwargs = {"type": date.fromisoformat if param_type is date else param_type}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=argparse.SUPPRESS,
        help=None if default is None else f"default: {default}",
        **kwargs,
    )


def _build_job_kwargs(job: Job, options: Mapping[str, Any]) -> dict[str, Any]:
    """Build the keyword arguments for a job or settings dataclass from the parsed options."""
    kwargs = {}
    for param in _get_job_parameters(job):
        name, param_type = param.name, param.annotation
        if dataclasses.is_dataclass(param_type):
            overrides = _build_job_kwargs(param_type, options)
            kwargs[name] = dataclasses.replace(param.default, **overrides)
        elif isinstance(options.get(name), list):
            kwargs[name] = (tuple if get_origin(param_type) is tuple else dict)(
                options[name]
            )
        elif name in options:
            kwargs[name] = options[name]
    return kwargs


def _parse_optional_int(text: str) -> int | None:
    return None if text.lower() == "none" else int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value
