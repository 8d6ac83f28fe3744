"""The command line: ``python -m tillwatch JOB --data-dir IN --output-dir OUT``.

Every job is a command, and the job's keyword arguments are the command's options.
"""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import JOBS
from tillwatch.models.saved import SavedModel
from tillwatch.session import start_session
from tillwatch.sources import scratch
from tillwatch.sources.tables import Table

_VALUE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    SavedModel: SavedModel,
}

_COMMON_PARAMETERS = ("spark", "data_dir", "output_dir")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job_name, master, num_rows = (
        options.pop(name) for name in ("job", "master", "show")
    )
    spark = start_session(master, dict(options.pop("conf")))
    with scratch.scope():
        run_job(spark, job_name, **options).show(num_rows)


def run_job(
    spark: SparkSession, job_name: str, data_dir: str, output_dir: str, **arguments: Any
) -> DataFrame:
    """Run a job by name.

    Report jobs do not write their own output, so their results are saved to ``reports/<name>``.
    """
    job = JOBS[job_name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir=output_dir, **arguments)
    report_df = job(spark, data_dir, **arguments)
    return Table(spark, f"{output_dir}/reports/{job_name}").replace(report_df)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tillwatch", description="Card-payment fraud analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output-dir", required=True, help="the folder of the output tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name in _COMMON_PARAMETERS:
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        kwargs = _get_argparse_kwargs(parameter)
        if parameter.default is parameter.empty:
            parser.add_argument(option, required=True, **kwargs)
        else:
            default = parameter.default
            parser.add_argument(
                option, default=default, help="default: %(default)s", **kwargs
            )


def _get_argparse_kwargs(parameter: inspect.Parameter) -> Mapping[str, Any]:
    """Return ``add_argument`` kwargs that parse the parameter as its first supported type."""
    if dataclasses.is_dataclass(parameter.default):
        return {"type": partial(_parse_model_settings, parameter), "metavar": "JSON"}
    types = get_args(parameter.annotation) or [parameter.annotation]
    value_parser = next(
        _VALUE_PARSERS[arg_type] for arg_type in types if arg_type in _VALUE_PARSERS
    )
    return {
        "type": value_parser,
        "nargs": "+" if get_origin(parameter.annotation) is Sequence else None,
    }


def _parse_model_settings(parameter: inspect.Parameter, text: str) -> Any:
    """Apply JSON overrides to the default settings. A ``kind`` key may select another model type."""
    default = parameter.default
    defaults_by_kind = {
        settings_cls.kind: settings_cls()
        for settings_cls in get_args(parameter.annotation)
    }
    defaults_by_kind[default.kind] = default
    try:
        overrides = dict(json.loads(text))
        return dataclasses.replace(
            defaults_by_kind[overrides.pop("kind", default.kind)], **overrides
        )
    except (KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {text}: {error}") from error


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
