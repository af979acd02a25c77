"""Build CLI options from job signatures and parse option values into job arguments."""

import json
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from inspect import Parameter, signature
from types import NoneType, UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dayloom.errors import JobError
from dayloom.operators.pivot import Pivot
from dayloom.plans.transfers import Transfer, collect_transfer_settings
from dayloom.plans.uploads import Tag
from dayloom.sources.event_log import read_log, stream_log
from dayloom.sources.tables import stream_parquet
from dayloom.streaming.runtime import StreamOptions


@dataclass(frozen=True)
class _OptionFormat:
    """An option's help metavar and value parser."""

    shown_as: str | None
    read: Callable[[SparkSession, str], Any]


def _table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.parquet(name) if "/" in name else spark.table(name)


def _read_table_stream(spark: SparkSession, name: str) -> DataFrame:
    return stream_parquet(spark, name) if "/" in name else spark.readStream.table(name)


def _parse_utc_timestamp(_: SparkSession, text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


_TABLE_METAVAR = "TABLE_OR_PARQUET_PATH"

_OPTION_FORMATS_BY_TYPE = {
    str: _OptionFormat(None, lambda _, text: text),
    int: _OptionFormat("N", lambda _, text: int(text)),
    float: _OptionFormat("NUMBER", lambda _, text: float(text)),
    datetime: _OptionFormat("UTC_TIME", _parse_utc_timestamp),
    Sequence[str]: _OptionFormat("A,B,...", lambda _, text: text.split(",")),
    Sequence[int]: _OptionFormat(
        "N,N,...", lambda _, text: list(map(int, text.split(",")))
    ),
    Mapping[str, str]: _OptionFormat("JSON", lambda _, text: json.loads(text)),
    DataFrame: _OptionFormat(_TABLE_METAVAR, _table),
    StructType: _OptionFormat("DDL", lambda _, text: StructType.fromDDL(text)),
    Sequence[Transfer]: _OptionFormat(
        _TABLE_METAVAR,
        lambda spark, name: collect_transfer_settings(_table(spark, name)),
    ),
    Tag: _OptionFormat("COLUMN=VALUE", lambda _, text: Tag(*text.split("=", 1))),
    Pivot: _OptionFormat("JSON", lambda _, text: Pivot(**json.loads(text))),
}


def add_options(parser: ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter except the SparkSession."""
    for parameter in signature(job).parameters.values():
        if parameter.annotation is StreamOptions:
            parser.add_argument(
                "--checkpoint", required=True, help="shared folder for progress"
            )
            parser.add_argument(
                "--every", help='keep running, at an interval such as "1 minute"'
            )
        elif parameter.annotation is bool:
            parser.add_argument(_get_flag_name(parameter), action="store_true")
        elif parameter.annotation is not SparkSession:
            required = parameter.default is parameter.empty
            parser.add_argument(
                _get_flag_name(parameter),
                required=required,
                metavar=_get_option_format(job, parameter).shown_as,
                help=(
                    None
                    if required or not parameter.default
                    else f"default: {parameter.default}"
                ),
            )


def parse_job_arguments(
    spark: SparkSession, job: Callable, options: Mapping[str, Any]
) -> dict[str, Any]:
    """Parse CLI options into job arguments, raising `JobError` for an invalid value."""
    arguments = {}
    for name, parameter in signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            arguments[name] = spark
        elif parameter.annotation is StreamOptions:
            arguments[name] = StreamOptions(options["checkpoint"], options.get("every"))
        elif parameter.annotation is bool:
            arguments[name] = name in options
        elif name in options:
            try:
                arguments[name] = _get_option_format(job, parameter).read(
                    spark, options[name]
                )
            except (TypeError, ValueError) as error:
                raise JobError(
                    f"{_get_flag_name(parameter)} cannot be {options[name]!r}: {error}"
                ) from error
    return arguments


def _get_flag_name(parameter: Parameter) -> str:
    return "--" + parameter.name.replace("_", "-")


def _get_option_format(job: Callable, parameter: Parameter) -> _OptionFormat:
    """Look up the option format by the parameter's type annotation.

    There are two special cases: `lines` is read from an event log, and a streaming job's first
    parameter is read as a stream if it is a DataFrame.
    """
    parameters = list(signature(job).parameters.values())
    is_stream = any(param.annotation is StreamOptions for param in parameters)
    param_type = parameter.annotation
    if parameter.name == "lines":
        return _OptionFormat("STORAGE_ROOT", stream_log if is_stream else read_log)
    if param_type is DataFrame and is_stream and parameter == parameters[0]:
        return _OptionFormat(_TABLE_METAVAR, _read_table_stream)
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    return _OPTION_FORMATS_BY_TYPE[param_type]
