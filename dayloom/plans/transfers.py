"""Bulk transfers that load CSV files (one record per line) into tables by column position."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from dayloom.functions import csv
from dayloom.functions.names import string_literal
from dayloom.functions.text import strip_byte_order_mark
from dayloom.functions.values import parse_value
from dayloom.operators.reuse import with_columns_computed_once
from dayloom.schemas import (
    BIGINT,
    LINE_LINEAGE_SCHEMA,
    SERVICE_REQUEST_SCHEMA,
    STRING,
    concat_schemas,
    optional,
    required,
)
from dayloom.sources.text import explode_file_lines

TRANSFER_LINEAGE_SCHEMA = concat_schemas(
    required(transfer_name=STRING), LINE_LINEAGE_SCHEMA
)
REJECTED_LINE_SCHEMA = concat_schemas(
    TRANSFER_LINEAGE_SCHEMA, optional(reason=STRING, bad_column=STRING, line=STRING)
)
LINE_COUNTS_SCHEMA = required(
    skipped_lines=BIGINT, loaded_lines=BIGINT, rejected_lines=BIGINT
)

_SETTINGS_SCHEMA = optional(
    transfer_name=STRING,
    source_prefix=STRING,
    destination_table=STRING,
    skip_rows=BIGINT,
)


@dataclass(frozen=True)
class Transfer:
    """Settings for a bulk transfer.

    A transfer matches files whose path starts with the literal `source_prefix` and skips the
    first `skip_rows` lines of each, regardless of content.
    """

    transfer_name: str
    source_prefix: str
    destination_table: str
    skip_rows: int | None = 0


def collect_transfer_settings(configs: DataFrame) -> list[Transfer]:
    """Collect a settings table with one row per transfer into a sorted list."""
    return [Transfer(**row.asDict()) for row in sorted(configs.collect())]


def get_matching_transfers(transfers: Sequence[Transfer]) -> Column:
    """Return the settings of the transfers matching `file_path` as an array of structs."""
    settings = arrays_zip(
        lit([transfer.transfer_name for transfer in transfers]),
        lit([transfer.source_prefix for transfer in transfers]),
        lit([transfer.destination_table for transfer in transfers]),
        lit([transfer.skip_rows or 0 for transfer in transfers]),
    ).cast(ArrayType(_SETTINGS_SCHEMA))
    return F.filter(
        settings,
        lambda transfer: col("file_path").startswith(transfer["source_prefix"]),
    )


def matches_any_transfer(transfers: Sequence[Transfer]) -> Column:
    """Return whether `file_path` matches any transfer; unmatched files need not be opened."""
    return size(get_matching_transfers(transfers)) > 0


def assign_files(files: DataFrame, transfers: Sequence[Transfer]) -> DataFrame:
    """Return one row per file and matching transfer, with `transfer_name` and `skip_rows`."""
    matched_files = files.select("*", inline(get_matching_transfers(transfers)))
    return matched_files.drop("source_prefix", "destination_table")


def validate_lines(
    assigned_files: DataFrame, schema: StructType = SERVICE_REQUEST_SCHEMA
) -> DataFrame:
    """Apply `validate_records` to each line, skipping empty lines and the first `skip_rows`.

    A byte-order mark at the start of a file is stripped. Only rejected lines retain their text.
    """
    line = col("line")
    is_data_line = expr("line_no > skip_rows AND line != ''")
    without_bom = when(col("line_no") == 1, strip_byte_order_mark(line)).otherwise(line)
    lines = explode_file_lines(assigned_files).withColumn(
        "record", when(is_data_line, without_bom)
    )
    validated = validate_records(lines, schema)
    return validated.withColumn("line", when(col("reason").isNotNull(), line)).drop(
        "record"
    )


def validate_records(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate each CSV `record`, adding an `outcome` and parsed values for `select_typed_values`.

    Null records are "skipped". A record is "rejected", with a `reason`, if it has an unclosed
    quote, the wrong field count, or a value invalid for its column type (`bad_column` names the
    first such column). All other records are "loaded".
    """
    record = col("record")
    df = with_columns_computed_once(
        df, closed=csv.has_balanced_quotes(record), fields=csv.split_fields(record)
    )
    values = {
        f"value_{index}": parse_value(expr(f"get(fields, {index})"), field.dataType)
        for index, field in enumerate(schema)
    }
    typed = df.withColumns(values).withColumn(
        "bad_column", _find_first_invalid_column(schema)
    )
    reason = (
        when(~col("closed"), "open_quote")
        .when(array_size("fields") != len(schema), "field_count")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    result_columns = {
        "outcome": expr(
            "if(record IS NULL, 'skipped', nvl2(reason, 'rejected', 'loaded'))"
        ),
        "bad_column": expr("if(reason = 'bad_value', bad_column, NULL)"),
    }
    return (
        with_columns_computed_once(typed, reason=reason)
        .withColumns(result_columns)
        .drop("closed", "fields")
    )


def select_typed_values(schema: StructType) -> list[Column]:
    """Return the parsed value columns of validated records, aliased to the schema's names."""
    return [
        col(f"value_{index}").alias(name) for index, name in enumerate(schema.names)
    ]


def loaded_lines(
    validated: DataFrame, schema: StructType = SERVICE_REQUEST_SCHEMA
) -> DataFrame:
    """Return loaded lines with their lineage columns, `modified_at` and typed values."""
    loaded = validated.filter("outcome = 'loaded'")
    return loaded.select(
        *TRANSFER_LINEAGE_SCHEMA.names, "modified_at", *select_typed_values(schema)
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return rejected lines with their lineage columns, rejection reason and raw text."""
    return validated.filter("outcome = 'rejected'").select(REJECTED_LINE_SCHEMA.names)


def count_line_outcomes(validated: DataFrame) -> DataFrame:
    """Count skipped, loaded and rejected lines for each transfer with at least one line."""
    return validated.groupBy("transfer_name").agg(
        expr("count_if(outcome = 'skipped') AS skipped_lines"),
        expr("count_if(outcome = 'loaded') AS loaded_lines"),
        expr("count_if(outcome = 'rejected') AS rejected_lines"),
    )


def _find_first_invalid_column(schema: StructType) -> Column:
    """Return the name of the first column whose non-null raw value parsed to null."""
    candidates = [
        f"if(get(fields, {index}) IS NOT NULL AND value_{index} IS NULL,"
        f" {string_literal(field.name)}, NULL)"
        for index, field in enumerate(schema)
        if field.dataType != STRING
    ]
    return expr(f"coalesce({', '.join([*candidates, 'string(NULL)'])})")
