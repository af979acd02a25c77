"""Strict JSON Lines parsing: each line must be exactly one JSON object.

`from_json` stops after the first value, so it accepts trailing content. To detect this, a sentinel
key is inserted before the line's last brace. The parser reaches the sentinel only if that brace
closes the first object, so a single pass both validates and parses the line. The key is randomly
generated on every run so that it can't collide with keys in the input.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    octet_length,
    overlay,
    rtrim,
    schema_of_variant,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from dayloom.operators.reuse import with_columns_computed_once
from dayloom.schemas import BOOLEAN, STRING, concat_schemas, optional

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
    "columnNameOfCorruptRecord": "_unparsed",
}
_SENTINEL_KEY = f"_{secrets.token_hex(8)}"
_SENTINEL_SUFFIX = b',"%s":true}' % _SENTINEL_KEY.encode()
_PARSE_STATUS_SCHEMA = optional(**{_SENTINEL_KEY: BOOLEAN}, _unparsed=STRING)

_WHITE_SPACE = " \t\r\n"
_EMPTY_OBJECT_PATTERN = r"\A[ \t\r\n]*+\{[ \t\r\n]*+\}\z"


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the `line` column, adding `is_bad` and one column per field of `schema`.

    A line that isn't exactly one JSON object is flagged as bad and all its fields are null. A value
    of the wrong type becomes null without affecting other fields. Only lines that fail the first
    pass are parsed again.
    """
    line = col("line")
    record = col("_record")
    is_bad = col("is_bad")
    is_parsed = _is_fully_parsed(record)
    parsed_df = with_columns_computed_once(
        lines_df, _record=_parse_with_sentinel(line, schema)
    )
    parsed_df = parsed_df.withColumn(
        "is_bad", ~(is_parsed | _is_object(when(~is_parsed, line)))
    )
    field_columns = {
        field.name: when(is_parsed, record[field.name]).when(
            ~is_bad, _parse_field(line, field)
        )
        for field in schema
    }
    return parsed_df.withColumns(field_columns).drop("_record")


def is_string_field(line: Column, key: str) -> Column:
    """Return whether the top-level `key` of a JSON object has a string value."""
    return (
        schema_of_variant(_parse_field(line, StructField(key, VariantType())))
        == "STRING"
    )


def _is_object(line: Column) -> Column:
    """Return whether a line is a single JSON object of any schema, ignoring trailing whitespace."""
    trimmed = rtrim(line, lit(_WHITE_SPACE))
    has_sentinel = _parse_with_sentinel(trimmed, StructType())[_SENTINEL_KEY]
    return (has_sentinel | trimmed.rlike(_EMPTY_OBJECT_PATTERN)).eqNullSafe(True)


def _parse_with_sentinel(line: Column, schema: StructType) -> Column:
    # Use a byte offset to locate the last brace without counting characters.
    line_with_sentinel = overlay(
        line.cast("binary"), lit(_SENTINEL_SUFFIX), octet_length(line)
    )
    json_text = when(line.endswith("}"), line_with_sentinel.cast("string"))
    return from_json(
        json_text, concat_schemas(schema, _PARSE_STATUS_SCHEMA), _STRICT_JSON_OPTIONS
    )


def _is_fully_parsed(record: Column) -> Column:
    return record[_SENTINEL_KEY].eqNullSafe(True) & record["_unparsed"].isNull()


def _parse_field(line: Column, field: StructField) -> Column:
    return from_json(line, StructType([field]), _STRICT_JSON_OPTIONS)[field.name]
