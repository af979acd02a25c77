"""Profile and validate CSV files before loading them.

`parsed` is the output of `dayloom.sources.csv_files.parse_files`. Invalid files are excluded
everywhere except in `validate_files`.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_size,
    col,
    count_if,
    explode_outer,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from dayloom.errors import SchemaMismatch
from dayloom.functions import csv
from dayloom.functions.sketches import estimate_distinct, fingerprint
from dayloom.functions.values import parse_value
from dayloom.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, optional
from dayloom.sources.csv_files import filter_valid_files, parse_text_records

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = (BIGINT, DOUBLE, BOOLEAN)


def preview_records(parsed: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` records of each file, by position in the file."""
    records = parse_text_records(
        parsed.withColumn("records", F.slice("records", 1, limit))
    )
    preview = records.filter(col("record_no") <= limit)
    return preview.select("file_path", "record_no", "header", "fields")


def infer_types(parsed: DataFrame) -> DataFrame:
    """Infer column types per file, as the first of bigint, double and boolean to fit all values.

    Empty fields are ignored. All other columns fall back to string.
    """
    by_column = _explode_cells(parsed).groupBy("file_path", "column_no", "column_name")
    return by_column.agg(_infer_cell_type(), F.count("value").alias("filled_values"))


def infer_columns(parsed: DataFrame, max_columns: int | None = None) -> StructType:
    """Infer one type per column name across all files, in header order.

    Headerless files can add unbounded names; exceeding `max_columns` raises `SchemaMismatch`.
    """
    by_column = _explode_named_cells(parsed).groupBy("column_name")
    types = by_column.agg(F.min("column_no").alias("place"), _infer_cell_type())
    ordered = types.orderBy("place", "column_name")
    rows = ordered.collect() if max_columns is None else ordered.take(max_columns + 1)
    if max_columns is not None and len(rows) > max_columns:
        raise SchemaMismatch(
            f"the files have over {max_columns} different header names"
        )
    types_by_name = {
        dtype.simpleString(): dtype for dtype in (*_INFERRED_TYPES, STRING)
    }
    return optional(
        **{row.column_name: types_by_name[row.inferred_type] for row in rows}
    )


def infer_schema(parsed: DataFrame, max_columns: int | None = None) -> StructType:
    """Infer a table's schema, with a column for every non-empty header name."""
    schema = StructType(
        [field for field in infer_columns(parsed, max_columns) if field.name]
    )
    name_counts = Counter(name.lower() for name in schema.names)
    if case_conflicts := [name for name, count in name_counts.items() if count > 1]:
        raise SchemaMismatch(
            f"headers spell {case_conflicts} in several cases; declare a schema"
        )
    return schema


def profile_columns(parsed: DataFrame) -> DataFrame:
    """Profile each column across all files, using the first occurrence of duplicate header names.

    `distinct_values` and `median_length` are sketch-based estimates; the other metrics are exact.
    """
    length = F.length("value").cast("bigint")
    by_column = _explode_named_cells(parsed).groupBy("column_name")
    return by_column.agg(
        count_if("in_record").alias("records"),
        F.count("value").alias("filled_values"),
        F.max(length).alias("max_length"),
        estimate_distinct(fingerprint(col("value"))).alias("distinct_values"),
        percentile_approx(length, 0.5, 2_000).alias("median_length"),
    )


def detect_header_drift(parsed: DataFrame, expected: Sequence[str]) -> DataFrame:
    """List the distinct headers and how each differs from the `expected` names."""
    names = lit(list(expected))
    is_reordered = array_intersect("header", names) != array_intersect(names, "header")
    by_header = filter_valid_files(parsed).groupBy("header")
    return by_header.agg(
        array_except(names, "header").alias("missing_columns"),
        F.filter("header", lambda name: ~array_contains(names, name)).alias(
            "extra_columns"
        ),
        is_reordered.alias("reordered"),
        count_if(col("part_no") == 0).alias("files"),
        F.sum(array_size("records")).alias("records"),
        F.min("modified_at").alias("first_seen"),
    )


def validate_files(parsed: DataFrame, checked_field: StructField) -> DataFrame:
    """Report each file's `status` and, for valid files, count the data a load would lose.

    `short_records` have fewer fields than the header. `invalid_values` are non-empty values of
    `checked_field` that can't be parsed as its type.
    """
    field_index = (array_position("header", checked_field.name) - 1).cast("int")

    def is_invalid(fields: Column) -> Column:
        raw_value = get(fields, field_index)
        return (
            raw_value.isNotNull()
            & parse_value(raw_value, checked_field.dataType).isNull()
        )

    metrics = {
        "records": col("rows"),
        "short_records": F.filter("rows", lambda fields: size(fields) < size("header")),
        "invalid_values": F.filter("rows", is_invalid),
    }
    by_file = parsed.withColumn("rows", transform("records", csv.split_fields)).groupBy(
        "file_path",
        expr("nvl(fault, 'sound') AS status"),
        expr("bigint(array_size(header)) AS header_fields"),
    )
    return by_file.agg(
        *(F.sum(array_size(rows)).alias(name) for name, rows in metrics.items())
    )


def count_lost_values(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Count the non-empty values per column that a load with `schema` would silently drop.

    `reason` is "undeclared" for a column missing from the schema, "repeated" for later occurrences
    of a duplicate header name, and "invalid" for a value that can't be parsed as the column's type.
    `example` is the minimum dropped value, and `example_file` the minimum path containing it.
    """
    name, value = col("column_name"), col("value")
    reason = when(~name.isin(schema.names), "undeclared").when(
        col("is_repeat"), "repeated"
    )
    for dtype in dict.fromkeys(
        field.dataType for field in schema if field.dataType != STRING
    ):
        has_type = name.isin(
            [field.name for field in schema if field.dataType == dtype]
        )
        reason = reason.when(has_type & parse_value(value, dtype).isNull(), "invalid")
    non_null_cells = _explode_cells(parsed).filter(value.isNotNull())
    lost_cells = non_null_cells.withColumn("reason", reason).filter(
        "reason IS NOT NULL"
    )
    per_file = lost_cells.groupBy("column_name", "reason", "file_path").agg(
        F.count("*").alias("lost_values"), F.min(value).alias("example")
    )
    example = F.min(struct("example", col("file_path").alias("example_file"))).alias(
        "least"
    )
    totals = per_file.groupBy("column_name", "reason").agg(
        F.sum("lost_values").alias("lost_values"), F.count("*").alias("files"), example
    )
    return totals.select("column_name", "reason", "lost_values", "files", "least.*")


def _infer_cell_type() -> Column:
    """Return an aggregate expression for the name of the narrowest type that fits all values."""
    value = col("value")
    inferred = when(F.count(value) == 0, "string")
    for dtype in _INFERRED_TYPES:
        all_parseable = F.count(parse_value(value, dtype)) == F.count(value)
        inferred = inferred.when(all_parseable, dtype.simpleString())
    return inferred.otherwise("string").alias("inferred_type")


def _explode_named_cells(parsed: DataFrame) -> DataFrame:
    """Return cells for the first occurrence of each header name, as a lookup by name would."""
    return _explode_cells(parsed).filter("NOT is_repeat")


def _explode_cells(parsed: DataFrame) -> DataFrame:
    """Return one row per record and column; a file without records yields one row per column.

    `is_repeat` flags columns whose name already appeared earlier in the header.
    """
    repeats = transform(
        "header", lambda name, index: array_position("header", name) <= index
    )
    files = filter_valid_files(parsed).withColumn("repeats", repeats)
    records = files.select("*", explode_outer("records").alias("record"))
    rows = records.withColumns(
        {
            "in_record": col("record").isNotNull(),
            "fields": csv.split_fields(col("record")),
        }
    )
    return rows.select(
        "*", posexplode("header").alias("index", "column_name")
    ).selectExpr(
        "file_path",
        "bigint(index + 1) AS column_no",
        "column_name",
        "repeats[index] AS is_repeat",
        "in_record",
        "get(fields, index) AS value",
    )
