"""Readers for CSV files with per-file headers. Each file is accepted or rejected as a whole.

`parse_files` validates every file; the other functions extract records from the valid ones. Each
file, or part of a large file, is processed by the task that read it, so parsing needs no shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from dayloom.functions import csv
from dayloom.functions.charsets import UTF_8, decode
from dayloom.functions.text import count_line_feeds, strip_byte_order_mark
from dayloom.functions.values import parse_value
from dayloom.operators.columns import explode_with_position
from dayloom.operators.reuse import with_columns_computed_once
from dayloom.sources.files import open_store
from dayloom.sources.parts import (
    PART_COLUMNS,
    as_parts,
    make_decodable_record_splitter,
    make_csv_splitter,
)


def read_csv_files(
    spark: SparkSession, location: str, charset: str = UTF_8, where: str = "true"
) -> DataFrame:
    """Read CSV from a file, directory or packed table; see `parse_files` for the output columns."""
    return parse_files(
        open_store(spark, location).read(make_csv_splitter(charset), where), charset
    )


def read_raw_records(
    spark: SparkSession, location: str, charset: str = UTF_8
) -> DataFrame:
    """Return file_path, 1-based record_no and the unvalidated `record`, including headers.

    A file that can't be decoded yields one row with `undecodable` set and a null record.
    """
    files_df = as_parts(
        open_store(spark, location).read(make_decodable_record_splitter(charset))
    )
    files_df = with_columns_computed_once(
        files_df, text=decode(col("content"), charset)
    )
    text = col("text")
    text_without_bom = when(col("part_no") == 0, strip_byte_order_mark(text)).otherwise(
        text
    )
    files_df = files_df.withColumn(
        "undecodable", text.isNull() | col("known_fault").isNotNull()
    )
    records = when(~col("undecodable"), csv.split_records(text_without_bom)).otherwise(
        lit([None])
    )
    records_df = explode_with_position(
        files_df, records, "record_no", "record", col("rows_before")
    )
    return records_df.select("file_path", "undecodable", "record_no", "record")


def fetch_csv_files(
    requested_df: DataFrame, location: str, charset: str = UTF_8
) -> DataFrame:
    """Read only the files in `requested_df.file_path` from a directory or packed table."""
    files_df = open_store(requested_df.sparkSession, location).fetch(
        requested_df, make_csv_splitter(charset)
    )
    return parse_files(files_df, charset)


def parse_files(files_df: DataFrame, charset: str = UTF_8) -> DataFrame:
    """Replace each file's `content` with its `fault`, `header` and raw `records`.

    `fault` is null for a valid file. Otherwise it is the first match among "missing",
    "undecodable", "no_header", "open_quote" and "long_record" (more fields than the header),
    and `header` and `records` are null. Large files keep one row per part.
    """
    text = col("_text")
    records = col("_records")
    header = col("_header")
    fault = (
        when(text.isNull(), "undecodable")
        .when(size(records) == 0, "no_header")
        .when(~csv.has_balanced_quotes(try_element_at(records, lit(-1))), "open_quote")
        .when(~csv.fits_width(text, size(header)), "long_record")
    )
    validated_df = (
        as_parts(files_df)
        .withColumn("known_fault", expr("if(content IS NULL, 'missing', known_fault)"))
        .withColumn("_text", decode(col("content"), charset))
        .withColumn("_text", strip_byte_order_mark(text))
        .withColumn("_records", csv.split_records(text))
        .withColumn("_header", csv.split_header(get(records, 0)))
        .withColumn("_fault", coalesce("known_fault", fault))
    )
    is_valid = col("_fault").isNull()
    return with_columns_computed_once(
        validated_df,
        fault=col("_fault"),
        header=when(is_valid, header),
        records=when(is_valid, F.slice(records, 2, size(records))),
    ).drop("content", "known_fault", "_text", "_records", "_header", "_fault")


def filter_valid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed files that passed validation."""
    return parsed_df.filter(col("fault").isNull())


def file_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Return file_path and `outcome`: the file's fault, or "loaded" if it is valid."""
    return parsed_df.filter("part_no = 0").selectExpr(
        "file_path", "nvl(fault, 'loaded') AS outcome"
    )


def parse_text_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record, with 1-based `record_no` and `fields` sized to the header."""
    fields = csv.resize_fields(csv.split_fields(col("record")), size("header"))
    return _explode_raw_records(parsed_df).withColumn("fields", fields).drop("record")


def parse_typed_records(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Return file_path, modified_at, record_no and the `schema` columns, matched by header name.

    Duplicate header names resolve to the first occurrence. Absent columns and empty, missing or
    invalid values become null. Columns not in the schema are dropped.
    """
    column_names = lit(schema.names).cast("array<string>")
    header_indices = transform(
        column_names, lambda name: (array_position("header", name) - 1).cast("int")
    )
    records_df = _explode_raw_records(parsed_df.withColumn("places", header_indices))
    records_df = with_columns_computed_once(
        records_df, fields=csv.split_fields(col("record"))
    )
    columns = [
        parse_value(expr(f"get(fields, places[{index}])"), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    return records_df.select("file_path", "modified_at", "record_no", *columns)


def reassemble_records(files_df: DataFrame) -> DataFrame:
    """Split UTF-8 files, or parts from the raw-record splitter, into raw records with line ranges.

    Malformed files are included. The header is record 0. `closed` is false for a record with
    an unterminated quote.
    """
    content = col("content").cast("string")
    text = when(col("part_no") == 0, strip_byte_order_mark(content)).otherwise(content)
    records_df = as_parts(files_df).select("*", posexplode(csv.locate_records(text)))
    first_line = expr("lines_before + col.first_line")
    raw_record = col("col.raw_record")
    return records_df.select(
        "file_path",
        expr("rows_before + pos AS record_no"),
        first_line.alias("first_line"),
        (first_line + count_line_feeds(raw_record)).alias("last_line"),
        raw_record,
        csv.has_balanced_quotes(raw_record).alias("closed"),
    )


def _explode_raw_records(parsed_df: DataFrame) -> DataFrame:
    records_df = explode_with_position(
        parsed_df, col("records"), "record_no", "record", col("rows_before")
    )
    return records_df.drop("fault", "records", *PART_COLUMNS)
