"""Transformations that add a constant tag column to uploaded CSV files of any schema."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat_ws,
    lit,
    size,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from dayloom.functions import csv
from dayloom.operators.reuse import with_columns_computed_once
from dayloom.plans.csv_reports import infer_columns
from dayloom.schemas import (
    RECORD_LINEAGE_SCHEMA,
    SERVICE_REQUEST_SCHEMA,
    STRING,
    concat_schemas,
    required,
)
from dayloom.sources.csv_files import filter_valid_files, parse_typed_records


@dataclass(frozen=True)
class Tag:
    """A constant column that marks a row as processed."""

    column: str = "tag"
    value: str = "ingested"


DEFAULT_TAG = Tag()

# Column metadata key under which `tag_records` stores the CSV header name.
HEADER_NAME = "header_name"


def tag_files(parsed: DataFrame, tag: Tag) -> DataFrame:
    """Return the `header` and CSV `records` of valid files with the tag column appended.

    If a file already has the tag column, it keeps its position and its values are overwritten.
    """
    header = col("header")
    width = col("width")
    tag_position = col("tag_place")

    def append_tag(record: Column) -> Column:
        return concat_ws(
            ",", csv.resize_record(record, width), csv.quote(lit(tag.value))
        )

    def overwrite_tag(record: Column) -> Column:
        fields = csv.resize_fields(csv.split_fields(record), width)
        return csv.format_record(
            transform(
                fields,
                lambda field, i: when(i + 1 == tag_position, tag.value).otherwise(
                    field
                ),
            )
        )

    files = with_columns_computed_once(
        filter_valid_files(parsed),
        width=size(header),
        tag_place=array_position(header, tag.column),
    )
    records = when(tag_position > 0, transform("records", overwrite_tag))
    tagged_columns = {
        "header": when(tag_position > 0, header).otherwise(
            array_append(header, tag.column)
        ),
        "records": records.otherwise(transform("records", append_tag)),
    }
    return files.withColumns(tagged_columns).drop("width", "tag_place")


def build_tagged_request_schema(tag: Tag) -> StructType:
    """Return the output schema of `tag_requests`."""
    return concat_schemas(
        RECORD_LINEAGE_SCHEMA, SERVICE_REQUEST_SCHEMA, required(**{tag.column: STRING})
    )


def tag_requests(parsed: DataFrame, tag: Tag) -> DataFrame:
    """Parse valid files as service requests, matching columns by header name, and add the tag."""
    requests = parse_typed_records(parsed, SERVICE_REQUEST_SCHEMA).drop("modified_at")
    return requests.withColumn(tag.column, lit(tag.value))


def tag_records(
    parsed: DataFrame, tag: Tag, max_columns: int | None = None
) -> DataFrame:
    """Return file_path, record_no, a typed column for every header name, and the tag.

    Header names are compared after ASCII lowercasing, and the first occurrence of a duplicate in
    a file is used. Underscores are appended to names that are empty or would collide in Spark.
    """
    lowercase_header = transform(
        "header", lambda name: translate(name, ascii_uppercase, ascii_lowercase)
    )
    files = parsed.withColumn("header", lowercase_header)
    tag_name = tag.column.encode().lower().decode()
    fields = [
        field for field in infer_columns(files, max_columns) if field.name != tag_name
    ]
    records = parse_typed_records(files, StructType(fields)).select("*", lit(tag.value))
    positional_df = records.toDF(*map(str, range(len(records.columns))))

    columns = {
        name: col(index).alias(name)
        for name, index in (("file_path", "0"), ("record_no", "2"))
    }
    for position, header in enumerate([*(field.name for field in fields), tag_name], 3):
        name = header or "_"
        while name.upper().lower() in columns:
            name += "_"
        column = col(str(position)).alias(name, metadata={HEADER_NAME: header})
        columns[name.upper().lower()] = column
    return positional_df.select(*columns.values())
