"""Transform customer files by mapping them to a table schema or selecting their first columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat_ws,
    least,
    lit,
    size,
    transform,
)
from pyspark.sql.types import StructType

from dayloom.errors import JobError
from dayloom.functions import csv
from dayloom.schemas import CUSTOMER_COLUMN_TYPES, STRING, optional
from dayloom.sources.csv_files import filter_valid_files, parse_typed_records

ROW_INDEX = "row_index"


def build_customer_schema(renames: Mapping[str, str]) -> StructType:
    """Return the customer schema with renamed columns, in the order of `renames`."""
    return optional(
        **{new: CUSTOMER_COLUMN_TYPES.get(new, STRING) for new in renames.values()}
    )


def parse_customer_records(parsed: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Parse the columns in `renames` by header name and rename them."""
    source_types = {
        old: CUSTOMER_COLUMN_TYPES.get(new, STRING) for old, new in renames.items()
    }
    records = parse_typed_records(parsed, optional(**source_types))
    return records.toDF("file_path", "modified_at", "record_no", *renames.values())


def indexed_first_columns(parsed: DataFrame, columns: int) -> DataFrame:
    """Truncate the `header` and CSV `records` of valid files to their first `columns` columns.

    A 0-based row index, which restarts for each file, is prepended.
    """
    if columns < 1:
        raise JobError(f"cannot keep {columns} columns; at least one is needed")
    files = filter_valid_files(parsed).withColumn(
        "width", least(size("header"), lit(columns))
    )

    def resize_and_index(record: Column, position: Column) -> Column:
        index = (col("rows_before") + position).cast("string")
        return concat_ws(",", index, csv.resize_record(record, col("width")))

    header = array_prepend(F.slice("header", 1, columns), ROW_INDEX)
    return files.withColumns(
        {"header": header, "records": transform("records", resize_and_index)}
    )
