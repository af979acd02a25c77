"""CSV import and export for tables containing multi-line text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dayloom.jobs.file_report import write_file_report
from dayloom.operators.pivot import Pivot, materialize_summary, compute_pivot_cells
from dayloom.plans.csv_reports import infer_schema
from dayloom.schemas import RECORD_LINEAGE_SCHEMA, concat_schemas
from dayloom.sinks.files import STANDARD_CSV_OPTIONS, write_csv_shards
from dayloom.sinks.tables import Table
from dayloom.sources.csv_files import file_outcomes, read_csv_files, parse_typed_records
from dayloom.workspace import materialize


def load_csv_table(
    spark: SparkSession,
    input_path: str,
    table: str,
    schema: StructType | None = None,
    table_format: str = "parquet",
    max_columns: int | None = None,
) -> Table:
    """Overwrite a table with the records from all valid UTF-8 CSV files.

    If `schema` is omitted, it is inferred from all values and rejected if it exceeds `max_columns`.
    Malformed files are skipped and listed in `<table>_report`, which is written first.
    """
    parsed = materialize(read_csv_files(spark, input_path))
    write_file_report(file_outcomes(parsed), f"{table}_report")
    schema = schema or infer_schema(parsed, max_columns)
    target = Table(
        spark,
        table,
        concat_schemas(RECORD_LINEAGE_SCHEMA, schema),
        file_format=table_format,
    )
    target.replace(parse_typed_records(parsed, schema).drop("modified_at"), staged=True)
    return target


def export_csv(rows: DataFrame, output_folder: str) -> None:
    """Export a table as standard CSV files with headers, overwriting any previous export."""
    write_csv_shards(rows, output_folder, mode="overwrite")


def export_pivot(
    rows: DataFrame, pivot: Pivot, output_folder: str, max_rows: int | None = None
) -> None:
    """Compute a pivot table over any number of rows, and export its cells as one small CSV file."""
    cells = materialize_summary(compute_pivot_cells(rows, pivot), max_rows).coalesce(1)
    sorted_df = cells.sortWithinPartitions(
        "all_rows", "row_label", "all_columns", "column_label"
    )
    export_csv(sorted_df, output_folder)


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export. Values round-trip unchanged, except that empty strings become null."""
    reader = spark.read.options(**STANDARD_CSV_OPTIONS)
    return reader.csv(
        folder, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
