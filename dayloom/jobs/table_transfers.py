"""Bulk load CSV files into any existing table, using that table's schema and format."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from dayloom.errors import JobError
from dayloom.functions.charsets import UTF_8
from dayloom.jobs.file_report import write_file_report
from dayloom.plans.transfers import validate_records, select_typed_values
from dayloom.schemas import RECORD_LINEAGE_SCHEMA, STRING, concat_schemas, optional
from dayloom.sinks.tables import Table
from dayloom.sources.csv_files import read_raw_records
from dayloom.workspace import materialize

REJECTED_RECORD_SCHEMA = concat_schemas(
    RECORD_LINEAGE_SCHEMA, optional(reason=STRING, bad_column=STRING, record=STRING)
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableTransferReport:
    """Summary counts for one table transfer."""

    table: str
    loaded_records: int
    rejected_records: int
    undecodable_files: int


def prepare_table(
    spark: SparkSession, table: str, schema: StructType, table_format: str = "parquet"
) -> Table:
    """Create the destination table if absent, with file_path and record_no followed by `schema`."""
    return Table(
        spark, table, concat_schemas(RECORD_LINEAGE_SCHEMA, schema), (), table_format
    ).create_if_absent()


def transfer_into_table(
    spark: SparkSession,
    input_path: str,
    table: str,
    charset: str = UTF_8,
    skip_rows: int = 1,
) -> TableTransferReport:
    """Append CSV records, including multiline records, to an existing table.

    Each file's first `skip_rows` records are skipped and the rest are numbered from 1. Fields map
    to columns by position, except for the lineage columns file_path and record_no, which are
    populated if the table has them. Records with an unclosed quote, the wrong number of fields or
    an invalid value go to `<table>_quarantine`. Undecodable files are skipped and listed in
    `<table>_report`.
    """
    destination = Table.find(spark, table)
    if destination is None:
        raise JobError(f"table {table} does not exist")
    lineage_columns = [
        name for name in RECORD_LINEAGE_SCHEMA.names if name in destination.schema.names
    ]
    schema = StructType(
        [field for field in destination.schema if field.name not in lineage_columns]
    )
    records = read_raw_records(spark, input_path, charset)
    validated = materialize(
        _validate_records(records, skip_rows, schema), by=["outcome"]
    )

    def filter_by_outcome(outcome: str) -> DataFrame:
        return validated.filter(col("outcome") == outcome)

    write_file_report(
        filter_by_outcome("undecodable").select("file_path", "outcome"),
        f"{table}_report",
    )
    quarantine = Table(
        spark, f"{table}_quarantine", REJECTED_RECORD_SCHEMA
    ).create_if_absent()
    quarantine.append(
        filter_by_outcome("rejected").select(REJECTED_RECORD_SCHEMA.names)
    )
    destination.append(
        filter_by_outcome("loaded").select(
            *lineage_columns, *select_typed_values(schema)
        )
    )
    counts = dict(validated.groupBy("outcome").count().collect())
    outcomes = ("loaded", "rejected", "undecodable")
    report = TableTransferReport(
        table, *(counts.get(outcome, 0) for outcome in outcomes)
    )
    log.info("%s", report)
    return report


def _validate_records(
    records: DataFrame, skip_rows: int, schema: StructType
) -> DataFrame:
    numbered = records.withColumn("record_no", col("record_no") - max(skip_rows, 0))
    validated = validate_records(
        numbered.filter("record_no > 0 OR undecodable"), schema
    )
    outcome = when(col("undecodable"), "undecodable").otherwise(col("outcome"))
    return validated.withColumns(
        {"outcome": outcome, "record": expr("nvl2(reason, record, NULL)")}
    )
