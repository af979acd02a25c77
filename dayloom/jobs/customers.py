"""Batch jobs for Shift_JIS customer files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from dayloom.functions.charsets import (
    SHIFT_JIS,
    UTF_8,
    WINDOWS_31J,
    decode_with_fallback,
)
from dayloom.jobs.file_report import write_file_report
from dayloom.plans.customers import parse_customer_records, build_customer_schema
from dayloom.schemas import (
    BIGINT,
    BINARY,
    CUSTOMER_COLUMN_NAMES,
    RECORD_LINEAGE_SCHEMA,
    STRING,
    concat_schemas,
    required,
)
from dayloom.sinks.tables import Table
from dayloom.sources.csv_files import file_outcomes, read_csv_files
from dayloom.sources.files import open_store
from dayloom.workspace import materialize

TRANSCODED_FILE_SCHEMA = required(
    file_path=STRING, size_bytes=BIGINT, charset=STRING, text=STRING
)
UNDECODED_FILE_SCHEMA = required(file_path=STRING, size_bytes=BIGINT, content=BINARY)


def replace_master(
    spark: SparkSession,
    input_path: str,
    table: str,
    charset: str = SHIFT_JIS,
    renames: Mapping[str, str] = CUSTOMER_COLUMN_NAMES,
    table_format: str = "parquet",
) -> Table:
    """Overwrite the customer table, including its schema, with the records from all valid files.

    `renames` selects source headers and maps them to target column names. Malformed files are
    skipped and listed in `<table>_report`, which is written before the table is modified.
    """
    master = Table(
        spark,
        table,
        concat_schemas(RECORD_LINEAGE_SCHEMA, build_customer_schema(renames)),
        (),
        table_format,
    )
    parsed = materialize(read_csv_files(spark, input_path, charset))
    write_file_report(file_outcomes(parsed), f"{table}_report")
    master.replace(
        parse_customer_records(parsed, renames).drop("modified_at"), staged=True
    )
    return master


def transcode(
    spark: SparkSession,
    input_path: str,
    table: str,
    quarantine_table: str,
    charsets: Sequence[str] = (UTF_8, SHIFT_JIS, WINDOWS_31J),
) -> tuple[Table, Table]:
    """Transcode each file to UTF-8 using the first of `charsets` that decodes it without errors.

    Undecodable files are quarantined with their raw bytes. The target and quarantine tables are
    both overwritten and returned.
    """
    target = Table(spark, table, TRANSCODED_FILE_SCHEMA)
    quarantine = Table(spark, quarantine_table, UNDECODED_FILE_SCHEMA)
    files = open_store(spark, input_path).read()
    files = files.withColumn(
        "decoded", decode_with_fallback(col("content"), charsets)
    ).selectExpr(
        "file_path",
        "bigint(octet_length(content)) AS size_bytes",
        "decoded.*",
        "if(decoded.charset IS NULL, binary(content), NULL) AS content",
    )
    files = materialize(files)
    quarantine.replace(
        files.filter("charset IS NULL").select(UNDECODED_FILE_SCHEMA.names), staged=True
    )
    target.replace(
        files.filter("charset IS NOT NULL").select(TRANSCODED_FILE_SCHEMA.names),
        staged=True,
    )
    return target, quarantine
