"""Bulk transfers of service requests, configured by `transfer_configs`, and of arbitrary tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from dayloom.functions.charsets import SHIFT_JIS, UTF_8
from dayloom.jobs import transfers as jobs
from dayloom.jobs.table_transfers import prepare_table, transfer_into_table
from dayloom.jobs.transfer_runs import FINISHED_RUN_SCHEMA
from dayloom.plans.customers import build_customer_schema
from dayloom.plans.transfer_checks import audit_skip_rows, audit_transfer_coverage
from dayloom.plans.transfers import (
    Transfer,
    assign_files,
    validate_lines,
    rejected_lines,
    collect_transfer_settings,
)
from dayloom.queries.folders import unpack_table
from dayloom.schemas import (
    CUSTOMER_COLUMN_NAMES,
    FORUM_POST_SCHEMA,
    STRING,
    concat_schemas,
    required,
)
from dayloom.sinks.tables import Table
from dayloom.sources.files import open_store
from dayloom.sources.parts import cut_lines
from dayloom.sources.tables import create_literal_df, read_table, table_path
from dayloom.workspace import Workspace

# Files modified before this UTC time make up the first run or batch.
FIRST_CUTOFF = datetime(2024, 3, 16)


def bulk_transfer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every transfer on the unpacked files and return the union of the destination tables."""
    workspace = Workspace(spark)
    transfers, tables = _create_destination_tables(
        workspace, _settings(spark, data_dir)
    )
    root = unpack_table(spark, data_dir, "transfer_files")
    jobs.run_transfers(spark, root, transfers, workspace.table("rejected_lines"))

    schema = concat_schemas(
        jobs.TRANSFERRED_REQUEST_SCHEMA, required(destination_table=STRING)
    )
    combined = create_literal_df(spark, [], schema)
    for name, table in tables.items():
        combined = combined.unionByName(
            table.read().withColumn("destination_table", lit(name))
        )
    first_column, *other_columns = jobs.TRANSFERRED_REQUEST_SCHEMA.names
    return combined.selectExpr(first_column, "destination_table", *other_columns)


def bulk_transfer_any_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load forum posts into an ORC table and customers into a Parquet table; return both as text."""
    workspace = Workspace(spark)

    def load_table(
        source: str, charset: str, name: str, schema: StructType, file_format: str
    ) -> DataFrame:
        table = prepare_table(spark, workspace.table(name), schema, file_format)
        transfer_into_table(
            spark, table_path(data_dir, source), table.name, charset, skip_rows=1
        )
        fields = array(*(col(column).cast("string") for column in schema.names))
        return table.read().select(
            lit(name).alias("destination_table"),
            "file_path",
            "record_no",
            fields.alias("fields"),
        )

    posts = load_table("comment_files", UTF_8, "posts", FORUM_POST_SCHEMA, "orc")
    customer_schema = build_customer_schema(CUSTOMER_COLUMN_NAMES)
    return posts.union(
        load_table("customer_files", SHIFT_JIS, "customers", customer_schema, "parquet")
    )


def bulk_transfer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that the transfers reject, with the reason, without loading anything."""
    files = open_store(spark, _get_store_path(data_dir)).read(cut_lines)
    return rejected_lines(
        validate_lines(assign_files(files, _settings(spark, data_dir)))
    )


def bulk_transfer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files that match no transfer or would be loaded into the same table twice."""
    listing = open_store(spark, _get_store_path(data_dir)).listing()
    return audit_transfer_coverage(listing, _settings(spark, data_dir))


def bulk_transfer_skip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per transfer and file whether the header skip count is correct or drops data rows."""
    files = open_store(spark, _get_store_path(data_dir)).read(cut_lines)
    return audit_skip_rows(files, _settings(spark, data_dir))


def bulk_transfer_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transfers up to the cutoff, then twice on all files; return each run's report."""
    workspace = Workspace(spark)
    transfers, _ = _create_destination_tables(workspace, _settings(spark, data_dir))
    runs = Table(spark, workspace.table("runs"), FINISHED_RUN_SCHEMA).create_if_absent()
    rejects_table = workspace.table("rejected_lines")
    for cutoff in (FIRST_CUTOFF, None, None):
        jobs.run_incrementally(
            spark,
            _get_store_path(data_dir),
            transfers,
            rejects_table,
            runs.name,
            cutoff,
        )
    return runs.read()


def service_request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports in two batches and return the latest state of each request."""
    table_name = Workspace(spark).table("current_requests")
    root = _get_store_path(data_dir)
    transfers = _settings(spark, data_dir)
    jobs.merge_requests(
        spark, root, transfers, table_name, modified_before=FIRST_CUTOFF
    )
    jobs.merge_requests(spark, root, transfers, table_name, modified_from=FIRST_CUTOFF)
    return jobs.current_requests(spark, table_name).read().drop("modified_at")


def _get_store_path(data_dir: str) -> str:
    return table_path(data_dir, "transfer_files")


def _settings(spark: SparkSession, data_dir: str) -> list[Transfer]:
    return collect_transfer_settings(read_table(spark, data_dir, "transfer_configs"))


def _create_destination_tables(
    workspace: Workspace, transfers: list[Transfer]
) -> tuple[list[Transfer], dict[str, Table]]:
    """Create a workspace table for each configured destination and point the transfers at it."""
    names = sorted({transfer.destination_table for transfer in transfers})
    tables = {
        name: jobs.get_destination_table(
            workspace.spark, workspace.table(f"destination_{i}")
        ).create_if_absent()
        for i, name in enumerate(names, 1)
    }
    return [
        replace(transfer, destination_table=tables[transfer.destination_table].name)
        for transfer in transfers
    ], tables
