"""Bulk load service request exports into existing tables.

`root` is the folder or packed table that stores the files by path.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from dayloom.functions.dates import timestamp_literal
from dayloom.jobs.transfer_runs import TransferRun
from dayloom.plans.transfers import (
    REJECTED_LINE_SCHEMA,
    TRANSFER_LINEAGE_SCHEMA,
    Transfer,
    assign_files,
    count_line_outcomes,
    matches_any_transfer,
    validate_lines,
    loaded_lines,
    rejected_lines,
)
from dayloom.schemas import (
    LINE_LINEAGE_SCHEMA,
    SERVICE_REQUEST_SCHEMA,
    TIMESTAMP,
    concat_schemas,
    required,
)
from dayloom.session import run_concurrently
from dayloom.sinks.keyed_table import KeyedTable
from dayloom.sinks.tables import Table
from dayloom.sources.files import open_store
from dayloom.sources.parts import cut_lines
from dayloom.workspace import materialize

TRANSFERRED_REQUEST_SCHEMA = concat_schemas(
    TRANSFER_LINEAGE_SCHEMA, SERVICE_REQUEST_SCHEMA
)
CURRENT_REQUEST_SCHEMA = concat_schemas(SERVICE_REQUEST_SCHEMA, LINE_LINEAGE_SCHEMA)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransferReport:
    """Line counts for one transfer run. `error` holds the reason if the transfer couldn't run."""

    transfer_name: str
    skipped_lines: int = 0
    loaded_lines: int = 0
    rejected_lines: int = 0
    error: str | None = None


def get_destination_table(
    spark: SparkSession, name: str, table_format: str = "parquet"
) -> Table:
    """Return the definition of a transfer's destination table."""
    return Table(spark, name, TRANSFERRED_REQUEST_SCHEMA, file_format=table_format)


def create_destinations(
    spark: SparkSession, transfers: Sequence[Transfer], table_format: str = "parquet"
) -> None:
    """Create any missing destination tables. Transfers never create them on their own."""
    for transfer in transfers:
        get_destination_table(
            spark, transfer.destination_table, table_format
        ).create_if_absent()


def run_transfers(
    spark: SparkSession, root: str, transfers: Sequence[Transfer], quarantine_table: str
) -> list[TransferReport]:
    """Append each transfer's valid lines to its destination and return a report per transfer.

    Rejected lines are appended to the quarantine table. A transfer whose table doesn't exist fails
    without blocking the others. Files are read and parsed in a single pass for all transfers.
    """
    runnable, failed = _validate_destinations(spark, transfers)
    assigned = assign_files(
        open_store(spark, root).read(cut_lines, matches_any_transfer(runnable)),
        runnable,
    )
    return (
        _load_transfers(assigned, runnable, quarantine_table, resuming=False) + failed
    )


def run_incrementally(
    spark: SparkSession,
    root: str,
    transfers: Sequence[Transfer],
    quarantine_table: str,
    runs_table: str,
    modified_before: datetime | None = None,
) -> list[TransferReport]:
    """Run the transfers on unprocessed files, optionally only those modified before a UTC cutoff.

    A run claims its files in `<runs_table>_files`, loads them, then appends its counts to
    `runs_table`. An interrupted run has claims but no counts. The next call resumes it with the
    same run number and appends only the lines not yet written.
    """
    runnable, failed = _validate_destinations(spark, transfers)
    if not runnable:
        return failed
    store = open_store(spark, root)
    run = TransferRun(spark, runs_table, runnable)
    resuming = not run.claimed_files().isEmpty()
    run.claim(store.listing().filter(_is_modified_between(None, modified_before)))

    file_counts = dict(run.claimed_files().groupBy("transfer_name").count().collect())
    if file_counts:
        contents = store.fetch(run.claimed_files(), cut_lines)
        reports = _load_transfers(contents, runnable, quarantine_table, resuming)
    else:
        reports = [TransferReport(transfer.transfer_name) for transfer in runnable]
    run.finish(
        [
            {**asdict(report), "files": file_counts.get(report.transfer_name, 0)}
            for report in reports
        ]
    )
    return reports + failed


def current_requests(spark: SparkSession, name: str) -> KeyedTable:
    """Get or create the table that holds the latest state of each service request.

    The row with the latest last_update_date is kept. Ties are broken by the greatest modified_at,
    then file_path, then line_no.
    """
    schema = concat_schemas(CURRENT_REQUEST_SCHEMA, required(modified_at=TIMESTAMP))
    order_by = ["last_update_date", "modified_at", "file_path", "line_no"]
    return KeyedTable(spark, name, schema, ["unique_key"], order_by)


def merge_requests(
    spark: SparkSession,
    root: str,
    transfers: Sequence[Transfer],
    table: str,
    modified_from: datetime | None = None,
    modified_before: datetime | None = None,
) -> None:
    """Upsert the transfers' valid service requests by unique_key; see `current_requests`.

    The optional UTC bounds select files modified in [`modified_from`, `modified_before`).
    """
    file_filter = matches_any_transfer(transfers) & _is_modified_between(
        modified_from, modified_before
    )
    files = open_store(spark, root).read(cut_lines, file_filter)
    lines = loaded_lines(validate_lines(assign_files(files, transfers)))
    current_requests(spark, table).upsert(lines.drop("transfer_name"))


def _is_modified_between(start: datetime | None, end: datetime | None) -> Column:
    modified_at = col("modified_at")
    at_or_after_start = modified_at >= timestamp_literal(start) if start else lit(True)
    before_end = modified_at < timestamp_literal(end) if end else lit(True)
    return at_or_after_start & before_end


def _validate_destinations(
    spark: SparkSession, transfers: Sequence[Transfer]
) -> tuple[list[Transfer], list[TransferReport]]:
    runnable, failed = [], []
    for transfer in transfers:
        if get_destination_table(spark, transfer.destination_table).exists():
            runnable.append(transfer)
        else:
            error = f"table {transfer.destination_table} does not exist"
            log.error("transfer %s failed: %s", transfer.transfer_name, error)
            failed.append(TransferReport(transfer.transfer_name, error=error))
    return runnable, failed


def _load_transfers(
    assigned: DataFrame,
    transfers: Sequence[Transfer],
    quarantine_table: str,
    resuming: bool,
) -> list[TransferReport]:
    spark = assigned.sparkSession
    quarantine = Table(spark, quarantine_table, REJECTED_LINE_SCHEMA).create_if_absent()

    def append_rows(table: Table, df: DataFrame) -> None:
        if resuming:
            df = df.join(table.read(), TRANSFER_LINEAGE_SCHEMA.names, "left_anti")
        table.append(df)

    # Parse once and materialize by outcome and transfer, so each append reads only its own rows.
    names = [transfer.transfer_name for transfer in transfers]
    transfer_no_expr = array_position(
        lit(names).cast("array<string>"), col("transfer_name")
    )
    validated = validate_lines(assigned).withColumn("transfer_no", transfer_no_expr)
    validated = materialize(validated, by=["outcome", "transfer_no"])
    reports = {name: TransferReport(name) for name in names}
    for row in count_line_outcomes(validated).collect():
        reports[row.transfer_name] = TransferReport(**row.asDict())
    transfer_numbers_by_table = defaultdict(list)
    for transfer_no, transfer in enumerate(transfers, 1):
        if reports[transfer.transfer_name].loaded_lines:
            transfer_numbers_by_table[transfer.destination_table].append(transfer_no)
    writes = []
    for table, transfer_numbers in transfer_numbers_by_table.items():
        df = loaded_lines(
            validated.filter(col("transfer_no").isin(transfer_numbers))
        ).drop("modified_at")
        writes.append(partial(append_rows, get_destination_table(spark, table), df))
    if any(report.rejected_lines for report in reports.values()):
        writes.append(partial(append_rows, quarantine, rejected_lines(validated)))
    run_concurrently(spark, writes)
    for report in reports.values():
        log.info("%s", report)
    return list(reports.values())
