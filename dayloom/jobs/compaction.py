"""Deduplication and file compaction for append-only tables partitioned by date."""

import math
from collections import Counter
from collections.abc import Collection
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, pmod, xxhash64

from dayloom.errors import JobError
from dayloom.functions.dates import date_literal, is_in_dates, parse_run_date
from dayloom.functions.names import identifier
from dayloom.schemas import BIGINT, DATE, EVENT_SCHEMA, concat_schemas, required
from dayloom.session import session_settings
from dayloom.sinks.tables import Table
from dayloom.sources.storage import get_folder_size
from dayloom.sources.tables import create_literal_df

COMPACTED_DAY_SCHEMA = required(
    dt=DATE,
    rows_before=BIGINT,
    files_before=BIGINT,
    rows_after=BIGINT,
    files_after=BIGINT,
)

# Pushing counts down to Parquet footers requires the DataSource V2 reader and a path-based read.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def event_table(spark: SparkSession, name: str) -> Table:
    """Return the definition of a warehouse event table partitioned by date."""
    return Table(spark, name, concat_schemas(required(dt=DATE), EVENT_SCHEMA), ("dt",))


def compact_days(
    spark: SparkSession,
    table: str,
    file_bytes: int = 256 * 2**20,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Deduplicate each date partition and compact it into files of about `file_bytes`.

    Returns row and file counts per partition, before and after. Partitions that are outside the
    date range or already compacted aren't rewritten. Partition overwrite isn't atomic, so the
    deduplicated rows are first staged in `<table>_compacting`. If an interrupted run left rows
    there, they are restored and their partitions are compacted too. Concurrent writes to the
    affected partitions are not safe.
    """
    events = Table.find(spark, table) or event_table(spark, table)
    if not events.exists() or events.partitioned_by != ("dt",):
        raise JobError(f"there is no table {table} that is stored by dt")
    staging = Table(
        spark, f"{table}_compacting", events.schema, ("dt",), events.file_format
    )
    pending_days = list(_get_partition_stats(staging.create_if_absent()))
    if pending_days:
        events.append(staging.read())

    start = parse_run_date(first_date or date.min)
    end = parse_run_date(last_date or date.max)
    in_range = col("dt").between(date_literal(start), date_literal(end))
    partition_filter = in_range | is_in_dates("dt", pending_days)
    stats_before = _get_partition_stats(events, partition_filter)
    staging.replace_rows(events.read().filter(partition_filter).distinct())
    staging_path = staging.location()
    distinct_counts = _count_rows(staging, staging_path)
    rewrite_sizes = {
        day: get_folder_size(spark, f"{staging_path}/dt={day}")
        for day, stats in stats_before.items()
        if distinct_counts[day] < stats.rows
        or _target_file_count(stats.bytes, file_bytes) != stats.files
    }
    new_file_counts = {}
    if rewrite_sizes:
        staged_df = staging.read().filter(is_in_dates("dt", rewrite_sizes))
        events.replace_partitions(
            _repartition_by_file_size(staged_df, rewrite_sizes, file_bytes)
        )
        new_file_counts = _count_new_files(events, rewrite_sizes)
    staging.replace_rows(events.read().limit(0))

    report = [
        (
            day,
            stats.rows,
            stats.files,
            distinct_counts[day],
            new_file_counts.get(day, stats.files),
        )
        for day, stats in sorted(stats_before.items())
    ]
    report_records = (
        dict(zip(COMPACTED_DAY_SCHEMA.names, row, strict=True)) for row in report
    )
    return create_literal_df(spark, report_records, COMPACTED_DAY_SCHEMA)


def _get_partition_stats(
    table: Table, partition_filter: Column | str = "true"
) -> dict[date, Row]:
    """Return row, file and byte counts per partition without reading any data columns."""
    table.spark.catalog.refreshTable(table.name)
    df = table.spark.table(table.name).filter(partition_filter)
    file_stats = df.groupBy("dt", "_metadata.file_path", "_metadata.file_size").count()
    stats = file_stats.groupBy("dt").agg(F.sum("count"), count("*"), F.sum("file_size"))
    return {row.dt: row for row in stats.toDF("dt", "rows", "files", "bytes").collect()}


def _count_rows(table: Table, folder: str) -> dict[date, int]:
    """Count rows per partition in the folder of a table that was just fully overwritten."""
    with session_settings(table.spark, _AGGREGATE_PUSHDOWN_CONF):
        df = table.spark.read.load(folder, table.file_format, table.schema)
        return dict(df.groupBy("dt").count().collect())


def _count_new_files(table: Table, days: Collection[date]) -> dict[date, int]:
    """Count the files in newly rewritten partitions using a file listing.

    Falls back to a scan only for partitions whose folder isn't named `dt=<date>`.
    """
    paths = table.read().filter(is_in_dates("dt", days)).inputFiles()
    counts_by_folder = Counter(path.split("/")[-2] for path in paths)
    file_counts = {day: counts_by_folder[f"dt={day}"] for day in days}
    if unmatched_days := [day for day in days if not file_counts[day]]:
        partition_stats = _get_partition_stats(table, is_in_dates("dt", unmatched_days))
        file_counts |= {day: stats.files for day, stats in partition_stats.items()}
    return file_counts


def _target_file_count(total_bytes: int, file_bytes: int) -> int:
    return math.ceil(total_bytes / file_bytes)


def _repartition_by_file_size(
    df: DataFrame, bytes_by_day: dict[date, int], file_bytes: int
) -> DataFrame:
    """Hash-partition each day's rows on all columns, with one task per target output file."""
    file_counts = [
        _target_file_count(size, file_bytes) for size in bytes_by_day.values()
    ]
    day_index = (
        array_position(lit(list(map(str, bytes_by_day))), col("dt").cast("string")) - 1
    )
    bucket = pmod(xxhash64(*map(identifier, df.columns)), lit(file_counts)[day_index])
    partition_id = lit(list(accumulate(file_counts, initial=0)))[day_index] + bucket
    return df.repartitionById(sum(file_counts), partition_id.cast("int"))
