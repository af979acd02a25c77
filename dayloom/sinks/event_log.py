"""Writers for the event log: gzipped JSON Lines in one YYYYMMDD folder per day."""

import gzip
import io

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
    sha2,
    when,
)

from dayloom.functions.dates import to_micros
from dayloom.functions.names import string_literal
from dayloom.functions.paths import is_plain_file_name
from dayloom.schemas import DATE, LOGGED_EVENT_SCHEMA, concat_schemas, required
from dayloom.sinks.files import prepare_folder, write_file_atomically
from dayloom.sinks.tables import Table
from dayloom.sources import storage
from dayloom.sources.event_log import LOG_SUFFIX, get_day_folder, get_events_folder
from dayloom.sources.gzip_heads import encode_lineage_name
from dayloom.workspace import Workspace

# Cap the file size because gzip is not splittable: a single task writes or reads each file.
MAX_LINES_PER_FILE = 50_000


def write_event_log(events: DataFrame, root: str) -> None:
    """Write events under a storage root, overwriting the `dt` partitions present in the input.

    Spark names partition folders `dt=...`. To produce YYYYMMDD folders in a single write, they
    are registered as the partition locations of an external table that is dropped afterwards.
    """
    spark = events.sparkSession
    days = events.agg(collect_set("dt")).first()[0]
    root = storage.qualify_path(spark, root)
    schema = concat_schemas(LOGGED_EVENT_SCHEMA, required(dt=DATE))
    log_table = Table(spark, Workspace(spark).table("event_log"), schema, ("dt",))
    spark.sql(
        f"CREATE TABLE {log_table.name} ({schema.toDDL()}) USING json OPTIONS (compression 'gzip') "
        f"PARTITIONED BY (dt) LOCATION {string_literal(get_events_folder(root))}"
    )
    try:
        if days:
            partition_specs = " ".join(
                f"PARTITION (dt = '{day}') LOCATION {string_literal(get_day_folder(root, day))}"
                for day in days
            )
            spark.sql(f"ALTER TABLE {log_table.name} ADD {partition_specs}")
        log_records = events.withColumn(
            "event_timestamp", to_micros(col("event_timestamp"))
        )
        log_table.replace_partitions(
            log_records.select(schema.names).hint("rebalance", "dt")
        )
    finally:
        spark.sql(f"DROP TABLE {log_table.name}")


def restore_event_log(
    archive: DataFrame, root: str, max_lines: int = MAX_LINES_PER_FILE
) -> None:
    """Restore archived lines, unchanged, to their original gzip files.

    A file longer than `max_lines` is split into chunks. Chunks after the first, and files with
    invalid names, get hash-based names; log files keep their suffix. The gzip headers of renamed
    files store the original name and line offset, which log readers use to report lineage.
    """
    location = prepare_folder(archive, get_events_folder(root))

    def write_file(lines: pa.Table) -> pa.Table:
        text = "\n".join(lines.sort_by("line_no")["line"].to_pylist()) + "\n"
        first_row = lines.slice(0, 1).to_pylist()[0]
        buffer = io.BytesIO()
        line_offset = (first_row["line_no"] - 1) // max_lines * max_lines
        is_renamed = first_row["path"].rpartition("/")[2] != first_row["file_name"]
        lineage_name = (
            encode_lineage_name(first_row["file_name"], line_offset)
            if is_renamed
            else ""
        )
        with gzip.GzipFile(
            lineage_name, "wb", compresslevel=1, fileobj=buffer, mtime=0
        ) as file:
            file.write(text.encode())
        write_file_atomically(
            storage.open_folder(location), first_row["path"], [buffer.getvalue()]
        )
        return pa.table({"lines": [len(lines)]})

    folder = col("folder")
    file_name = col("file_name")
    chunk_index = expr(f"(line_no - 1) div {max_lines:d}")
    suffix = when(file_name.endswith(LOG_SUFFIX), LOG_SUFFIX).otherwise(".other")
    hashed_name = concat(
        sha2(file_name, 256), lit("-"), chunk_index.cast("string"), suffix
    )
    path = concat_ws(
        "/",
        when(folder.rlike(r"\A[\w-]{1,200}\z"), folder).otherwise(sha2(folder, 256)),
        when(is_plain_file_name(file_name) & (chunk_index == 0), file_name).otherwise(
            hashed_name
        ),
    )
    lines_by_path = archive.select(
        path.alias("path"), "file_name", "line_no", "line"
    ).groupBy("path")
    lines_by_path.applyInArrow(write_file, "lines bigint").write.save(
        format="noop", mode="append"
    )
