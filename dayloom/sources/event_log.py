"""The event log: gzip JSON lines under `data/events/YYYYMMDD/*.json.gz` of a storage root.

The log comes as those files or as an archive, a table with one row per line (folder, file_name,
line_no, arrived_at, line). Either gives *log lines*: dt, file_name, arrived_at and line.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    substring_index,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from dayloom.errors import InvalidRunDate, NoInputFiles
from dayloom.functions.dates import (
    date_literal,
    parse_folder_date,
    format_folder_name,
    from_micros,
    parse_run_date,
)
from dayloom.functions.text import BYTE_ORDER_MARK
from dayloom.operators.groups import repartition_across_cores
from dayloom.schemas import (
    DATE,
    EVENT_SCHEMA,
    LOGGED_EVENT_SCHEMA,
    STRING,
    USER_ID,
    concat_schemas,
    optional,
)
from dayloom.sources import storage
from dayloom.sources.gzip_heads import gzip_header_column
from dayloom.sources.hidden_gzip import HIDDEN_FILE_GLOB, read_gzip_lines
from dayloom.sources.json_lines import is_string_field, parse_json_lines
from dayloom.sources.tables import (
    create_file_stream_reader,
    create_literal_df,
    read_parquet,
    stream_parquet,
)
from dayloom.sources.text import line_numbers

EVENTS_FOLDER = "data/events"
LOG_SUFFIX = ".json.gz"

_LOG_FILE_GLOB = f"*{LOG_SUFFIX}"
_HIDDEN_LOG_FILE_GLOB = f"{HIDDEN_FILE_GLOB}{LOG_SUFFIX}"
_ARCHIVE_KEY = ("folder", "file_name", "line_no")

# Bounds on gzip file size: a shuffle is never worthwhile below the first, and always above the second.
_MIN_LARGE_BYTES = 2**17
_MAX_SMALL_BYTES = 512 * 2**20
_SCAN_TASK_BYTES = 128 * 2**20
_LARGE_STREAMED_BYTES = 32 * 2**20

# Matches the start of non-string, non-integer JSON values when they are read as text.
_NON_ID_JSON_PATTERN = r'\A(?:[\[{"]|true\z|false\z|-?[0-9]+[.eE][-+.0-9eE]*\z)'


def get_events_folder(root: str) -> str:
    """Return the parent folder of the daily log folders."""
    return f"{root.rstrip('/')}/{EVENTS_FOLDER}"


def get_day_folder(root: str, day: date) -> str:
    """Return the folder containing the log files for `day`."""
    return f"{get_events_folder(root)}/{format_folder_name(day)}"


def list_logged_days(
    spark: SparkSession,
    root: str,
    first: str | date | None = None,
    last: str | date | None = None,
) -> list[date]:
    """List the days from `first` to `last`, inclusive, that have at least one log file."""
    first, last = parse_run_date(first or date.min), parse_run_date(last or date.max)
    days = []
    for folder_name in storage.list_matching_names(
        spark, f"{get_events_folder(root)}/{'[0-9]' * 8}"
    ):
        with suppress(InvalidRunDate):
            days.append(parse_run_date(folder_name))
    return sorted(
        day for day in days if first <= day <= last and _has_files(spark, root, day)
    )


def read_day(spark: SparkSession, root: str, day: date) -> DataFrame:
    """Read one day's log lines, or raise `NoInputFiles`."""
    if not _has_files(spark, root, day):
        raise NoInputFiles(
            f"no files match {get_day_folder(root, day)}/{_LOG_FILE_GLOB}"
        )
    return read_days(spark, root, [day]).withColumn("dt", date_literal(day))


def read_days(
    spark: SparkSession,
    root: str,
    days: Sequence[date],
    large_file_bytes: int | None = None,
) -> DataFrame:
    """Read numbered log lines for `days` from `list_logged_days`, accessing only their folders.

    Gzip isn't splittable, so each file is decompressed by one task. Parsing costs far more, so
    lines from large files are rebalanced across tasks. By default, a file is large if it would
    cause a straggler task; a log of many similarly sized files is not shuffled. Hidden files
    (names starting with `_` or `.`) are included.
    """
    folders = [get_day_folder(root, day) for day in days]
    text_df = spark.read.text(folders, lineSep="\n", pathGlobFilter=_LOG_FILE_GLOB)
    stats = _collect_log_file_stats(spark, folders)
    is_large = col("_metadata.file_size") > (
        large_file_bytes or _compute_large_file_threshold(spark, stats)
    )
    columns = _build_log_line_columns(stats.any_pieces, stats.any_marked)
    large_df = text_df.filter(is_large).select(columns).hint("rebalance")
    return _union_hidden_files(
        text_df.filter(~is_large).select(columns).union(large_df), root, days
    )


def read_log(
    spark: SparkSession, root: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Read log lines for a date range (all days by default), or raise `NoInputFiles`."""
    days = list_logged_days(spark, root, first, last)
    if not days:
        raise NoInputFiles(f"{get_events_folder(root)} has no log files for those days")
    return read_days(spark, root, days)


def read_exported_events(spark: SparkSession, root: str) -> DataFrame:
    """Read all events from a log that is known to be well-formed, such as an export.

    Uses Spark's built-in JSON reader, which is faster than `parse_events` but fails on malformed lines.
    """
    folders = [get_day_folder(root, day) for day in list_logged_days(spark, root)]
    if not folders:
        return create_literal_df(
            spark, [], concat_schemas(optional(dt=DATE), EVENT_SCHEMA)
        )
    raw_df = spark.read.json(
        folders, LOGGED_EVENT_SCHEMA, mode="FAILFAST", pathGlobFilter=_LOG_FILE_GLOB
    )
    events_df = raw_df.select(_parse_folder_day(), "*")
    return events_df.withColumn("event_timestamp", from_micros(col("event_timestamp")))


def stream_log(
    spark: SparkSession,
    root: str,
    batch_bytes: int | None = None,
    large_file_bytes: int = _LARGE_STREAMED_BYTES,
) -> DataFrame:
    """Stream log lines as files arrive, in micro-batches of about `batch_bytes`.

    Lines from files larger than `large_file_bytes` are repartitioned across all cores.
    """
    reader = create_file_stream_reader(spark, batch_bytes)
    text_df = reader.text(
        f"{get_events_folder(root)}/*", lineSep="\n", pathGlobFilter=_LOG_FILE_GLOB
    )
    text_df = text_df.filter(_parse_folder_day().isNotNull())
    columns = _build_log_line_columns(True, True)
    is_large = col("_metadata.file_size") > large_file_bytes
    large_df = repartition_across_cores(
        text_df.filter(is_large).select(columns), "file_name", "line_no"
    )
    return text_df.filter(~is_large).select(columns).union(large_df)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive, partitioned so that parsing runs on all cores."""
    return read_parquet(spark, location, spread_by=_ARCHIVE_KEY)


def stream_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive as a stream."""
    return stream_parquet(spark, location, spread_by=_ARCHIVE_KEY)


def filter_archived_log_lines(archive_df: DataFrame) -> DataFrame:
    """Filter an archive to the rows a daily run would read, and add the `dt` column."""
    dated_df = archive_df.withColumn("dt", parse_folder_date(col("folder")))
    return dated_df.filter(
        col("file_name").endswith(LOG_SUFFIX) & col("dt").isNotNull()
    )


def parse_user_ids(lines: DataFrame) -> DataFrame:
    """Add `is_bad` and the user ID to `lines`, skipping all other JSON fields."""
    parsed_df = parse_json_lines(lines, StructType([LOGGED_EVENT_SCHEMA[USER_ID]]))
    return parsed_df.withColumn(USER_ID, _parse_user_id())


def parse_events(lines: DataFrame) -> DataFrame:
    """Add `is_bad` and all event schema columns to `lines`."""
    return parse_json_lines(lines, LOGGED_EVENT_SCHEMA).withColumns(
        {
            USER_ID: _parse_user_id(),
            "event_timestamp": from_micros(col("event_timestamp")),
        }
    )


def _parse_user_id() -> Column:
    """Return the user ID as text if it is a JSON string or integer, and null otherwise.

    As text, `true` and `"true"` are identical. The JSON type is checked only in such rare cases.
    """
    raw_id = col(USER_ID)
    return when(
        ~raw_id.rlike(_NON_ID_JSON_PATTERN) | is_string_field(col("line"), USER_ID),
        raw_id,
    )


def _union_hidden_files(lines: DataFrame, root: str, days: Sequence[date]) -> DataFrame:
    """Union `lines` with the lines of any hidden log files, which Spark's scan skips."""
    spark = lines.sparkSession
    paths = [
        {"path": f"{format_folder_name(day)}/{name}"}
        for day in days
        for name in storage.list_matching_names(
            spark, f"{get_day_folder(root, day)}/{_HIDDEN_LOG_FILE_GLOB}"
        )
    ]
    if not paths:
        return lines
    files_df = create_literal_df(spark, paths, optional(path=STRING))
    hidden_lines_df = read_gzip_lines(
        files_df, storage.qualify_path(spark, get_events_folder(root))
    ).select(
        parse_folder_date(substring_index("path", "/", 1)).alias("dt"),
        substring_index("path", "/", -1).alias("file_name"),
        from_micros(col("micros")).alias("arrived_at"),
        "line",
        "line_no",
    )
    return lines.unionByName(hidden_lines_df.hint("rebalance"))


def _collect_log_file_stats(spark: SparkSession, folders: list[str]) -> Row:
    """Compute the log file count, total size and gzip header flags on the executors."""
    files_df = spark.read.load(folders, "binaryFile", pathGlobFilter=_LOG_FILE_GLOB)
    headers_df = files_df.select("length", gzip_header_column().alias("head"))
    return (
        headers_df.coalesce(spark.sparkContext.defaultParallelism)
        .selectExpr(
            "count(*) AS files",
            "coalesce(sum(length), 0) AS bytes",
            "count(head.source_name) > 0 AS any_pieces",
            "any(head.marked) AS any_marked",
        )
        .first()
    )


def _compute_large_file_threshold(spark: SparkSession, stats: Row) -> int:
    """Return the size above which a file causes a straggler task: the total bytes per core.

    With less than one full task of input per core, the scan is split by file count and the first
    task gets all the largest files. In that case, cap the threshold at twice the average size.
    """
    threshold = stats.bytes // spark.sparkContext.defaultParallelism
    if threshold < _SCAN_TASK_BYTES:
        threshold = min(threshold, 2 * stats.bytes // max(stats.files, 1))
    return min(max(threshold, _MIN_LARGE_BYTES), _MAX_SMALL_BYTES)


def _has_files(spark: SparkSession, root: str, day: date) -> bool:
    return storage.has_entry_with_suffix(spark, get_day_folder(root, day), LOG_SUFFIX)


def _build_log_line_columns(has_split_files: bool, has_bom_files: bool) -> list[Column]:
    """Build the log line columns for a text scan, reading gzip headers only if a file needs them.

    Restores any byte-order mark so that the line is invalid JSON, as it would be in an archive.
    """
    header = gzip_header_column()
    line_no = line_numbers()
    file_name = col("_metadata.file_name")
    line = expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
    if has_bom_files:
        line = concat(
            when(header.marked & (line_no == 1), BYTE_ORDER_MARK).otherwise(""), line
        )
    if has_split_files:
        line_no = line_no + header.lines_before
        file_name = coalesce(header.source_name, file_name)
    return [
        _parse_folder_day(),
        file_name.alias("file_name"),
        from_micros(unix_micros("_metadata.file_modification_time")).alias(
            "arrived_at"
        ),
        line.alias("line"),
        line_no.alias("line_no"),
    ]


def _parse_folder_day() -> Column:
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    return parse_folder_date(folder).alias("dt")
