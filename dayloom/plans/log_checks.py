"""Data quality checks to run on the event log before downstream jobs use it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    expr,
    format_string,
    lead,
    lit,
    nullifzero,
    percentile,
    sha2,
    unhex,
    when,
)

from dayloom.functions.dates import parse_folder_date, to_tokyo_date
from dayloom.schemas import EVENT_SCHEMA, USER_ID
from dayloom.sources.event_log import EVENTS_FOLDER, LOG_SUFFIX, parse_user_ids


def describe_folders(archive: DataFrame) -> DataFrame:
    """Return each folder's run date, input path, and counts of what a run would read or skip.

    The date and path are null if the folder name is not a valid YYYYMMDD date.
    """
    is_log_file = col("file_name").endswith(LOG_SUFFIX)
    files = archive.groupBy("folder", "file_name").agg(F.count("*").alias("lines"))
    dt = parse_folder_date(col("folder"))
    path = format_string(f"{EVENTS_FOLDER}/%s/*{LOG_SUFFIX}", "folder")
    return files.groupBy("folder").agg(
        dt.alias("dt"),
        dt.cast("string").alias("ds"),
        when(dt.isNotNull(), path).alias("input_path"),
        count_if(is_log_file).alias("matching_files"),
        count_if(~is_log_file).alias("other_files"),
        F.sum(when(is_log_file, col("lines")).otherwise(0)).alias("matching_lines"),
    )


def validate_files(archive: DataFrame) -> DataFrame:
    """Report whether each file would pass a strict load, and count its problem lines.

    Duplicates are detected by each line's SHA-256 hash, so the raw text is never shuffled.
    """
    is_bad = col("is_bad")
    lines = parse_user_ids(archive).withColumn("digest", unhex(sha2("line", 256)))
    return lines.groupBy("folder", "file_name").agg(
        F.count("*").alias("lines"),
        count_if(is_bad).alias("bad_lines"),
        F.min(when(is_bad, col("line_no"))).alias("first_bad_line"),
        count_if(~is_bad & col(USER_ID).isNull()).alias("no_id_lines"),
        (F.count("*") - count_distinct("digest")).alias("repeated_lines"),
        (count_if(is_bad) == 0).alias("loadable"),
    )


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """List the top-level JSON keys in well-formed log lines, with their counts and date ranges.

    Loads silently ignore any key that isn't `declared` in the event schema.
    """
    valid_lines = parse_user_ids(lines).filter(~col("is_bad"))
    keys = valid_lines.selectExpr(
        "dt", "explode(array_distinct(json_object_keys(line))) AS key"
    )
    return keys.groupBy("key").agg(
        col("key").isin(EVENT_SCHEMA.names).alias("declared"),
        F.count("*").alias("lines"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def summarize_delivery_delays(events: DataFrame) -> DataFrame:
    """Count events by the delay in days from their event date (Tokyo time) to their received date.

    `share_kept` is the fraction of all events that an allowed lateness of that many days would
    include. It is null for negative delays (clock skew) and for events without a timestamp.
    """
    delay = datediff("dt", to_tokyo_date(col("event_timestamp"))).alias("delay_days")
    counts = events.groupBy(delay).agg(F.count("*").alias("events"))
    # Global windows are safe here: one row per delay in days, regardless of data volume.
    is_valid_delay = col("delay_days") >= 0
    cumulative = F.sum(when(is_valid_delay, col("events"))).over(
        Window.orderBy("delay_days")
    )
    return counts.withColumn(
        "share_kept", cumulative / F.sum("events").over(Window.partitionBy())
    )


def day_completeness(
    events: DataFrame, usual_days: int = 7, tolerance: float = 2.0
) -> DataFrame:
    """Check daily volume from the first to the last event day to detect missing or duplicate loads.

    `usual_events` is the median count over the preceding `usual_days`, ignoring empty days. A day
    is "missing" if it has no events, "low" or "high" if it deviates from that baseline by more
    than a factor of `tolerance`, and otherwise "normal".
    """
    # Global windows are safe here: one row per day, regardless of data volume.
    date_window = Window.orderBy("dt")
    event_counts = events.groupBy("dt").agg(F.count("*").alias("events"))
    days_until_next = coalesce(datediff(lead("dt").over(date_window), "dt"), lit(1))
    all_days = (
        event_counts.withColumn("until_next", days_until_next)
        .withColumn("later", expr("explode(sequence(0, until_next - 1))"))
        .selectExpr("date_add(dt, later) AS dt", "if(later = 0, events, 0) AS events")
    )
    count = col("events")
    baseline = col("usual_events")
    median = percentile(nullifzero(count), 0.5).over(
        date_window.rowsBetween(-usual_days, -1)
    )
    status = (
        when(count == 0, "missing")
        .when(count * tolerance < baseline, "low")
        .when(count > baseline * tolerance, "high")
        .otherwise("normal")
    )
    return all_days.withColumn("usual_events", median).withColumn("status", status)
