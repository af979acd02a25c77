"""Split large files into parts that can be parsed in parallel.

A part has the same columns as a whole-file row, plus a zero-based `part_no`, `is_last` and
`rows_before`, the number of lines or records in earlier parts. An unsplit file is part 0.

A splitter takes a file's byte ranges (`start`, `end`) and a range reader. The reader adds the
lines that begin in each range as `content`, and moves `start` to the offset of the first one.
Splitters read a file more than once to avoid shuffling its content: their window functions only
process one small metadata row per range.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    encode,
    expr,
    first,
    format_string,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    nullif,
    regexp_replace,
    row_number,
    size,
    transform,
    when,
)

from dayloom.functions import csv
from dayloom.functions.charsets import UTF_8, decode
from dayloom.functions.names import identifier
from dayloom.functions.text import count_line_feeds

RangeReader = Callable[[DataFrame], DataFrame]
Splitter = Callable[[DataFrame, RangeReader], DataFrame]

# Part metadata columns, with their default SQL expressions for an unsplit file.
PART_COLUMNS = {
    "part_no": "0",
    "is_last": "true",
    "rows_before": "0L",
    "lines_before": "0L",
    "known_fault": "string(NULL)",
}

# Decodes one character per byte. Commas, quotes and line endings never occur inside a UTF-8 or
# Shift_JIS character, so record boundaries are preserved and string lengths are byte offsets.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def as_parts(files: DataFrame) -> DataFrame:
    """Add any missing part columns, using the defaults for an unsplit file."""
    missing_columns = [name for name in PART_COLUMNS if name not in files.columns]
    return files.selectExpr(
        "*", *(f"{PART_COLUMNS[name]} AS {name}" for name in missing_columns)
    )


def cut_unnumbered(ranges: DataFrame, read: RangeReader) -> DataFrame:
    """Split on line boundaries in a single pass, without computing line numbers."""
    return read(ranges)


def cut_lines(ranges: DataFrame, read: RangeReader) -> DataFrame:
    """Split on line boundaries, counting lines in a first pass to compute `rows_before`."""
    return _read_with_cumulative_counts(
        ranges, read, rows_before=count_line_feeds(_decode_as_latin1())
    )


def cut_raw_records(ranges: DataFrame, read: RangeReader) -> DataFrame:
    """Split between CSV records, valid or not, counting lines and records (header included)."""
    aligned = _align_with_records(ranges, read, UTF_8).drop("known_fault")
    record_count = size(csv.split_records(_decode_as_latin1()))
    line_count = count_line_feeds(_decode_as_latin1())
    return _read_with_cumulative_counts(
        aligned, read, rows_before=record_count, lines_before=line_count
    )


def make_decodable_record_splitter(charset: str) -> Splitter:
    """Return a splitter like `cut_raw_records` that emits one empty part per undecodable file."""

    def split(ranges: DataFrame, read: RangeReader) -> DataFrame:
        error = nullif("known_fault", lit("open_quote"))
        aligned = _align_with_records(ranges, read, charset).withColumn(
            "known_fault", error
        )
        record_count = size(csv.split_records(_decode_as_latin1()))
        return _read_with_cumulative_counts(
            _collapse_invalid_files(aligned), read, rows_before=record_count
        )

    return split


def make_csv_splitter(charset: str) -> Splitter:
    """Return a splitter that makes each part a standalone CSV file with a header.

    Validation still applies to the whole file: an invalid file produces a single empty part
    with the reason in `known_fault`.
    """

    def split(ranges: DataFrame, read: RangeReader) -> DataFrame:
        parts = read(_number_records(_align_with_records(ranges, read, charset), read))
        # The leading blank line preserves a byte-order mark at the start of the header.
        header = encode(format_string("\n%s\r\n", "header"), _SINGLE_BYTE_CHARSET)
        content = when(col("part_no") > 0, concat(header, "content"))
        return parts.withColumn("content", content.otherwise(col("content"))).drop(
            "header"
        )

    return split


def _read_with_cumulative_counts(
    ranges: DataFrame, read: RangeReader, **counts: Column
) -> DataFrame:
    """Read ranges to compute `counts`, then reread them with the totals of preceding ranges."""
    file_window = _build_file_window(ranges)
    range_counts = read(ranges).withColumns(counts).drop("content")
    preceding_totals = {
        name: F.sum(name).over(file_window) - col(name) for name in counts
    }
    return read(
        range_counts.withColumns(
            preceding_totals | _build_part_position_columns(file_window)
        )
    )


def _align_with_records(
    ranges: DataFrame, read: RangeReader, charset: str
) -> DataFrame:
    """Align ranges to record boundaries and flag files with decoding errors or unclosed quotes."""
    file_window = _build_file_window(ranges)
    text = col("text")
    quote_prefixed_text = concat(lit('"'), "text")
    range_stats = (
        read(ranges)
        .withColumn("text", _decode_as_latin1())
        .select(
            *ranges.columns,
            decode(col("content"), charset).isNull().alias("undecodable"),
            (~csv.has_balanced_quotes(text)).alias("if_begun_outside"),
            (~csv.has_balanced_quotes(quote_prefixed_text)).alias("if_begun_inside"),
            (csv.first_record_length(quote_prefixed_text) - 1).alias("overhang"),
        )
    )
    quote_states = _with_quote_state(range_stats, file_window)
    error = when(
        F.max("undecodable").over(_with_unbounded_frame(file_window)), "undecodable"
    ).when(last("ends_inside").over(_with_unbounded_frame(file_window)), "open_quote")
    starts_in_quotes = lag("ends_inside", 1, False).over(file_window)
    start = col("start") + when(starts_in_quotes, col("overhang")).otherwise(0)
    bounds = quote_states.withColumns({"start": start, "known_fault": error}).filter(
        "start IS NOT NULL"
    )
    end = coalesce(lead("start").over(file_window), "size_bytes")
    return (
        bounds.withColumn("end", end)
        .filter("start < end")
        .select(*ranges.columns, "known_fault")
    )


def _with_quote_state(range_stats: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Determine whether each range ends inside quotes, given its result for either start state.

    A range preserves the incoming quote state, toggles it, or resets it to a constant. Its actual
    end state is therefore the most recent reset value, with all subsequent toggles applied.
    """
    from_outside = col("if_begun_outside")
    from_inside = col("if_begun_inside")
    flipped = col("flipped")
    with_parity = range_stats.withColumn(
        "flipped", count_if(from_outside & ~from_inside).over(file_window) % 2 == 1
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside != flipped), True
    ).over(file_window)
    return with_parity.withColumn(
        "ends_inside", coalesce(last_reset, lit(False)) != flipped
    )


def _number_records(aligned: DataFrame, read: RangeReader) -> DataFrame:
    """Compute record offsets, propagate the header, and validate field counts against it."""
    file_window = _build_file_window(aligned)
    record_stats = (
        read(_collapse_invalid_files(aligned))
        .withColumn("records", csv.split_records(_decode_as_latin1()))
        .select(
            *aligned.columns,
            size("records").alias("count"),
            get("records", 0).alias("header"),
            array_max(transform("records", csv.count_fields)).alias("widest"),
        )
        .withColumn(
            "header", first("header", True).over(_with_unbounded_frame(file_window))
        )
    )
    has_extra_fields = F.max("widest").over(
        _with_unbounded_frame(file_window)
    ) > csv.count_fields(col("header"))
    error = when(col("header").isNull(), "no_header").when(
        has_extra_fields, "long_record"
    )
    validated = record_stats.withColumn("known_fault", coalesce("known_fault", error))
    parts = _collapse_invalid_files(validated).filter(
        "count > 0 OR known_fault IS NOT NULL"
    )
    data_rows_before = greatest(
        F.sum("count").over(file_window) - col("count") - 1, lit(0)
    )
    position_columns = {
        **_build_part_position_columns(file_window),
        "rows_before": data_rows_before,
    }
    return parts.withColumns(position_columns).drop("count", "widest")


def _collapse_invalid_files(ranges: DataFrame) -> DataFrame:
    """Collapse each file with a `known_fault` to a single empty range."""
    retained_ranges = ranges.filter("known_fault IS NULL OR start = 0")
    return retained_ranges.withColumn("end", expr("if(known_fault IS NULL, end, 0)"))


def _decode_as_latin1() -> Column:
    """Decode `content` as Latin-1, stripping a UTF-8 byte-order mark at the start of the file."""
    text = F.decode("content", _SINGLE_BYTE_CHARSET)
    without_bom = regexp_replace(text, r"\A\xEF\xBB\xBF", "")
    return when(col("start") == 0, without_bom).otherwise(text)


def _build_part_position_columns(file_window: WindowSpec) -> dict[str, Column]:
    is_last = lead("start").over(file_window).isNull()
    return {"part_no": row_number().over(file_window) - 1, "is_last": is_last}


def _build_file_window(ranges: DataFrame) -> WindowSpec:
    file_columns = [
        identifier(name) for name in ranges.columns if name not in ("start", "end")
    ]
    return Window.partitionBy(*file_columns).orderBy("start")


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
