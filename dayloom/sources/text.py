"""Read UTF-8 text files as one row per line."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, lit, regexp_extract_all

from dayloom.functions.text import split_lines
from dayloom.operators.columns import explode_with_position
from dayloom.sources.files import open_store
from dayloom.sources.parts import PART_COLUMNS, as_parts, cut_unnumbered


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode the `content` of files, or of parts from `cut_lines`, into `line_no` and `line`."""
    lines = split_lines(col("content").cast("string"))
    lines_df = explode_with_position(
        as_parts(files), lines, "line_no", "line", after=col("rows_before")
    )
    return lines_df.drop("content", *PART_COLUMNS)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a text file, or a directory or packed table of text files, into a `line` column.

    Spark's text reader drops a leading byte-order mark, and either treats a lone CR as a line
    ending or can't distinguish a CR at end of file from a CRLF. This preserves every character.
    """
    files = open_store(spark, location).read(cut_unnumbered)
    return files.select(
        explode(split_lines(col("content").cast("string"))).alias("line")
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `dayloom.sinks.files.write_lines`, splitting lines on LF only."""
    lines = regexp_extract_all(col("content").cast("string"), lit(r"([^\n]*+)\n"), 1)
    return (
        open_store(spark, folder)
        .read(cut_unnumbered)
        .select(explode(lines).alias("line"))
    )


def line_numbers() -> Column:
    """Return 1-based line numbers per file; select this directly on a scan of compressed text.

    A compressed file is never split, so one task reads its lines in order with a running count.
    """

    @arrow_udf("bigint")
    def assign_line_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        line_counts = Counter()
        for file_paths in batches:
            numbers = []
            for run in file_paths.value_counts().to_pylist():
                numbers.append(
                    line_counts[run["values"]] + 1 + np.arange(run["counts"])
                )
                line_counts[run["values"]] += run["counts"]
            yield pa.array(np.concatenate(numbers))

    # Mark the UDF nondeterministic so filters aren't pushed down below the line numbering.
    return assign_line_numbers.asNondeterministic()(col("_metadata.file_path"))
