"""Transform text files line by line and write sharded text output.

The input can be a file, a folder or a packed table of files. Each job returns the number of lines
written. `mode` is the Spark save mode; by default, the job fails if the output folder exists.
"""

import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from dayloom.functions.text import add_suffix, replace_if_contains
from dayloom.sinks.files import write_lines
from dayloom.sources.text import read_lines

log = logging.getLogger(__name__)


def append_suffix(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    suffix: str,
    mode: str = "error",
) -> int:
    """Append `suffix` to every line, including empty lines."""
    return _rewrite(
        spark, input_path, output_folder, add_suffix(col("line"), suffix), mode
    )


def replace_matching_lines(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    substring: str,
    message: str,
    suffix: str,
    mode: str = "error",
) -> int:
    """Replace lines containing `substring` with `message`, then append `suffix` to every line."""
    line_expr = add_suffix(replace_if_contains(col("line"), substring, message), suffix)
    return _rewrite(spark, input_path, output_folder, line_expr, mode)


def copy_lines(
    spark: SparkSession, input_path: str, output_folder: str, mode: str = "error"
) -> int:
    """Copy every physical line unchanged. Multiline CSV records may be split across shards."""
    return _rewrite(spark, input_path, output_folder, col("line"), mode)


def _rewrite(
    spark: SparkSession, source: str, target: str, line_expr: Column, mode: str
) -> int:
    line_count = write_lines(
        read_lines(spark, source).select(line_expr.alias("line")), target, mode
    )
    log.info("%d lines passed from %s to %s", line_count, source, target)
    return line_count
