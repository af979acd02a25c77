"""Line-based text jobs. Stored files are first unpacked into an input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract_all

from dayloom.jobs import text
from dayloom.operators.flat_map import flat_map
from dayloom.queries.folders import unpack_table
from dayloom.schemas import STRING
from dayloom.sources.files import open_store
from dayloom.sources.parts import cut_lines
from dayloom.sources.tables import table_path
from dayloom.sources.text import explode_file_lines, read_shards
from dayloom.workspace import Workspace

# The suffix for every line, the substring to search for, and the replacement for matching lines.
SUFFIX = "hoge"
SUBSTRING = "a"
MESSAGE = "this string has a!!!!!"


def text_suffix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the suffix to every line of the text files, and return the written lines."""
    output = Workspace(spark).path("output")
    text.append_suffix(
        spark, unpack_table(spark, data_dir, "text_files"), output, SUFFIX
    )
    return read_shards(spark, output)


def text_conditional_replace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace lines containing the substring, append the suffix to all lines, and return them."""
    source = unpack_table(spark, data_dir, "text_files")
    output = Workspace(spark).path("output")
    text.replace_matching_lines(spark, source, output, SUBSTRING, MESSAGE, SUFFIX)
    return read_shards(spark, output)


def csv_line_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the forum exports line by line, and return the written lines."""
    output = Workspace(spark).path("output")
    text.copy_lines(spark, unpack_table(spark, data_dir, "comment_files"), output)
    return read_shards(spark, output)


def text_line_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text line into words by passing a custom function to `flat_map`."""
    files = open_store(spark, table_path(data_dir, "text_files")).read(cut_lines)
    lines = explode_file_lines(files).select("file_path", "line_no", "line")
    return flat_map(lines, "line", words, STRING)


def words(line: Column) -> Column:
    """Split a line into non-empty tokens delimited by spaces and tabs."""
    return regexp_extract_all(line, lit(r"[^ \t]+"), 0)
