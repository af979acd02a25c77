"""Resolve reply threads in forum exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayloom.operators.ancestry import find_roots
from dayloom.schemas import FORUM_POST_SCHEMA
from dayloom.sources.csv_files import parse_typed_records


def find_thread_roots(parsed: DataFrame) -> DataFrame:
    """Find the root of each post's thread, across files; see `find_roots`.

    If a post was exported with multiple parents, the smallest parent id is used.
    """
    posts = parse_typed_records(
        parsed, StructType([FORUM_POST_SCHEMA["id"], FORUM_POST_SCHEMA["parent"]])
    )
    edges = (
        posts.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("parent").alias("parent"))
    )
    return find_roots(edges)
