"""An output folder with one rewritten CSV file per object, each independently replaceable.

Regardless of size, an object is written as `<object path>/000000.csv` plus one file for each
additional source part, each with a header. A manifest tracks the current parts and their lineage,
so nothing is inferred from file names.
"""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, octet_length, rank

from dayloom.functions.paths import encode_path
from dayloom.schemas import BIGINT, INT, STRING, TIMESTAMP, concat_schemas, optional
from dayloom.sinks.files import build_csv_content, write_file_atomically
from dayloom.sources import storage
from dayloom.sources.csv_files import parse_files
from dayloom.sources.ranges import read_whole
from dayloom.sources.sizing import estimate_size

_LINEAGE_SCHEMA = optional(
    object_path=STRING,
    file_path=STRING,
    modified_at=TIMESTAMP,
    part_no=INT,
    rows_before=BIGINT,
)
_PART_SCHEMA = concat_schemas(
    _LINEAGE_SCHEMA, optional(size_bytes=BIGINT, stored_as=STRING)
)


class CsvFolder:
    """A CSV output folder at `location`, created if it does not exist."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = storage.qualify_path(spark, location)
        self._manifest = f"{self._location}/_dayloom_manifest"
        storage.make_folder(spark, self._manifest)

    def write(self, parts: DataFrame, object_path: Column | None = None) -> None:
        """Overwrite each object's output with its `parts`, which have `header` and CSV `records`.

        `object_path` defaults to the source file's path. Stale parts from an earlier, longer
        version are truncated, so even a reader that ignores the manifest sees each record once.
        An interrupted write can be completed by retrying it.
        """
        location = self._location

        def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            folder = storage.open_folder(location)
            for batch in batches:
                rows = batch.select(
                    ["stored_as", "part_no", "is_last", "content"]
                ).to_pylist()
                part_paths = pa.array(
                    [_write_part(folder, **row) for row in rows], pa.string()
                )
                yield batch.select(_PART_SCHEMA.names[:-1]).append_column(
                    "stored_as", part_paths
                )

        path_col = col("file_path") if object_path is None else object_path
        df = parts.withColumns(
            {"object_path": path_col, "content": build_csv_content(lit(True))}
        ).select(
            *_LINEAGE_SCHEMA.names,
            octet_length("content").cast("bigint").alias("size_bytes"),
            encode_path(col("object_path")).alias("stored_as"),
            "is_last",
            col("content").cast("binary"),
        )
        write_id = storage.count_entries(self._spark, self._manifest)
        df.mapInArrow(write_parts, _PART_SCHEMA).write.parquet(
            f"{self._manifest}/write={write_id}"
        )

    def parts(self) -> DataFrame:
        """Return the current parts, each with its `object_path` and source `file_path`."""
        schema = concat_schemas(_PART_SCHEMA, optional(write=INT))
        manifest = self._spark.read.schema(schema).parquet(self._manifest)
        recency_rank = rank().over(
            Window.partitionBy("object_path").orderBy(desc("write"))
        )
        return (
            manifest.withColumn("age", recency_rank)
            .filter("age = 1")
            .select(_PART_SCHEMA.names)
        )

    def read(self) -> DataFrame:
        """Read the current parts and parse them with `parse_files`."""
        parts = self.parts()
        return parse_files(
            read_whole(parts, self._location, estimate_size(parts).tasks)
        )


def _write_part(
    folder: FileSystem, stored_as: str, part_no: int, is_last: bool, content: bytes
) -> str:
    paths = (f"{stored_as}/{index:06}.csv" for index in itertools.count(part_no))
    write_file_atomically(folder, part_path := next(paths), [content])
    while is_last and folder.get_file_info(stale_path := next(paths)).is_file:
        write_file_atomically(folder, stale_path, [])
    return part_path
