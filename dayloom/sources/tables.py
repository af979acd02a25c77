"""Read Parquet tables and create small DataFrames from Python values."""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from dayloom.operators.groups import repartition_across_cores
from dayloom.sources.storage import open_folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(
    spark: SparkSession, location: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet file or directory.

    Pass `spread_by` columns when rows are expensive to parse. Each row group is read by one task,
    so a table with too few is then repartitioned across all cores. Other tables are not shuffled.
    """
    table = spark.read.parquet(location)
    return (
        repartition_across_cores(table, *spread_by)
        if spread_by and get_row_group_sizes_if_few(table)
        else table
    )


def get_row_group_sizes_if_few(table: DataFrame) -> list[int]:
    """Return row group sizes in bytes if there are too few to keep all cores busy, else `[]`."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    if (
        table.rdd.getNumPartitions() > 2 * cores
        or len(files := table.inputFiles()) >= cores
    ):
        return []
    sizes = [size for file in files for size in _read_row_group_sizes(file)]
    return sizes if len(sizes) < 2 * cores else []


def stream_parquet(
    spark: SparkSession, location: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet file or a growing directory as a stream; see `read_parquet`."""
    table = spark.read.parquet(location)
    # A streaming source needs a directory or a glob; braces turn a single file name into a glob.
    parent, slash, name = location.rstrip("/").rpartition("/")
    stream_df = (
        create_file_stream_reader(spark)
        .schema(table.schema)
        .parquet(f"{parent}{slash}{{{name}}}")
    )
    return (
        repartition_across_cores(stream_df, *spread_by)
        if spread_by and get_row_group_sizes_if_few(table)
        else stream_df
    )


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a streaming reader that processes every new file, regardless of modification time.

    By default Spark ignores files modified more than a week before the newest one it has seen.
    Backlogs are processed in micro-batches of `batch_bytes`, which defaults to 1 GiB per core.
    """
    batch_bytes = batch_bytes or spark.sparkContext.defaultParallelism * 2**30
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame of metadata rows, such as one per run date."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def _read_row_group_sizes(file_uri: str) -> list[int]:
    """Read row group sizes from the footer; assume one group if only Hadoop can access the file."""
    folder, _, name = unquote(file_uri).rpartition("/")
    try:
        footer = pq.read_metadata(name, filesystem=open_folder(folder))
    except (OSError, pa.ArrowException):
        return [0]
    return [
        footer.row_group(index).total_byte_size
        for index in range(footer.num_row_groups)
    ]
