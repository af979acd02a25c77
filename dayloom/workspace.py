"""Working space in the folder that the cluster shares, named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from dayloom.errors import JobError
from dayloom.functions.names import string_literal
from dayloom.sources.storage import qualify_path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    If none is configured, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return qualify_path(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise JobError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dayloom-"))
    return sc.getCheckpointDir()


class Workspace:
    """A unique directory for one run's files and tables, with a lazily created database.

    It outlives the run because results are read lazily. Workspaces are named `dayloom_<id>`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"dayloom_{uuid.uuid4().hex}"
        self.root = f"{get_shared_dir(spark)}/{self.name}"

    def path(self, name: str) -> str:
        """Return the path of a file or directory in the workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the workspace's database."""
        return f"{self._database}.{name}"

    @cached_property
    def _database(self) -> str:
        location = string_literal(self.path("warehouse"))
        self.spark.sql(f"CREATE DATABASE {self.name} LOCATION {location}")
        return self.name


def materialize(
    df: DataFrame, compression: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to the shared directory as Parquet and read it back.

    This truncates the lineage and keeps the rows stable even after executor loss. Unlike a
    checkpoint, the copy is columnar and has a known size, which enables column pruning and better
    join planning. Output is partitioned on the `by` columns, so different values never share a file.
    """
    path = Workspace(df.sparkSession).path("rows")
    df.write.parquet(path, partitionBy=list(by) or None, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and, in the same pass, count all rows or those matching `condition`."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    return (
        materialize(df.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )
