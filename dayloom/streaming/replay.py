"""Replay a stored table through a streaming job, restarting the job partway through."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from dayloom.streaming.runtime import StreamOptions
from dayloom.workspace import Workspace


def replay_with_restart(
    df: DataFrame,
    first_run_filter: Column,
    start_query: Callable[[DataFrame, StreamOptions], StreamingQuery],
) -> None:
    """Process rows matching `first_run_filter`, then restart from the checkpoint for the rest."""
    spark = df.sparkSession
    workspace = Workspace(spark)
    input_path = workspace.path("inbox")
    options = StreamOptions(workspace.path("checkpoint"))
    in_first_run = first_run_filter.eqNullSafe(True)
    for input_df in (df.filter(in_first_run), df.filter(~in_first_run)):
        input_df.write.parquet(input_path, mode="append")
        start_query(
            spark.readStream.schema(df.schema).parquet(input_path), options
        ).awaitTermination()
