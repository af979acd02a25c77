"""Partition vectors into overlapping cluster shards, and shards into cells of bounded size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from dayloom.llm.arrays import from_binary, splitmix64
from dayloom.llm.frames import hash_bucket
from dayloom.workspace import materialize

_SAMPLE_PER_CLUSTER = 32
_K_MEANS_ITERATIONS = 6
_ROUTING_BATCH_SIZE = 4096
_TARGET_FILL_RATIO = 0.6


def to_matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """Convert a column of equal-length, binary-encoded vectors to a matrix."""
    return from_binary(table[column], np.float64)[0].reshape(len(table), -1)


def partition_into_shards(
    points: DataFrame, cell_size: int, overlap: int, fanout: int, threshold: float
) -> DataFrame:
    """Return each (point, copies, vector) row once per assigned `shard`, with a nullable `ball`.

    Vectors of the same dimension start in the same shard. Shards larger than `cell_size` are split
    by k-means into up to `fanout` clusters, fitted on 32 sampled vectors per cluster, and each
    vector is assigned to its `overlap` nearest clusters. The number of levels depends on the input
    size. A ball contains the points within half the threshold angle of a first-level centroid, so
    every pair in it meets the similarity threshold.
    """
    target_size = cell_size * _TARGET_FILL_RATIO
    num_points = points.count()
    initial_columns = {
        "ball": lit(None).cast("bigint"),
        "shard": xxhash64(octet_length("vector")),
    }
    sharded = points.withColumns(initial_columns)
    num_levels = (
        math.ceil(math.log(num_points / target_size, fanout / overlap))
        if num_points > cell_size
        else 0
    )
    num_clusters = least(ceil(col("n") * overlap / target_size), lit(fanout))
    for level in range(num_levels):
        shard_sizes = _sizes(sharded).withColumn(
            "clusters", when(col("n") > cell_size, num_clusters)
        )
        sharded = materialize(
            _split_shards(sharded, shard_sizes, overlap, threshold, level)
        )
    return sharded


def partition_into_cells(sharded: DataFrame, cell_size: int) -> DataFrame:
    """Split each shard into blocks and replicate its rows per cell, a (low, high) block pair.

    A shard of up to `cell_size` rows is a single cell. In larger shards, the largest ball is
    assigned the last blocks. These don't need to be compared with each other, so the cost of a
    large group of near-duplicates stays linear.
    """
    ball_sizes = sharded.groupBy("shard", "ball").agg(
        expr("count(*) n"), expr("count(ball) held")
    )
    is_large = F.sum("n") > cell_size
    core_size = F.max("held")
    block_size = cell_size / 2
    layout = ball_sizes.groupBy("shard").agg(
        when(is_large, max_by("ball", struct("held", "ball"))).alias("core"),
        when(is_large, ceil(core_size / block_size)).otherwise(0).alias("inner"),
        when(is_large, ceil((F.sum("n") - core_size) / block_size))
        .otherwise(2)
        .alias("outer"),
    )
    in_core = col("ball") == col("core")
    num_inner = col("inner")
    num_outer = col("outer")
    block_id = when(in_core, num_outer + hash_bucket(num_inner, "point"))
    block_id = block_id.otherwise(hash_bucket(num_outer, "point"))
    num_candidate_blocks = when(in_core, num_outer).otherwise(num_outer + num_inner)
    block = col("block")
    other_block = col("other")
    return (
        sharded.join(materialize(layout.filter(num_outer > 0)), "shard")
        .withColumn("block", block_id)
        .withColumn(
            "other",
            explode(array_remove(sequence(lit(0), num_candidate_blocks - 1), block)),
        )
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .drop("core", "inner", "outer", "other")
    )


def _sizes(sharded: DataFrame) -> DataFrame:
    return materialize(sharded.groupBy("shard").agg(count("*").alias("n")))


def _split_shards(
    sharded: DataFrame,
    shard_sizes: DataFrame,
    overlap: int,
    threshold: float,
    level: int,
) -> DataFrame:
    def fit_centroids(sample: pa.Table) -> pa.Table:
        parent_shard = (
            sample.slice(0, 1).select(["shard", "n"]).rename_columns(["parent", "n"])
        )
        vectors = to_matrix(sample.sort_by("lot"))
        centroids = _k_means(vectors, sample["clusters"][0].as_py(), threshold)
        return parent_shard.append_column("centres", pa.array([centroids.tobytes()]))

    def assign_shards(rows: pa.Table, model: pa.Table) -> pa.Table:
        rows = rows.select(["point", "copies", "vector", "ball", "shard"])
        if not len(rows) or not len(model):
            return rows
        vectors = to_matrix(rows)
        similarities = (
            vectors @ to_matrix(model, "centres").reshape(-1, vectors.shape[1]).T
        )
        shard_ids = splitmix64(
            np.arange(similarities.shape[1]), rows["shard"][0].as_py()
        ).view(np.int64)
        if level == 0:
            is_outside_ball = (
                similarities.max(axis=1) < math.sqrt((1 + threshold) / 2) + 1e-9
            )
            ball_ids = pa.array(
                shard_ids[similarities.argmax(axis=1)], mask=is_outside_ball
            )
            rows = rows.drop_columns("ball").append_column("ball", ball_ids)
        top_k = min(overlap, len(shard_ids))
        nearest = np.argpartition(similarities, -top_k, axis=1)[:, -top_k:]
        replicated = rows.drop_columns("shard").take(
            np.repeat(np.arange(len(rows)), top_k)
        )
        return replicated.append_column("shard", pa.array(shard_ids[nearest.ravel()]))

    points = sharded.join(shard_sizes, "shard").withColumn(
        "lot", xxhash64("point", lit(level))
    )
    sample = points.filter(pmod("lot", "n") < col("clusters") * _SAMPLE_PER_CLUSTER)
    models = sample.groupBy("shard").applyInArrow(
        fit_centroids, "parent bigint, n bigint, centres binary"
    )
    num_salts = ceil(col("n") / _ROUTING_BATCH_SIZE)
    models = materialize(models).withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    points = points.withColumn("salt", pmod("lot", num_salts)).groupBy("shard", "salt")
    return points.cogroup(models.groupBy("parent", "salt")).applyInArrow(
        assign_shards,
        "point bigint, copies bigint, vector binary, ball bigint, shard bigint",
    )


def _k_means(sample: np.ndarray, num_clusters: int, threshold: float) -> np.ndarray:
    """Return unit-norm centroids, dropping any close enough to split a near-duplicate group."""
    centroids = sample[:num_clusters]
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = [
            (chunk @ centroids.T).argmax(axis=1) for chunk in np.array_split(sample, 8)
        ]
        sums = np.zeros_like(centroids)
        np.add.at(sums, np.concatenate(assignments), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= threshold**2, -1).any(axis=1)
        ]
    return centroids
