"""Distributed connected components for graphs of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from dayloom.llm.frames import hash_bucket
from dayloom.workspace import materialize


def find_component_roots(links: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """Return node and root (the smallest id in its component) for every non-root node.

    `links` is an edge list with two id columns. In each iteration, every task contracts about
    `task_links` edges into stars, then pointer jumping moves each node to its grandparent. Edges
    are partitioned by their larger endpoint, so a huge star is never shuffled to a single task.
    """
    edges = links.toDF("a", "b").filter("a != b")
    links = materialize(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    partition_keys = ["node", "root"]
    while num_partitions := math.ceil(links.count() / task_links):
        grouped = links.withColumn(
            "part", hash_bucket(num_partitions, *partition_keys)
        ).groupBy("part")
        stars = materialize(
            grouped.applyInArrow(_contract_edges, "node bigint, root bigint")
        )
        if num_partitions == 1:
            return stars
        parents = materialize(
            stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        with_grandparents = materialize(stars.join(parents, "root", "left"))
        if tuple(with_grandparents.agg(count("*"), count("above")).first()) == (
            parents.count(),
            0,
        ):
            return stars
        links = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )
        partition_keys = ["node"]
    return links


def with_component(
    df: DataFrame, id_column: str, links: DataFrame, output_column: str
) -> DataFrame:
    """Add a column with the smallest id in each row's connected component, which may be its own."""
    roots = find_component_roots(links).toDF(id_column, output_column)
    return df.join(roots, id_column, "left").withColumn(
        output_column, coalesce(output_column, id_column)
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given an in-memory edge list."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return root


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *indices.reshape(2, -1))]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)
