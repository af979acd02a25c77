"""Near-duplicate vector detection by cosine similarity, using a flat graph with robust pruning.

Identical vectors are deduplicated into one point. A proximity graph is built on each of many
overlapping cluster shards, and each point's adjacency lists are merged across shards. Every point
is then queried in each of its shards, and candidates are verified in double precision. Tasks return
counts and spanning edges, never all pairs. Recall is audited against brute force before a result
is returned.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from dayloom.errors import JobError
from dayloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    splitmix64,
    slice_batches,
    to_binary,
)
from dayloom.llm.components import find_local_roots, with_component
from dayloom.llm.frames import named
from dayloom.llm.proximity_graph import edges_to_graph, build_graph, range_search
from dayloom.llm.vector_shards import (
    partition_into_cells,
    partition_into_shards,
    to_matrix,
)
from dayloom.session import get_shuffle_partitions
from dayloom.workspace import materialize

# The search traverses points up to this far below the threshold, as they may lead to more matches.
_SLACK = 0.05
_MAX_ATTEMPTS = 3
_AUDIT_BLOCK_SIZE = 1024
_CELL_COLUMNS = ["shard", "low", "high"]

_Batches = Iterator[pa.RecordBatch]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    degree: int = 20,
    beam: int = 24,
    overlap: int = 4,
    cell_size: int = 2048,
    fanout: int = 1024,
    audit_size: int = 2000,
    min_recall: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return vec_id, n_links, component_id, kept and the estimated recall for every row.

    Vectors match if their cosine similarity is at least `threshold`. Recall is estimated by
    comparing `audit_size` sampled points with all others and averaging the fraction of true matches
    found per point; it is 1 if the sample has no matches. If recall is below `min_recall`, the
    search is retried with more overlap and a wider beam, raising `JobError` after three attempts.

    Null, empty and zero vectors and those with a null or non-finite element never match, nor do
    vectors of different dimensions. Duplicate rows count as separate vectors that match each other,
    rows with the same id share a component, and rows with a null id are dropped. Empty input
    produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < overlap < fanout):
        raise ValueError(
            "threshold must lie in (0, 1], and overlap between 0 and fanout"
        )
    df = embeddings.select(
        named(id_column).cast("bigint"), named(vector_column).cast("array<double>")
    ).toDF("vec_id", "raw")
    normalized = df.dropna(subset="vec_id").mapInArrow(
        _normalize_vectors, "vec_id bigint, vector binary"
    )
    normalized = materialize(normalized.withColumn("key", unhex(sha2("vector", 256))))
    points = materialize(
        normalized.dropna()
        .groupBy("key", "vector")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumn("point", xxhash64("first", "key"))
    )
    indexed = points.select("point", "copies", "vector")
    for attempt in range(1, _MAX_ATTEMPTS + 1):
        sharded = partition_into_shards(
            indexed, cell_size, overlap * attempt, fanout * attempt, threshold
        )
        matches = _search_cells(
            partition_into_cells(sharded, cell_size), threshold, degree, beam * attempt
        )
        matches = matches.union(_get_intra_ball_edges(sharded))
        degrees = materialize(
            matches.groupBy("point").agg(F.sum("links").alias("links"))
        )
        recall = _estimate_recall(indexed, degrees, threshold, audit_size)
        if recall >= min_recall:
            break
    else:
        raise JobError(f"the graph search reached a recall of only {recall:.3f}")

    canonical_ids = points.select("point", "first")
    spanning_edges = matches.join(canonical_ids, "point").join(
        canonical_ids.toDF("root", "root_id"), "root"
    )
    members = materialize(
        normalized.drop("vector").join(points.drop("vector"), "key", "left")
    )
    edges = members.select("vec_id", "first").union(
        spanning_edges.select("first", "root_id")
    )
    df = with_component(
        members.join(degrees, "point", "left"), "vec_id", edges, "component_id"
    )
    return df.select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        "component_id",
        (col("vec_id") == col("component_id")).alias("kept"),
        lit(recall).alias("recall"),
    )


def _normalize_vectors(batches: _Batches) -> _Batches:
    for batch in batches:
        offsets = lengths_to_offsets(
            batch["raw"].value_lengths().fill_null(0).to_numpy()
        )
        values = batch["raw"].flatten().to_numpy(zero_copy_only=False)
        row_indices = offsets_to_row_indices(offsets)
        max_abs = np.zeros(len(batch))
        with np.errstate(invalid="ignore"):
            np.maximum.at(max_abs, row_indices, np.abs(values))
            scaled = values / max_abs[row_indices]
        norms = np.sqrt(row_sums(scaled**2, offsets, float))
        valid_indices = pa.array(np.arange(len(batch)), mask=~(norms > 0))
        vectors = to_binary(scaled / norms[row_indices], offsets).take(valid_indices)
        yield pa.record_batch({"vec_id": batch["vec_id"], "vector": vectors})


def _search_cells(
    cells: DataFrame, threshold: float, degree: int, beam: int
) -> DataFrame:
    """Return point, links (its match count in a cell) and root (its component root in that cell)."""

    def group_by_cell(df: DataFrame) -> GroupedData:
        return df.repartition(
            2 * get_shuffle_partitions(df.sparkSession), *_CELL_COLUMNS
        ).groupBy(*_CELL_COLUMNS)

    def build_adjacency_lists(cell: pa.Table) -> pa.Table:
        cell = cell.take(
            np.argsort(splitmix64(cell["point"].to_numpy(), cell["shard"][0].as_py()))
        )
        graph = build_graph(to_matrix(cell), degree, beam)[:-1]
        is_edge = graph < len(cell)
        neighbours = cell["point"].to_numpy()[graph[is_edge]]
        neighbour_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(is_edge.sum(axis=1)), neighbours
        )
        return cell.select(["point", *_CELL_COLUMNS]).append_column(
            "neighbours", neighbour_lists
        )

    def search(cell: pa.Table, cell_adjacency: pa.Table) -> pa.Table:
        cell = cell.sort_by("point")
        cell_adjacency = cell_adjacency.sort_by("point")
        for name in ("neighbours", "shards"):
            cell = cell.append_column(name, cell_adjacency[name])
        return _search_cell(cell, threshold, beam // 2)

    adjacency_schema = (
        "point bigint, shard bigint, low bigint, high bigint, neighbours array<bigint>"
    )
    adjacency = group_by_cell(cells).applyInArrow(
        build_adjacency_lists, adjacency_schema
    )
    merged_adjacency = adjacency.groupBy("point").agg(
        sort_array(array_distinct(flatten(collect_list("neighbours")))).alias(
            "neighbours"
        ),
        collect_set("shard").alias("shards"),
        collect_list(struct(*_CELL_COLUMNS)).alias("cells"),
    )
    cogrouped = group_by_cell(cells).cogroup(
        group_by_cell(merged_adjacency.select("*", inline("cells")).drop("cells"))
    )
    return materialize(
        cogrouped.applyInArrow(search, "point bigint, links bigint, root bigint")
    )


def _get_intra_ball_edges(sharded: DataFrame) -> DataFrame:
    """Return rows in the `_search_cells` schema for same-ball pairs, which always match."""
    members = sharded.select("ball", "point", "copies").dropna().distinct()
    balls = members.groupBy("ball").agg(
        expr("sum(copies) AS size"), expr("min(point) AS root")
    )
    joined = materialize(members).join(materialize(balls), "ball")
    return joined.where("size > copies").selectExpr(
        "point", "size - copies AS links", "root"
    )


def _search_cell(cell: pa.Table, threshold: float, beam: int) -> pa.Table:
    points = cell["point"].to_numpy()
    vectors = to_matrix(cell)
    num_points = len(cell)
    neighbour_lists = cell["neighbours"].combine_chunks()
    targets = pd.Index(points).get_indexer(neighbour_lists.flatten().to_numpy())
    sources = neighbour_lists.value_parent_indices().to_numpy()
    graph = edges_to_graph(num_points, sources[targets >= 0], targets[targets >= 0])

    is_match = np.zeros((num_points, num_points), bool)
    for node, candidates in range_search(
        vectors, graph, threshold - _SLACK, max(1, beam)
    ):
        matches = candidates[vectors[candidates] @ vectors[node] >= threshold]
        is_match[node, matches] = is_match[matches, node] = True
    left, right = np.divmod(
        np.flatnonzero(_filter_owned_pairs(is_match, cell)), num_points
    )
    match_counts = np.bincount(
        left, cell["copies"].to_numpy()[right], num_points
    ).astype(np.int64)
    roots = points[find_local_roots(num_points, left, right)]
    return pa.table({"point": points, "links": match_counts, "root": roots}).filter(
        match_counts > 0
    )


def _filter_owned_pairs(is_match: np.ndarray, cell: pa.Table) -> np.ndarray:
    """Mask out pairs that this cell does not own, so that each pair is counted once.

    A pair is owned by its ball, if any, or else by the first cell of the lowest shard containing it.
    """
    shard, low, high = (cell[name][0].as_py() for name in _CELL_COLUMNS)
    has_matches = is_match.any(axis=1)
    block = cell["block"].to_numpy()
    shard_lists = cell["shards"].combine_chunks()
    shards = shard_lists.flatten().to_numpy()
    nodes = shard_lists.value_parent_indices().to_numpy()
    lower_shards = np.unique(shards[(shards < shard) & has_matches[nodes]])
    excluded_groups = [nodes[shards == lower_shard] for lower_shard in lower_shards]
    excluded_groups += [np.flatnonzero(block == low)] * (high > 1)
    excluded_groups += [np.flatnonzero(block == high)] * (low > 0)
    ball_members = cell.append_column("node", pa.array(np.arange(len(cell)))).select(
        ["ball", "node"]
    )
    balls = (
        ball_members.drop_null()
        .group_by("ball", use_threads=False)
        .aggregate([("node", "list")])
    )
    excluded_groups += map(np.array, balls["node_list"].to_pylist())
    for group in excluded_groups:
        group = group[has_matches[group]]
        is_match[np.ix_(group, group)] = False
    return is_match


def _estimate_recall(
    points: DataFrame, degrees: DataFrame, threshold: float, sample_size: int
) -> float:
    """Estimate recall by brute-force comparison of a sample against all points, in blocks."""
    sample = points.orderBy("point").limit(sample_size).toArrow()
    broadcast_sample = points.sparkSession.sparkContext.broadcast(
        _group_by_dimension(sample)
    )

    def count_true_matches(batches: _Batches) -> _Batches:
        for batch in slice_batches(
            batches,
            "vector",
            _AUDIT_BLOCK_SIZE * min(broadcast_sample.value, default=8),
        ):
            for length, (point_ids, copies, vectors) in _group_by_dimension(
                batch
            ).items():
                if length in broadcast_sample.value:
                    query_ids, _, queries = broadcast_sample.value[length]
                    rows, columns = np.nonzero(queries @ vectors.T >= threshold)
                    weights = copies[columns] * (query_ids[rows] != point_ids[columns])
                    counts = np.bincount(rows, weights, len(query_ids)).astype(np.int64)
                    yield pa.record_batch({"point": query_ids, "n": counts}).filter(
                        counts > 0
                    )

    ground_truth = (
        points.mapInArrow(count_true_matches, "point bigint, n bigint")
        .groupBy("point")
        .sum("n")
    )
    point_recall = coalesce("links", lit(0)) / col("sum(n)")
    recall = (
        ground_truth.join(degrees, "point", "left").agg(avg(point_recall)).first()[0]
    )
    return 1.0 if recall is None else recall


def _group_by_dimension(
    points: pa.Table | pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, ...]]:
    lengths = pc.binary_length(points["vector"]).to_numpy()
    groups = {
        int(length): points.filter(lengths == length) for length in np.unique(lengths)
    }
    return {
        length: (rows["point"].to_numpy(), rows["copies"].to_numpy(), to_matrix(rows))
        for length, rows in groups.items()
    }
