"""Similarity join for documents whose prefix shingles are too frequent to enumerate their pairs.

These documents are either large sets of near-duplicates or mostly boilerplate. Documents connected
by frequent prefix shingles form a candidate group (the `crowd` column), which is split into blocks
of bounded size. Each task takes a pair of blocks (a cell), applies the prefix filters, verifies
only pairs not already known to be connected, and returns one label per document instead of pairs.

Adjacent blocks are compared first, which merges true near-duplicates into one core component at
linear cost. Only documents outside the core are then compared with all blocks, so no edge is missed.

In a very large corpus, coincidental overlaps chain unrelated documents into one huge, sparse group.
Such a group is split into overlapping subgroups, keyed by the first document containing each
shingle. Matching documents share a shingle and therefore a subgroup, so no comparisons across
subgroups are needed.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    transform,
    when,
)

from dayloom.llm.arrays import lengths_to_offsets, row_sums, spans
from dayloom.llm.components import with_component
from dayloom.llm.frames import hash_bucket
from dayloom.session import get_shuffle_partitions
from dayloom.workspace import materialize

# A block holds up to `block_docs` documents, or fewer if they have more shingles than this.
_TYPICAL_SHINGLE_COUNT = 500
# Scale blocks by this ratio to increase parallelism where it adds no document replication.
_SMALL_BLOCK_RATIO = 0.1


class CandidateGroups:
    """Groups of documents connected by frequent shingles.

    Each row of `candidate_edges` pairs a doc_id with the first document containing such a shingle.
    """

    def __init__(
        self,
        shingle_sets: DataFrame,
        candidate_edges: DataFrame,
        prefixes: list[str],
        threshold: Fraction,
        block_docs: int,
    ):
        self._settings = {"prefixes": prefixes, "threshold": threshold}
        load = greatest(size("shared") / _TYPICAL_SHINGLE_COUNT, lit(1)) / block_docs
        members = assign_candidate_groups(materialize(candidate_edges), block_docs)
        members = materialize(
            members.join(shingle_sets, "doc_id").withColumn("load", load)
        )
        self._members = members.withColumn("label", col("doc_id"))

    def spanning_links(self) -> DataFrame:
        """Return id pairs that form the same connected components as all within-group matches."""
        num_blocks = col("blocks")
        required_blocks = ceil(F.sum("load") / _SMALL_BLOCK_RATIO)
        group_sizes = materialize(
            self._members.groupBy("crowd").agg(required_blocks.alias("blocks"))
        )
        block = hash_bucket(num_blocks, "doc_id")
        adjacent_cells = [
            greatest(least(block - offset, num_blocks - 2), lit(0)) for offset in (0, 1)
        ]
        cells = array_distinct(array(*adjacent_cells))
        edges = materialize(
            self._meet(
                self._members.join(group_sizes, "crowd"), cells, _find_spanning_edges
            )
        )

        large_groups = group_sizes.filter(num_blocks > 2)
        if large_groups.isEmpty():
            return edges
        members = self._members.drop("label").join(large_groups, "crowd", "semi")
        labelled = with_component(members, "doc_id", edges, "label")
        return edges.union(
            materialize(self._meet(*_pair_outer_blocks(labelled), _find_spanning_edges))
        )

    def all_links(self) -> DataFrame:
        """Return a, b and similarity for every within-group match, possibly with duplicates."""
        return self._meet(
            *_pair_outer_blocks(self._members), _find_all_edges, "similarity double"
        )

    def _meet(
        self,
        members: DataFrame,
        cells: Column,
        find_edges: Callable,
        *extra_fields: str
    ) -> DataFrame:
        """Repartition members by candidate group and cell, and apply `find_edges` to each cell."""
        settings = self._settings
        group_keys = ("crowd", "cell")

        def find_cell_edges(cell: pa.Table) -> pa.Table:
            return find_edges(cell.sort_by("size"), **settings)

        exploded = members.withColumn("cell", explode(cells))
        grouped = exploded.repartition(
            get_shuffle_partitions(members.sparkSession), *group_keys
        ).groupBy(*group_keys)
        return grouped.applyInArrow(
            find_cell_edges, ", ".join(["a bigint", "b bigint", *extra_fields])
        )


def assign_candidate_groups(candidate_edges: DataFrame, block_docs: int) -> DataFrame:
    """Return doc_id and crowd (the group id), splitting groups into subgroups where cheaper.

    A group's cost is the number of documents shuffled if all its block pairs were compared.
    """
    candidate_edges = materialize(
        with_component(candidate_edges, "doc_id", candidate_edges, "crowd")
    )
    cost = col("count") * (1 + col("count") / block_docs)
    subgroup_costs = (
        candidate_edges.groupBy("crowd", "first")
        .count()
        .select("crowd", (-cost).alias("saved"))
    )
    group_costs = (
        candidate_edges.select("crowd", "doc_id")
        .distinct()
        .groupBy("crowd")
        .count()
        .select("crowd", cost)
    )
    savings = (
        subgroup_costs.union(group_costs)
        .groupBy("crowd")
        .agg(F.sum("saved").alias("saved"))
    )
    # Materialize this join on its own so skewed partitions can be split when one group dominates.
    with_savings = materialize(
        candidate_edges.join(materialize(savings.filter("saved > 0")), "crowd", "left")
    )
    return with_savings.selectExpr(
        "doc_id", "if(saved > 0, first, crowd) AS crowd"
    ).distinct()


def _pair_outer_blocks(members: DataFrame) -> tuple[DataFrame, Column]:
    """Number each group's outer (non-core) blocks first, and pair each with every other block."""
    component_loads = members.groupBy("crowd", "label").agg(F.sum("load").alias("load"))
    outer_load = F.sum("load") - F.max("load")
    core_block_load = least(greatest(outer_load, lit(_SMALL_BLOCK_RATIO)), lit(1))
    layout = component_loads.groupBy("crowd").agg(
        max_by("label", struct("load", "label")).alias("core"),
        ceil(F.max("load") / core_block_load).alias("core_blocks"),
        ceil(outer_load).alias("outer_blocks"),
    )
    in_core = col("label") == col("core")
    num_outer_blocks = col("outer_blocks")
    num_blocks = num_outer_blocks + col("core_blocks")
    block = when(
        in_core, num_outer_blocks + hash_bucket(col("core_blocks"), "doc_id")
    ).otherwise(hash_bucket(num_outer_blocks, "doc_id"))
    candidate_blocks = sequence(
        lit(0), when(in_core, num_outer_blocks).otherwise(num_blocks) - 1
    )
    cells = transform(
        array_remove(candidate_blocks, block),
        lambda other: least(block, other) * num_blocks + greatest(block, other),
    )
    return (
        members.join(materialize(layout.filter(num_outer_blocks > 0)), "crowd"),
        cells,
    )


class _ShingleSets:
    """A column of shingle sets, encoded for computing one-to-many intersection sizes."""

    def __init__(self, column: pa.ChunkedArray):
        rows = column.combine_chunks()
        unique_shingles, self._codes = np.unique(
            rows.flatten().to_numpy(), return_inverse=True
        )
        self._sizes = rows.value_lengths().to_numpy()
        self._bounds = lengths_to_offsets(self._sizes)
        self._held_by = np.full(len(unique_shingles), -1, np.int32)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        self._held_by[self._codes[self._bounds[row] : self._bounds[row + 1]]] = row
        candidate_codes = self._codes.take(
            spans(self._bounds[candidates], self._sizes[candidates])
        )
        return row_sums(
            self._held_by.take(candidate_codes) == row,
            lengths_to_offsets(self._sizes[candidates]),
        )


def _iter_matches(
    cell: pa.Table, label: np.ndarray, prefixes: list[str], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each row, its later matches with a different label, and their Jaccard similarities.

    The cell must be sorted by size. The caller may mutate `label` during iteration.
    """
    sizes = cell["size"].to_numpy()
    shared_sets = _ShingleSets(cell["shared"])
    prefix_filters = [_ShingleSets(cell[name]) for name in prefixes]
    ends = np.searchsorted(
        sizes * threshold.numerator, sizes * threshold.denominator, "right"
    )
    for row, end in enumerate(ends):
        candidates = row + np.flatnonzero(label[row:end] != label[row])
        for prefix in prefix_filters:
            candidates = candidates[prefix.overlaps(row, candidates) > 0]
        intersection = shared_sets.overlaps(row, candidates)
        union = sizes[row] + sizes[candidates] - intersection
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        yield row, candidates[is_match], (intersection / union)[is_match]


def _find_spanning_edges(cell: pa.Table, **settings) -> pa.Table:
    label = cell["label"].to_numpy().copy()
    for row, matches, _ in _iter_matches(cell, label, **settings):
        label[np.isin(label, label[matches])] = label[row]
    return pa.table({"a": cell["doc_id"], "b": label}).filter(
        label != cell["label"].to_numpy()
    )


def _find_all_edges(cell: pa.Table, **settings) -> pa.Table:
    ids = cell["doc_id"].to_numpy()
    _, matches, similarities = zip(*_iter_matches(cell, ids, **settings))
    a, b = np.sort(
        [np.repeat(ids, list(map(len, matches))), ids[np.concatenate(matches)]], axis=0
    )
    return pa.table({"a": a, "b": b, "similarity": np.concatenate(similarities)})
