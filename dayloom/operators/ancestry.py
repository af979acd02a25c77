"""Resolve root nodes in parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from dayloom.workspace import materialize

_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Add root_id, depth and root_found to (`id`, `parent`) rows with unique IDs.

    The root is the first ID on the upward path that has no parent or has no row of its own (in
    which case root_found is false). Paths that reach a cycle have a null root_id and depth.

    Uses pointer jumping: each jump extends a path by the path of its current ancestor. A pass of
    three jumps quadruples the length of every unresolved path, so depth d takes about log4(d)
    passes. Each pass resolves at least one path while acyclic paths remain, so a pass that
    resolves none means only cycles are left.
    """
    is_root = col("parent").isNull()
    paths, num_unresolved, _ = _save(
        edges.select(
            "id",
            "parent",
            coalesce("parent", "id").alias("root_id"),
            when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
            when(is_root, True).alias("root_found"),
        )
    )
    is_resolved = col("root_found").isNotNull()
    resolved = paths.filter(is_resolved)
    unresolved = paths.filter(~is_resolved)
    while num_unresolved:
        all_paths = resolved.unionByName(unresolved)
        for _ in range(_JUMPS_PER_PASS):
            unresolved = jump_pointers(unresolved, all_paths)
        paths, num_unresolved, num_newly_resolved = _save(unresolved)
        resolved = resolved.unionByName(paths.filter(is_resolved))
        unresolved = paths.filter(~is_resolved)
        if not num_newly_resolved:
            break
    cyclic_paths = unresolved.select("id", "parent", lit(False).alias("root_found"))
    return resolved.unionByName(cyclic_paths, allowMissingColumns=True)


def jump_pointers(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each path by the path of its current ancestor, leaving resolved paths unchanged.

    Neither side of the join is aggregated, so adaptive query execution can split skewed
    partitions when many paths share an ancestor.
    """
    ancestor_path = struct("root_id", "depth", "root_found").alias("onward")
    ancestors = all_paths.select(col("id").alias("root_id"), ancestor_path)
    return paths.join(ancestors, "root_id", "left").selectExpr(
        "id",
        "parent",
        "coalesce(onward.root_id, root_id) AS root_id",
        "depth + coalesce(onward.depth, 0) AS depth",
        "if(onward IS NULL, false, onward.root_found) AS root_found",
    )


def _save(paths: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize paths to truncate lineage; return them with unresolved and resolved counts."""
    counts = Observation()
    observed = paths.observe(
        counts, count("*").alias("all"), count("root_found").alias("done")
    )
    materialized = materialize(observed)
    return materialized, counts.get["all"] - counts.get["done"], counts.get["done"]
