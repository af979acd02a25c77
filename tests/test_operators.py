"""Tests for the schema-agnostic operators on inputs with skewed keys, nulls and deep chains."""

import random

import pytest
from pyspark.sql.functions import collect_list, split

from dayloom.errors import SchemaMismatch, SummaryTooLarge
from dayloom.operators.ancestry import find_roots
from dayloom.operators.columns import select_first_columns
from dayloom.operators.combine import Combiner, combine
from dayloom.operators.flat_map import flat_map, make_flat_map_udf
from dayloom.operators.groups import cogroup, get_latest_per_key, repeat_rows
from dayloom.operators.pivot import Pivot, materialize_summary, compute_pivot_cells
from dayloom.operators.row_index import with_row_index
from dayloom.schemas import BIGINT, DOUBLE, INT, optional
from dayloom.session import session_settings
from tests import brute_force
from tests.helpers import assert_same_rows


def test_select_first_columns_selects_by_position(spark):
    df = spark.createDataFrame([(1, 2)], ["z.z", "a`"])
    assert select_first_columns(df, 1).columns == ["z.z"]
    assert select_first_columns(df, 3).columns == ["z.z", "a`"]


def test_row_index_is_contiguous_across_range_partitions(spark):
    df = spark.range(5_000).selectExpr(
        "if(id < 3000, 'hot', string(id)) AS k", "-id * 7 AS n"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_row_index(df, ["k", "n"])
    assert_same_rows(
        indexed_df, [(index, *row) for index, row in enumerate(sorted(df.collect()))]
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_combiner_result_is_independent_of_partitioning(spark, partitions):
    mean_combiner = Combiner(
        start=lambda: {"sum": 0, "rows": 0},
        add=lambda acc, batch: {
            "sum": acc["sum"] + sum(batch["id"].to_pylist()),
            "rows": acc["rows"] + len(batch),
        },
        merge=lambda left, right: {key: left[key] + right[key] for key in left},
        finish=lambda acc: (acc["rows"], acc["sum"] / max(acc["rows"], 1)),
        result=optional(rows=BIGINT, mean=DOUBLE),
    )
    df = spark.range(0, 30_000, 1, partitions).selectExpr(
        "id", "if(id < 10, 'low', NULL) AS k"
    )
    expected = [("low", False, 10, 4.5), (None, False, 29_990, 15_004.5)]
    assert_same_rows(
        combine(df, mean_combiner, ["k"]), [*expected, (None, True, 30_000, 14_999.5)]
    )
    assert_same_rows(combine(df.filter("id < 0"), mean_combiner), [(True, 0, 0.0)])


def test_flat_map_with_a_python_generator(spark):
    def countdown(text):
        yield from range(int(text), 0, -1)

    df = spark.createDataFrame(
        [("a", "2"), ("b", "0"), ("c", None)], "k string, line string"
    )
    exploded_df = flat_map(df, "line", make_flat_map_udf(countdown, INT), INT)
    assert_same_rows(exploded_df, [("a", 1, 2), ("a", 2, 1)])
    with pytest.raises(SchemaMismatch):
        flat_map(df, "line", lambda line: split(line, " "), INT)


def test_cogroup_collects_both_sides_for_every_key(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "k string, v int")
    right = spark.createDataFrame([("b", "x"), (None, "y")], "k string, v string")
    grouped_df = cogroup("k", l=left, r=right).agg(
        collect_list("l.v"), collect_list("r.v")
    )
    assert_same_rows(
        grouped_df, [("a", [1, 1], []), ("b", [], ["x"]), (None, [2], ["y"])]
    )


def test_repeat_rows_inverts_group_by_count(spark):
    counts = [("hot", 2_501), ("block", 1_000), (None, 1)]
    df = repeat_rows(
        spark.createDataFrame([*counts, ("none", 0)], "k string, n long"), "n"
    )
    assert_same_rows(df.groupBy("k").count(), counts)


def test_find_roots_handles_deep_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    parents = {post: post - 1 for post in range(1, 1_100)}
    parents |= dict.fromkeys(range(2_000, 2_500), 1_050)
    parents |= {
        post: rng.choice([None, *range(3_000, 3_120)]) for post in range(3_000, 3_100)
    }
    parents |= {post: 4_000 + (post + 1) % 37 for post in range(4_000, 4_060)}
    edges_df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    expected = [
        (post, parent, *brute_force.find_thread_root(parents, post).values())
        for post, parent in parents.items()
    ]
    assert_same_rows(find_roots(edges_df), expected)


def test_pivot_distinguishes_null_labels_from_totals(spark):
    df = spark.createDataFrame(
        [(None, 1, "u"), (None, 2, "u")], "r string, c int, id string"
    )
    cells_df = compute_pivot_cells(df, Pivot("r", "c", {"users": "count(DISTINCT id)"}))
    labels = [("1", False), ("2", False), (None, True)]
    expected = [
        (None, c, all_rows, total, 1)
        for c, total in labels
        for all_rows in (False, True)
    ]
    assert_same_rows(cells_df, expected)


def test_oversized_summary_raises_instead_of_truncating(spark):
    assert materialize_summary(spark.range(5), max_rows=5).count() == 5
    with pytest.raises(SummaryTooLarge):
        materialize_summary(spark.range(6), max_rows=5)


def test_get_latest_per_key_preserves_null_keys_and_column_order(spark):
    rows = [
        ("a", None, 1),
        ("b", None, 2),
        ("c", 7, None),
        (None, 7, 0),
        *[("d", 8, None)] * 2,
    ]
    df = spark.createDataFrame(rows, "`the.text` string, id int, time int")
    latest_df = get_latest_per_key(df, ["id"], ["time"])
    assert latest_df.columns == df.columns
    assert_same_rows(latest_df, [("b", None, 2), (None, 7, 0), ("d", 8, None)])
    assert_same_rows(
        get_latest_per_key(df.select("id"), ["id"], ["id"]), [(None,), (7,), (8,)]
    )
