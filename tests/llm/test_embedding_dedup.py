import tracemalloc

import numpy as np
import pytest

from dayloom.errors import JobError
from dayloom.llm.embedding_dedup import find_near_duplicate_vectors
from dayloom.llm.proximity_graph import build_graph, range_search
from tests.helpers import assert_same_rows
from tests.llm.corpus import find_connected_components, table

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_clustered_vectors() -> np.ndarray:
    """Generate singletons, pairs around the threshold, a chain, duplicates and a large cluster."""
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(1500, 48)))
    parts = [
        base,
        make_vectors_at_cosine(base[:200], 0.905, rng),
        make_vectors_at_cosine(base[200:300], 0.895, rng),
    ]
    parts += [
        base[[0] * 5],
        make_vectors_at_cosine(base[[400] * 900], 0.99, rng),
        base[500:501],
    ]
    for _ in range(30):
        parts.append(make_vectors_at_cosine(parts[-1], 0.93, rng))
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize(
    "settings", [{}, {"cell_size": 400}, {"cell_size": 700, "fanout": 16}]
)
def test_links_have_high_recall_and_no_false_positives(spark, settings):
    vectors = make_clustered_vectors()
    is_linked = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    true_degrees = is_linked.sum(axis=1)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(is_linked).tolist()
    )
    embeddings_df = table(spark, enumerate((vectors * 3).tolist()), SCHEMA)
    rows = (
        find_near_duplicate_vectors(embeddings_df, audit_size=5000, **settings)
        .orderBy("vec_id")
        .collect()
    )

    degrees = np.array([row.n_links for row in rows])
    assert (degrees <= true_degrees).all()
    assert all(
        component_ids[row.component_id] == component_ids[row.vec_id] for row in rows
    )
    assert degrees[true_degrees == 1].mean() >= 0.95
    assert (
        degrees[true_degrees > 800].sum()
        >= 0.999 * true_degrees[true_degrees > 800].sum()
    )
    recall = (degrees[true_degrees > 0] / true_degrees[true_degrees > 0]).mean()
    assert rows[0].recall == pytest.approx(recall, abs=0.005)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [-1.0, 0.0]),
    ]
    rows += [(33, [1e300, 0.0]), (32, [1e-300, 1e-301]), *[(34, [2.0, 0.0])] * 2]
    expected = [(n, 0, n, True, 1.0) for n in [*range(12), 20, 21]]
    expected += [(n, 3, 32, n == 32, 1.0) for n in (32, 33, 34, 34)]
    assert_same_rows(find_near_duplicate_vectors(table(spark, rows, SCHEMA)), expected)
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []


def test_raises_when_min_recall_is_not_met(spark):
    with pytest.raises(JobError, match="recall"):
        find_near_duplicate_vectors(table(spark, [(1, [1.0])], SCHEMA), min_recall=1.1)


def find_graph_neighbors(vectors: np.ndarray) -> dict[int, set[int]]:
    graph = build_graph(vectors, degree=20, beam=24)
    return {
        node: set(neighbors)
        for node, neighbors in range_search(vectors, graph, 0.85, beam=12)
    }


def test_graph_build_and_search_have_bounded_peak_memory():
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(300, 768)))
    vectors = np.vstack([base, make_vectors_at_cosine(base, 0.95, rng)])
    tracemalloc.start()
    try:
        neighbors = find_graph_neighbors(vectors)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert neighbors == {node: {(node + 300) % 600} for node in range(600)}
    assert peak_bytes < 4 * vectors.nbytes


@pytest.mark.parametrize("count", [1, 2, 5])
def test_small_graph_links_all_identical_vectors(count):
    expected = {node: set(range(count)) - {node} for node in range(count) if count > 1}
    assert find_graph_neighbors(normalize_vectors(np.ones((count, 3)))) == expected


def test_sharding_handles_invalid_and_duplicate_rows(spark):
    basis = np.eye(60).tolist()
    near_duplicate = [1.0, 0.1, *[0.0] * 58]
    rows = [
        *enumerate(basis),
        (None, basis[0]),
        (60, None),
        (61, []),
        (5, basis[5]),
        (7, near_duplicate),
    ]
    expected = [(n, 0, n, True) for n in range(62) if n not in (0, 5, 7)]
    expected += [
        (0, 1, 0, True),
        (7, 1, 0, False),
        (7, 0, 0, False),
        *[(5, 1, 5, True)] * 2,
    ]
    result_df = find_near_duplicate_vectors(table(spark, rows, SCHEMA), cell_size=40)
    assert_same_rows(result_df.drop("recall"), expected)
