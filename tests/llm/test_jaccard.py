import itertools
import random

import pytest

from dayloom.llm.components import find_component_roots
from dayloom.llm.crowds import assign_candidate_groups
from dayloom.llm.jaccard import JaccardJoin, find_near_copies
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    split_words,
)


def compute_expected_shingle_sets(rows, width: int) -> list[tuple[int, frozenset]]:
    shingle_sets = []
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            (doc_id, frozenset(b" ".join(words[i : i + width]) for i in starts))
        )
    return shingle_sets


def compute_expected_components(rows, width: int, percent: int) -> list[tuple]:
    shingle_sets = compute_expected_shingle_sets(rows, width)
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets, 2)
        if 0 < percent * max(len(left), len(right)) <= 100 * min(len(left), len(right))
        and 100 * len(left & right) >= percent * len(left | right)
    ]
    component_by_id = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), component_by_id[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(6)}"
    return " ".join(words[rng.randrange(2) :])


def make_corpus() -> list[tuple[int, str]]:
    """Build near-threshold clusters of varied size, an edit chain, boilerplate and edge cases."""
    rng = random.Random(0)
    long_text = generate_text(40_000, 7)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO  Words",
        "é",
        "É",
        long_text,
        apply_random_edits(long_text, 40, rng),
    ]
    for seed, num_copies in enumerate([1] * 30 + [2, 3, 5, 9] * 6 + [150]):
        base_text = generate_text(rng.randrange(30, 130), seed)
        texts += [
            apply_random_edits(base_text, rng.randrange(4), rng)
            for _ in range(num_copies)
        ]
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [
        f"{generate_text(60, 99)} {generate_text(seed % 12, seed + 500)}"
        for seed in range(60)
    ]
    texts += [generate_text(25, seed, vocabulary=3) for seed in range(40)]
    rng.shuffle(texts)
    return [*enumerate(texts, -20), (0, texts[20])]


@pytest.mark.parametrize(
    ("width", "percent", "settings"),
    [
        (3, 90, {}),
        (3, 90, {"crowd_size": 1000, "orders": 5}),
        (5, 80, {"crowd_size": 1, "block_docs": 12}),
        (1, 100, {"orders": 1}),
    ],
)
def test_components_match_brute_force(spark, width, percent, settings):
    docs = documents(spark, [*make_corpus(), (None, "two words")])
    actual_df = find_near_copies(docs, width, percent / 100, **settings)
    assert_same_rows(
        actual_df, compute_expected_components(make_corpus(), width, percent)
    )


def test_pairs_match_brute_force_over_distinct_shingle_sets(spark):
    shingle_sets = compute_expected_shingle_sets(make_corpus(), 5)
    representatives = {}
    expected = [
        (n, representatives.setdefault(shingles, n) if shingles else n)
        for n, shingles in shingle_sets
    ]
    join = JaccardJoin(documents(spark, make_corpus()), block_docs=40)
    assert_same_rows(join.representatives(), expected)
    pairs = itertools.combinations(representatives.items(), 2)
    edges = [
        (a, b, x, y)
        for (x, a), (y, b) in pairs
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    assert_same_rows(
        join.pairs(), [(a, b, len(x & y) / len(x | y)) for a, b, x, y in edges]
    )


def test_candidate_groups_split_sparse_clusters_and_keep_dense_ones(spark):
    sparse_rows = [
        (first + n, first) for first in range(0, 2000, 10) for n in range(20)
    ]
    dense_rows = [
        (n, first) for first in (5000, 5001, 5002) for n in range(first, 5500)
    ]
    edges_df = spark.createDataFrame(
        sparse_rows + dense_rows, "doc_id bigint, first bigint"
    )
    assert_same_rows(
        assign_candidate_groups(edges_df, 50),
        sparse_rows + [(n, 5000) for n in range(5000, 5500)],
    )


def test_finds_all_pairs_when_shared_shingles_connect_all_documents(spark):
    rng = random.Random(0)
    starts = [rng.randrange(600) for _ in range(500)]
    rows = list(
        enumerate(" ".join(map(str, range(start, start + 30))) for start in starts)
    )
    join = JaccardJoin(documents(spark, rows), width=3, crowd_size=2, block_docs=4)
    assert_same_rows(join.components(), compute_expected_components(rows, 3, 80))
    distinct_sets = [
        (n, shingles)
        for n, shingles in compute_expected_shingle_sets(rows, 3)
        if starts.index(starts[n]) == n
    ]
    pairs = itertools.combinations(distinct_sets, 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    assert_same_rows(join.pairs().select("a", "b"), edges)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
    ]
    actual_df = find_near_copies(
        documents(spark, [*rows, (4, "k l m n o p q r")]), 1, 0.9
    )
    assert_same_rows(actual_df, [(1, 10, 1), (2, 9, 1), (3, 9, 3), (4, 8, 4)])


def test_empty_input_returns_no_components(spark):
    assert find_near_copies(documents(spark, [])).collect() == []


def test_finds_components_when_graph_exceeds_per_task_edge_limit(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-5000, 5000), 3000)
    edges = [
        *itertools.pairwise(ids[:1000]),
        *((max(ids), node) for node in ids[1000:2000]),
    ]
    edges += [tuple(rng.choices(ids[2000:], k=2)) for _ in range(500)]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "x bigint, y bigint"), task_links=400
    )
    expected = find_connected_components(ids, edges)
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )
