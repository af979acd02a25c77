from collections import Counter, defaultdict

import numpy as np
import pytest

from dayloom.llm.mix_schedule import permute
from dayloom.llm.mixing import assign_cyclic_weights, mix_sources
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, split_words

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["hot"] * 12 + ["B", "a", "a", "a", "é", "é", "é", None, "🙂", "\uff5e"]
ROWS = [
    (n, generate_text(n * 7 % 90, n), SOURCES[n % len(SOURCES)]) for n in range(300)
]
ROWS += [(400 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (500, generate_text(9000, 1), "hot"),
    (501, None, "only empty"),
    ROWS[1],
    ROWS[1],
]


def compute_expected_targets(rows) -> dict:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (word_counts.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if scale * weights[source] > 3 * word_counts[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * word_counts[source]
            del weights[source]


def mixed(docs, **settings):
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    return mix_sources(docs, weights, block_words=16, shard_blocks=10, **settings)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [*ROWS, (None, "no id", "a")], SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return mixed(docs)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 64, 1000])
def test_permute_is_bijective_and_depends_on_key(count):
    first, second = (
        permute(
            np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
        ).tolist()
        for key in (1, 2**40)
    )
    assert sorted(first) == sorted(second) == list(range(count))
    assert count < 64 or first != second


def test_each_source_is_sampled_to_its_capped_target(mix):
    rows = mix.amounts().collect()
    targets = compute_expected_targets(ROWS)
    sampled_counts = Counter()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    for row in rows:
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / (row.source_size or 1)
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= min(np.ceil(epochs), 3) * row.size
        )
        sampled_counts[row.source] += row.taken
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5)
    assert any(row.target == 3 * row.source_size > 0 for row in rows)


def test_slots_are_full_blocks_and_shards_interleave_sources(mix):
    slot_sizes = defaultdict(int)
    sources_by_shard = defaultdict(set)
    source_by_doc_id = {doc_id: source for doc_id, _, source in ROWS}
    for span in mix.spans().orderBy("offset").collect():
        assert span.offset == slot_sizes[span.shard, span.slot]
        slot_sizes[span.shard, span.slot] += span.length
        sources_by_shard[span.shard].add(source_by_doc_id[span.doc_id])
    assert sum(size != 16 for size in slot_sizes.values()) <= 3 * len(set(SOURCES))
    assert np.mean([len(sources) for sources in sources_by_shard.values()]) > 4


def test_document_words_match_spans(docs, mix):
    words_by_doc_id = {n: split_words(text) for n, text, _ in ROWS}
    expected = Counter()
    actual = Counter()
    for span in mix.spans().collect():
        span_words = words_by_doc_id[span.doc_id][span.start :][: span.length]
        expected.update((span.doc_id, word) for word in span_words)
    assert mix.documents().dtypes == docs.dtypes
    for row in mix.documents().collect():
        actual.update((row.doc_id, word) for word in split_words(row.text))
    assert actual == expected


def test_mix_depends_on_seed_but_not_partitioning(docs, mix):
    assert_same_rows(mixed(docs.repartition(5)).spans(), mix.spans())
    assert not mixed(docs, seed=1).amounts().exceptAll(mix.amounts()).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_samples_nothing(spark, rows):
    mix = mixed(table(spark, rows, SCHEMA))
    assert_same_rows(
        mix.amounts(), [(n, 0, 0, 0.0, 0, source) for n, _, source in rows]
    )
    assert mix.documents().collect() == []
