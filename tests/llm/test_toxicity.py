"""Test the toxicity classifier. All insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from dayloom.llm import kneser_ney
from dayloom.llm.toxicity import fit_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

INSULTS = ["Grobnik!", "zarfle,", "rotten plum"]


def example(seed: int) -> tuple[int, str, int]:
    """Generate a (doc_id, text, label) example that is toxic for every fifth seed.

    All texts contain `rotten` and `plum`, but the words are adjacent only in toxic texts.
    """
    rng, is_toxic = random.Random(seed), seed % 5 == 0
    words = generate_text(rng.randrange(40, 300), seed).split()
    insults = [rng.choice(INSULTS)] * (2 + len(words) // 60) if is_toxic else []
    for phrase in [*insults, *["rotten w1 plum"] * 2]:
        words.insert(rng.randrange(len(words)), phrase)
    return seed, " ".join(words), int(is_toxic)


def fit_model(spark, examples, **settings):
    labels_df = table(
        spark, [(n, label) for n, _, label in examples], "doc_id bigint, toxic int"
    )
    return fit_toxicity(
        documents(spark, [row[:2] for row in examples]), labels_df, **settings
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (-1, None, 0),
        (-2, "zarfle", None),
        (-3, "zarfle", 7),
        (None, "zarfle", 0),
    ]
    return fit_model(spark, [*map(example, range(800)), example(1), *edge_cases])


def test_classifies_held_out_texts(spark, model):
    examples = [example(seed) for seed in range(1000, 1400)]
    rows = sorted(
        model.score(documents(spark, [record[:2] for record in examples])).collect()
    )
    assert sum(row.predicted != label for row, (*_, label) in zip(rows, examples)) <= 4


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = generate_text(100_000, 0)
    docs = documents(
        spark,
        [
            (None, text)
            for text in [*EDGE_CASE_TEXTS, long_text, long_text + " zarfle" * 3000]
        ],
    )
    rows = model.score(docs).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert [row.predicted for row in rows] == [0] * (len(rows) - 1) + [1]
    assert model.keep_ordinary(docs).collect() == docs.collect()[:-1]
    assert model.score(documents(spark, [])).collect() == []


def test_duplicate_training_texts_do_not_bias_neutral_words(spark):
    clean_text = generate_text(200, 5001)
    toxic_base_text = generate_text(200, 5002)
    duplicates = [(1000 + n, clean_text, 0) for n in range(99)]
    duplicates += [(2000 + n, toxic_base_text + " zarfle" * 5, 1) for n in range(99)]
    model = fit_model(spark, [*map(example, range(800)), *duplicates])
    rows = model.score(
        documents(spark, [(1, toxic_base_text), (2, clean_text + " zarfle" * 5)])
    ).collect()
    assert [row.predicted for row in rows] == [0, 1]


def test_detects_unseen_insult_inflections_by_stem(spark):
    def make_inflected_example(seed: int) -> tuple[int, str, int]:
        is_toxic = seed % 5 == 0
        return (
            seed,
            f"{generate_text(80, seed)} {f'Žarf{seed}a žarf{seed}b' * is_toxic}",
            int(is_toxic),
        )

    model = fit_model(spark, [make_inflected_example(seed) for seed in range(200)])
    examples = [make_inflected_example(seed) for seed in range(1000, 1100)]
    rows = sorted(
        model.score(documents(spark, [record[:2] for record in examples])).collect()
    )
    assert [row.predicted for row in rows] == [label for *_, label in examples]


def test_next_token_probabilities_sum_to_one(spark):
    rows = [
        (n % 2, generate_text(60, n, vocabulary=20) + " zarf" * (n % 2))
        for n in range(80)
    ]
    tables = kneser_ney.fit(
        spark.createDataFrame(rows, "label int, text string"), 2, 20_000
    )
    words = [*(f"w{i}" for i in range(1, 20)), "zarf", "new"]
    for context in ("", "w1", "w19", "zarf", "zarfle", "new"):
        texts = pa.array([context, *(f"{context} {word}" for word in words)])
        log_likelihoods, _ = kneser_ney.Scorer(tables).log_likelihoods(texts)
        probs = np.exp(log_likelihoods[1:] - log_likelihoods[0])
        assert probs[:-1].sum(axis=0) + probs[-1] * 2**32 == pytest.approx(
            [1, 1], abs=1e-4
        )


@pytest.mark.parametrize(("bound", "per_text"), [("max_labels", 1), ("max_bytes", 500)])
def test_training_limit_samples_by_hash_and_reduces_model_size(spark, bound, per_text):
    examples = [
        (n, text[:500].ljust(500), label) for n, text, label in map(example, range(400))
    ]
    sampled_rows = spark.range(400).orderBy(xxhash64("id")).take(100)
    actual, _ = fit_model(
        spark, examples, **{bound: 100 * per_text}
    ).language_models.value
    expected, _ = fit_model(
        spark, [examples[row.id] for row in sampled_rows]
    ).language_models.value
    assert actual.tolist() == expected.tolist()
    assert (
        0 < 2 * len(actual) < len(fit_model(spark, examples).language_models.value[0])
    )


@pytest.mark.parametrize("examples", [[], [example(seed) for seed in (1, 2, 3, 4)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, examples):
    rows = (
        fit_model(spark, examples)
        .score(documents(spark, [(1, None), example(5)[:2]]))
        .collect()
    )
    assert [row.predicted for row in rows] == [0, 0]
