"""Test the built-in queries and the pipeline against reference implementations on sample data."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dayloom.llm import queries
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    compute_expected_token_ids,
    generate_text,
    table,
    split_words,
)
from tests.llm.test_jaccard import compute_expected_components
from tests.llm.test_mixing import compute_expected_targets
from tests.llm.test_toxicity import example

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=[*columns])
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_table_rows(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("name", ["exact_copies", "warc_round_trip"])
def test_query_matches_duckdb_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(queries.load_duckdb_sql(name))
        actual_df = getattr(queries, name)(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_toxicity_model_generalizes_to_holdout_set(spark, sample_dir):
    folder = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_table_rows(folder, "labels", "doc_id", "toxic"))
    confusion = Counter()
    for row in queries.toxicity_scores(spark, folder).collect():
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        confusion[labels.get(row.doc_id), row.predicted] += row.held_out
    assert (
        confusion[1, 1] > 5 * confusion[1, 0]
        and confusion[0, 0] > 100 * confusion[0, 1]
    )


def test_token_queries(spark, sample_dir, texts):
    offset, expected = 0, []
    for doc_id, token_ids in sorted(compute_expected_token_ids(texts, 0)):
        expected.append((doc_id, offset, len(token_ids), checksum(token_ids)))
        offset += len(token_ids)
    assert_same_rows(queries.token_file_round_trip(spark, sample_dir), expected)

    token_ids = dict(compute_expected_token_ids(texts, 2))
    segments = queries.packed_documents(spark, sample_dir).collect()
    for row in segments:
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start :][: row.length]
        )
    assert sum(row.length for row in segments) == offset
    assert len({row.sequence_id for row in segments}) <= 1.005 * offset / 1024


def test_near_duplicate_components(spark, sample_dir, texts):
    actual_df = queries.near_duplicate_components(spark, sample_dir)
    assert_same_rows(actual_df, compute_expected_components(texts, 3, 90))


def test_source_mix(spark, sample_dir):
    sampled_counts = (
        queries.source_mix(spark, sample_dir).groupBy("source").sum("taken").collect()
    )
    targets = compute_expected_targets(
        read_table_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5)


def test_url_verdicts(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:1] for row in rows], read_table_rows(sample_dir, "pages", "page_id")
    )
    for row in rows:
        matching_rules = [
            (host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, row.verdict)
        )
        assert (row.rule, row.verdict) == longest_match


def test_near_vector_components(spark, sample_dir):
    ids, vectors = map(
        np.array, zip(*read_table_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = zip(
        ids.tolist(), ((vectors @ vectors.T >= 0.9).sum(axis=1) - 1).tolist()
    )
    actual_df = queries.near_vector_components(spark, sample_dir)
    assert_same_rows(actual_df.select("vec_id", "n_links"), expected)


def test_page_main_text(spark, sample_dir):
    expected = []
    for page_id, page_html in read_table_rows(sample_dir, "pages", "page_id", "html"):
        article = re.search("(?s)<article>(.*)</article>", page_html)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected.append((page_id, "\n".join(filter(None, lines))))
    assert_same_rows(
        queries.page_main_text(spark, sample_dir).select("page_id", "text"), expected
    )


def write_tables(spark, folder: str, texts: dict, labels: list[tuple]) -> None:
    rows = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    docs = table(spark, rows + rows[1:2], DOCUMENTS_SCHEMA).selectExpr(
        "*", "map(1, 2) AS kept"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")


def test_each_pipeline_stage_produces_expected_output(spark, work):
    examples = [example(seed) for seed in range(600)]
    texts = {n: text for n, text, _ in examples} | dict(enumerate(EDGE_CASE_TEXTS, 700))
    long_text = generate_text(30_000, 1)
    texts |= {800: long_text, 801: long_text + "\n", 802: long_text + " more"}
    texts |= {803: example(1005)[1], None: "no id"}
    write_tables(spark, work.root, texts, [(n, label) for n, _, label in examples])

    docs = spark.read.parquet(work.path("documents.parquet"))
    input_dtypes = docs.dtypes
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, work.root).write.parquet(work.path(name))
        docs = spark.read.parquet(work.path(name))
        results.append(docs.collect())
    input_ids, non_toxic_ids, exact_dedup_ids, near_dedup_ids, *_ = (
        {row.doc_id for row in rows} for rows in results
    )
    assert input_ids - non_toxic_ids == {*range(0, 600, 5), 803}
    assert non_toxic_ids - exact_dedup_ids == {700, 701, 702, 800, None} and len(
        results[2]
    ) == len(exact_dedup_ids)
    assert exact_dedup_ids - near_dedup_ids == {802}

    deduplicated_rows, mixed_rows, segments = results[3:]
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(split_words(row.text))
    targets = compute_expected_targets(
        (row.doc_id, row.text, row.source) for row in deduplicated_rows
    )
    assert dict(word_counts) == pytest.approx(targets, abs=0.5)
    tokenized_docs = compute_expected_token_ids((row[:2] for row in mixed_rows), 2)
    assert sum(row.length for row in segments) == sum(
        len(ids) for _, ids in tokenized_docs
    )


def test_pipeline_handles_empty_input(spark, work):
    write_tables(spark, work.root, {}, [])
    assert corpus_pipeline.run(spark, work.root).collect() == []
