import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from dayloom.llm.cuckoo import CuckooFilter
from dayloom.llm.exact_dedup import DigestIndex, find_exact_copies
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def compute_expected_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        digest = hashlib.sha256("".join(split_words(text)).encode()).hexdigest()
        groups[digest].append((-len(text or ""), doc_id))
    return [
        (doc_id, keep_id, len(group), doc_id == keep_id, digest)
        for digest, group in groups.items()
        for keep_id in [min(group)[1]]
        for _, doc_id in group
    ]


def test_cuckoo_filter_resizes_and_deletes_without_false_negatives():
    digests = [hashlib.sha256(b"%d" % i).digest() for i in range(60_000)]
    inserted, absent = digests[:7500], digests[7500:]
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.holding(inserted, nests=1)))
    assert len(bytes(cuckoo_filter)) < 2.2 * len(inserted)
    assert 0 < sum(digest in cuckoo_filter for digest in absent) < 25
    for digest in inserted[::2]:
        cuckoo_filter.remove(digest)
    assert all(digest in cuckoo_filter for digest in inserted[1::2])
    assert sum(digest in cuckoo_filter for digest in inserted[::2]) < 5


def test_groups_match_reference_despite_overflow_and_false_positives(spark):
    long_text = generate_text(200_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a\tb",
        "a\u00a0b",
        "A b",
        long_text,
        long_text + " ",
        long_text + ".",
    ]
    texts += [f"text {i}" for i in range(60_000)] + ["the  hot one"] * 30_000
    rows = [*enumerate(texts), (4, "one")]
    result_df = find_exact_copies(documents(spark, [*rows, (None, "one")]))
    assert_same_rows(result_df, compute_expected_groups(rows))


def test_index_supports_insert_and_delete_across_save_and_load(spark, work):
    first_batch = [(1, "a  b"), (2, "a b"), (3, "ab"), (4, "gone")]
    second_batch = [(5, "a   b"), (6, "gone")]
    index = DigestIndex.empty(spark).insert(documents(spark, first_batch))
    index.delete(documents(spark, [(1, None), (4, None), (99, None)])).save(
        work.path("index")
    )
    assert_same_rows(index.groups(), compute_expected_groups(first_batch))

    index = DigestIndex.load(spark, work.path("index"))
    assert_same_rows(index.groups(), compute_expected_groups(first_batch[1:3]))
    assert_same_rows(index.lookup(documents(spark, second_batch)), [(5, 2), (6, None)])
    deleted_digest = hashlib.sha256(b"gone").digest()
    assert not any(
        deleted_digest in CuckooFilter(row["filter"]) for row in index.filters.collect()
    )

    index = index.insert(documents(spark, second_batch))
    assert_same_rows(
        index.groups(), compute_expected_groups(first_batch[1:3] + second_batch)
    )
    assert index.contents.count() == 2


def test_buckets_are_added_as_the_index_grows(spark, monkeypatch):
    rows = [(doc_id, f"text {doc_id % 150}") for doc_id in range(400)]
    small_index = DigestIndex.empty(spark).insert(documents(spark, rows[:100]))
    monkeypatch.setattr("dayloom.llm.exact_dedup._BUCKET_BYTES", 8000)
    large_index = small_index.insert(documents(spark, rows[100:]))
    assert large_index.buckets > small_index.buckets
    assert_same_rows(large_index.groups(), compute_expected_groups(rows))
    assert (
        large_index.lookup(documents(spark, rows)).filter("keep_id IS NULL").isEmpty()
    )


def test_digest_match_is_verified_against_content(spark):
    docs_df = documents(spark, [(1, "text")])
    index = DigestIndex.empty(spark).insert(docs_df)
    # Simulate a hash collision by storing different content under the same digest.
    altered_df = index.contents.withColumn("content", lit(b"other"))
    index = DigestIndex(
        index.members, index.keys, altered_df, index.filters, index.buckets
    )
    assert_same_rows(index.lookup(docs_df), [(1, None)])
    with pytest.raises(PythonException, match="other content"):
        index.insert(docs_df)


def test_empty_input_returns_no_groups(spark):
    assert find_exact_copies(documents(spark, [])).collect() == []
