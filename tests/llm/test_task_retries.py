"""Test that retrying tasks that fail midway, as on executor loss, does not change the result."""

import pytest
from pyspark import TaskContext

from dayloom.llm.exact_dedup import find_exact_copies
from dayloom.llm.jaccard import find_near_copies
from dayloom.llm.packing import pack_sequences
from dayloom.llm.queries import VOCABULARY
from dayloom.llm.token_files import read_token_files, write_token_files
from dayloom.llm.tokenizing import get_vocabulary_path
from dayloom.llm.warc import read_archives, write_archives
from dayloom.workspace import Workspace
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, generate_text


def packed(docs):
    return pack_sequences(docs, get_vocabulary_path(VOCABULARY), end_id=2)


def through_token_files(docs):
    output_dir = Workspace(docs.sparkSession).root
    write_token_files(docs, output_dir, get_vocabulary_path(VOCABULARY), end_id=0)
    return read_token_files(docs.sparkSession, output_dir)


def through_archives(docs):
    pages_df = docs.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    write_archives(
        pages_df, output_dir := Workspace(docs.sparkSession).root, revisit_bytes=10
    )
    return read_archives(docs.sparkSession, output_dir).drop("file")


@pytest.mark.parametrize(
    "operator",
    [
        find_exact_copies,
        find_near_copies,
        packed,
        through_token_files,
        through_archives,
    ],
)
def test_task_retries_do_not_change_result(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    docs = documents(
        spark, [(n, generate_text(40, n % 20) + " more" * (n % 3)) for n in range(90)]
    )
    flaky_df = docs.select("doc_id", "text").mapInArrow(
        fail_first_attempt, "doc_id bigint, text string"
    )
    assert_same_rows(operator(flaky_df), operator(docs))
