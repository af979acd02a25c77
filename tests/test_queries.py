"""Check every exact query against DuckDB or brute force on edge-case, sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from dayloom.queries import discover_queries, load_duckdb_sql
from tests import brute_force
from tests.helpers import assert_same_records, assert_same_rows, run_duckdb_query

QUERIES = discover_queries()
SQL_REFERENCE_QUERIES = [name for name in QUERIES if load_duckdb_sql(name)]
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(brute_force, name)]
APPROXIMATE_QUERIES = [
    "active_user_summary_merge",
    "csv_column_profile",
    "dau_approx",
    "paid_flag_prediction",
]


@pytest.fixture(scope="module")
def runs(spark, request, empty_dir):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        rows = result_df.collect()
        return SimpleNamespace(columns=result_df.columns, collect=lambda: rows)

    # Warm up first: PySpark initializes its streaming callbacks lazily, which is not thread-safe.
    run_query("stream_dau", empty_dir)
    params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    cases = [
        (p["name"], request.getfixturevalue(f"{p['data_dir']}_dir")) for p in params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_REFERENCE_QUERIES)
def test_query_matches_sql_reference(runs, data_dir, name):
    columns, expected = run_duckdb_query(data_dir, load_duckdb_sql(name))
    result = runs[name, data_dir].result()
    assert result.columns == columns
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force_reference(runs, data_dir, name):
    assert_same_records(
        runs[name, data_dir].result(), getattr(brute_force, name)(data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "bulk_transfer_any_table_job",
        "bulk_transfer_incremental",
        "stream_customer_upsert",
        "upload_outcome_report",
        "upload_tag_csv_job",
    ],
)
def test_splitting_packed_files_does_not_change_results(
    spark, odd_dir, tiny_parts, name
):
    assert_same_records(
        QUERIES[name](spark, odd_dir), getattr(brute_force, name)(odd_dir)
    )
