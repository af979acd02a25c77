"""Test helpers for comparing results, creating input files and injecting failures."""

import gzip
import itertools
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb

from dayloom.session import session_settings
from tests.odd_tables import SCHEMAS


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of nested tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_same_rows(actual, expected):
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not extra and not missing
    ), f"extra: {extra!r:.1500}\nlacking: {missing!r:.1500}"


def assert_same_records(actual, expected: list[dict]):
    """Assert that a DataFrame matches a list of dicts, comparing by column name."""
    assert all(record.keys() == set(actual.columns) for record in expected)
    assert_same_rows(
        actual, [[record[name] for name in actual.columns] for record in expected]
    )


def run_duckdb_query(data_dir: str, query: str):
    """Run SQL in DuckDB on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def put_files(folder: Path, contents: dict[str, bytes | str]) -> str:
    """Write files under `folder` and return its path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def gzip_lines(*lines: str) -> bytes:
    return gzip.compress("".join(f"{line}\n" for line in lines).encode())


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans executed in the block."""

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(200)
        )
        executions = map(executions.apply, range(executions.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    previous_plans, plans = get_recent_plans(), []
    with session_settings(spark, {"spark.sql.ui.explainMode": "simple"}):
        yield plans
    new_plans = (
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id not in previous_plans
    )
    plans.extend(plan.partition("== Initial Plan ==")[0] for plan in new_plans)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def fail_on_nth_call(target: type, method_name: str, number: int = 1):
    """Patch a method so that its `number`-th call raises `SimulatedCrash` instead of running."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return patch.object(target, method_name, wrapper)
