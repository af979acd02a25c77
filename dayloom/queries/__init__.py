"""Predefined queries that run the jobs and reports on a folder of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. A query that wraps a job calls the
job's actual entry point in a fresh `Workspace` and returns its output.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, _is_query)
    }


def load_duckdb_sql(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL from `sql/`, or None if it has none."""
    file = files(__name__) / "sql" / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_signature = (
        "data_dir" in signature.parameters and signature.return_annotation is DataFrame
    )
    return has_query_signature and member.__module__.startswith(__name__)
