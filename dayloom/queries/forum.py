"""Jobs and reports for CSV with multiline quoted fields: forum exports and documents."""

from pyspark.sql import DataFrame, SparkSession

from dayloom.jobs.csv_tables import export_csv, load_csv_table, read_csv_export
from dayloom.plans.csv_reports import profile_columns
from dayloom.plans.forum import find_thread_roots
from dayloom.schemas import FORUM_POST_SCHEMA
from dayloom.sources.csv_files import read_csv_files, reassemble_records
from dayloom.sources.files import open_store
from dayloom.sources.parts import cut_raw_records
from dayloom.sources.tables import read_parquet, table_path
from dayloom.workspace import Workspace


def comment_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forum exports into a typed table, preserving multiline records, and return it."""
    table = Workspace(spark).table("posts")
    return load_csv_table(
        spark, _get_store_path(data_dir), table, FORUM_POST_SCHEMA
    ).read()


def csv_record_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the exports' physical lines into complete raw CSV records."""
    return reassemble_records(
        open_store(spark, _get_store_path(data_dir)).read(cut_raw_records)
    )


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exports' columns to help define their schema."""
    return profile_columns(read_csv_files(spark, _get_store_path(data_dir)))


def comment_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each post's thread root by following its parent links."""
    return find_thread_roots(read_csv_files(spark, _get_store_path(data_dir)))


def csv_export_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as standard CSV and read them back."""
    folder = Workspace(spark).path("export")
    documents = read_parquet(
        spark, table_path(data_dir, "documents"), spread_by=["doc_id"]
    )
    export_csv(documents, folder)
    return read_csv_export(spark, folder, documents.schema)


def _get_store_path(data_dir: str) -> str:
    return table_path(data_dir, "comment_files")
