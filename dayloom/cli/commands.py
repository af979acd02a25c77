"""CLI command registry. To add a command, register its function here."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dayloom.errors import JobError
from dayloom.jobs import (
    compaction,
    csv_tables,
    customer_history,
    customers,
    dau,
    dau_range,
    dau_restatement,
    event_log,
    file_stores,
    inspection,
    snapshots,
    table_transfers,
    text,
    transfers,
    uploads,
    warehouse,
)
from dayloom.plans import active_users, estimates, log_checks, users
from dayloom.queries import discover_queries
from dayloom.sinks.event_log import restore_event_log, write_event_log
from dayloom.streaming import customers as customer_streams
from dayloom.streaming import events as event_streams
from dayloom.streaming import uploads as upload_streams


def list_queries() -> list[str]:
    """List the built-in queries with their descriptions."""
    return [
        f"{name}: {inspect.getdoc(query)}"
        for name, query in sorted(discover_queries().items())
    ]


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query against a directory of Parquet tables."""
    queries = discover_queries()
    if name not in queries:
        raise JobError(
            f"there is no query {name!r}; list-queries shows those there are"
        )
    return queries[name](spark, data_dir)


_USER_JOBS = {
    "count-day": dau.count_day,
    "count-day-staged": dau.count_day_staged,
    "count-day-per-user": dau.count_day_per_user,
    "count-day-by-user-type": dau.count_day_by_user_type,
    "count-range": dau_range.count_range,
    "backfill": dau.backfill,
    "publish-on-time": dau_restatement.publish_on_time,
    "restate-late-days": dau_restatement.restate_late_days,
    "load-log": event_log.load_logged_days,
    "export-log": write_event_log,
    "restore-log": restore_event_log,
    "clean-users": warehouse.replace_clean_users,
    "store-sketches": warehouse.store_daily_sketches,
    "store-sessions": warehouse.store_sessions,
    "compact-events": compaction.compact_days,
    "append-delivery": warehouse.append_delivery,
    "export-pivot": csv_tables.export_pivot,
}

_FILE_JOBS = {
    "append-suffix": text.append_suffix,
    "replace-lines": text.replace_matching_lines,
    "copy-lines": text.copy_lines,
    "load-csv": csv_tables.load_csv_table,
    "export-csv": csv_tables.export_csv,
    "pack-files": file_stores.pack_files,
    "unpack-files": file_stores.unpack_files,
    "load-uploads": uploads.load_into_new_table,
    "load-any-uploads": uploads.load_any_schema,
    "publish-latest-upload": snapshots.publish_latest_upload,
    "publish-latest-customers": snapshots.publish_latest_customers,
    "replace-customers": customers.replace_master,
    "merge-customer-history": customer_history.merge_into_history,
    "transcode": customers.transcode,
    "create-destinations": transfers.create_destinations,
    "transfer": transfers.run_transfers,
    "transfer-new-files": transfers.run_incrementally,
    "prepare-table": table_transfers.prepare_table,
    "transfer-into-table": table_transfers.transfer_into_table,
    "merge-requests": transfers.merge_requests,
}

_STREAMS = {
    "stream-events": event_streams.ingest_events,
    "stream-active-users": event_streams.list_active_users,
    "stream-dau": event_streams.keep_dau_current,
    "stream-dau-by-event-day": event_streams.count_by_event_day,
    "stream-notices": upload_streams.queue_notices,
    "stream-uploads-to-csv": upload_streams.tag_to_csv,
    "stream-uploads-to-table": upload_streams.append_to_table,
    "stream-reuploads": upload_streams.replace_on_reupload,
    "stream-latest-upload": upload_streams.keep_latest_upload,
    "stream-latest-customers": customer_streams.keep_latest_customers,
    "stream-first-columns": customer_streams.extract_first_columns,
    "stream-customers": customer_streams.upsert_customers,
}

_REPORTS = {
    "rolling-counts": active_users.rolling_counts,
    "retention": active_users.retention_by_type,
    "reconcile-rules": active_users.reconcile_rules,
    "estimate-days": estimates.estimate_daily_counts,
    "estimate-periods": estimates.estimate_periods,
    "unknown-users": users.unknown_event_users,
    "near-matches": users.near_matches,
    "customer-history": customer_history.read_history,
    "check-days": log_checks.day_completeness,
    "check-log": inspection.check_log,
    "find-broken-csv": inspection.find_broken_csv,
    "preview-csv": inspection.preview_csv,
    "infer-csv-types": inspection.infer_csv_types,
    "profile-csv": inspection.profile_csv,
    "compare-headers": inspection.compare_headers,
    "find-value-losses": inspection.find_value_losses,
    "check-coverage": inspection.check_coverage,
    "check-skip-rows": inspection.check_skip_rows,
    "list-queries": list_queries,
    "query": run_query,
}

COMMANDS: dict[str, Callable] = _USER_JOBS | _FILE_JOBS | _STREAMS | _REPORTS
