"""Tests that query plans scale to large tables: scan pruning, few shuffles and skew handling."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, current_date, spark_partition_id

from dayloom.operators.ancestry import jump_pointers
from dayloom.plans import active_users, users
from dayloom.plans.notices import audit_customer_entries, get_upload_outcomes
from dayloom.plans.transfers import (
    Transfer,
    assign_files,
    matches_any_transfer,
    validate_lines,
    rejected_lines,
)
from dayloom.queries import discover_queries
from dayloom.schemas import SERVICE_REQUEST_SCHEMA
from dayloom.session import session_settings
from dayloom.sinks.keyed_table import KeyedTable
from dayloom.sources.csv_files import parse_files, parse_typed_records
from dayloom.sources.event_log import parse_user_ids, read_log, stream_log
from dayloom.sources.files import open_store
from dayloom.sources.parts import cut_lines, make_csv_splitter, cut_unnumbered
from dayloom.sources.tables import read_table
from dayloom.streaming.runtime import StreamOptions, start_append_stream
from tests.helpers import gzip_lines, put_files

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, settings):
        yield explain


@pytest.mark.parametrize(
    "name",
    [
        "daily_active_user_list",
        "dau_by_user_type_history",
        "dau_rule_reconciliation",
        "paid_free_combiner",
        "rolling_active_users",
        "unknown_event_users",
        "user_event_cogroup",
        "user_retention_by_type",
        "users_with_events",
    ],
)
def test_events_are_scanned_once_with_column_pruning_and_aggregated_before_shuffle(
    spark, sample_dir, plan_of, name
):
    nodes = plan_of(QUERIES[name](spark, sample_dir)).splitlines()
    (scan_index,) = [index for index, node in enumerate(nodes) if "work_events" in node]
    assert re.search(
        r"ReadSchema: struct<(dt:date,)?user_pseudo_id:string>", nodes[scan_index]
    )
    shuffle_index = max(
        index for index in range(scan_index) if "Exchange" in nodes[index]
    )
    assert "HashAggregate" in nodes[shuffle_index + 1]
    assert not re.search("Cartesian|NestedLoop|Broadcast", "".join(nodes))


def test_csv_is_parsed_in_the_jvm_without_a_shuffle(spark, sample_dir, plan_of):
    files_df = read_table(spark, sample_dir, "transfer_files")
    typed_df = parse_typed_records(parse_files(files_df), SERVICE_REQUEST_SCHEMA)
    rejected_df = rejected_lines(
        validate_lines(assign_files(files_df, [Transfer("all", "", "requests")]))
    )
    assert not re.search(
        "Exchange|Join|Python|Arrow", plan_of(typed_df) + plan_of(rejected_df)
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, plan_of):
    parsed_df = parse_user_ids(read_table(spark, sample_dir, "event_lines"))
    plan = plan_of(parsed_df.filter("NOT is_bad AND user_pseudo_id IS NOT NULL"))
    assert len(re.findall(r"from_json\([^\n]*?CASE WHEN EndsWith\(line#", plan)) == 1


def test_daily_count_reads_files_without_python_udfs(
    spark, tmp_path, sample_dir, plan_of
):
    root = put_files(tmp_path, {"data/events/20240301/a.json.gz": gzip_lines("{}")})
    users_df = read_table(spark, sample_dir, "app_users")
    counts_df = active_users.count_daily_users(
        parse_user_ids(read_log(spark, root)), users_df
    )
    assert not re.search("Python|Arrow", plan_of(counts_df))


def test_log_files_are_repartitioned_only_when_sizes_are_skewed(spark, tmp_path):
    def count_tasks_per_file(file_names):
        root = put_files(
            tmp_path, {f"data/events/20240301/{name}": content for name in file_names}
        )
        lines_df = read_log(spark, root).withColumn("task", spark_partition_id())
        per_file_df = lines_df.groupBy("file_name").agg(
            count_distinct("task"), F.max("line")
        )
        return {task_count for _, task_count, _ in per_file_df.collect()}

    rng = random.Random(0)
    content = gzip_lines(*(rng.randbytes(100).hex() for _ in range(30_000)))
    assert min(count_tasks_per_file(["a.json.gz"])) > 1
    assert count_tasks_per_file([f"{name}.json.gz" for name in "abcd"]) == {1}


def test_keyed_table_read_broadcasts_only_within_key_limit(spark, work, plan_of):
    table = KeyedTable(spark, work.table("latest"), spark.range(9).schema, ["id"])
    for _ in range(2):
        table.upsert(spark.range(9))
    unshuffled_base_pattern = (
        r"BroadcastHashJoin.*LeftAnti.*\n(.*Project.*\n)?.*FileScan"
    )
    assert re.search(unshuffled_base_pattern, plan_of(table.read(max_broadcast_keys=9)))
    assert "Broadcast" not in plan_of(table.read(max_broadcast_keys=8))


def test_files_matching_no_transfer_are_never_opened(spark, tmp_path):
    root = put_files(tmp_path, {"taken/a.csv": "x", "other/b.csv": "y"})
    matched_df = open_store(spark, root).read(
        where=matches_any_transfer([Transfer("t", "taken/", "requests")])
    )
    (tmp_path / "other" / "b.csv").unlink()
    assert [bytes(row.content) for row in matched_df.collect()] == [b"x"]


@pytest.mark.parametrize(
    "cut", [cut_unnumbered, cut_lines, make_csv_splitter("shift_jis")]
)
def test_directory_read_shuffles_paths_but_not_contents(spark, tmp_path, plan_of, cut):
    root = put_files(tmp_path, {f"{index}.txt": "x" for index in range(99)})
    post_shuffle, pre_shuffle = plan_of(open_store(spark, root).read(cut)).split(
        "Exchange"
    )
    assert "MapInArrow" in post_shuffle and "content" not in pre_shuffle


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("upload_tag_csv_job", 1),
        ("upload_latest_snapshot", 1),
        ("stream_upload_append", 2),
    ],
)
def test_packed_contents_are_scanned_once_per_run_or_batch(
    spark, sample_dir, name, scans
):
    def get_executed_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        executions = status_store.executionsList().takeRight(200)
        executions = map(executions.apply, range(executions.size()))
        return {
            entry.executionId(): entry.physicalPlanDescription() for entry in executions
        }

    prior_plans = get_executed_plans()
    QUERIES[name](spark, sample_dir).collect()
    plans = [
        plan
        for exec_id, plan in get_executed_plans().items()
        if exec_id not in prior_plans
    ]
    # AQE describes both the initial and the final plan, so each scan appears twice.
    assert len(re.findall("ReadSchema:.*content:", "\n".join(plans))) == 2 * scans


def test_large_streamed_log_file_is_repartitioned(spark, tmp_path, work):
    root = put_files(
        tmp_path, {"data/events/20240301/a.json.gz": gzip_lines(*["{}"] * 99)}
    )
    df = stream_log(spark, root, large_file_bytes=1).select(
        spark_partition_id().alias("task")
    )
    options = StreamOptions(work.path("progress"))
    start_append_stream(df, work.table("tasks"), options).awaitTermination()
    assert spark.table(work.table("tasks")).distinct().count() > 1


@pytest.fixture
def eager_skew_splitting(spark):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def make_skewed_df(spark):
    """Return a DataFrame in which almost all rows have the same `user_pseudo_id`."""
    return spark.range(0, 400_000, 1, 8).selectExpr(
        "id",
        "if(id < 200, string(id), 'hot') AS user_pseudo_id",
        "id < 9 AS is_paid_user",
    )


def test_audit_customer_entries_uses_skew_join_for_hot_file(
    spark, plan_of, eager_skew_splitting
):
    skewed_df = make_skewed_df(spark)
    entry = (
        "named_struct('bucket', struct('b' name), 'object', struct(user_pseudo_id key))"
    )
    notices_df = skewed_df.selectExpr(
        "id notice_id", "id notified_at", f"array(struct({entry} s3)) records"
    )
    joined_df = audit_customer_entries(
        notices_df, spark.range(500).selectExpr("'b/' || id AS file_path")
    )
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


def test_jump_pointers_uses_skew_join_for_hot_parent(
    spark, plan_of, eager_skew_splitting
):
    pointers_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "id",
        "if(id < 200, id, 0) AS parent",
        "parent AS root_id",
        "1L AS depth",
        "true root_found",
    )
    jumped_df = jump_pointers(pointers_df, pointers_df.filter("id < 500"))
    jumped_df.toArrow()
    assert "skew=true" in plan_of(jumped_df)


def test_get_upload_outcomes_uses_skew_join_for_hot_file(
    spark, plan_of, eager_skew_splitting
):
    routed_df = make_skewed_df(spark).selectExpr(
        "id notice_id", "user_pseudo_id file_path", "'ingest' route"
    )
    files_df = spark.range(500).selectExpr("string(id) AS file_path", "'n' AS content")
    outcomes_df = get_upload_outcomes(routed_df, parse_files(files_df))
    outcomes_df.toArrow()
    assert "skew=true" in plan_of(outcomes_df)


@pytest.mark.parametrize(
    "plan", [users.users_with_events, active_users.active_user_list]
)
def test_duplicate_rows_of_hot_user_are_spread_across_partitions(spark, plan):
    skewed_df = make_skewed_df(spark).drop("id")
    result_df = plan(users=skewed_df, events=skewed_df.withColumn("dt", current_date()))
    partition_counts = result_df.groupBy(spark_partition_id()).count().collect()
    assert sum(row_count for _, row_count in partition_counts) == 400_000
    assert max(row_count for _, row_count in partition_counts) < 100_000
