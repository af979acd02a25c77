"""Test that the CLI parses options into job arguments and reports failures via the exit code."""

import pytest

from dayloom.cli import COMMANDS, main
from tests.helpers import assert_same_rows, gzip_lines, put_files


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_supports_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert "--spark" not in capsys.readouterr().out


def test_batch_and_streaming_dau_match_on_restored_log(spark, tmp_path, odd_dir, work):
    root = str(tmp_path)
    users_arg = f"--users={odd_dir}/app_users.parquet"
    assert (
        main(
            ["restore-log", f"--archive={odd_dir}/event_lines.parquet", "--root", root]
        )
        == 0
    )

    count_args = [
        "count-day",
        "--root",
        root,
        users_arg,
        "--table",
        work.table("nightly"),
        "--run-date",
    ]
    assert main([*count_args, "20240315"]) == 0
    assert main([*count_args, "20240321"]) == 1
    stream_args = [
        "stream-dau",
        "--lines",
        root,
        users_arg,
        "--checkpoint",
        work.path("checkpoint"),
    ]
    assert main([*stream_args, "--table", work.table("live")]) == 0

    streamed_df = spark.table(work.table("live")).filter("dt = '2024-03-15'")
    assert streamed_df.count() == 1
    assert_same_rows(spark.table(work.table("nightly")), streamed_df)


def test_failed_transfer_returns_nonzero_exit_code(spark, sample_dir, work):
    transfers_arg = f"--transfers={sample_dir}/transfer_configs.parquet"
    root_arg = f"--root={sample_dir}/transfer_files.parquet"
    assert (
        main(
            [
                "transfer",
                root_arg,
                transfers_arg,
                "--quarantine-table",
                work.table("rejects"),
            ]
        )
        == 1
    )


def test_query_by_name(spark, odd_dir, capsys):
    assert main(["query", "--name", "unknown_event_users", "--data-dir", odd_dir]) == 0
    assert "PAID" in capsys.readouterr().out
    assert main(["query", "--name", "nothing", "--data-dir", odd_dir]) == 1


def test_list_queries_includes_descriptions(spark, capsys):
    assert main(["list-queries"]) == 0
    assert "users_with_events: Keep the user rows" in capsys.readouterr().out


def test_report_parses_typed_options_and_writes_full_output(spark, odd_dir, tmp_path):
    table_args = [
        f"--events={odd_dir}/work_events.parquet",
        f"--users={odd_dir}/app_users.parquet",
    ]
    output_path = str(tmp_path / "report")
    assert main(["rolling-counts", *table_args, "--windows", "2,x"]) == 1
    assert (
        main(
            [
                "rolling-counts",
                *table_args,
                "--windows",
                "2,14",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path).select("window_days").distinct(), [(2,), (14,)]
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["find-broken-csv"], "cut.csv|open_quote"),
        (["preview-csv", "--records", "1"], "[1,a]"),
        (["infer-csv-types"], "good.csv|1|n|double|2"),
        (["profile-csv"], "note|2|1|1|1|1"),
        (["compare-headers", "--schema", "n int, m int"], "[m]|[note]"),
        (["find-value-losses", "--schema", "n int"], "n|invalid|1|1|2.5|good.csv"),
    ],
)
def test_csv_inspection_commands(spark, tmp_path, capsys, command, shown):
    # Both files are synthetic; the second simulates a truncated file.
    input_dir = put_files(
        tmp_path, {"good.csv": "n,note\n1,a\n2.5,\n", "cut.csv": 'n\n"3'}
    )
    assert main([*command, "--input-path", input_dir]) == 0
    assert shown in capsys.readouterr().out.replace(" ", "")


def test_log_and_transfer_check_commands(spark, tmp_path, odd_dir, capsys):
    root = put_files(
        tmp_path, {"data/events/20240301/a.json.gz": gzip_lines("{}", "{", "{}")}
    )
    transfer_args = [f"--root={odd_dir}/transfer_files.parquet"]
    transfer_args += [f"--transfers={odd_dir}/transfer_configs.parquet"]
    assert main(["check-log", "--root", root]) == 0
    assert (
        main(["check-coverage", *transfer_args])
        == main(["check-skip-rows", *transfer_args])
        == 0
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "20240301|a.json.gz|3|1|2|2|1|false" in output
    assert "loaded_twice" in output and "drops_records" in output
