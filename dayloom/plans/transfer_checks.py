"""Audits of transfer settings against stored files to detect silent failures.

A transfer run reports rejected lines, but not files that match no transfer, files loaded into
the same table twice, or data records skipped as header rows.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    map_from_arrays,
    size,
    sort_array,
    when,
)

from dayloom.plans.transfers import (
    Transfer,
    assign_files,
    validate_lines,
    get_matching_transfers,
)


def audit_transfer_coverage(
    listing: DataFrame, transfers: Sequence[Transfer]
) -> DataFrame:
    """Return the matching `transfers` and their `destinations` for each stored file.

    `state` is "unclaimed" if no transfer matches, "loaded_twice" if multiple matches share a
    destination, and "taken" otherwise.
    """
    matches = col("takers")
    destinations = array_distinct(matches["destination_table"])
    state = (
        when(size(matches) == 0, "unclaimed")
        .when(size(destinations) < size(matches), "loaded_twice")
        .otherwise("taken")
    )
    return listing.withColumn("takers", get_matching_transfers(transfers)).select(
        "file_path",
        sort_array(matches["transfer_name"]).alias("transfers"),
        sort_array(destinations).alias("destinations"),
        state.alias("state"),
    )


def audit_skip_rows(files: DataFrame, transfers: Sequence[Transfer]) -> DataFrame:
    """Compare each transfer's `skip_rows` to the `leading_lines` before a file's first record.

    A record is a line that would load with `skip_rows=0`; `lost_records` counts those dropped by
    the configured value. `verdict` is "drops_records", "skips_too_few", "no_records" or "fits".
    """
    # Treat an empty file as one blank line so it is audited like any other file with no records.
    files = files.withColumn("content", expr(r"nvl(nullif(string(content), ''), '\n')"))
    assigned_files = assign_files(
        files, [replace(transfer, skip_rows=0) for transfer in transfers]
    )
    skip_rows = map_from_arrays(
        lit([transfer.transfer_name for transfer in transfers]).cast("array<string>"),
        lit([max(transfer.skip_rows or 0, 0) for transfer in transfers]).cast(
            "array<bigint>"
        ),
    )[col("transfer_name")]
    lines = validate_lines(assigned_files).withColumn("skip_rows", skip_rows)
    file_stats = lines.groupBy("transfer_name", "file_path", "skip_rows").agg(
        expr("min(line_no) FILTER (WHERE outcome = 'loaded') - 1 AS leading_lines"),
        expr("count_if(outcome = 'loaded' AND line_no <= skip_rows) AS lost_records"),
    )
    audit_status = (
        when(col("leading_lines").isNull(), "no_records")
        .when(col("lost_records") > 0, "drops_records")
        .when(col("leading_lines") > col("skip_rows"), "skips_too_few")
        .otherwise("fits")
    )
    return file_stats.withColumn("verdict", audit_status)
