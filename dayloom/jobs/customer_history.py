"""Customer history as a slowly changing dimension (SCD Type 2) with validity intervals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from dayloom.functions.charsets import SHIFT_JIS
from dayloom.jobs.file_report import write_file_report
from dayloom.operators.groups import get_latest_per_key
from dayloom.operators.timeline import with_sequence_columns
from dayloom.plans.customers import parse_customer_records, build_customer_schema
from dayloom.schemas import (
    BIGINT,
    CUSTOMER_COLUMN_NAMES,
    RECORD_LINEAGE_SCHEMA,
    TIMESTAMP,
    concat_schemas,
    optional,
)
from dayloom.sinks.keyed_table import KeyedTable
from dayloom.sources.csv_files import file_outcomes, read_csv_files
from dayloom.workspace import materialize, materialize_and_count

_CUSTOMER_SCHEMA = build_customer_schema(CUSTOMER_COLUMN_NAMES)
_VALIDITY_SCHEMA = optional(version_no=BIGINT, valid_from=TIMESTAMP, valid_to=TIMESTAMP)
_RECORD_KEY_COLUMNS = ("customer_id", "valid_from")
_VERSION_COLUMNS = ("version_no", "valid_to")

# Maximum records per customer to process in one task; matches the window in-memory buffer limit.
HOT_KEY_THRESHOLD = 4096


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per customer version; valid_to is null for the current version."""
    customer_id, *attribute_columns = _CUSTOMER_SCHEMA.names
    versions = (
        _open_history_table(spark, table).read().filter(col("version_no").isNotNull())
    )
    return versions.select(customer_id, *_VALIDITY_SCHEMA.names, *attribute_columns)


def merge_into_history(
    spark: SparkSession,
    input_path: str,
    table: str,
    charset: str = SHIFT_JIS,
    where: str = "true",
) -> None:
    """Merge customer files into the history table, using file modification time as valid_from.

    `where` can filter the input on file_path and modified_at. Ties on customer and timestamp are
    broken by the greatest file path, then the last record. Only changed rows are upserted, so
    replaying a batch writes no history rows. Malformed files are listed in `<table>_report`.
    """
    history = _open_history_table(spark, table)
    parsed = materialize(read_csv_files(spark, input_path, charset, where))
    write_file_report(file_outcomes(parsed), f"{table}_report")
    records = parse_customer_records(parsed, CUSTOMER_COLUMN_NAMES).dropna(
        subset="customer_id"
    )
    incoming = materialize(records.withColumnRenamed("modified_at", "valid_from"))

    customer_ids = materialize(incoming.select("customer_id").distinct())
    stored = materialize(history.read().join(customer_ids, "customer_id", "left_semi"))
    existing = stored.select(
        *incoming.columns, struct(*_VERSION_COLUMNS).alias("stored_as")
    )
    versioned = _recompute_versions(
        incoming.unionByName(existing, allowMissingColumns=True)
    )
    is_unchanged = struct(*_VERSION_COLUMNS).eqNullSafe(col("stored_as"))
    history.upsert(versioned.filter(~is_unchanged).select(stored.columns))


def _open_history_table(spark: SparkSession, table: str) -> KeyedTable:
    """Open the history table.

    It retains every record, since a late-arriving file can make any of them start a new version.
    """
    return KeyedTable(
        spark,
        table,
        concat_schemas(_CUSTOMER_SCHEMA, _VALIDITY_SCHEMA, RECORD_LINEAGE_SCHEMA),
        _RECORD_KEY_COLUMNS,
    )


def _recompute_versions(records: DataFrame) -> DataFrame:
    """Recompute versions in a single shuffle, except for hot keys, which are split across tasks."""
    key_counts = records.groupBy("customer_id").count()
    hot_keys, hot_key_count = materialize_and_count(
        key_counts.filter(col("count") > HOT_KEY_THRESHOLD)
    )
    non_skewed = (
        records.join(hot_keys, "customer_id", "left_anti") if hot_key_count else records
    )
    versioned = _assign_versions(non_skewed.repartition("customer_id"), by_hour=False)
    if not hot_key_count:
        return versioned
    skewed = records.join(hot_keys, "customer_id", "left_semi")
    return versioned.unionByName(_assign_versions(skewed, by_hour=True))


def _assign_versions(records: DataFrame, by_hour: bool) -> DataFrame:
    """Deduplicate on (customer_id, valid_from) and number the records that start a new version.

    A stored record takes precedence over a replayed duplicate, whose `stored_as` is null.
    """

    def add_sequence(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
        df = materialize(df) if by_hour else df
        return with_sequence_columns(df, keys, "valid_from", value, by_hour)

    state = struct(*_CUSTOMER_SCHEMA.names)
    is_new_version = col("starts")
    deduped = get_latest_per_key(
        records, _RECORD_KEY_COLUMNS, [*RECORD_LINEAGE_SCHEMA.names, "stored_as"]
    )
    sequenced = add_sequence(deduped, ["customer_id"], state)
    flagged = sequenced.select(
        *deduped.columns, (~state.eqNullSafe(col("previous"))).alias("starts")
    )
    return add_sequence(flagged, ["customer_id", "starts"], lit(0)).select(
        *deduped.columns,
        when(is_new_version, col("place")).alias("version_no"),
        when(is_new_version, col("next_time")).alias("valid_to"),
    )
