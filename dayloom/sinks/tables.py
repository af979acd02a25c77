"""Catalog tables with a declared schema, written by column name."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructField, StructType

from dayloom.errors import SchemaMismatch, TableExists
from dayloom.functions.names import identifier, string_literal
from dayloom.operators.groups import repartition_across_cores
from dayloom.sources import storage
from dayloom.workspace import materialize


@dataclass(frozen=True)
class Table:
    """A table in the session catalog, stored in `file_format` (Parquet by default).

    Every write validates column names and types first. File-based tables don't enforce
    NOT NULL, so writes also fail before committing if a required column contains a null.

    Without a metastore, Spark loses table metadata on exit but keeps the data directories.
    Such a table is re-registered the next time it is used.
    """

    spark: SparkSession
    name: str
    schema: StructType
    partitioned_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    @classmethod
    def find(cls, spark: SparkSession, name: str) -> "Table | None":
        """Load a table definition from the catalog, or return None if it isn't registered."""
        if not spark.catalog.tableExists(name):
            return None
        metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
        partition_columns = tuple(metadata.get("partition_columns", ()))
        return cls(
            spark,
            name,
            spark.table(name).schema,
            partition_columns,
            metadata["provider"],
        )

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it if only its directory remains."""
        if self.spark.catalog.tableExists(self.name):
            return True
        table_path = self._folder_without_metastore()
        if table_path:
            self._declare(f"LOCATION {string_literal(table_path)}")
            if self.partitioned_by:
                self.spark.catalog.recoverPartitions(self.name)
        return table_path is not None

    def read(self) -> DataFrame:
        """Refresh and read the table, with columns in schema order."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).selectExpr(
            *map(identifier, self.schema.names)
        )

    def location(self) -> str:
        """Return the table's storage location."""
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).first()[0]
        return json.loads(metadata_json)["location"]

    def partitions(self) -> list[str]:
        """List the table's partitions as "column=value" strings."""
        return [
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def create_if_absent(self) -> "Table":
        """Create an empty table if it doesn't exist, and return self."""
        if not self.exists():
            self._declare()
        return self

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`. If it exists, raise `TableExists` without modifying it."""
        if self.exists():
            raise TableExists(f"table {self.name} exists and was left unchanged")
        self._save(self._guarded(df), "errorifexists")

    def replace(self, df: DataFrame, staged: bool = False) -> None:
        """Create the table, or overwrite its data and schema.

        Spark drops an existing table before computing the new rows, so in that case `df` is
        materialized first. A failed computation then leaves the table intact, and `df` can be
        derived from it. Set `staged` to skip the copy if `df` reads directly from the shared folder.
        """
        validated_df = self._guarded(df)
        self._save(
            materialize(validated_df) if self.exists() and not staged else validated_df,
            "overwrite",
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table, which must exist."""
        self._insert(f"INSERT INTO {self.name}", df)

    def replace_rows(self, df: DataFrame) -> None:
        """Overwrite all rows of the table, which must exist."""
        statement = (
            f"INSERT OVERWRITE {self.name} WITH ('partitionOverwriteMode' = 'static')"
        )
        self._insert(statement, df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._insert(
            f"INSERT OVERWRITE {self.name} WITH ('partitionOverwriteMode' = 'dynamic') "
            f"PARTITION ({self._partition_list})",
            df,
        )

    def replace_small_partitions(self, df: DataFrame) -> None:
        """Overwrite small partitions, such as daily counts, in parallel."""
        # Use a struct: Spark would optimize away a shuffle on the preceding aggregation's keys.
        self.replace_partitions(
            repartition_across_cores(df, struct(*self.partitioned_by))
        )

    def empty_days(self, days: Iterable[date]) -> None:
        """Truncate any existing partitions for `days` in a date-partitioned table."""
        (partition_column,) = self.partitioned_by
        existing_partitions = set(self.partitions())
        for day in days:
            if f"{partition_column}={day}" in existing_partitions:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} PARTITION ({partition_column} = '{day}') TABLE {{rows}}",
                    rows=self.spark.createDataFrame([], self.schema).drop(
                        partition_column
                    ),
                )

    def check(self, df: DataFrame) -> None:
        """Raise `SchemaMismatch` unless column names and types match the table's, in any order."""
        expected = _get_column_signatures(self.schema)
        actual = _get_column_signatures(df.schema)
        if expected != actual:
            raise SchemaMismatch(
                f"rows for {self.name} lack {sorted(expected - actual)} "
                f"and bring {sorted(actual - expected)}"
            )

    @property
    def _partition_list(self) -> str:
        return ", ".join(map(identifier, self.partitioned_by))

    def _declare(self, location_clause: str = "") -> None:
        partition_clause = (
            f"PARTITIONED BY ({self._partition_list})" if self.partitioned_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) "
            f"USING {self.file_format} {partition_clause} {location_clause}"
        )

    def _folder_without_metastore(self) -> str | None:
        """Return the table's default directory if it exists and the session has no metastore."""
        if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            return None
        catalog = self.spark.catalog
        database, _, table_name = self.name.rpartition(".")
        database = database or catalog.currentDatabase()
        if not catalog.databaseExists(database):
            return None
        table_path = f"{catalog.getDatabase(database).locationUri}/{table_name.lower()}"
        return table_path if storage.exists(self.spark, table_path) else None

    def _guarded(self, df: DataFrame) -> DataFrame:
        self.check(df)
        return df.selectExpr(*map(_build_not_null_expr, self.schema))

    def _save(self, df: DataFrame, mode: str) -> None:
        partition_columns = list(self.partitioned_by) or None
        table_path = self._folder_without_metastore()
        options = {"path": table_path} if table_path else {}
        df.write.saveAsTable(
            self.name, self.file_format, mode, partition_columns, **options
        )

    def _insert(self, statement: str, df: DataFrame) -> None:
        df.sparkSession.sql(
            f"{statement} BY NAME TABLE {{rows}}", rows=self._guarded(df)
        )
        if df.sparkSession is not self.spark:
            # Micro-batches run in a separate session, so refresh to make their writes visible here.
            self.spark.catalog.refreshTable(self.name)


def _get_column_signatures(schema: StructType) -> set[str]:
    return {f"{field.name} {field.dataType.simpleString()}" for field in schema}


def _build_not_null_expr(field: StructField) -> str:
    column = identifier(field.name)
    if field.nullable:
        return column
    message = string_literal(f"required column {field.name} is null")
    return f"coalesce({column}, raise_error({message})) AS {column}"
