"""Persist which files each transfer has claimed, and in which run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from dayloom.plans.transfers import LINE_COUNTS_SCHEMA, Transfer, assign_files
from dayloom.schemas import BIGINT, INT, STRING, concat_schemas, required
from dayloom.sinks.tables import Table
from dayloom.sources.tables import create_literal_df

_RUN_KEY_SCHEMA = required(transfer_name=STRING, run_no=INT)
CLAIMED_FILE_SCHEMA = concat_schemas(
    _RUN_KEY_SCHEMA, required(file_path=STRING, skip_rows=BIGINT)
)
FINISHED_RUN_SCHEMA = concat_schemas(
    _RUN_KEY_SCHEMA, required(files=BIGINT), LINE_COUNTS_SCHEMA
)


class TransferRun:
    """Tracks the current run of each given transfer, numbered one after its last finished run.

    Finished runs are stored in `runs_table` and claimed files in `<runs_table>_files`.
    """

    def __init__(
        self, spark: SparkSession, runs_table: str, transfers: Sequence[Transfer]
    ):
        self._transfers = transfers
        self._runs = Table(spark, runs_table, FINISHED_RUN_SCHEMA).create_if_absent()
        self._claims = Table(
            spark, f"{runs_table}_files", CLAIMED_FILE_SCHEMA
        ).create_if_absent()
        last_run_numbers = dict(
            self._runs.read().groupBy("transfer_name").max("run_no").collect()
        )
        names = [transfer.transfer_name for transfer in transfers]
        self._numbers = {name: last_run_numbers.get(name, 0) + 1 for name in names}
        run_number_map = map_from_arrays(lit(names), lit(list(self._numbers.values())))
        self._run_no = run_number_map[col("transfer_name")]

    def claim(self, listing: DataFrame) -> None:
        """Claim each transfer's matching files in `listing`, excluding those it already claimed."""
        assigned = assign_files(listing, self._transfers)
        unclaimed = assigned.join(
            self._claims.read(), ["transfer_name", "file_path"], "left_anti"
        )
        self._claims.append(
            unclaimed.withColumn("run_no", self._run_no).select(
                CLAIMED_FILE_SCHEMA.names
            )
        )

    def claimed_files(self) -> DataFrame:
        """Return the files claimed by this run, including those from an interrupted attempt."""
        return self._claims.read().filter(col("run_no") == self._run_no)

    def finish(self, transfer_counts: Sequence[Mapping]) -> None:
        """Mark the run as finished by writing all transfers' counts in a single file."""
        rows = [
            {**counts, "run_no": self._numbers[counts["transfer_name"]]}
            for counts in transfer_counts
        ]
        self._runs.append(
            create_literal_df(self._runs.spark, rows, FINISHED_RUN_SCHEMA)
        )
