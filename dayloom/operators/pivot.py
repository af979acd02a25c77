"""Compute spreadsheet-style pivot tables in Spark."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, grouping

from dayloom.errors import SummaryTooLarge
from dayloom.workspace import materialize


@dataclass(frozen=True)
class Pivot:
    """A pivot table definition, as Spark SQL expressions over the source columns.

    `rows` and `columns` define the labels, `values` maps names to the aggregates in each cell,
    and `where` filters the source rows.
    """

    rows: str
    columns: str
    values: Mapping[str, str]
    where: str = "true"


def compute_pivot_cells(source: DataFrame, pivot: Pivot) -> DataFrame:
    """Return one row per cell, including row totals, column totals and the grand total.

    `all_rows` and `all_columns` flag the totals, whose label on that axis is null. Totals are
    aggregated from the source rather than summed from cells, so distinct counts stay correct.
    """
    labelled = source.filter(pivot.where).withColumns(
        {
            "row_label": expr(pivot.rows).cast("string"),
            "column_label": expr(pivot.columns).cast("string"),
        }
    )
    return labelled.cube("row_label", "column_label").agg(
        (grouping("row_label") == 1).alias("all_rows"),
        (grouping("column_label") == 1).alias("all_columns"),
        *(expr(agg_expr).alias(name) for name, agg_expr in pivot.values.items()),
    )


def materialize_summary(summary: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize the full summary; raise `SummaryTooLarge` if `max_rows` is set and exceeded."""
    materialized = materialize(summary)
    if max_rows is not None and (row_count := materialized.count()) > max_rows:
        raise SummaryTooLarge(
            f"the summary has {row_count} rows and a sheet takes {max_rows}"
        )
    return materialized
