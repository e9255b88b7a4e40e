"""Running totals and previous-period changes over a date series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_trend(
    df: DataFrame,
    date_col: str,
    value: str,
    *,
    partition_by: Sequence[str] = (),
    running_col: str = "running_total",
    prev_col: str = "prev_day_revenue",
    change_col: str = "wow_change",
) -> DataFrame:
    """Add a running total, the previous present date's value and the change.

    Dates are not filled: the previous value is that of the previous date
    present in the series.  The input should already be aggregated to one row
    per (partition, date); without ``partition_by`` the window runs in one
    task, which is bounded by the number of distinct dates.
    """
    w = Window.partitionBy(*partition_by).orderBy(date_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            running_col: F.sum(value).over(running),
            prev_col: F.lag(value, 1).over(w),
        }
    ).withColumn(change_col, F.col(value) - F.col(prev_col))
