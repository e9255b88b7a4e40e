"""Numbering the rows of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.sources.workdir import written


def numbered_rows(df: DataFrame, *order: Column, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``position`` (from 0) in its group by ``order`` and ``group_size``.

    ``row_number`` would sort a whole group in one task.  Here the rows are
    dealt in ranges of group and order instead, so that a large group spans many
    tasks; a row's position is its place in its range plus the group's rows in
    the ranges before.  Only these counts, at most one per range and one per
    group more, are joined back.  The ranges are sampled, so they are written
    once.  ``partition_by`` columns must not be NULL.
    """
    keys = [*[F.col(c) for c in partition_by], *order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ranged = written(ranged.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")), "ranges")
    counts = ranged.groupBy(*partition_by, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    counts = counts.withColumn("group_size", F.sum("_rows").over(Window.partitionBy(*partition_by))).drop("_rows")
    position = (F.col("_at") - F.col("_first") + F.col("_before")).alias("position")
    return ranged.join(counts, [*partition_by, "_range"]).select(*df.columns, position, "group_size")
