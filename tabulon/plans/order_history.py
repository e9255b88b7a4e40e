"""Every version of every order with the time in which it was current.

The feed only tells the latest state of an order once a newer version has
arrived.  The history keeps all versions as validity intervals, so that any
report can be repeated as it would have read at an earlier moment:
``orders.department_kpis(orders_as_of(history, moment))``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.plans.orders import read_feed
from tabulon.sources.workdir import new_work_dir

VERSION_COLUMNS = ("version", "valid_from", "valid_to", "is_current")


def order_history(feed: DataFrame) -> DataFrame:
    """One row per version of an order, a version being a distinct feed time.

    ``valid_from`` is the version's feed time, ``valid_to`` that of the next
    one (NULL for the current version).  Copies of a version count once.  One
    shuffle by order serves the numbering and the look ahead.
    """
    by_time = Window.partitionBy("order_id").orderBy("feed_ts")
    is_copy = F.col("feed_ts").eqNullSafe(F.lag("feed_ts").over(by_time))
    versions = feed.withColumn("_copy", is_copy).where(~F.col("_copy")).drop("_copy")
    numbered = versions.withColumns(
        {"version": F.row_number().over(by_time), "valid_to": F.lead("feed_ts").over(by_time)}
    ).withColumnRenamed("feed_ts", "valid_from")
    details = [c for c in feed.columns if c != "feed_ts"]
    return numbered.withColumn("is_current", F.col("valid_to").isNull()).select(*details, *VERSION_COLUMNS)


def as_feed(history: DataFrame) -> DataFrame:
    """The versions of a history in the shape of the feed, without copies."""
    return history.withColumn("feed_ts", F.col("valid_from")).drop(*VERSION_COLUMNS)


def extend_history(history: DataFrame, new_records: DataFrame) -> DataFrame:
    """The history after further feed records, whether newer, older or already known."""
    return order_history(as_feed(history).unionByName(new_records))


def orders_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The orders that had arrived by ``moment``, each as it was known then, in the shape of the feed."""
    at = F.lit(moment).cast("timestamp_ntz")
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return as_feed(history.where(known))


def write_history(history: DataFrame, folder: str) -> None:
    """Write a history as a table, closed versions apart from current ones.

    Both parts are sorted by ``valid_from``, so a look at an early moment skips
    the row groups written after it.
    """
    state = F.when(F.col("is_current"), "current").otherwise("closed")
    history.withColumn("state", state).sortWithinPartitions("state", "valid_from").write.partitionBy("state").parquet(folder)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop("state")


def order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's history, written to the shared work folder and read from there."""
    folder = new_work_dir(spark, "order-history")
    write_history(order_history(read_feed(spark, data_dir)), folder)
    return read_history(spark, folder)
