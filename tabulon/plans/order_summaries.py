"""Summaries of orders that are stored per day and kept or combined later.

* Daily quantile sketches per department answer "what are typical and extreme
  order values?" for any range of days without reading an order again.
* Daily revenue is refreshed only on the days that new feed records touch; all
  other days' files stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import MONEY_TYPE, money, round_half_up
from tabulon.functions.timestamps import parse_wallclock
from tabulon.plans.orders import read_feed, typed_current_orders
from tabulon.sources.workdir import new_work_dir

#: Size of a quantile sketch; a rank is then off by about 0.2 % of the orders, seldom by more.
SKETCH_SIZE = 2000
#: Columns of the percentile report and the share of orders each stands for.
SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def value_summaries(feed: DataFrame) -> DataFrame:
    """Per department and order date: number of orders with an amount, and a mergeable sketch of the amounts."""
    orders = typed_current_orders(feed, ["department", "amount", "order_ts"]).where(
        F.col("order_date").isNotNull() & F.col("amount").isNotNull()
    )
    return orders.groupBy("department", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("amounts")
    )


def value_percentiles(summaries: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Percentiles of order values per department between two days, both included, from daily summaries alone.

    Every percentile is one of the amounts.  Without a day, the range is open at that end.
    """
    if first_day is not None:
        summaries = summaries.where(F.col("order_date") >= F.lit(first_day))
    if last_day is not None:
        summaries = summaries.where(F.col("order_date") <= F.lit(last_day))
    merged = summaries.groupBy("department").agg(
        F.sum("orders").alias("orders"), F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("amounts")
    )
    quantiles = [F.kll_sketch_get_quantile_double("amounts", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return merged.select("department", "orders", *quantiles)


def write_daily_revenue(feed: DataFrame, folder: str) -> None:
    """Write the daily revenue of a feed as a table with a folder per order date."""
    days = _daily_totals(feed).withColumns({"orders_before": F.col("orders"), "total_before": F.col("total")})
    days.write.partitionBy("order_date").parquet(folder)


def _daily_totals(feed: DataFrame) -> DataFrame:
    orders = typed_current_orders(feed, ["amount", "order_ts"]).where(F.col("order_date").isNotNull())
    return orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), F.sum(money("amount")).cast(MONEY_TYPE).alias("total"))


def _read_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    totals = f"orders BIGINT, total {MONEY_TYPE}, orders_before BIGINT, total_before {MONEY_TYPE}"
    return spark.read.schema(f"{totals}, order_date DATE").parquet(folder)


def touched_days(feed: DataFrame, is_new: Column) -> DataFrame:
    """The order dates that any version of an order with new records names."""
    versions = feed.select("order_id", F.to_date(parse_wallclock("order_ts")).alias("order_date"), is_new.alias("is_new"))
    days = versions.groupBy("order_id").agg(F.max("is_new").alias("is_new"), F.collect_set("order_date").alias("days"))
    return days.where("is_new").select(F.explode("days").alias("order_date")).distinct()


def refresh_daily_revenue(feed: DataFrame, loaded_until: dt.datetime, folder: str) -> None:
    """Bring the table in ``folder`` up to date with the feed records that came after ``loaded_until``.

    The days they touch are computed anew from the whole feed, so repeating a
    refresh, also after a failure midway, gives the same totals.  Only these
    days' folders are replaced; each keeps its earlier totals beside the new
    ones.  A day without orders stays as a row with zero orders, which readers
    leave out.
    """
    spark = feed.sparkSession
    days = touched_days(feed, F.col("feed_ts") > F.lit(loaded_until).cast("timestamp_ntz"))
    before = _read_daily_revenue(spark, folder).select("order_date", F.col("orders").alias("orders_before"), F.col("total").alias("total_before"))
    renewed = days.join(_daily_totals(feed), "order_date", "left").join(before, "order_date", "left").na.fill(0, ["orders", "orders_before"])
    staged = new_work_dir(spark, "renewed-days")
    renewed.write.parquet(staged)
    rows = spark.read.parquet(staged).select("orders", "total", "orders_before", "total_before", "order_date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(folder)


def read_restated_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with the totals before the last refresh and whether it changed them."""
    revenue, before = round_half_up("total", 2), round_half_up("total_before", 2)
    same = (F.col("orders") == F.col("orders_before")) & revenue.eqNullSafe(before)
    return _read_daily_revenue(spark, folder).where("orders > 0").select(
        "order_date",
        "orders",
        revenue.alias("daily_revenue"),
        "orders_before",
        before.alias("revenue_before"),
        (~same).alias("restated"),
    )


def order_value_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles over all days, answered from summaries written to the shared work folder."""
    folder = new_work_dir(spark, "order-values")
    value_summaries(read_feed(spark, data_dir)).write.parquet(folder)
    return value_percentiles(spark.read.parquet(folder))


def restated_days_job(spark: SparkSession, data_dir: str, loaded_until: dt.datetime | None = None) -> DataFrame:
    """Daily revenue written up to ``loaded_until``, by default 30 days before the newest record, then refreshed."""
    feed = read_feed(spark, data_dir)
    newest = feed.agg(F.max("feed_ts")).first()[0]
    until = loaded_until or (newest or dt.datetime.min) - (dt.timedelta(days=30) if newest else dt.timedelta())
    folder = f"{new_work_dir(spark, 'daily-revenue')}/days"
    write_daily_revenue(feed.where(F.col("feed_ts") <= F.lit(until).cast("timestamp_ntz")), folder)
    refresh_daily_revenue(feed, until, folder)
    return read_restated_days(spark, folder)
