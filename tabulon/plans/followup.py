"""Reports for following up on orders and customers.

Open orders past their service level are missing from the breach report until
they arrive, so they have a list of their own; the backlog counts those still
to be shipped on every day.  Retention follows the customers who first ordered
in the same month, buying periods show when single customers fall silent and
come back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.numbers import money, round_half_up
from tabulon.functions.timestamps import parse_wallclock
from tabulon.plans.orders import (
    DELIVERY_SLA_DAYS,
    SHIP_SLA_DAYS,
    current_orders,
    latest_feed_date,
    read_feed,
    typed_current_orders,
)


def overdue_orders(feed: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Current orders not delivered, or not even shipped, within the service levels on ``as_of``.

    Any text in ``delivered_ts`` or ``ship_ts``, readable or not, counts as
    done.  Orders without a readable order time are left out.  ``as_of``
    defaults to the date of the newest feed record, so reruns agree.
    """
    today = F.lit(as_of or latest_feed_date(feed)).cast("date")
    details = ["customer_id", "rep_name", "department", "product"]
    orders = current_orders(feed, [*details, "order_ts", "ship_ts", "delivered_ts"]).where(F.col("delivered_ts").isNull())
    dated = orders.withColumn("order_date", F.to_date(parse_wallclock("order_ts")))
    counted = dated.select(
        "order_id",
        *details,
        "order_date",
        F.date_add("order_date", DELIVERY_SLA_DAYS).alias("expected_delivery"),
        F.datediff(today, "order_date").alias("days_open"),
        F.col("ship_ts").isNull().alias("not_shipped"),
    )
    late_shipment = F.col("not_shipped") & (F.col("days_open") > SHIP_SLA_DAYS)
    return counted.where((F.col("days_open") > DELIVERY_SLA_DAYS) | late_shipment)


def customer_retention(feed: DataFrame) -> DataFrame:
    """Per month of first order and month since then: how many customers ordered, and for how much.

    Orders without a customer or a readable order time are left out.  Orders
    are summed per customer and month first, so a customer with very many
    orders is a few rows when the first month is looked up.
    """
    orders = typed_current_orders(feed, ["customer_id", "amount", "order_ts"]).where(
        F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull()
    )
    monthly = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(money("amount")).alias("total")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", later.alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("total").alias("total"))
    )
    # All customers of a cohort ordered in its first month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    rate = F.col("active_customers").cast("decimal(18,0)") / F.col("cohort_customers").cast("decimal(18,0)")
    return cohorts.withColumn("cohort_customers", everyone).select(
        "cohort_month",
        "months_later",
        "cohort_customers",
        "active_customers",
        round_half_up(rate, 4).alias("retention_rate"),
        round_half_up(F.col("total"), 2).alias("revenue"),
    )


def shipment_backlog(feed: DataFrame) -> DataFrame:
    """Per calendar day: orders placed, shipped and still waiting at its end, and what those are worth.

    An order adds one on the day it was placed and takes one off on the day it
    was shipped, so the backlog is a running sum over one row per day however
    long orders wait.  An order shipped before its own date counts as shipped on
    that date.  Orders whose times can't be read are left out; one without a
    shipping time still waits.
    """
    raw = current_orders(feed, ["amount", "order_ts", "ship_ts"])
    dates = raw.select(
        money("amount").alias("value"),
        F.to_date(parse_wallclock("order_ts")).alias("placed_on"),
        F.to_date(parse_wallclock("ship_ts")).alias("ship_date"),
        F.col("ship_ts").isNull().alias("waits"),
    ).where(F.col("placed_on").isNotNull() & (F.col("waits") | F.col("ship_date").isNotNull()))
    shipped_on = F.when(~F.col("waits"), F.greatest("placed_on", "ship_date"))
    placed = F.struct(F.col("placed_on").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("shipped"), "value")
    shipped = F.struct(shipped_on.alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("shipped"), (-F.col("value")).alias("value"))
    moves = dates.select(F.inline(F.array(placed, shipped))).where(F.col("day").isNotNull())
    daily = moves.groupBy("day").agg(
        F.sum("placed").alias("placed"), F.sum("shipped").alias("shipped"), F.coalesce(F.sum("value"), F.lit(0)).alias("value")
    )
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    days = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = days.join(daily, "day", "left").na.fill(0, ["placed", "shipped"])
    return every.select(
        "day",
        "placed",
        "shipped",
        F.sum(F.col("placed") - F.col("shipped")).over(so_far).alias("backlog"),
        round_half_up(F.coalesce(F.sum("value").over(so_far), F.lit(0)), 2).alias("backlog_value"),
    )


def customer_buying_periods(feed: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each customer's orders in periods without a gap of more than ``gap_days`` days.

    Orders are summed per customer and day first, so a customer with very many
    orders is one row per day when gaps are looked for.  Orders without a
    customer or a readable order time are left out.
    """
    orders = typed_current_orders(feed, ["customer_id", "amount", "order_ts"]).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    daily = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders"), F.sum(money("amount")).alias("total"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    starts = F.coalesce(F.datediff("order_date", F.lag("order_date").over(by_date)) > gap_days, F.lit(True))
    periods = daily.withColumn("starts", starts.cast("int")).withColumn("period_no", F.sum("starts").over(by_date).cast("int"))
    return periods.groupBy("customer_id", "period_no").agg(
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        F.sum("orders").alias("orders"),
        round_half_up(F.sum("total"), 2).alias("revenue"),
    )


def overdue_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdue_orders(read_feed(spark, data_dir))


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention(read_feed(spark, data_dir))


def shipment_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipment_backlog(read_feed(spark, data_dir))


def customer_buying_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_buying_periods(read_feed(spark, data_dir))
