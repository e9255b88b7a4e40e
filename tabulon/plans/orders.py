"""Sales reporting over an order feed.

The feed (``order_feed``) carries one row per version of an order: a record
may be re-sent unchanged, or updated later with a larger ``feed_ts``.  Every
report works on *current orders*, the latest version of each ``order_id``,
with the three timestamp texts parsed as zone-less wall-clock times.

Money is summed and averaged as exact two-place decimals and rounded half up
only at the end, so totals do not depend on summation order.

Each report is a ``DataFrame -> DataFrame`` transform over the raw feed plus a
``*_job(spark, data_dir)`` entry point that reads ``order_feed`` from a folder
of Parquet tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import money, round_half_up
from tabulon.functions.sketches import distinct_estimate
from tabulon.functions.timestamps import (
    calendar_columns,
    next_sunday,
    parse_wallclock,
    wallclock_text,
)
from tabulon.operators.latest import latest_per_key
from tabulon.operators.ranking import neighbour_rankings, ranged_neighbour_rankings, top_k_with_ties
from tabulon.operators.trends import running_trend
from tabulon.sources.tables import read_table
from tabulon.sources.workdir import written

FEED_TABLE = "order_feed"

# Declared schema of the raw order feed.
FEED_SCHEMA = (
    "order_id BIGINT, customer_id STRING, rep_name STRING, department STRING, product STRING, "
    "amount DOUBLE, order_ts STRING, ship_ts STRING, delivered_ts STRING, feed_ts TIMESTAMP_NTZ"
)
TIME_COLUMNS = ("order_ts", "ship_ts", "delivered_ts")

# Service levels: ship within 2 days and deliver within 7 days of the order date.
SHIP_SLA_DAYS = 2
DELIVERY_SLA_DAYS = 7


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order feed of a data folder."""
    return read_table(spark, data_dir, FEED_TABLE)


# ---------------------------------------------------------------------------
# Current orders
# ---------------------------------------------------------------------------


def current_orders(feed: DataFrame, columns: Sequence[str] | None = None, *, deduplicated: bool = False) -> DataFrame:
    """Latest version of every order: the row with the greatest ``feed_ts``.

    Identical repeats count once.  Timestamp columns stay raw text.  Pass the
    ``columns`` a report needs: the dedup aggregates whole rows, so columns
    are pruned before it and the Parquet scan reads only those.  With
    ``deduplicated`` the input already holds one row per order (for example
    a written table of current orders) and only the projection is applied.
    """
    if columns is not None:
        keep = ["order_id", *[c for c in columns if c not in ("order_id", "feed_ts")], "feed_ts"]
        feed = feed.select(*keep)
    if deduplicated:
        return feed
    return latest_per_key(feed, "order_id", "feed_ts")


def with_parsed_times(orders: DataFrame) -> DataFrame:
    """Replace the three timestamp texts with TIMESTAMP_NTZ values (NULL if bad)."""
    return orders.withColumns({c: parse_wallclock(c) for c in TIME_COLUMNS if c in orders.columns})


def typed_current_orders(
    feed: DataFrame, columns: Sequence[str] | None = None, *, deduplicated: bool = False
) -> DataFrame:
    """Current orders with parsed timestamps and the order date."""
    return with_parsed_times(current_orders(feed, columns, deduplicated=deduplicated)).withColumn(
        "order_date", F.to_date("order_ts")
    )


def sla_columns(orders: DataFrame) -> DataFrame:
    """Day counts and SLA flags of typed orders (needs ``order_date``)."""
    return orders.withColumns(
        {
            "days_to_ship": F.datediff(F.to_date("ship_ts"), F.col("order_date")),
            "days_to_deliver": F.datediff(F.to_date("delivered_ts"), F.col("order_date")),
        }
    ).withColumns(
        {
            "ship_sla_breach": F.col("days_to_ship") > SHIP_SLA_DAYS,
            "delivery_sla_breach": F.col("days_to_deliver") > DELIVERY_SLA_DAYS,
            "expected_delivery": F.date_add("order_date", DELIVERY_SLA_DAYS),
        }
    )


def _money_total(amount: str = "amount") -> Column:
    return F.sum(money(amount))


# ---------------------------------------------------------------------------
# Enrichment and SLA reports
# ---------------------------------------------------------------------------


def enrich_orders(feed: DataFrame) -> DataFrame:
    """Current orders with parsed timestamps and calendar columns."""
    typed = with_parsed_times(current_orders(feed, TIME_COLUMNS))
    return typed.withColumns(calendar_columns("order_ts", "order")).select(
        "order_id",
        "order_ts",
        "ship_ts",
        "delivered_ts",
        "order_date",
        "order_year",
        "order_month",
        "order_week",
        "order_dow",
        "order_dom",
        "order_hour",
        "order_date_fmt",
    )


def latest_feed_date(feed: DataFrame) -> dt.date | None:
    """Calendar date of the newest record in the feed (one scalar)."""
    latest = feed.agg(F.max("feed_ts").alias("latest")).first()
    return latest["latest"].date() if latest and latest["latest"] else None


def shipment_sla(feed: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Shipping and delivery day counts, SLA flags and calendar helpers.

    ``months_since_order`` is measured from the order date to ``as_of``
    (default: the date of the newest feed record, so reruns agree).
    """
    if as_of is None:
        as_of = latest_feed_date(feed)
    as_of_date = F.lit(as_of).cast("date")
    sla = sla_columns(typed_current_orders(feed, TIME_COLUMNS))
    return sla.select(
        "order_id",
        "days_to_ship",
        "days_to_deliver",
        "ship_sla_breach",
        "delivery_sla_breach",
        "expected_delivery",
        round_half_up(F.months_between(as_of_date, F.col("order_date")), 2).alias("months_since_order"),
        next_sunday("order_date").alias("next_sunday"),
    )


def sla_breaches(feed: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Current orders breaching the shipping or the delivery SLA.

    A NULL flag (missing timestamp) counts as no breach; exactly 2 or 7 days
    is within the SLA.
    """
    sla = sla_columns(typed_current_orders(feed, ["rep_name", "product", *TIME_COLUMNS], deduplicated=deduplicated))
    breached = F.coalesce(F.col("ship_sla_breach"), F.lit(False)) | F.coalesce(
        F.col("delivery_sla_breach"), F.lit(False)
    )
    return sla.where(breached).select(
        "order_id",
        "rep_name",
        "product",
        "days_to_ship",
        "days_to_deliver",
        "ship_sla_breach",
        "delivery_sla_breach",
        "expected_delivery",
    )


def sla_breach_rate_by_department(feed: DataFrame) -> DataFrame:
    """Breach counts, undelivered orders and breach rates per department."""
    raw = current_orders(feed, ["department", *TIME_COLUMNS]).withColumn("delivered_raw", F.col("delivered_ts"))
    sla = sla_columns(with_parsed_times(raw).withColumn("order_date", F.to_date("order_ts")))
    counted = sla.groupBy("department").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("ship_sla_breach")).alias("ship_breaches"),
        F.count_if(F.col("delivery_sla_breach")).alias("delivery_breaches"),
        F.count_if(F.col("delivered_raw").isNull()).alias("undelivered"),
    )
    return counted.select(
        "department",
        "orders",
        "ship_breaches",
        "delivery_breaches",
        "undelivered",
        round_half_up(F.col("ship_breaches") / F.col("orders"), 4).alias("ship_breach_rate"),
        round_half_up(F.col("delivery_breaches") / F.col("orders"), 4).alias("delivery_breach_rate"),
    )


def orders_quarantine(feed: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Current orders whose timestamp text does not parse, with the first bad column.

    ``order_ts`` must be present and valid; ``ship_ts`` and ``delivered_ts``
    must be NULL or valid.  Raw texts are returned unchanged.
    """
    cur = current_orders(feed, TIME_COLUMNS, deduplicated=deduplicated)
    bad_order = F.col("order_ts").isNull() | parse_wallclock("order_ts").isNull()
    bad_ship = F.col("ship_ts").isNotNull() & parse_wallclock("ship_ts").isNull()
    bad_delivery = F.col("delivered_ts").isNotNull() & parse_wallclock("delivered_ts").isNull()
    failed = (
        F.when(bad_order, F.lit("order_ts"))
        .when(bad_ship, F.lit("ship_ts"))
        .when(bad_delivery, F.lit("delivered_ts"))
    )
    return (
        cur.withColumn("failed_column", failed)
        .where(F.col("failed_column").isNotNull())
        .select("order_id", "failed_column", "order_ts", "ship_ts", "delivered_ts", "feed_ts")
    )


def valid_orders(feed: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Current orders whose timestamps all parse, typed; the complement of the quarantine."""
    cur = current_orders(feed, deduplicated=deduplicated)
    ok = (
        parse_wallclock("order_ts").isNotNull()
        & (F.col("ship_ts").isNull() | parse_wallclock("ship_ts").isNotNull())
        & (F.col("delivered_ts").isNull() | parse_wallclock("delivered_ts").isNotNull())
    )
    return with_parsed_times(cur.where(ok))


def first_orders(feed: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` current orders by (order time, order_id), with report columns.

    Spark plans ``orderBy(...).limit(n)`` as a per-task top-n merged at the
    end, so no full sort happens.
    """
    typed = with_parsed_times(
        current_orders(feed, ["rep_name", "department", "product", "amount", "order_ts"])
    ).where(F.col("order_ts").isNotNull())
    cal = calendar_columns("order_ts", "order")
    return (
        typed.orderBy("order_ts", "order_id")
        .limit(n)
        .select(
            "order_id",
            "rep_name",
            "department",
            "product",
            "amount",
            cal["order_date_fmt"].alias("order_date_fmt"),
            cal["order_year"].alias("order_year"),
            cal["order_month"].alias("order_month"),
            cal["order_week"].alias("order_week"),
            cal["order_dow"].alias("order_dow"),
            cal["order_hour"].alias("order_hour"),
        )
    )


# ---------------------------------------------------------------------------
# Department measures
# ---------------------------------------------------------------------------


def department_product_orders(feed: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Current orders per department and product, one row each.

    Holds what ``all_orders_products`` of the department measures lists, in a
    form that stays small per row however many orders a department has.
    """
    orders = current_orders(feed, ["department", "product"], deduplicated=deduplicated)
    return orders.where(F.col("product").isNotNull()).groupBy("department", "product").agg(F.count(F.lit(1)).alias("orders"))


KPI_COLUMNS = ("customer_id", "department", "product", "amount", "order_ts")


def department_kpis(feed: DataFrame, *, rsd: float = 0.05, deduplicated: bool = False) -> DataFrame:
    """Seventeen order measures per department, highest revenue first.

    Four branches read the same current-orders exchange and are joined on
    their one-row-per-department results:

    * scalar measures (counts, sums, moments, the sketch estimate) in one
      aggregation;
    * exact distinct customers and the sum of distinct amounts, each from a
      (department, value) pre-aggregation, so no Expand multiplies the rows;
    * products: per (department, product) order counts and first/last order
      times (fixed-width buffers, a hash aggregation), from which the sorted
      catalogue, the list with repeats and the first and last product by
      order time (ties broken by product name) are built.  The collect step
      sees each product once per department.

    ``all_orders_products`` is as long as the department's order count;
    ``department_product_orders`` gives the same content as rows.
    """
    orders = with_parsed_times(
        current_orders(feed, KPI_COLUMNS, deduplicated=deduplicated)
    ).select(
        "department",
        "customer_id",
        "product",
        "amount",
        money("amount").alias("amount_dec"),
        "order_ts",
    )
    stats = orders.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount_dec").alias("revenue_dec"),
        F.avg("amount_dec").alias("avg_dec"),
        F.max("amount").alias("max_order_value"),
        F.min("amount").alias("min_order_value"),
        F.stddev_samp("amount").alias("stddev_raw"),
        F.var_samp("amount").alias("variance_raw"),
        F.skewness("amount").alias("skewness_raw"),
        distinct_estimate("customer_id", rsd).alias("approx_unique_cust"),
    )
    customers = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("department", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("department").alias("customer_department"))
        .agg(F.count(F.lit(1)).alias("unique_customers"))
    )
    amounts = (
        orders.where(F.col("amount_dec").isNotNull())
        .groupBy("department", "amount_dec")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("department").alias("amount_department"))
        .agg(F.sum("amount_dec").alias("distinct_dec"))
    )
    per_product = (
        orders.where(F.col("product").isNotNull())
        .groupBy("department", "product")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("order_ts").alias("first_ts"),
            F.max("order_ts").alias("last_ts"),
        )
    )
    products = per_product.groupBy(F.col("department").alias("product_department")).agg(
        F.count(F.lit(1)).alias("unique_products"),
        F.min_by("product", F.struct(F.col("first_ts").isNull(), "first_ts", "product")).alias(
            "first_product_seen"
        ),
        F.max_by("product", F.struct(F.col("last_ts").isNotNull(), "last_ts", "product")).alias(
            "last_product_seen"
        ),
        F.sort_array(F.collect_list(F.struct("product", "n"))).alias("pairs"),
    )
    joined = stats
    for branch, key in ((customers, "customer_department"), (amounts, "amount_department"), (products, "product_department")):
        joined = joined.join(branch, joined["department"].eqNullSafe(branch[key]), "left").drop(key)
    empty = F.array().cast("array<string>")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "department",
        "total_orders",
        F.coalesce(F.col("unique_customers"), zero).alias("unique_customers"),
        F.coalesce(F.col("unique_products"), zero).alias("unique_products"),
        round_half_up("revenue_dec", 2).alias("total_revenue"),
        round_half_up("avg_dec", 2).alias("avg_order_value"),
        round_half_up("avg_dec", 2).alias("mean_order_value"),
        "max_order_value",
        "min_order_value",
        round_half_up("stddev_raw", 2).alias("stddev_order_value"),
        round_half_up("variance_raw", 2).alias("variance_order_value"),
        round_half_up("skewness_raw", 4).alias("skewness_amount"),
        "approx_unique_cust",
        "first_product_seen",
        "last_product_seen",
        F.coalesce(F.transform("pairs", lambda p: p["product"]), empty).alias("product_catalogue"),
        F.coalesce(
            F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["product"], p["n"].cast("int")))), empty
        ).alias("all_orders_products"),
        round_half_up("distinct_dec", 2).alias("revenue_distinct_amounts"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("department").asc_nulls_first())


def revenue_reconciliation(feed: DataFrame, *, rsd: float = 0.05, deduplicated: bool = False) -> DataFrame:
    """One row: total revenue against distinct-amount revenue, with counts."""
    cur = current_orders(feed, ["customer_id", "amount"], deduplicated=deduplicated)
    return cur.agg(
        round_half_up(F.sum(money("amount")), 2).alias("total_rev"),
        round_half_up(F.sum_distinct(money("amount")), 2).alias("distinct_rev"),
        distinct_estimate("customer_id", rsd).alias("approx_custs"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def monthly_department_revenue(feed: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per calendar month and department."""
    typed = typed_current_orders(feed, ["department", "customer_id", "amount", "order_ts"]).where(
        F.col("order_ts").isNotNull()
    )
    return typed.groupBy(
        F.year("order_ts").alias("order_year"), F.month("order_ts").alias("order_month"), "department"
    ).agg(
        round_half_up(_money_total(), 2).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def approx_customers_by_department(feed: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct customers per department and month (exact for small groups)."""
    typed = typed_current_orders(feed, ["department", "customer_id", "order_ts"]).where(
        F.col("order_ts").isNotNull()
    )
    return typed.groupBy(
        "department", F.year("order_ts").alias("order_year"), F.month("order_ts").alias("order_month")
    ).agg(distinct_estimate("customer_id", rsd).alias("approx_customers"))


def weekly_revenue_by_next_sunday(feed: DataFrame) -> DataFrame:
    """Revenue and orders per week, labelled by the first Sunday after the order date."""
    typed = typed_current_orders(feed, ["amount", "order_ts"]).where(F.col("order_date").isNotNull())
    return typed.groupBy(next_sunday("order_date").alias("week_end")).agg(
        round_half_up(_money_total(), 2).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def order_hour_profile(feed: DataFrame) -> DataFrame:
    """Orders and revenue per weekday (1 = Sunday) and hour of the order time."""
    typed = typed_current_orders(feed, ["amount", "order_ts"]).where(F.col("order_ts").isNotNull())
    return typed.groupBy(
        F.dayofweek("order_date").alias("order_dow"), F.hour("order_ts").alias("order_hour")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(_money_total(), 2).alias("revenue"),
    )


# ---------------------------------------------------------------------------
# Rankings
# ---------------------------------------------------------------------------


def _entity_rankings(
    feed: DataFrame, entity: str, label: str, deduplicated: bool = False, ranking: Callable[..., DataFrame] = neighbour_rankings
) -> DataFrame:
    cur = current_orders(feed, ["department", entity, "amount"], deduplicated=deduplicated)
    per_entity = cur.groupBy("department", entity).agg(
        F.round(_money_total(), 2).alias("revenue_dec"),
        F.count(F.lit(1)).alias(f"{label}_orders"),
    )
    ranked = ranking(
        per_entity,
        "department",
        entity,
        "revenue_dec",
        prev_col="prev_dec",
        next_col="next_dec",
        gap_col="gap_dec",
    )
    return ranked.select(
        "department",
        entity,
        F.col("revenue_dec").cast("double").alias(f"{label}_revenue"),
        f"{label}_orders",
        F.col("row_number").cast("int").alias("row_number"),
        F.col("rank").cast("int").alias("rank"),
        F.col("dense_rank").cast("int").alias("dense_rank"),
        F.col("prev_dec").cast("double").alias(f"prev_{label}_rev"),
        F.col("next_dec").cast("double").alias(f"next_{label}_rev"),
        F.col("gap_dec").cast("double").alias("rev_gap_to_leader"),
    )


def rep_rankings(feed: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Sales reps ranked by revenue within each department."""
    return _entity_rankings(feed, "rep_name", "rep", deduplicated)


def product_rankings(feed: DataFrame) -> DataFrame:
    """Products ranked by revenue within each department, which may hold any share of all products."""
    return _entity_rankings(feed, "product", "product", ranking=ranged_neighbour_rankings)


def top_products_with_ties(feed: DataFrame, k: int = 2) -> DataFrame:
    """Per department, the products holding the k highest distinct revenues."""
    cur = current_orders(feed, ["department", "product", "amount"])
    per_product = (
        cur.where(F.col("product").isNotNull())
        .groupBy("department", "product")
        .agg(round_half_up(_money_total(), 2).alias("product_revenue"))
        .where(F.col("product_revenue").isNotNull())
    )
    return top_k_with_ties(per_product, "product_revenue", k, partition_by="department", rank_col="product_rank")


def top_customers_with_ties(feed: DataFrame, k: int = 10) -> DataFrame:
    """The customers holding the k highest distinct total revenues."""
    cur = current_orders(feed, ["customer_id", "amount"])
    per_customer = (
        cur.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            round_half_up(_money_total(), 2).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
        )
        .where(F.col("revenue").isNotNull())
    )
    return top_k_with_ties(per_customer, "revenue", k, rank_col="customer_rank")


def customer_order_span(feed: DataFrame) -> DataFrame:
    """Per customer: first and last order time and product, order count, revenue.

    A customer holding a large share of the feed is no problem: min/max and
    min_by/max_by aggregate partially on the map side.
    """
    cur = with_parsed_times(
        current_orders(feed, ["customer_id", "product", "amount", "order_ts"])
    ).where(F.col("customer_id").isNotNull())
    key = F.when(F.col("order_ts").isNotNull(), F.struct("order_ts", "order_id"))
    return cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(_money_total(), 2).alias("revenue"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.min_by("product", key).alias("first_product"),
        F.max_by("product", key).alias("last_product"),
    )


# ---------------------------------------------------------------------------
# Daily trends
# ---------------------------------------------------------------------------


def _daily_revenue(feed: DataFrame, keys: list[str], deduplicated: bool = False) -> DataFrame:
    typed = typed_current_orders(feed, [*keys, "amount", "order_ts"], deduplicated=deduplicated).where(F.col("order_date").isNotNull())
    return typed.groupBy(*keys, "order_date").agg(F.round(_money_total(), 2).alias("daily_dec"))


def daily_revenue_trend(feed: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Daily revenue, running total and change from the previous day with orders.

    The running window covers one row per date, so it stays small.
    """
    trend = running_trend(
        _daily_revenue(feed, [], deduplicated), "order_date", "daily_dec", prev_col="prev_dec", change_col="change_dec"
    )
    return trend.select(
        "order_date",
        F.col("daily_dec").cast("double").alias("daily_revenue"),
        round_half_up("running_total", 2).alias("running_total"),
        F.col("prev_dec").cast("double").alias("prev_day_revenue"),
        round_half_up("change_dec", 2).alias("wow_change"),
    ).orderBy("order_date")


def department_daily_trend(feed: DataFrame) -> DataFrame:
    """The daily revenue trend computed separately within each department."""
    trend = running_trend(
        _daily_revenue(feed, ["department"]),
        "order_date",
        "daily_dec",
        partition_by=["department"],
        prev_col="prev_dec",
        change_col="change_dec",
    )
    return trend.select(
        "department",
        "order_date",
        F.col("daily_dec").cast("double").alias("daily_revenue"),
        round_half_up("running_total", 2).alias("running_total"),
        F.col("prev_dec").cast("double").alias("prev_day_revenue"),
        round_half_up("change_dec", 2).alias("day_change"),
    )


# ---------------------------------------------------------------------------
# Run audit
# ---------------------------------------------------------------------------


def audit_columns(as_of: dt.datetime) -> dict[str, Column]:
    """Run metadata columns, all derived from the one run clock ``as_of``.

    The clock is passed as text and cast to TIMESTAMP_NTZ, so neither the
    Python process's zone nor the session zone shifts it.
    """
    ts = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    day = F.to_date(ts)
    return {
        "pipeline_run_date": day,
        "pipeline_run_ts": ts,
        "run_ts_fmt": wallclock_text(ts),
        "dow": F.dayofweek(day),
        "dom": F.dayofmonth(day),
        "doy": F.dayofyear(day),
        "run_hour": F.hour(ts),
        "run_minute": F.minute(ts),
        "run_second": F.second(ts),
    }


def latest_feed_time(feed: DataFrame) -> dt.datetime | None:
    """Newest ``feed_ts`` of the feed (one scalar)."""
    latest = feed.agg(F.max("feed_ts").alias("latest")).first()
    return latest["latest"] if latest else None


def run_clock() -> dt.datetime:
    """The time of the run, in UTC; read once per run."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stamp_run_audit(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stamp run metadata from one run clock onto every row of ``df``."""
    return df.withColumns(audit_columns(as_of))


def order_count_audit(feed: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row: distinct orders of the feed, stamped with the run clock.

    ``as_of`` defaults to the time of the run.
    """
    as_of = as_of or run_clock()
    counted = feed.agg(F.count_distinct("order_id").alias("total_orders"))
    return stamp_run_audit(counted, as_of)


# ---------------------------------------------------------------------------
# Entry points over a data folder
# ---------------------------------------------------------------------------


def enrich_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_orders(read_feed(spark, data_dir))


def shipment_sla_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipment_sla(read_feed(spark, data_dir))


def sla_breaches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_breaches(read_feed(spark, data_dir))


def department_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures over current orders that are written once, as the four branches would each look for them anew."""
    current = written(current_orders(read_feed(spark, data_dir), KPI_COLUMNS), "current-orders")
    return department_kpis(current, deduplicated=True)


def department_product_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_product_orders(read_feed(spark, data_dir))


def rep_rankings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep_rankings(read_feed(spark, data_dir))


def product_rankings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_rankings(read_feed(spark, data_dir))


def daily_revenue_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue_trend(read_feed(spark, data_dir))


def revenue_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_reconciliation(read_feed(spark, data_dir))


def stamp_run_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir)
    return order_count_audit(feed, latest_feed_time(feed))


def orders_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_quarantine(read_feed(spark, data_dir))


def first_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_orders(read_feed(spark, data_dir))


def sla_breach_rate_by_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_breach_rate_by_department(read_feed(spark, data_dir))


def department_daily_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_daily_trend(read_feed(spark, data_dir))


def monthly_department_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_department_revenue(read_feed(spark, data_dir))


def top_products_with_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_with_ties(read_feed(spark, data_dir))


def top_customers_with_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_with_ties(read_feed(spark, data_dir))


def customer_order_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_span(read_feed(spark, data_dir))


def approx_customers_by_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_customers_by_department(read_feed(spark, data_dir))


def weekly_revenue_by_next_sunday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_revenue_by_next_sunday(read_feed(spark, data_dir))


def order_hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_hour_profile(read_feed(spark, data_dir))

