"""Whole batch jobs that read a data folder and publish their tables.

Each job writes its tables under an output folder (by default a fresh folder
under the session's shared work root) and returns its main table read back
from storage, so the returned rows are exactly what was published.

The sales job deduplicates the feed once and writes the current orders as a
table; every side report then reads that table (``deduplicated=True``), so
the expensive shuffle by ``order_id`` runs once and later stages start from
a short lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.plans import cases, orders, transactions, words
from tabulon.plans.formats import publish_reports
from tabulon.sources.files import read_format, write_format
from tabulon.sources.tables import read_table, table_path
from tabulon.sources.workdir import new_work_dir, written


SALES_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "rep_name",
    "department",
    "product",
    "amount",
    "order_ts",
    "ship_ts",
    "delivered_ts",
    "order_date",
    "days_to_ship",
    "days_to_deliver",
    "ship_sla_breach",
    "delivery_sla_breach",
)


def _publish(df: DataFrame, path: str) -> None:
    write_format(df, path, "parquet", "overwrite")


def sales_batch_report(
    spark: SparkSession, feed: DataFrame, out_dir: str, *, as_of: dt.datetime | None = None
) -> DataFrame:
    """The whole sales reporting job over a raw feed.

    Publishes, each stamped with the same run clock: the enriched current
    orders with SLA columns, the SLA breach report, department KPIs, rep
    rankings, the daily revenue trend, the reconciliation row and the audit
    row.  Returns the enriched orders (without audit columns) read back.
    """
    current = written(orders.current_orders(feed), "current-orders")
    if as_of is None:
        as_of = orders.latest_feed_time(current) or orders.run_clock()
    stamp = orders.audit_columns(as_of)

    typed = orders.typed_current_orders(current, deduplicated=True)
    enriched = orders.sla_columns(typed).select(*SALES_ORDER_COLUMNS)
    side_tables = {
        "orders": enriched,
        "sla_breaches": orders.sla_breaches(current, deduplicated=True),
        "department_kpis": orders.department_kpis(current, deduplicated=True),
        "rep_rankings": orders.rep_rankings(current, deduplicated=True),
        "daily_revenue_trend": orders.daily_revenue_trend(current, deduplicated=True),
        "revenue_reconciliation": orders.revenue_reconciliation(current, deduplicated=True),
        "run_audit": orders.order_count_audit(current, as_of),
    }
    for name, df in side_tables.items():
        stamped = df if name == "run_audit" else df.withColumns(stamp)
        _publish(stamped, f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/orders").select(*SALES_ORDER_COLUMNS)


def sales_batch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_batch_report(spark, orders.read_feed(spark, data_dir), new_work_dir(spark, "sales-report"))


def orders_ingest(spark: SparkSession, feed_path: str, out_dir: str) -> DataFrame:
    """Type the raw feed into valid current orders and a quarantine table.

    The feed is read with its declared schema.  A current order whose
    timestamp text is not exactly ``yyyy-MM-dd HH:mm:ss`` (or NULL for ship
    and delivery) goes unchanged to ``<out_dir>/quarantine`` with the first
    failing column; the rest go typed to ``<out_dir>/orders``.  Both tables
    are overwritten, so a rerun leaves the same tables.
    """
    feed = spark.read.schema(orders.FEED_SCHEMA).parquet(feed_path)
    current_path = f"{out_dir}/current_orders"
    _publish(orders.current_orders(feed), current_path)
    current = spark.read.parquet(current_path)
    _publish(orders.orders_quarantine(current, deduplicated=True), f"{out_dir}/quarantine")
    _publish(orders.valid_orders(current, deduplicated=True), f"{out_dir}/orders")
    return spark.read.parquet(f"{out_dir}/orders")


def orders_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_ingest(spark, table_path(data_dir, orders.FEED_TABLE), new_work_dir(spark, "orders-ingest"))


def case_report_batch(spark: SparkSession, raw_cases: DataFrame, out_dir: str) -> DataFrame:
    """The whole case analysis: publish the small view, totals, top locations and
    the default province's hotspots; return the geo-free rows read back."""
    side_tables = {
        "small_view": cases.case_small_view(raw_cases),
        "case_totals": cases.case_totals(raw_cases),
        "top_case_locations": cases.top_case_locations(raw_cases),
        "province_hotspots": cases.province_hotspots(raw_cases),
        "cases_without_geo": cases.cases_without_geo(raw_cases),
    }
    for name, df in side_tables.items():
        _publish(df, f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/cases_without_geo")


def case_report_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_report_batch(spark, cases.read_cases(spark, data_dir), new_work_dir(spark, "case-report"))


def case_report_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """The whole case analysis over a case file kept as CSV (header line, padded names allowed)."""
    return case_report_batch(spark, cases.read_case_csv(spark, csv_path), out_dir)


def transactions_ingest(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Type raw transaction lines; valid lines to ``transactions``, the rest to ``rejects``.

    Lines are parsed once into a written table, then split into the two
    outputs, so every line lands in exactly one of them.
    """
    parsed_path = f"{out_dir}/parsed"
    _publish(transactions.parse_records(records), parsed_path)
    parsed = spark.read.parquet(parsed_path)
    _publish(parsed.where(F.col("reason").isNotNull()).select("line_no", "value", "reason"), f"{out_dir}/rejects")
    _publish(parsed.where(F.col("reason").isNull()).select(*transactions.TYPED_COLUMNS), f"{out_dir}/transactions")
    return spark.read.parquet(f"{out_dir}/transactions")


def transactions_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_ingest(
        spark, transactions.read_records(spark, data_dir), new_work_dir(spark, "transactions-ingest")
    )


def word_count_to(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Count every token of the lines and write the counts; return them read back."""
    _publish(words.word_count(lines), f"{out_dir}/word_counts")
    return spark.read.parquet(f"{out_dir}/word_counts")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_to(spark, words.read_lines(spark, data_dir), new_work_dir(spark, "word-count"))


def publish_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the headline sales and case summaries as Parquet; list them."""
    current = written(orders.current_orders(orders.read_feed(spark, data_dir), orders.KPI_COLUMNS), "current-orders")
    raw_cases = read_table(spark, data_dir, cases.CASES_TABLE)
    tables = {
        "department_kpis": orders.department_kpis(current, deduplicated=True),
        "daily_revenue_trend": orders.daily_revenue_trend(current, deduplicated=True),
        "case_totals": cases.case_totals(raw_cases),
        "top_case_locations": cases.top_case_locations(raw_cases),
    }
    return publish_reports(spark, tables, new_work_dir(spark, "published"), fmt="parquet")


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back one published table."""
    return read_format(spark, path, fmt)
