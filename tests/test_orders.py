"""Order-feed reports against their DuckDB statements, plus edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tabulon.plans import feed_quality, orders, result_sql
from tests.oracle import assert_matches, duckdb_rows

JOBS = {
    "enrich_orders": orders.enrich_orders_job,
    "shipment_sla": orders.shipment_sla_job,
    "sla_breaches": orders.sla_breaches_job,
    "sla_breach_rate_by_department": orders.sla_breach_rate_by_department_job,
    "orders_quarantine": orders.orders_quarantine_job,
    "first_orders": orders.first_orders_job,
    "department_kpis": orders.department_kpis_job,
    "revenue_reconciliation": orders.revenue_reconciliation_job,
    "monthly_department_revenue": orders.monthly_department_revenue_job,
    "weekly_revenue_by_next_sunday": orders.weekly_revenue_by_next_sunday_job,
    "order_hour_profile": orders.order_hour_profile_job,
    "rep_rankings": orders.rep_rankings_job,
    "product_rankings": orders.product_rankings_job,
    "top_products_with_ties": orders.top_products_with_ties_job,
    "top_customers_with_ties": orders.top_customers_with_ties_job,
    "customer_order_span": orders.customer_order_span_job,
    "daily_revenue_trend": orders.daily_revenue_trend_job,
    "department_daily_trend": orders.department_daily_trend_job,
    "stamp_run_audit": orders.stamp_run_audit_job,
}

# Estimates are compared with the exact count separately.
ESTIMATES = {
    "department_kpis": ("approx_unique_cust",),
    "revenue_reconciliation": ("approx_custs",),
    "approx_customers_by_department": ("approx_customers",),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_estimates_within_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    df = orders.approx_customers_by_department_job(spark, data_dir)
    _, exact = duckdb_rows(data_dir, result_sql("approx_customers_by_department"))
    exact_by_key = {(r[0], r[1], r[2]): r[3] for r in exact}
    got = {(r[0], r[1], r[2]): r[3] for r in df.collect()}
    assert got.keys() == exact_by_key.keys()
    for key, n in exact_by_key.items():
        assert abs(got[key] - n) <= max(0.15 * n, 0), (key, got[key], n)


def _feed(spark, rows):
    # Order rows passed in by the tests below are made up for the tests.
    schema = (
        "order_id bigint, customer_id string, rep_name string, department string, product string, "
        "amount double, order_ts string, ship_ts string, delivered_ts string, feed_ts timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def test_sla_edges_and_versions(spark):
    rows = [
        # exactly 2 and 7 days: no breach
        (1, "C1", "Ann", "Toys", "Kite", 10.0, "2024-03-01 08:00:00", "2024-03-03 23:00:00", "2024-03-08 01:00:00", T0),
        # one day over on both
        (2, "C1", "Ann", "Toys", "Kite", 10.0, "2024-03-01 08:00:00", "2024-03-04 00:00:00", "2024-03-09 00:00:00", T0),
        # undelivered, late shipping
        (3, "C2", "Bob", "Toys", "Ball", 5.0, "2024-03-01 23:59:00", "2024-03-05 00:01:00", None, T0),
        # an early version replaced by a later one without breach
        (4, "C2", "Bob", "Toys", "Ball", 5.0, "2024-03-01 08:00:00", "2024-03-09 08:00:00", None, T0),
        (4, "C2", "Bob", "Toys", "Ball", 5.0, "2024-03-01 08:00:00", "2024-03-02 08:00:00", "2024-03-03 08:00:00",
         T0 + dt.timedelta(days=3)),
        # malformed order time: never a breach
        (5, "C3", "Cy", "Toys", "Ball", 5.0, "2024/03/01 08:00:00", "2024-03-09 08:00:00", None, T0),
    ]
    got = {r["order_id"]: r for r in orders.sla_breaches(_feed(spark, rows)).collect()}
    assert sorted(got) == [2, 3]
    assert got[2]["days_to_ship"] == 3 and got[2]["delivery_sla_breach"] is True
    assert got[3]["delivery_sla_breach"] is None and got[3]["days_to_ship"] == 4


def test_calendar_is_zone_free(spark):
    rows = [(1, "C1", "Ann", "Toys", "Kite", 1.0, "2024-03-10 02:30:00", None, None, T0),
            (2, "C1", "Ann", "Toys", "Kite", 1.0, "2024-12-30 23:59:59", None, None, T0),
            (3, "C1", "Ann", "Toys", "Kite", 1.0, "2024-02-29 00:00:00", None, None, T0),
            (4, "C1", "Ann", "Toys", "Kite", 1.0, "2024-02-30 00:00:00", None, None, T0)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r["order_id"]: r for r in orders.enrich_orders(_feed(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[1]["order_hour"] == 2 and got[1]["order_date_fmt"] == "Mar-10-2024" and got[1]["order_dow"] == 1
    assert got[2]["order_week"] == 1
    assert got[3]["order_dom"] == 29
    assert got[4]["order_ts"] is None and got[4]["order_year"] is None


def test_kpis_small_groups_and_half_cent(spark):
    rows = [
        (1, "C1", "Ann", "A", "x", 1.00, "2024-03-01 08:00:00", None, None, T0),
        (2, "C2", "Ann", "A", "y", 1.01, "2024-03-02 08:00:00", None, None, T0),
        (3, "C3", "Ann", "B", None, 7.0, "2024-03-02 08:00:00", None, None, T0),
        (4, "C3", "Ann", None, "z", None, "2024-03-02 08:00:00", None, None, T0),
    ]
    got = {r["department"]: r for r in orders.department_kpis(_feed(spark, rows)).collect()}
    a, b, n = got["A"], got["B"], got[None]
    assert a["avg_order_value"] == 1.01  # 1.005 rounds half up
    assert a["skewness_amount"] == 0.0 and a["stddev_order_value"] == 0.01
    assert b["stddev_order_value"] is None and b["product_catalogue"] == [] and b["unique_products"] == 0
    assert n["total_revenue"] is None and n["all_orders_products"] == ["z"]
    assert a["first_product_seen"] == "x" and a["last_product_seen"] == "y"


def test_trend_skips_missing_days(spark):
    rows = [
        (1, "C1", "Ann", "A", "x", 2.5, "2024-03-01 08:00:00", None, None, T0),
        (2, "C1", "Ann", "A", "x", 1.0, "2024-03-04 08:00:00", None, None, T0),
        (3, "C1", "Ann", "A", "x", 0.5, "2024-03-04 09:00:00", None, None, T0),
    ]
    got = orders.daily_revenue_trend(_feed(spark, rows)).collect()
    assert [r["daily_revenue"] for r in got] == [2.5, 1.5]
    assert got[1]["prev_day_revenue"] == 2.5 and got[1]["wow_change"] == -1.0 and got[1]["running_total"] == 4.0


def test_top_k_keeps_ties(spark):
    rows = [(i, f"C{i % 3}", "Ann", "A", f"p{i}", v, "2024-03-01 08:00:00", None, None, T0)
            for i, v in enumerate([5.0, 5.0, 4.0, 3.0, 3.0])]
    got = orders.top_products_with_ties(_feed(spark, rows), k=2).collect()
    assert sorted((r["product_revenue"], r["product_rank"]) for r in got) == [(4.0, 2), (5.0, 1), (5.0, 1)]


def test_kpi_plan_prunes_columns(spark, data_root):
    df = orders.department_kpis_job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "rep_name" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert df.where(F.col("total_orders") > 0).count() >= 1


def test_small_groups_estimate_exactly(spark):
    rows = [(i, f"C{i % 7}", "Ann", f"D{i % 5}", "p", 1.0, "2024-03-01 08:00:00", None, None, T0) for i in range(200)]
    got = orders.approx_customers_by_department(_feed(spark, rows)).collect()
    assert len(got) == 5 and all(r["approx_customers"] == 7 for r in got)


FEED_QUALITY = {
    "order_revisions": feed_quality.order_revisions_job,
    "department_spelling_variants": feed_quality.department_spelling_variants_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FEED_QUALITY))
def test_feed_quality_matches_result_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_matches(FEED_QUALITY[name](spark, data_dir), data_dir, result_sql(name))


def test_revisions_ignore_identical_resends(spark):
    rows = [
        (1, "C1", "Ann", "Toys", "Kite", 1.0, "2024-03-01 08:00:00", None, None, T0),
        (1, "C1", "Ann", "Toys", "Kite", 1.0, "2024-03-01 08:00:00", None, None, T0),
        (2, "C1", "Ann", "Toys", "Kite", 1.0, "2024-03-01 08:00:00", None, None, T0),
        (2, "C1", "Ann", "Toys", "Kite", 1.0, "2024-03-01 08:00:00", "2024-03-02 08:00:00", None, T0 + dt.timedelta(days=1)),
    ]
    got = feed_quality.order_revisions(_feed(spark, rows)).collect()
    assert [(r["order_id"], r["records"], r["versions"], r["changed_fields"]) for r in got] == [(2, 2, 2, ["ship_ts"])]


def test_product_orders_hold_the_order_lists(spark, data_root):
    feed = orders.read_feed(spark, os.path.join(data_root, "odd"))
    kpis = orders.department_kpis(feed).collect()
    listed = {(r["department"], p): r["all_orders_products"].count(p) for r in kpis for p in r["all_orders_products"]}
    found = orders.department_product_orders(feed).collect()
    assert listed and {(r["department"], r["product"]): r["orders"] for r in found} == listed
    revenues = [r["total_revenue"] for r in kpis if r["total_revenue"] is not None]
    assert revenues == sorted(revenues, reverse=True)


def test_run_audit_ignores_the_session_zone(spark):
    rows = [(1, "C1", "Ann", "Toys", "Kite", 1.0, "2024-03-01 08:00:00", None, None, dt.datetime(2024, 3, 10, 2, 30, 5))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        feed = _feed(spark, rows)
        row = orders.order_count_audit(feed, orders.latest_feed_time(feed)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["run_ts_fmt"] == "2024-03-10 02:30:05" and row["run_hour"] == 2 and row["dow"] == 1
    assert row["pipeline_run_ts"] == dt.datetime(2024, 3, 10, 2, 30, 5) and row["total_orders"] == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reps_in_several_departments(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches(feed_quality.reps_in_several_departments_job(spark, data_dir), data_dir,
                   result_sql("reps_in_several_departments"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_arrival_lag_against_brute_force(spark, data_root, folder):
    import re

    data_dir = os.path.join(data_root, folder)
    _, rows = duckdb_rows(data_dir, "SELECT department, order_ts, feed_ts FROM order_feed")
    lags = {}
    for dept, ts, feed_ts in rows:
        if ts is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]", ts):
            continue
        try:
            t = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        lags.setdefault(dept, []).append((feed_ts - t).total_seconds() / 3600)
    got = {r["department"]: r for r in feed_quality.feed_arrival_lag_job(spark, data_dir).collect()}
    assert got.keys() == lags.keys()
    for dept, values in lags.items():
        r = got[dept]
        values.sort()
        assert r["records"] == len(values) and abs(r["max_lag_hours"] - values[-1]) < 1e-9
        assert abs(r["avg_lag_hours"] - round(sum(values) / len(values), 2)) <= 0.011
        assert r["late_records"] == sum(v > 168 for v in values)
        p95 = values[min(len(values) - 1, int(0.95 * len(values)))]
        assert abs(r["p95_lag_hours"] - p95) <= 0.05 * max(abs(p95), 1.0) + 1.0


def test_empty_feed(spark):
    empty = _feed(spark, [])
    assert orders.department_kpis(empty).count() == 0
    row = orders.revenue_reconciliation(empty).first()
    assert (row["total_rev"], row["distinct_rev"], row["total_orders"]) == (None, None, 0)
    assert orders.daily_revenue_trend(empty).count() == 0


def test_midnight_month_ends_single_day_and_lone_rep(spark):
    rows = [
        # ordered two minutes before midnight, shipped two minutes after: one day
        (1, "C1", "Ann", "A", "x", 3.0, "2024-01-31 23:59:00", "2024-02-01 00:01:00", None, T0),
        (2, "C2", "Bob", "B", "y", 4.0, "2024-01-31 10:00:00", None, None, T0),
    ]
    feed = _feed(spark, rows)
    sla = {r["order_id"]: r for r in orders.shipment_sla(feed, as_of="2024-02-29").collect()}
    assert sla[1]["days_to_ship"] == 1 and sla[1]["ship_sla_breach"] is False
    assert sla[1]["months_since_order"] == 1.0  # both dates are month ends
    assert str(sla[1]["next_sunday"]) == "2024-02-04"
    trend = orders.daily_revenue_trend(feed).collect()
    assert len(trend) == 1 and trend[0]["prev_day_revenue"] is None and trend[0]["running_total"] == 7.0
    ranks = {r["department"]: r for r in orders.rep_rankings(feed).collect()}
    lone = ranks["B"]
    assert (lone["row_number"], lone["rank"], lone["dense_rank"], lone["rev_gap_to_leader"]) == (1, 1, 1, 0.0)
    assert lone["prev_rep_rev"] is None and lone["next_rep_rev"] is None
