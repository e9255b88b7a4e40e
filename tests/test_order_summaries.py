"""Stored daily summaries: value percentiles and refreshed revenue."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabulon.plans import order_summaries, orders, result_sql
from tests.oracle import assert_matches

START = dt.datetime(2024, 5, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_days_match_result_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches(order_summaries.restated_days_job(spark, data_dir), data_dir, result_sql("restated_days"))


@pytest.mark.parametrize("days", [(None, None), ("2024-03-01", "2024-03-03"), ("2024-06-10", "2024-09-30")])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_half_a_percent(spark, data_root, folder, days):
    feed = orders.read_feed(spark, os.path.join(data_root, folder))
    first, last = (d and dt.date.fromisoformat(d) for d in days)
    amounts = {}
    for r in orders.typed_current_orders(feed, ["department", "amount", "order_ts"]).collect():
        if r.amount is not None and r.order_date is not None and (first is None or first <= r.order_date <= last):
            amounts.setdefault(r.department, []).append(r.amount)
    found = {r.department: r for r in order_summaries.value_percentiles(order_summaries.value_summaries(feed), first, last).collect()}
    assert {d: r.orders for d, r in found.items()} == {d: len(a) for d, a in amounts.items()}
    for department, row in found.items():
        own = amounts[department]
        values = [row[name] for name in order_summaries.SHARES]
        assert values == sorted(values) and set(values) <= set(own)
        for value, share in zip(values, order_summaries.SHARES.values(), strict=True):
            assert sum(a < value for a in own) <= (share + 0.005) * len(own)
            assert sum(a <= value for a in own) >= (share - 0.005) * len(own)


def test_a_refresh_rewrites_only_touched_days(spark, tmp_path):
    # Made-up orders: number, amount, order date and hour of arrival.
    early = [(1, 5.0, "2024-05-01", 0), (2, 1.0, "2024-05-02", 0), (3, 2.0, "2024-05-03", 0)]
    late = [(2, 1.0, "2024-05-04", 9), (4, None, "2024-05-05", 9), (3, 2.0, "2024-05-03", 9)]
    rows = [(i, "C", None, "Garden", "p", a, f"{d} 10:00:00", None, None, START + dt.timedelta(hours=h)) for i, a, d, h in early + late]
    feed = spark.createDataFrame(rows, orders.FEED_SCHEMA)
    until, folder = START + dt.timedelta(hours=1), tmp_path / "days"
    order_summaries.write_daily_revenue(feed.where(F.col("feed_ts") < until), str(folder))
    files = lambda: {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet") if "2024-05-01" in str(p)}
    untouched = files()
    order_summaries.refresh_daily_revenue(feed, until, str(folder))
    found = {r.order_date.day: tuple(r)[1:] for r in order_summaries.read_restated_days(spark, str(folder)).collect()}
    assert found == {
        1: (1, 5.0, 1, 5.0, False), 3: (1, 2.0, 1, 2.0, False), 4: (1, 1.0, 0, None, True), 5: (1, None, 0, None, True)
    }
    order_summaries.refresh_daily_revenue(feed, until, str(folder))
    again = {r.order_date.day: (r.orders, r.daily_revenue) for r in order_summaries.read_restated_days(spark, str(folder)).collect()}
    assert again == {day: row[:2] for day, row in found.items()} and files() == untouched
