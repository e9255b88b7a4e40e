"""Order history, companions, backlog, buying periods and the case map."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from itertools import permutations

import pytest

from tabulon.plans import baskets, cases, followup, order_history, orders, result_sql
from tests.oracle import assert_matches

JOBS = {
    "order_history": order_history.order_history_job,
    "product_companions": baskets.product_companions_job,
    "shipment_backlog": followup.shipment_backlog_job,
    "customer_buying_periods": followup.customer_buying_periods_job,
    "case_map": cases.case_map_job,
}
START = dt.datetime(2024, 5, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_result_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_matches(JOBS[name](spark, data_dir), data_dir, result_sql(name))


def feed_of(spark, rows):
    """Made-up feed records from (order_id, customer, product, amount, order_ts, ship_ts, hour of arrival)."""
    full = [(i, c, None, "Garden", p, a, o, s, None, START + dt.timedelta(hours=h)) for i, c, p, a, o, s, h in rows]
    return spark.createDataFrame(full, orders.FEED_SCHEMA)


def test_history_repeats_any_past_moment(spark):
    rows = [(i % 4, "C", "p", float(h), None, None, h) for h, i in enumerate([0, 1, 0, 2, 2, 1, 0, 3, 2])]
    feed = feed_of(spark, rows + rows[:5])
    history = order_history.order_history(feed).cache()
    for hour in range(-1, 10):
        moment = START + dt.timedelta(hours=hour)
        then = {r.order_id: r.amount for r in order_history.orders_as_of(history, moment).collect()}
        assert then == {i: a for i, _, _, a, _, _, h in rows if h <= hour}, hour
    current = sorted(map(tuple, order_history.orders_as_of(history, START + dt.timedelta(days=9)).collect()))
    assert current == sorted(map(tuple, orders.current_orders(feed).collect()))


def test_history_ignores_the_order_of_arrival(spark):
    rows = [(i % 3, "C", "p", float(h), None, None, h) for h, i in enumerate([0, 1, 0, 2, 2, 1, 0])]
    whole = sorted(map(tuple, order_history.order_history(feed_of(spark, rows)).collect()))
    late_first = order_history.order_history(feed_of(spark, rows[4:]))
    found = order_history.extend_history(late_first, feed_of(spark, rows[:5]))
    assert sorted(map(tuple, found.collect())) == whole


@pytest.mark.parametrize("part_size", [3, 64])
def test_companions_of_a_customer_who_bought_everything(spark, part_size):
    bought = [("all", f"p{i:02}") for i in range(40)] + [(f"c{i}", f"p{i * j % 40:02}") for i in range(12) for j in range(1, 4)]
    feed = feed_of(spark, [(n, c, p, None, None, None, 0) for n, (c, p) in enumerate(bought + bought[:9])])
    baskets_of = {}
    for customer, product in bought:
        baskets_of.setdefault(customer, set()).add(product)
    shared = Counter(pair for products in baskets_of.values() for pair in permutations(products, 2))
    found = baskets.product_companions(feed, 50, part_size=part_size).collect()
    assert {(r.product, r.companion): r.shared_buyers for r in found} == shared
    best = {r.product: r.companion for r in found if r.companion_rank == 1}
    for product in best:
        others = [(-n, b) for (a, b), n in shared.items() if a == product]
        assert best[product] == min(others)[1]


def test_backlog_adds_up_over_days_without_orders(spark):
    rows = [
        (1, "C", "p", 10.0, "2024-05-01 09:00:00", "2024-05-04 09:00:00", 0),
        (2, "C", "p", None, "2024-05-02 09:00:00", None, 0),
        (3, "C", "p", 2.5, "2024-05-02 09:00:00", "2024-04-01 09:00:00", 0),  # shipped before it was placed
        (4, "C", "p", 9.9, "2024-05-02 09:00:00", "soon", 0),
        (5, "C", "p", 9.9, "yesterday", None, 0),
    ]
    found = followup.shipment_backlog(feed_of(spark, rows)).orderBy("day").collect()
    assert [(r.day.day, r.placed, r.shipped, r.backlog, r.backlog_value) for r in found] == [
        (1, 1, 0, 1, 10.0), (2, 2, 1, 2, 10.0), (3, 0, 0, 2, 10.0), (4, 0, 1, 1, 0.0)
    ]
    assert followup.shipment_backlog(feed_of(spark, [])).count() == 0


def test_a_gap_of_thirty_days_continues_a_period(spark):
    days = ["2024-05-01", "2024-05-31", "2024-07-01", "2024-07-01"]
    feed = feed_of(spark, [(i, "C", "p", None, f"{d} 23:59:59", None, 0) for i, d in enumerate(days)])
    found = followup.customer_buying_periods(feed).orderBy("period_no").collect()
    assert [(r.period_no, str(r.first_day), str(r.last_day), r.orders, r.revenue) for r in found] == [
        (1, "2024-05-01", "2024-05-31", 2, None), (2, "2024-07-01", "2024-07-01", 2, None)
    ]


def test_map_cells_are_exact(spark):
    # Made-up places; the second value is the cell they must fall in.
    places = {"37.3": "37.3", " 37.399999 ": "37.3", "-0.05": "-0.1", "-0.1": "-0.1", "+.05": "0.0", "90": "90.0", "-0.1" + "0" * 30 + "1": "-0.2",
              "37.3" + "9" * 40: "37.3", "0000000000000000000000000012.": "12.0"}
    unusable = ["-", None, "", "90.0001", "1e1", "1 2", "."]
    rows = [(i, "P", "c", True, "x", "1", lat, "7.07") for i, lat in enumerate([*places, *unusable])]
    df = spark.createDataFrame(rows, "case_id bigint, province string, city string, `group` boolean, infection_case string, "
                                     "confirmed string, latitude string, longitude string")
    found = {(float(r.cell_lat), float(r.cell_lon)): r.clusters for r in cases.case_map(df).collect()}
    assert found == Counter((float(cell), 7.0) for cell in places.values())
