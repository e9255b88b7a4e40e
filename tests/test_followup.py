"""Overdue orders, customer retention and nested club records."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tabulon.plans import clubs, followup, orders, result_sql
from tests.oracle import assert_matches

JOBS = {
    "overdue_orders": followup.overdue_orders_job,
    "customer_retention": followup.customer_retention_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_result_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_matches(JOBS[name](spark, data_dir), data_dir, result_sql(name))


def test_overdue_limits(spark):
    """Exactly 2 or 7 days is in time; unreadable text still counts as delivered."""
    late = [("2024-03-01", None, None), ("2024-03-08", None, None), ("2024-03-09", None, None)]
    late += [("2024-03-04", "2024-03-05 08:00:00", None), ("2024-03-03", "x", None), ("2024-03-01", None, "soon")]
    rows = [
        (i, "C", "Ann", "D", "p", 1.0, f"{day} 08:00:00", ship, done, dt.datetime(2024, 3, 11))
        for i, (day, ship, done) in enumerate(late)
    ]
    found = followup.overdue_orders(spark.createDataFrame(rows, orders.FEED_SCHEMA)).collect()
    assert {r.order_id: r.days_open for r in found} == {0: 10, 1: 3, 4: 8}


def test_nested_clubs(spark):
    flat = spark.createDataFrame(
        [(1, 2, None, 0, "A", 3), (2, None, None, None, None, None)],
        "club_id long, UCL int, Premier int, Europa int, clubs_name string, position_this_season int",
    )
    players = spark.createDataFrame([(1, 1, None), (1, 0, "z"), (1, 2, "z")], "club_id long, pos int, player string")
    found = {r.club_id: r for r in clubs.nest_clubs(flat, players).collect()}
    assert tuple(found[1].trophies_won) == (2, None, 0) and found[1].players_famous == ["z", None, "z"]
    assert tuple(found[2].trophies_won) == (None, None, None) and found[2].players_famous == []
