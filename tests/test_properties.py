"""Properties that must hold on any input (generated with hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabulon.plans import orders, words

FEED_SCHEMA = orders.FEED_SCHEMA
T0 = dt.datetime(2024, 1, 1)

order_rows = st.lists(
    st.tuples(
        st.integers(1, 40),  # order id: small, so versions collide
        st.sampled_from(["C1", "C2", "C3", None]),
        st.sampled_from(["Toys", "toys", "Toys ", None]),
        st.one_of(st.none(), st.integers(-500, 100000).map(lambda c: c / 100)),
        st.one_of(st.none(), st.just(""), st.datetimes(dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31)).map(
            lambda d: d.strftime("%Y-%m-%d %H:%M:%S"))),
        st.integers(0, 5),  # feed version
    ),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _feed(spark, rows):
    data = []
    for oid, cust, dept, amount, ts, version in rows:
        # identical (order, version) pairs must be identical rows
        data.append((oid, cust, "Rep", dept, "Kite", amount, ts, None, None, T0 + dt.timedelta(days=version)))
    by_key = {(r[0], r[9]): r for r in data}
    return spark.createDataFrame(list(by_key.values()) + list(by_key.values())[:3], FEED_SCHEMA)


@SETTINGS
@given(rows=order_rows)
def test_revenue_totals_agree(spark, rows):
    feed = _feed(spark, rows)
    total = orders.revenue_reconciliation(feed).first()["total_rev"]
    kpis = orders.department_kpis(feed).collect()
    by_dept = [r["total_revenue"] for r in kpis if r["total_revenue"] is not None]
    assert (total is None and not by_dept) or round(sum(by_dept), 2) == total
    trend = orders.daily_revenue_trend(feed).collect()
    dated = [r["daily_revenue"] for r in trend if r["daily_revenue"] is not None]
    if trend and dated:
        assert trend[-1]["running_total"] == round(sum(dated), 2)
    assert sum(r["total_orders"] for r in kpis) == feed.select("order_id").distinct().count()


@SETTINGS
@given(rows=order_rows, parts=st.integers(1, 7))
def test_results_survive_repartitioning(spark, rows, parts):
    feed = _feed(spark, rows)
    shuffled = feed.repartition(parts)
    for report in (orders.rep_rankings, orders.department_daily_trend, orders.customer_order_span):
        a = sorted(map(tuple, report(feed).drop("row_number").collect()), key=repr)
        b = sorted(map(tuple, report(shuffled).drop("row_number").collect()), key=repr)
        assert a == b


@SETTINGS
@given(lines=st.lists(st.text(alphabet=st.sampled_from(list("ab \tÄ!")), max_size=12), min_size=1, max_size=30))
def test_word_counts_sum_to_tokens(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    counts = {r["word"]: r["count"] for r in words.word_count(df).collect()}
    expected = {}
    for line in lines:
        for token in line.split(" "):
            expected[token] = expected.get(token, 0) + 1
    assert counts == expected
    totals = words.total_words(df).first()
    assert totals["total_words"] == sum(expected.values()) and totals["lines"] == len(lines)
