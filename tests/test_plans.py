"""Physical plans: JVM-only execution, column pruning and filter pushdown."""

from __future__ import annotations

import os
import re

import pytest

from tabulon.plans import cases, clubs, orders, people, transactions, words

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

# Columns each order report needs from the feed; the scan must read no others.
ORDER_COLUMNS = {
    orders.enrich_orders_job: {"order_id", "order_ts", "ship_ts", "delivered_ts", "feed_ts"},
    orders.daily_revenue_trend_job: {"order_id", "amount", "order_ts", "feed_ts"},
    orders.rep_rankings_job: {"order_id", "department", "rep_name", "amount", "feed_ts"},
    orders.top_customers_with_ties_job: {"order_id", "customer_id", "amount", "feed_ts"},
    orders.order_hour_profile_job: {"order_id", "amount", "order_ts", "feed_ts"},
}

ALL_JOBS = [
    *ORDER_COLUMNS,
    orders.department_kpis_job,
    orders.customer_order_span_job,
    cases.case_rank_all_job,
    cases.top_case_locations_job,
    words.total_words_job,
    words.top_words_with_ties_job,
    transactions.category_revenue_job,
    people.people_missing_values_job,
    clubs.clubs_player_sets_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda j: j.__name__)
def test_runs_in_the_jvm(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", list(ORDER_COLUMNS), ids=lambda j: j.__name__)
def test_scan_reads_only_needed_columns(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    df._jdf.queryExecution().executedPlan()
    plan = df._jdf.queryExecution().simpleString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read <= ORDER_COLUMNS[job], read - ORDER_COLUMNS[job]


def test_province_filter_reaches_the_scan(spark, data_root):
    df = cases.province_hotspots_job(spark, os.path.join(data_root, "sf0.001"))
    assert "EqualTo(province,Valdren)" in _plan(df)


def test_first_orders_take_a_top_n_not_a_full_sort(spark, data_root):
    from tabulon.plans import orders as order_plans

    plan = _plan(order_plans.first_orders_job(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job", [orders.top_customers_with_ties_job, orders.top_products_with_ties_job, words.top_words_with_ties_job],
    ids=lambda j: j.__name__,
)
def test_top_k_limits_rows_before_the_shuffle(spark, data_root, job):
    assert "WindowGroupLimit" in _plan(job(spark, os.path.join(data_root, "sf0.001")))


def test_kpis_need_no_expand(spark, data_root):
    assert "Expand" not in _plan(orders.department_kpis_job(spark, os.path.join(data_root, "sf0.001")))


def test_global_word_order_is_range_partitioned(spark, data_root):
    assert "rangepartitioning" in _plan(words.words_by_frequency_job(spark, os.path.join(data_root, "sf0.001")))
