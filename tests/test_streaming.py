"""Streaming jobs: retractions, late and repeated records, and restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tabulon.operators.keyed_table import merge_into_keyed_table, read_keyed_table
from tabulon.plans.orders import FEED_SCHEMA
from tabulon.streaming.changes import read_daily_revenue, read_department_kpis, start_order_totals
from tabulon.streaming.orders import read_order_table, start_order_ingest
from tabulon.streaming.words import read_word_counts, start_word_count_stream

T = dt.datetime(2024, 3, 1, 12, 0, 0)


def _row(order_id, dept, customer, amount, order_ts, hours):
    # A made-up order record for the tests.
    return (order_id, customer, "Ann", dept, "Kite", amount, order_ts, None, None, T + dt.timedelta(hours=hours))


def _land(spark, rows, folder):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_totals_follow_the_latest_version(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    batches = [
        [_row(1, "Toys", "C1", 10.0, "2024-03-01 08:00:00", 0), _row(2, "Toys", "C2", 5.0, "2024-03-01 09:00:00", 0)],
        # order 1 moves to Books and to 2 March; order 2 is re-sent unchanged
        [_row(1, "Books", "C1", 12.5, "2024-03-02 08:00:00", 5), _row(2, "Toys", "C2", 5.0, "2024-03-01 09:00:00", 0)],
        # a late, older version of order 1 changes nothing; order 3 has no amount
        [_row(1, "Toys", "C1", 99.0, "2024-03-01 08:00:00", 1), _row(3, "Toys", "C2", None, "2024/03/03 10:00:00", 2)],
    ]
    for rows in batches:
        _land(spark, rows, landing)
        start_order_totals(spark, landing, out, ck).awaitTermination()
    depts = {r["department"]: (r["total_orders"], r["total_revenue"], r["unique_customers"])
             for r in read_department_kpis(spark, out).collect()}
    assert depts == {"Books": (1, 12.5, 1), "Toys": (2, 5.0, 1)}
    days = {str(r["order_date"]): (r["daily_revenue"], r["orders"]) for r in read_daily_revenue(spark, out).collect()}
    assert days == {"2024-03-01": (5.0, 1), "2024-03-02": (12.5, 1)}


def test_order_table_keeps_latest_across_restarts(spark, tmp_path):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "orders"), str(tmp_path / "ck")
    _land(spark, [_row(1, "Toys", "C1", 1.0, "2024-03-01 08:00:00", 3)], landing)
    start_order_ingest(spark, landing, table, ck).awaitTermination()
    _land(spark, [_row(1, "Toys", "C1", 2.0, "2024-03-01 08:00:00", 1), _row(2, "Toys", "C1", 3.0, None, 0)], landing)
    start_order_ingest(spark, landing, table, ck).awaitTermination()
    got = {r["order_id"]: r["amount"] for r in read_order_table(spark, table).collect()}
    assert got == {1: 1.0, 2: 3.0}


def test_keyed_table_replays_are_no_ops(spark, tmp_path):
    table = str(tmp_path / "t")
    a = spark.createDataFrame([_row(1, "Toys", "C1", 1.0, None, 0)], FEED_SCHEMA)
    b = spark.createDataFrame([_row(1, "Toys", "C1", 2.0, None, 5)], FEED_SCHEMA)
    for label, batch in [(0, b), (1, a), (0, b), (2, b)]:
        merge_into_keyed_table(batch, table, "order_id", "feed_ts", label)
    rows = read_keyed_table(spark, table, "order_id", "feed_ts").collect()
    assert [(r["order_id"], r["amount"]) for r in rows] == [(1, 2.0)]


def test_word_counts_survive_a_restart(spark, tmp_path):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "counts"), str(tmp_path / "ck")
    schema = "line_id bigint, value string"
    spark.createDataFrame([(1, "a b"), (2, "")], schema).write.mode("append").parquet(landing)
    start_word_count_stream(spark, landing, table, ck).awaitTermination()
    spark.createDataFrame([(3, "a  a")], schema).write.mode("append").parquet(landing)
    start_word_count_stream(spark, landing, table, ck).awaitTermination()
    got = {r["word"]: r["count"] for r in read_word_counts(spark, table).collect()}
    assert got == {"a": 3, "b": 1, "": 2}


def test_compacted_keyed_table_reads_the_same(spark, tmp_path):
    from tabulon.operators.keyed_table import compact_keyed_table

    table, compacted = str(tmp_path / "t"), str(tmp_path / "c")
    rows = [_row(i % 5, "Toys", "C1", float(i), None, i) for i in range(20)]
    for label in range(4):
        merge_into_keyed_table(
            spark.createDataFrame(rows[label * 5:(label + 1) * 5], FEED_SCHEMA), table, "order_id", "feed_ts", label
        )
    compact_keyed_table(spark, table, compacted, "order_id", "feed_ts")
    before = sorted(map(tuple, read_keyed_table(spark, table, "order_id", "feed_ts").collect()))
    after = sorted(map(tuple, read_keyed_table(spark, compacted, "order_id", "feed_ts").collect()))
    assert before == after and len(after) == 5


def test_compaction_in_place_survives_failures_and_replays(spark, tmp_path):
    from tabulon.operators import keyed_table

    table = str(tmp_path / "t")
    rows = [_row(i % 5, "Toys", "C1", float(i), None, i) for i in range(24)]
    part = lambda label: spark.createDataFrame(rows[label * 4:label * 4 + 4], FEED_SCHEMA)
    merge = lambda label, batch: merge_into_keyed_table(batch, table, "order_id", "feed_ts", label)
    read = lambda: sorted(map(tuple, read_keyed_table(spark, table, "order_id", "feed_ts").collect()))
    compact = lambda n: keyed_table.compact_in_place(spark, table, "order_id", "feed_ts", max_segments=n)
    for label in (0, 1, 2, 3):
        merge(label, part(label))
    before = read()
    assert not compact(4) and not keyed_table.replaced_segments(spark, table)
    # A failure between writing the new segment and noting what it replaces leaves both to readers.
    read_keyed_table(spark, table, "order_id", "feed_ts").write.parquet(f"{table}/segment=compact-unfinished")
    assert read() == before
    assert compact(3) and read() == before
    assert not compact(1) and len(keyed_table.replaced_segments(spark, table)) == 5
    merge(0, part(0))  # an old batch replayed
    assert read() == before
    merge(1, part(5))  # a known label with newer rows
    assert read() == sorted(map(tuple, keyed_table.latest_per_key(spark.createDataFrame(rows[:16] + rows[20:], FEED_SCHEMA), "order_id", "feed_ts").collect()))
    assert compact(1)
    merge(1, part(4))
    assert read() == sorted(map(tuple, keyed_table.latest_per_key(spark.createDataFrame(rows, FEED_SCHEMA), "order_id", "feed_ts").collect()))


@pytest.mark.parametrize("snapshot_every", [2, 3, 20])
def test_totals_equal_a_recount_after_every_batch(spark, tmp_path, snapshot_every):
    from tabulon.plans.orders import current_orders
    from tabulon.streaming.changes import apply_changes, read_customer_counts

    # Orders that move between two customers and three departments, some records late and some sent twice.
    dice = random.Random(7)
    rows = [
        _row(dice.randrange(6), dice.choice(["A", "B", None]), dice.choice(["C1", "C2", None]), float(i), f"2024-03-0{dice.randint(1, 3)} 08:00:00", dice.randrange(99))
        for i in range(35)
    ]
    rows = list({(r[0], r[-1]): r for r in rows}.values())
    out = str(tmp_path / "out")
    for batch_id in range(7):
        part = spark.createDataFrame(rows[batch_id * 4:batch_id * 4 + 6], FEED_SCHEMA)
        for _ in range(1 + (batch_id == 4)):  # one batch is repeated, as after a failure
            apply_changes(spark, part, batch_id, out, snapshot_every)
        orders = current_orders(spark.createDataFrame(rows[:batch_id * 4 + 6], FEED_SCHEMA)).collect()
        customers = {r.department: set() for r in orders}
        for r in orders:
            customers[r.department] |= {r.customer_id} - {None}
        found = {r.department: r.unique_customers for r in read_customer_counts(spark, out).collect()}
        assert found == {d: len(c) for d, c in customers.items()}, batch_id
        days = {str(r.order_date): (r.daily_revenue, r.orders) for r in read_daily_revenue(spark, out).collect()}
        by_day = {}
        for r in orders:
            by_day.setdefault(r.order_ts[:10], []).append(r.amount)
        assert days == {d: (sum(a), len(a)) for d, a in by_day.items()}, batch_id
