"""Row numbers over groups that span several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabulon.operators.numbering import numbered_rows


def test_positions_equal_a_sort_of_each_group(spark):
    rows = [("big", i * 7919 % 1009) for i in range(1000)] + [("small", 5), ("alone", None), ("small", 4)]
    df = spark.createDataFrame(rows, "g string, x int").repartition(5)
    found = {(r.g, r.x): (r.position, r.group_size) for r in numbered_rows(df, F.col("x"), partition_by=["g"]).collect()}
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    assert found == {(g, x): (i, len(xs)) for g, xs in groups.items() for i, x in enumerate(sorted(xs, key=str if None in xs else None))}
    whole = numbered_rows(df.where("g = 'big'"), F.col("x").desc()).collect()
    assert [r.x for r in sorted(whole, key=lambda r: r.position)] == sorted((x for g, x in rows if g == "big"), reverse=True)
    assert numbered_rows(df.limit(0), F.col("x")).count() == 0
