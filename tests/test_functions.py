"""Column functions and small-table edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulon.functions.numbers import decimal_text, int_text, round_half_up
from tabulon.functions.text import split_tokens
from tabulon.functions.timestamps import next_sunday, parse_wallclock, wallclock_text
from tabulon.plans import cases, clubs, people, transactions, words


def test_tokens_keep_empties_tabs_and_case(spark):
    lines = spark.createDataFrame(
        [(1, "a  b "), (2, ""), (3, "Tab\there x"), (4, " Venmi venmi! smörgås")], "line_id bigint, value string"
    )
    got = {r["line_id"]: r["t"] for r in lines.select("line_id", split_tokens("value").alias("t")).collect()}
    assert got == {1: ["a", "", "b", ""], 2: [""], 3: ["Tab\there", "x"], 4: ["", "Venmi", "venmi!", "smörgås"]}
    counts = {r["word"]: r["count"] for r in words.word_count(lines).collect()}
    assert counts[""] == 4 and counts["Venmi"] == 1 and counts["venmi!"] == 1
    totals = words.total_words(lines).first()
    assert (totals["total_words"], totals["lines"]) == (11, 4)
    assert [r["word"] for r in words.filter_words_containing(lines, "ven").collect()] == ["venmi!"]


def test_wallclock_parsing_is_strict(spark):
    texts = ["2024-03-05 08:15:00", "2024/03/05 08:15:00", "2024-03-05 08:15:00.250", "", None,
             "2024-02-30 00:00:00", "2024-03-05 24:00:00", " 2024-03-05 08:15:00", "2024-03-05T08:15:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["t"] for r in df.select(parse_wallclock("s").alias("t")).collect()]
    assert got[0] is not None and all(v is None for v in got[1:])
    row = df.limit(1).select(wallclock_text(parse_wallclock("s")).alias("txt"),
                             next_sunday(parse_wallclock("s")).alias("sun")).first()
    assert row["txt"] == "2024-03-05 08:15:00" and str(row["sun"]) == "2024-03-10"


def test_number_text_shapes(spark):
    df = spark.createDataFrame([(" 42 ",), ("-7",), ("n/a",), ("",), (None,), ("2147483648",), ("+3",), ("1.5",)], "s string")
    got = [r["v"] for r in df.select(int_text("s").alias("v")).collect()]
    assert got == [42, -7, None, None, None, None, None, None]
    prices = spark.createDataFrame([("12.50",), ("$12.50",), ("12.3.4",), ("N/A",), (".5",), ("7",)], "s string")
    assert [r["v"] for r in prices.select(decimal_text("s").alias("v")).collect()] == [12.5, None, None, None, 0.5, 7.0]
    halves = spark.createDataFrame([(1.005,), (-2.675,), (0.125,)], "x double")
    assert [r["r"] for r in halves.select(round_half_up("x", 2).alias("r")).collect()] == [1.01, -2.68, 0.13]


def test_transaction_lines_short_extra_and_bad(spark):
    # Sales of an imaginary garden shop, made up for the test.
    lines = {
        11: "90000000417,58,330,Watering can,Tools,18.25,4",
        12: " 902 , 61 ,331, Seed tray ,Sowing, 2.4 ,10",
        13: "903,58,332,Twine",
        14: "904,77,333,Rake, long handle,Tools,31,1",
        15: "905,61,334,Compost,Soil,7 EUR,3",
        16: "906,77,335,Trowel,tools,9.75,",
        17: "907,77,335,Trowel,Tools,9.75,2",
    }
    records = spark.createDataFrame(list(lines.items()), "line_no bigint, value string")
    rejects = {r["line_no"]: r["reason"] for r in transactions.transaction_rejects(records).collect()}
    assert rejects == {13: "field_count", 14: "field_count", 15: "bad_number", 16: "bad_number"}
    typed = {r["line_no"]: r for r in transactions.typed_transactions(records).collect()}
    assert sorted(typed) == [11, 12, 17]
    assert typed[11]["transaction_id"] == 90000000417 and typed[12]["product_name"] == " Seed tray "
    assert {r["line_no"] for r in transactions.filter_category(records, "Tools").collect()} == {11, 17}
    assert {r["line_no"] for r in transactions.filter_quantity(records, 3).collect()} == {11, 12}
    revenue = {r["category"]: r["revenue"] for r in transactions.category_revenue(records).collect()}
    assert revenue == {"Tools": 92.5, "Sowing": 24.0}


def test_cases_keep_dash_cities_and_padded_counts(spark):
    # Made-up case reports for the test.
    rows = [
        (1, "P", "-", True, "a’b", " 8 ", "-", "-"),
        (2, "P", "-", False, "x", "n/a", "37.5", "127.0"),
        (3, "P", "from other city", False, "x", "", "1.0", "-"),
        (4, "Q", "-", False, "x", "9", None, "2.0"),
    ]
    df = spark.createDataFrame(rows, "case_id bigint, province string, city string, `group` boolean, "
                                     "infection_case string, confirmed string, latitude string, longitude string")
    totals = {(r["province"], r["city"]): r["TotalConfirmed"] for r in cases.case_totals(df).collect()}
    assert totals == {("P", "-"): 8, ("P", "from other city"): None, ("Q", "-"): 9}
    top = {(r["province"], r["city"]): r["case_rank"] for r in cases.top_case_locations(df, k=3).collect()}
    assert top == {("Q", "-"): 1, ("P", "-"): 2, ("P", "from other city"): 3}
    geo = {r["case_id"]: r["has_coordinates"] for r in cases.case_coordinates_typed(df).collect()}
    assert geo == {1: False, 2: True, 3: False, 4: False}
    assert cases.cases_without_geo(df).columns == ["province", "city", "group", "infection_source", "confirmed"]


def test_clubs_with_null_struct_and_lists(spark):
    # Made-up club records for the test.
    rows = [
        (1, (1, None, 3), ["A", None, "B"], "Reds", 2),
        (2, None, [], "Reds", 5),
        (3, (2, 2, 2), None, "Blues", None),
        (4, (0, 1, 0), ["B", "A", "A"], "Reds", 1),
    ]
    df = spark.createDataFrame(rows, "club_id bigint, trophies_won struct<UCL:int,Premier:int,Europa:int>, "
                                     "players_famous array<string>, clubs_name string, position_this_season int")
    flat = {r["club_id"]: (r["ucl"], r["premier"], r["players"]) for r in clubs.clubs_flatten(df).collect()}
    assert flat == {1: (1, None, 3), 2: (None, None, 0), 3: (2, 2, None), 4: (0, 1, 3)}
    sets = {r["clubs_name"]: (r["player_set"], r["player_list"]) for r in clubs.clubs_player_sets(df).collect()}
    assert sets == {"Reds": (["A", "B"], ["A", "A", "A", "B", "B"]), "Blues": ([], [])}
    totals = {r["clubs_name"]: (r["clubs"], r["total_premier"], r["best_position"]) for r in clubs.clubs_trophy_totals(df).collect()}
    assert totals == {"Reds": (3, 1, 1), "Blues": (1, 2, None)}
    exploded = sorted((r["club_id"], r["pos"], r["player"]) for r in clubs.clubs_players_exploded(df).collect())
    assert exploded[:3] == [(1, 0, "A"), (1, 1, None), (1, 2, "B")] and len(exploded) == 6


def test_people_missing_values_and_stats(spark):
    # The crew of an imaginary lighthouse, made up for the test.
    crew = [
        (70, "Oda ", None, "Brekke", "", "F", 5200),
        (71, "Tjorven", "", "", "80411", "F", -1),
        (72, "Halvard", "", "Lund", "80412", None, -1),
        (73, "Signe", "", "Vik", None, "F", 6800),
        (74, "Per", "Olai", "Vik", "80413", "", 6100),
    ]
    df = spark.createDataFrame(crew, "person_id bigint, firstname string, middlename string, lastname string, "
                                     "dob string, gender string, salary bigint")
    missing = {r["column_name"]: (r["null_count"], r["empty_count"], r["minus_one_count"]) for r in people.people_missing_values(df).collect()}
    assert missing["middlename"] == (1, 3, 0) and missing["salary"] == (0, 0, 2) and missing["gender"] == (1, 1, 0)
    stats = {r["gender"]: r for r in people.people_salary_stats(df).collect()}
    assert (stats["F"]["persons"], stats["F"]["known"], stats["F"]["avg_salary"]) == (3, 2, 6000.0)
    assert stats[""]["stddev_salary"] is None and stats[None]["known"] == 0 and stats[None]["avg_salary"] is None
    bound = people.people_apply_schema(df)
    assert bound.columns == ["person_id", "firstname", "middlename", "lastname", "id", "gender", "salary"]
    assert dict(bound.dtypes)["salary"] == "int"
    nested = people.people_nested(df).where(F.col("person_id") == 70).first()
    assert nested["name"]["firstname"] == "Oda " and nested["name"]["middlename"] is None


def test_ranks_in_ranges_equal_those_in_one_window(spark):
    """One group holds nearly all rows, ties and nulls span several ranges, and one group has no name."""
    from tabulon.operators.ranking import neighbour_rankings, ranged_neighbour_rankings

    rows = [("big", f"e{i}", None if i % 5 == 0 else 7 if i % 2 else i % 40) for i in range(1500)]
    rows += [("small", "a", 3), ("small", "b", 3), ("none", "a", None), (None, "a", 1), (None, None, 2)]
    df = spark.createDataFrame(rows, "g string, e string, v int")
    names = {"prev_col": "before", "next_col": "after"}
    want = neighbour_rankings(df, "g", "e", "v", **names)
    got = ranged_neighbour_rankings(df, "g", "e", "v", **names)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert ranged_neighbour_rankings(df.limit(0), "g", "e", "v", **names).count() == 0


def test_global_dense_rank_matches_a_single_window(spark):
    from pyspark.sql import Window

    from tabulon.operators.ranking import global_dense_rank

    rows = [(i, (i * 37) % 101 if i % 13 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = {r["id"]: r["rk"] for r in global_dense_rank(df, "v", "rk", partitions=7).collect()}
    w = Window.orderBy(F.col("v").desc_nulls_last())
    want = {r["id"]: r["rk"] for r in df.withColumn("rk", F.dense_rank().over(w)).collect()}
    assert got == want


def test_top_k_beyond_the_group_limit_threshold(spark):
    from pyspark.sql import Window

    from tabulon.operators.ranking import top_k_with_ties

    rows = [(i, (i * 7919) % 3001 if i % 17 else None) for i in range(9000)]
    df = spark.createDataFrame(rows, "id int, v int")
    w = Window.orderBy(F.col("v").desc_nulls_last())
    for k in (1500, 3001, 3002):
        want = {r["id"]: r["rk"] for r in df.withColumn("rk", F.dense_rank().over(w)).where(F.col("rk") <= k).collect()}
        got = {r["id"]: r["rk"] for r in top_k_with_ties(df, "v", k, rank_col="rk").collect()}
        assert got == want, k


def test_strict_typing_raises_on_bad_lines(spark):


    # Made-up transaction lines for the test.
    good = spark.createDataFrame([(1, "1,877,9120,Radio,Electronics,640.5,1")], "line_no bigint, value string")
    bad = spark.createDataFrame([(1, "1,877,9120,Radio,Electronics,640.5,1"), (2, "2,x")], "line_no bigint, value string")
    assert transactions.typed_transactions(good, strict=True).count() == 1
    with pytest.raises(transactions.InvalidRecordsError, match="line 2"):
        transactions.typed_transactions(bad, strict=True)


def test_case_reports_run_on_a_case_csv(spark, tmp_path):
    # A made-up case file for the test, with a padded header name, '-' cities
    # and coordinates, a non-ASCII apostrophe and a group flag.
    path = tmp_path / "cases.csv"
    path.write_text(
        "\n".join(
            [
                " case_id,province,city,group,infection_case,confirmed,latitude,longitude",
                "1,Norden,Hafen,TRUE,choir evening,912,53.5961,7.2054",
                "2,Norden,-,FALSE,met a patient,403,-,-",
                "3,Norden,Altstadt,TRUE,ward seven,77,53.5902,7.1987",
                "4,Suden,from other city,TRUE,night office,38,-,-",
                "5,Suden,Markt,FALSE,patient’s visit,5,48.5,9.0",
            ]
        )
        + "\n",
        encoding="utf-8",
    )
    df = cases.read_case_csv(spark, str(path))
    assert df.columns[0] == "case_id" and dict(df.dtypes)["confirmed"] == "int"
    top = {(r["province"], r["city"]): r["case_rank"] for r in cases.top_case_locations(df).collect()}
    assert top == {("Norden", "Hafen"): 1, ("Norden", "-"): 2}
    hot = {r["city"] for r in cases.province_hotspots(df, "Norden", 10).collect()}
    assert hot == {"Hafen", "-", "Altstadt"}
    assert cases.cases_without_geo(df).columns == ["province", "city", "group", "infection_source", "confirmed"]
    geo = {r["case_id"]: r["has_coordinates"] for r in cases.case_coordinates_typed(df).collect()}
    assert geo == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_file_entry_points(spark, tmp_path):
    from tabulon.plans import reports

    # Made-up text and case files for the test.
    text = tmp_path / "text.txt"
    text.write_text("to be or not to be\n\nbe  quick\n", encoding="utf-8")
    counts = {r["word"]: r["count"] for r in words.word_count_file(spark, str(text)).collect()}
    assert counts == {"to": 2, "be": 3, "or": 1, "not": 1, "": 2, "quick": 1}
    csv_path = tmp_path / "cases.csv"
    csv_path.write_text(
        " case_id,province,city,group,infection_case,confirmed,latitude,longitude\n"
        "1,Daegu,Nam-gu,TRUE,Church,40,35.8,128.5\n"
        "2,Daegu,-,FALSE,contact,7,-,-\n",
        encoding="utf-8",
    )
    out = tmp_path / "report"
    rows = reports.case_report_csv(spark, str(csv_path), str(out))
    assert rows.count() == 2 and "case_id" not in rows.columns
    hot = spark.read.parquet(str(out / "province_hotspots")).collect()
    assert hot == []  # the default province does not occur in this file
    totals = {r["city"]: r["TotalConfirmed"] for r in spark.read.parquet(str(out / "case_totals")).collect()}
    assert totals == {"Nam-gu": 40, "-": 7}


def test_csv_reader_options_pass_through(spark, tmp_path):
    # A made-up case file for the test.
    path = tmp_path / "c.csv"
    path.write_text("case_id,city,latitude\n1,-,-\n2,Jung-gu,37.5\n", encoding="utf-8")
    kept = {r["case_id"]: (r["city"], r["latitude"]) for r in cases.read_case_csv(spark, str(path)).collect()}
    assert kept == {1: ("-", "-"), 2: ("Jung-gu", "37.5")}
    missing = cases.read_case_csv(spark, str(path), nullValue="-")
    assert dict(missing.dtypes)["latitude"] == "double"
    assert {r["case_id"]: r["city"] for r in missing.collect()} == {1: None, 2: "Jung-gu"}


def test_exact_money_and_strict_text(spark):
    from tabulon.functions.numbers import money
    from tabulon.functions.sketches import distinct_estimate, lg_k_for
    from tabulon.functions.timestamps import parse_wallclock

    df = spark.createDataFrame([(0.005, "", "2024-03-01 08:15:00\n"), (0.005, "c", "2024-03-01 08:15:00")], "x double, c string, t string")
    row = df.agg(
        round_half_up(F.sum(money("x")), 2).alias("total"),
        distinct_estimate("c").alias("n"),
        F.count(parse_wallclock("t")).alias("parsed"),
    ).first()
    assert (row.total, row.n, row.parsed) == (0.01, 2, 1)
    with pytest.raises(ValueError):
        lg_k_for(0.0001)


def test_large_price_counts_and_lines_are_split_once(spark):
    # Made-up transaction lines for the test.
    lines = [(1, "1,8,9,Radio,Tools,5.00,1"), (2, "2,8,9,Vault,Tools,1000000000000000000000,1")]
    records = spark.createDataFrame(lines, "line_no bigint, value string")
    assert transactions.category_revenue(records).first()["revenue"] > 1e20
    plan = transactions.filter_quantity(records)._jdf.queryExecution().executedPlan().toString()
    assert "Filter" in plan and "split(" not in plan[: plan.index("Generate")]


def test_global_rank_without_exchange_reuse(spark):
    from tabulon.operators.ranking import global_dense_rank

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(50_000).select((F.col("id") * 7).alias("v"))
        ranked = global_dense_rank(df, "v")
        assert ranked.filter(F.col("rank") != 50_000 - F.col("v") / 7).isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_run_audit_of_an_empty_feed(spark):
    from tabulon.plans import orders

    feed = spark.createDataFrame([], "order_id bigint, feed_ts timestamp")
    row = orders.order_count_audit(feed).first()
    assert row.total_orders == 0 and row.pipeline_run_date is not None
