"""File-format jobs, batch jobs and the zip-code field report."""

from __future__ import annotations

import csv
import os
import re

import pytest
from pyspark.sql import functions as F

from tabulon.plans import reports, zipcodes
from tabulon.sources import files
from tabulon.sources.workdir import written
from tests.oracle import duckdb_rows

BATCH_JOBS = {
    "sales_batch_report": reports.sales_batch_report_job,
    "orders_ingest": reports.orders_ingest_job,
    "case_report_batch": reports.case_report_batch_job,
    "transactions_ingest": reports.transactions_ingest_job,
    "word_count_job": reports.word_count_job,
}


def test_orders_ingest_splits_every_current_order_once(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "ingest")
    valid = reports.orders_ingest(spark, f"{data_dir}/order_feed.parquet", out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    _, current = duckdb_rows(data_dir, "SELECT count(DISTINCT order_id) FROM order_feed")
    assert valid.count() + quarantine.count() == current[0][0]
    assert valid.join(quarantine, "order_id").count() == 0
    first_run = sorted(map(tuple, valid.collect()), key=repr)
    again = reports.orders_ingest(spark, f"{data_dir}/order_feed.parquet", out)
    assert sorted(map(tuple, again.collect()), key=repr) == first_run


def _people_rows(data_dir, sql):
    return duckdb_rows(data_dir, sql)[1]


def test_publish_reports(spark, data_root):
    listing = {r["table"]: r for r in reports.publish_reports_job(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert set(listing) == {"department_kpis", "daily_revenue_trend", "case_totals", "top_case_locations"}
    assert all(r["rows"] > 0 for r in listing.values())


def _brute_force_bad_fields(data_dir):
    _, rows = duckdb_rows(data_dir, "SELECT line_no, value FROM zipcode_lines")
    expected = {}
    for line_no, value in rows:
        fields = next(csv.reader([value]))
        bad = []
        for f, text in zip(zipcodes.ZIPCODE_SCHEMA.fields, fields):
            if text == "":
                continue
            kind = f.dataType.simpleString()
            if kind == "int":
                ok = re.fullmatch(r"[+-]?[0-9]+", text) is not None and -(2**31) <= int(text) < 2**31
            elif kind == "double":
                ok = re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", text) is not None
            elif kind == "boolean":
                ok = text.lower() in ("true", "false")
            else:
                ok = True
            if not ok:
                bad.append(f.name)
        if bad or len(fields) != 20:
            expected[line_no] = (len(fields), bad)
    return expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zipcode_bad_fields_against_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["line_no"]: (r["field_count"], list(r["bad_fields"])) for r in zipcodes.zipcode_bad_fields_job(spark, data_dir).collect()}
    assert got == _brute_force_bad_fields(data_dir)


def test_csv_reader_keeps_text_and_binds_by_position(spark, tmp_path):
    # Made-up zip-code lines for the test: a quoted comma, a leading zero, a
    # fraction in an integer column and a short line.
    path = tmp_path / "zip.csv"
    header = ",".join(zipcodes.FIELD_NAMES)
    good = '1,00704,STANDARD,PARC PARQUE,PR,NOT ACCEPTABLE,17.96,-66.22,0.38,-0.87,0.3,NA,US,"Parc Parque, PR",NA-US-PR-PARC PARQUE,FALSE,,,,'
    bad = "2,00705,STANDARD,X,PR,PRIMARY,1.0,2.0,1.5,0,0,NA,US,X,Y,maybe,7,8,99999999999,note"
    short = "3,00706,UNIQUE,Y,PR,PRIMARY,1.0,2.0,1,0,0,NA"
    path.write_text("\n".join([header, good, bad, short]) + "\n", encoding="utf-8")
    typed = {r["RecordNumber"]: r for r in zipcodes.read_zipcodes(spark, str(path)).collect()}
    assert typed[1]["Zipcode"] == 704 and typed[1]["LocationText"] == "Parc Parque, PR"
    assert typed[2]["Xaxis"] is None and typed[2]["Decommisioned"] is None and typed[2]["TotalWages"] is None
    assert typed[2]["EstimatedPopulation"] == 8 and typed[2]["Notes"] == "note"
    assert typed[3]["Country"] is None and typed[3]["WorldRegion"] == "NA"
    raw = files.read_csv_raw(spark, str(path)).where(F.col("_c0") == "1").first()
    assert raw["_c1"] == "00704" and raw["_c16"] is None


def test_fingerprint_sees_multiplicity_and_null_position(spark):
    a = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "y", None)], "a int, b string, c string")
    same = spark.createDataFrame([(2, "y", None), (1, None, "x"), (1, None, "x")], "a int, b string, c string")
    once = spark.createDataFrame([(1, None, "x"), (2, "y", None)], "a int, b string, c string")
    moved = spark.createDataFrame([(1, "x", None), (1, None, "x"), (2, "y", None)], "a int, b string, c string")
    assert files.same_rows(a, same)
    assert not files.same_rows(a, once)
    assert not files.same_rows(a, moved)


def test_doubled_quotes_and_long_lines(spark):
    # Made-up zip-code lines for the test: a doubled quote inside a quoted
    # field, a 21st field and a short line.
    lines = [
        (1, '1,00704,STANDARD,X,PR,P,1.0,2.0,1.5,0,0,NA,US,"a, b",L,maybe,1,2,3,n,EXTRA'),
        (2, '2,00704,STANDARD,X,PR,P,1.0,2.0,1,0,0,NA,US,"a, b",L,TRUE,1,2,3,n'),
        (3, "3,abc,STANDARD"),
        (4, '4,00704,STANDARD,X,PR,P,x,2.0,1,0,0,NA,US,"a ""q"", b",L,TRUE,1,2,99999999999,n'),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, value string")
    got = {r["line_no"]: (r["field_count"], list(r["bad_fields"])) for r in zipcodes.zipcode_bad_fields(df).collect()}
    assert got == {
        1: (21, ["Xaxis", "Decommisioned"]),
        3: (3, ["Zipcode"]),
        4: (20, ["Lat", "TotalWages"]),
    }


def test_json_leaves_out_an_all_null_column(spark, tmp_path):
    df = spark.createDataFrame([(1, None, "a"), (2, None, "")], "id bigint, gone string, kept string")
    files.write_format(df, str(tmp_path / "j"), "json")
    back = files.read_format(spark, str(tmp_path / "j"), "json")
    assert back.columns == ["id", "kept"]
    assert sorted(map(tuple, back.collect())) == [(1, "a"), (2, "")]


def test_convert_format_keeps_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "a ", None), (2, "", 2.5)], "id bigint, s string, x double")
    files.write_format(df, str(tmp_path / "p"), "parquet")
    orc = files.convert_format(spark, str(tmp_path / "p"), "parquet", str(tmp_path / "o"), "orc")
    assert files.same_rows(orc, df)
    js = files.convert_format(spark, str(tmp_path / "o"), "orc", str(tmp_path / "j"), "json", schema=df.schema)
    assert files.same_rows(js, df)


def test_inferred_types_are_numbers_truth_values_or_text(spark, tmp_path):
    from tabulon.sources.files import read_csv_inferred

    # Made-up columns, each with a value that decides its type.
    columns = {
        "whole": ("7", "007", "int"), "long": ("1", "-3000000000", "bigint"), "longer": ("1", "99999999999999999999", "double"),
        "part": ("1", ".5", "double"), "truth": ("TRUE", "false", "boolean"), "day": ("2024-05-01", "", "string"),
        "time": ("2024-05-01 10:00:00", "", "string"), "maybe": ("true", "1", "string"), "none": ("", "", "string"), "a.b": ("1", "", "int"),
    }
    rows = [list(columns), *([c[i] for c in columns.values()] for i in (0, 1))]
    (tmp_path / "in.csv").write_text("\n".join(map(",".join, rows)))
    found = read_csv_inferred(spark, str(tmp_path / "in.csv"))
    assert dict(found.dtypes) == {name: c[2] for name, c in columns.items()}
    second = found.collect()[1]
    assert (second["whole"], second["long"], second["part"], second["truth"], second["day"]) == (7, -3000000000, 0.5, False, None)


def test_written_rows_are_read_without_a_job_for_their_schema(spark):
    sc = spark.sparkContext
    sc.setJobGroup("written", "")
    rows = written(spark.range(3).withColumn("day", F.lit("2024-03-01").cast("date")), "numbers")
    jobs = sc.statusTracker().getJobIdsForGroup("written")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1
    assert rows.dtypes == [("id", "bigint"), ("day", "date")] and sorted(r["id"] for r in rows.collect()) == [0, 1, 2]
