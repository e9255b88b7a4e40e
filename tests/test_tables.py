"""Case, word, transaction, people and club jobs against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from tabulon.plans import cases, clubs, people, result_sql, transactions, words
from tests.oracle import assert_matches, duckdb_rows

JOBS = {
    "clean_cases": cases.clean_cases_job,
    "case_small_view": cases.case_small_view_job,
    "case_totals": cases.case_totals_job,
    "top_case_locations": cases.top_case_locations_job,
    "top_case_provinces": cases.top_case_provinces_job,
    "case_rank_all": cases.case_rank_all_job,
    "province_hotspots": cases.province_hotspots_job,
    "province_case_rows": cases.province_case_rows_job,
    "cases_without_geo": cases.cases_without_geo_job,
    "case_coordinates_typed": cases.case_coordinates_typed_job,
    "tokenize_lines": words.tokenize_lines_job,
    "word_count_job": words.word_counts_job,
    "words_by_frequency": words.words_by_frequency_job,
    "total_words": words.total_words_job,
    "filter_words_containing": words.filter_words_containing_job,
    "top_words_with_ties": words.top_words_with_ties_job,
    "count_lines": words.count_lines_job,
    "transactions_rejects": transactions.transactions_rejects_job,
    "filter_category": transactions.filter_category_job,
    "filter_quantity": transactions.filter_quantity_job,
    "product_names": transactions.product_names_job,
    "add_points_column": transactions.add_points_column_job,
    "category_revenue": transactions.category_revenue_job,
    "people_nested": people.people_nested_job,
    "people_apply_schema": people.people_apply_schema_job,
    "people_missing_values": people.people_missing_values_job,
    "people_salary_stats": people.people_salary_stats_job,
    "clubs_flatten": clubs.clubs_flatten_job,
    "clubs_players_exploded": clubs.clubs_players_exploded_job,
    "clubs_trophy_totals": clubs.clubs_trophy_totals_job,
    "clubs_player_sets": clubs.clubs_player_sets_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_word_estimate(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = words.approx_distinct_words_job(spark, data_dir).first()
    _, exact = duckdb_rows(data_dir, result_sql("approx_distinct_words"))
    n, tokens = exact[0]
    assert got["exact_tokens"] == tokens
    assert abs(got["approx_distinct_words"] - n) <= 0.15 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_transaction_line_lands_once(spark, data_root, folder):
    records = transactions.read_records(spark, os.path.join(data_root, folder))
    typed = transactions.typed_transactions(records).select("line_no")
    rejected = transactions.transaction_rejects(records).select("line_no")
    assert typed.count() + rejected.count() == records.count()
    assert typed.union(rejected).distinct().count() == records.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_case_source_summary(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_matches(cases.case_source_summary_job(spark, data_dir), data_dir, result_sql("case_source_summary"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clubs_rebuild_round_trip(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = clubs.read_clubs(spark, data_dir)
    rebuilt = clubs.rebuild_clubs(clubs.clubs_flatten(raw), clubs.clubs_players_exploded(raw))
    assert rebuilt.dtypes == raw.dtypes
    original = raw.where(~(raw["trophies_won"].isNotNull()
                           & raw["trophies_won.UCL"].isNull()
                           & raw["trophies_won.Premier"].isNull()
                           & raw["trophies_won.Europa"].isNull()))
    from tabulon.sources.files import same_rows
    assert same_rows(rebuilt.join(original.select("club_id"), "club_id", "left_semi"), original)


def test_reports_come_in_their_promised_order(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    totals = [r["TotalConfirmed"] for r in cases.case_totals_job(spark, data_dir).collect()]
    known = [t for t in totals if t is not None]
    assert known == sorted(known)
    counts = [(r["count"], r["word"].encode()) for r in words.words_by_frequency_job(spark, data_dir).collect()]
    assert counts == sorted(counts)
