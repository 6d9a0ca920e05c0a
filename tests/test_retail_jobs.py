"""Tests for retail job exports, reports, quarantine handling and restarts."""

from __future__ import annotations

import csv
import re

import pytest

from shopweave.analytics import retail as reports
from shopweave.plans.retail.clean import LINE_COLUMNS, clean_lines
from shopweave.plans.retail.extracts import LoadMetrics, ExtractLoader
from shopweave.plans.retail.job import RetailJob
from shopweave.schemas import RETAIL_HEADER, SchemaMismatch
from shopweave.sources.tables import retail_extracts
from shopweave.specs import load_definition
from tests.comparison import assert_matches_sql, list_data_files, collect_sorted_rows
from tests.records import create_retail_df, retail_line


@pytest.fixture
def job(spark, space, tmp_path):
    export_dir = str(tmp_path / "export")
    return RetailJob(spark, export_dir, space.folder, space.database, single_file=True)


def test_job_export_and_reports_are_idempotent(spark, job, tmp_path):
    raw_df = create_retail_df(
        spark,
        retail_line("1", description=' 9" PEG, \\ '),
        retail_line("1", description=' 9" PEG, \\ ', extract_name="two"),
        retail_line("R1", quantity=-1, customer_id="7"),
        retail_line("2", customer_id=None, country="", invoicedate="soon"),
        retail_line("3", quantity=0),
        retail_line("4", price=None),
    )
    job.run(raw_df)
    result = job.run(raw_df)
    assert (result.rows_read, result.rows_clean, result.table_rows) == (6, 3, 3)
    assert result.top_countries == [("Home", 2), (None, 1)]
    assert result.top_spenders == [("7", 1.5)]

    (export_file,) = (tmp_path / "export").glob("*.csv")
    header, *lines = csv.reader(export_file.read_text().splitlines())
    assert header == LINE_COLUMNS
    assert sorted(lines) == [
        [
            "1",
            "P",
            ' 9" PEG, \\ ',
            "2",
            "2025-03-01 10:15:00",
            "1.5",
            "7",
            "3.0",
            "Home",
        ],
        ["2", "P", "PEG", "2", "", "1.5", "UNKNOWN", "3.0", ""],
        ["R1", "P", "PEG", "-1", "2025-03-01 10:15:00", "1.5", "7", "-1.5", "Home"],
    ]


def test_schema_mismatch_names_missing_column(spark, job):
    with pytest.raises(SchemaMismatch, match="column price is missing"):
        job.run(create_retail_df(spark, retail_line()).drop("price"))


def test_malformed_lines_are_quarantined_without_affecting_valid_lines(
    spark, job, tmp_path
):
    # The malformed line is synthetic test data.
    malformed_line = '1,P,"never closed,2,,1.5,,Home'
    (tmp_path / "in").mkdir()
    lines = [",".join(RETAIL_HEADER), malformed_line, "2,007,PEG,2,,1.5,,Home"]
    (tmp_path / "in" / "May + June.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig"
    )
    result = job.run_from_csv(str(tmp_path / "in"))
    assert collect_sorted_rows(result.rows, "invoice_id", "product_id", "country") == [
        ("2", "007", "Home")
    ]
    quarantine_df = spark.read.parquet(f"{job.staging_dir}/quarantine")
    assert collect_sorted_rows(quarantine_df) == [("May + June.csv", malformed_line)]


def test_interrupted_or_repeated_load_is_idempotent(spark, space):
    first_df = create_retail_df(spark, retail_line("1"), retail_line("2"))
    second_df = create_retail_df(
        spark,
        retail_line("2"),
        retail_line("2", customer_id="7"),
        retail_line("3", country=None),
    )
    loader = ExtractLoader(spark, space.path("ledger"), space.database)
    assert loader.load("one", first_df) == LoadMetrics("one", 2, 2, 6.0, 2)
    loader.write(loader.new_lines("two", second_df).filter("invoice_id = '3'"))

    assert loader.load("two", second_df) == LoadMetrics("two", 3, 2, 6.0, 4)
    files = list_data_files(spark, space.folder)
    assert loader.load("one", first_df) == LoadMetrics("one", 2, 2, 6.0, 2)
    assert list_data_files(spark, space.folder) == files
    assert loader.load("two under another name", second_df).rows_added == 0
    assert collect_sorted_rows(loader.rows()) == collect_sorted_rows(
        clean_lines(first_df.union(second_df))
    )


def test_incremental_load_matches_full_load(spark, space, folder):
    loader = ExtractLoader(spark, space.path("ledger"), space.database)
    loader.load_all(retail_extracts(spark, folder))
    assert_matches_sql(loader.rows(), load_definition("clean_lines"), folder)


def test_reports_handle_price_exceeding_decimal_range(spark, job):
    raw_df = create_retail_df(
        spark, retail_line(price=1e40), retail_line(customer_id="8", stockcode="Q")
    )
    result = job.run(raw_df)
    assert list(map(tuple, result.top_spenders)) == [("7", 2e40), ("8", 3.0)]
    assert collect_sorted_rows(
        reports.monthly_revenue(result.rows), "year_to_date"
    ) == [(2e40,)]
    ranking_df = reports.product_ranking(result.rows)
    assert collect_sorted_rows(ranking_df, "product_rank", "net_amount") == [
        (1, 2e40),
        (2, 3.0),
    ]


def test_append_pushes_down_filter_on_incoming_months(spark, space, capsys):
    loader = ExtractLoader(spark, space.path("ledger"), space.database)
    undated_line = retail_line(invoicedate=None)
    loader.load("old", create_retail_df(spark, undated_line, retail_line("1")))
    new_lines_df = loader.new_lines(
        "new", create_retail_df(spark, undated_line, retail_line("2"))
    )
    assert collect_sorted_rows(new_lines_df, "invoice_id") == [("2",)]
    new_lines_df.explain("formatted")
    assert re.search(
        rf"PushedFilters: .*In\(month, \[0,{2025 * 12 + 3}]", capsys.readouterr().out
    )


def test_lines_with_invalid_dates_are_appended_once(spark, space):
    # The invalid dates are synthetic test data.
    valid_dates = ["2024-12-31 23:59:59", "0999-01-01 00:00:00"]
    invalid_dates = [
        None,
        "",
        "2024-12-32 00:00:00",
        "2024-11-30 24:00:00",
        "2025-02-30 10:00:00",
        "1/2/25",
    ]
    extracts = {
        "a": valid_dates,
        "b": 2 * (valid_dates + invalid_dates),
        "c": [*invalid_dates, *valid_dates, "2025-02-03 10:00:00"],
    }
    loader = ExtractLoader(spark, space.path("ledger"), space.database)
    metrics = [
        loader.load(
            name,
            create_retail_df(spark, *(retail_line(invoicedate=date) for date in dates)),
        )
        for name, dates in (extracts | {"empty": []}).items()
    ]
    assert metrics == [
        ("a", 2, 2, 6.0, 2),
        ("b", 16, 6, 18.0, 8),
        ("c", 9, 1, 3.0, 9),
        ("empty", 0, 0, 0.0, 9),
    ]
