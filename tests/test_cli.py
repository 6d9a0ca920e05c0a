"""Tests for the CLI commands, run against plain files of synthetic records."""

from __future__ import annotations

import json

import pytest

from shopweave.cli import main
from shopweave.schemas import RETAIL_HEADER
from shopweave.sinks.buckets import MissingState
from tests.comparison import data_dir, collect_sorted_rows
from tests.records import engagement_record, create_engagement_df, web, web_record

RECORDS = [
    {
        "customer_id": "ann",
        "name": "Zoë",
        "transactions": [{"txn_id": "t1", "amount": amount}],
    }
    for amount in (1, 3, 2)
]


@pytest.fixture
def customers(space, tmp_path):
    (tmp_path / "visits").mkdir()
    visit = {
        "customer_id": "ann",
        "sessions": [{"duration_sec": 90, "pages_viewed": ["home"]}],
    }
    (tmp_path / "visits" / "day.json").write_text(json.dumps(visit))
    common_args = [
        "--engagement",
        str(tmp_path / "visits"),
        "--staging-dir",
        space.path("staging"),
    ]
    return lambda *options: main(
        ["customers", *common_args, "--database", space.database, *options]
    )


def read_published_rows(spark, space):
    curated_df = spark.table(space.table("customer_360_curated"))
    return collect_sorted_rows(curated_df, "name", "txn_amount", "engagement_score")


def test_customers_from_json_lines_keeps_last_record(spark, space, tmp_path, customers):
    (tmp_path / "web.json").write_text("\n".join(map(json.dumps, RECORDS)))
    customers("--web", str(tmp_path / "web.json"))
    assert read_published_rows(spark, space) == [("Zoë", 2.0, 3.0)]


def test_customers_reads_multiline_json_array(spark, space, tmp_path, customers):
    (tmp_path / "web.json").write_text(json.dumps(RECORDS, indent=2))
    customers("--web", str(tmp_path / "web.json"), "--whole-files")
    assert read_published_rows(spark, space) == [("Zoë", 2.0, 3.0)]


def test_customers_preserves_table_when_url_fetch_fails(
    spark, space, tmp_path, customers
):
    (tmp_path / "web.json").write_text(json.dumps(RECORDS))
    customers("--web", space.path("landing"), "--url", (tmp_path / "web.json").as_uri())
    with pytest.raises(SystemExit, match="not every call succeeded"):
        customers(
            "--web", space.path("landing"), "--url", (tmp_path / "absent").as_uri()
        )
    assert read_published_rows(spark, space) == [("Zoë", 2.0, 3.0)]


def test_retail_job_loads_combined_extracts(spark, space, tmp_path):
    extracts = [tmp_path / "2024.csv", tmp_path / "2025.csv"]
    for extract, line_ending in zip(extracts, ("\n", "\r\n")):
        lines = [",".join(RETAIL_HEADER), '1,P,"two\nlines",2,,1.5,7.0,Home']
        extract.write_text(
            line_ending.join([*lines, f"{extract.stem},P,PEG,1,,1,,Home", ""])
        )
    main(["combine", *map(str, extracts), "--multiline", "--output", space.path("all")])
    dir_args = [
        "--export-dir",
        space.path("export"),
        "--staging-dir",
        space.path("staging"),
    ]
    source_args = ["--source", space.path("all"), "--multiline"]
    main(["retail", *source_args, *dir_args, "--database", space.database])
    transactions_df = spark.table(space.table("transactions"))
    assert collect_sorted_rows(
        transactions_df, "invoice_id", "product_name", "country"
    ) == [
        ("1", "two\nlines", "Home"),
        ("2024", "PEG", "Home"),
        ("2025", "PEG", "Home"),
    ]


def test_query_runs_by_name(spark, space):
    dir_args = ["--data-dir", data_dir("sf0.001"), "--output", space.folder]
    main(["query", "retail_row_reconciliation", *dir_args])
    assert spark.read.parquet(space.folder).count() == 10


def test_resume_does_not_reread_staged_sources(spark, space, tmp_path, customers):
    (tmp_path / "web.json").write_text(json.dumps(RECORDS))
    run_time_args = ["--run-time", "2026-02-01T00:00:00"]
    customers("--web", str(tmp_path / "web.json"), *run_time_args)
    spark.sql(f"DROP TABLE {space.table('customer_360_curated')}")
    customers("--web", str(tmp_path / "absent.json"), *run_time_args, "--resume")
    assert read_published_rows(spark, space) == [("Zoë", 2.0, 3.0)]


def test_resume_requires_run_time(customers):
    with pytest.raises(SystemExit, match="--run-time"):
        customers("--web", "unused", "--resume")


@pytest.mark.parametrize("command", ["merge", "stream-customers"])
def test_newer_records_are_upserted_into_declared_table(
    spark, space, tmp_path, command
):
    db_args = ["--database", space.database]
    main(["warehouse", "--web", str(tmp_path), "--engagement", str(tmp_path), *db_args])
    for day, (amount, points) in enumerate([(1.0, 5), (2.0, 2**31)]):
        record = web_record(day, "ann", ("t1", amount), name="Zoë")
        visit = engagement_record(day, "ann", (45, 1), points=points)
        web(spark, record).write.parquet(space.path(f"web/{day}"))
        create_engagement_df(spark, visit).write.parquet(space.path(f"logs/{day}"))
        subdir, batch_args = (
            (f"/{day}", ["--batch", str(day)]) if command == "merge" else ("", [])
        )
        source_args = [
            "--web",
            space.path("web") + subdir,
            "--engagement",
            space.path("logs") + subdir,
        ]
        main(
            [
                command,
                *batch_args,
                *source_args,
                "--state-dir",
                space.path("state"),
                *db_args,
            ]
        )
    assert read_published_rows(spark, space) == [("Zoë", 2.0, 3.0)]


@pytest.mark.parametrize("command", ["append", "stream-retail"])
def test_overlapping_files_are_deduplicated(spark, space, tmp_path, command):
    for year, invoices in (("2024", "12"), ("2025", "23")):
        lines = [
            ",".join(RETAIL_HEADER),
            *(f"{invoice},P,PEG,1,,1,,Home" for invoice in invoices),
        ]
        (tmp_path / f"{year}.csv").write_text("\n".join(lines))
        if command == "append":
            options = [
                *map(str, sorted(tmp_path.iterdir())),
                "--ledger-dir",
                space.path("ledger"),
            ]
        else:
            options = ["--source", str(tmp_path), "--state-dir", space.path("state")]
            options += ["--quarantine-dir", space.path("quarantine")]
        main([command, *options, "--database", space.database])
    transactions_df = spark.table(space.table("transactions"))
    assert collect_sorted_rows(transactions_df, "invoice_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_merge_after_full_load_requires_state(spark, space, tmp_path, customers):
    (tmp_path / "web.json").write_text(json.dumps(RECORDS))
    web(spark, web_record(1, "ann", ("t2", 7.0), name="Zoë")).write.parquet(
        space.path("web")
    )
    create_engagement_df(spark).write.parquet(space.path("logs"))
    state_args = ["--state-dir", space.path("state")]
    batch_args = [
        "--batch",
        "next",
        "--web",
        space.path("web"),
        "--engagement",
        space.path("logs"),
    ]

    customers("--web", str(tmp_path / "web.json"))
    with pytest.raises(MissingState):
        main(["merge", *batch_args, *state_args, "--database", space.database])
    customers("--web", str(tmp_path / "web.json"), *state_args)
    main(["merge", *batch_args, *state_args, "--database", space.database])
    assert read_published_rows(spark, space) == [("Zoë", 2.0, 3.0), ("Zoë", 7.0, 3.0)]


def test_landing_zone_can_be_queried_and_reloaded(spark, space, tmp_path, customers):
    (tmp_path / "web.json").write_text(json.dumps(RECORDS, indent=2))
    landing_args = ["--web", space.path("landing")]
    customers(*landing_args, "--url", (tmp_path / "web.json").as_uri())
    main(
        [
            "warehouse",
            *landing_args,
            "--engagement",
            str(tmp_path),
            "--database",
            space.database,
        ]
    )
    raw_df = spark.table(space.table("raw_webapi_transactions"))
    assert collect_sorted_rows(raw_df, "name", "transactions.amount") == [
        ("Zoë", [n]) for n in (1, 2, 3)
    ]
    customers(*landing_args)
    assert read_published_rows(spark, space) == [("Zoë", 2.0, 3.0)]


@pytest.mark.parametrize("options, country", [([], "PEG"), (["--by-header"], "Home")])
def test_reordered_header_is_reported(spark, space, tmp_path, options, country):
    header = (
        "Invoice,StockCode,Country,Quantity,InvoiceDate,Price,Customer ID,Description"
    )
    (tmp_path / "swapped.csv").write_text(f"{header}\n1,P,Home,1,,1,,PEG\n")
    dir_args = [
        "--export-dir",
        space.path("export"),
        "--staging-dir",
        space.path("staging"),
    ]
    main(
        [
            "retail",
            "--source",
            str(tmp_path),
            *options,
            *dir_args,
            "--database",
            space.database,
        ]
    )
    main(
        [
            "compact",
            "--pending-dir",
            space.path("pending"),
            "--database",
            space.database,
        ]
    )
    assert collect_sorted_rows(spark.table(space.table("transactions")), "country") == [
        (country,)
    ]
    report_df = spark.read.parquet(space.path("staging/other_headers"))
    assert collect_sorted_rows(report_df, "moved_columns") == [("Description,Country",)]
