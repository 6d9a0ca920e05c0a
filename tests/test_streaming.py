"""Tests for streaming queries that restart after writing a batch but before committing it."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from shopweave.plans.customer.merge import CustomerMerge
from shopweave.schemas import ENGAGEMENT_DELIVERY, PAYLOAD, WEB_DELIVERY
from shopweave.session import session_settings
from shopweave.sinks.ledger import BatchLog, ChangeLog
from shopweave.sources.text_files import stream_lines
from shopweave.streaming import customers, retail
from shopweave.streaming.control import Progress, await_all
from shopweave.streaming.queries import stream_high_value_alerts
from shopweave.streaming.repeats import deduplicate_stream
from tests.comparison import collect_sorted_rows, fetch_sql_row
from tests.records import (
    RETAIL_SCHEMA,
    engagement_record,
    create_df,
    retail_line,
    web_record,
)


class ParquetStreamSource:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def receive(self, *rows):
        create_df(self.spark, self.schema, rows).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def progress(spark, tmp_path):
    return Progress(spark, str(tmp_path / "progress"))


@pytest.fixture
def run_and_crash(tmp_path):
    """Run queries to completion, then delete their checkpoint commits to simulate a crash."""

    def run(queries):
        await_all(queries)
        commit_files = list(tmp_path.glob("progress/*/commits/*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()

    return run


def test_payloads_are_staged_exactly_once(
    spark, space, tmp_path, progress, run_and_crash
):
    source = ParquetStreamSource(spark, tmp_path / "in", PAYLOAD)
    staging = BatchLog(spark, space.path("flat"))
    quarantine = BatchLog(spark, space.path("bad"))
    # The malformed line and the failed HTTP request are synthetic test data.
    source.receive(
        (1, None, 200, '{"customer_id": "ann"}\n{"cut'), (2, None, 503, "{}")
    )
    run_and_crash(
        customers.stage_payloads(source.stream, staging, quarantine, progress)
    )
    source.receive((3, None, 200, '{"customer_id": "ann"}'))
    await_all(customers.stage_payloads(source.stream, staging, quarantine, progress))
    assert collect_sorted_rows(staging.read(), "payload_id", "customer_id") == [
        (1, "ann"),
        (3, "ann"),
    ]
    rejected_rows = collect_sorted_rows(quarantine.read(), "payload_id", "reason")
    assert rejected_rows == [(1, "not_json"), (2, "http_error")]


def test_replayed_batch_is_merged_exactly_once(
    spark, space, tmp_path, progress, run_and_crash
):
    web_source = ParquetStreamSource(spark, tmp_path / "web", WEB_DELIVERY)
    log_source = ParquetStreamSource(spark, tmp_path / "logs", ENGAGEMENT_DELIVERY)
    table = CustomerMerge(spark, space.path("state"), space.database)
    log_source.receive(engagement_record(1, "ann", (60, 1)))
    run_and_crash(
        customers.keep_table_current(
            web_source.stream, log_source.stream, table, progress
        )
    )
    assert table.rows().isEmpty()
    web_source.receive(web_record(1, "ann", ("t1", 5.0)))
    await_all(
        customers.keep_table_current(
            web_source.stream, log_source.stream, table, progress
        )
    )
    assert collect_sorted_rows(
        table.rows(), "txn_id", "total_sessions", "engagement_score"
    ) == [("t1", 1, 2.0)]


def test_only_changed_scores_are_published(
    spark, space, tmp_path, progress, run_and_crash
):
    log_source = ParquetStreamSource(spark, tmp_path / "in", ENGAGEMENT_DELIVERY)
    change_log = ChangeLog(spark, space.folder, customers.SCORE, ["customer_id"])
    log_source.receive(
        engagement_record(1, "ann", (60, 1)), engagement_record(2, "bo", tier=None)
    )
    run_and_crash(customers.publish_scores(log_source.stream, change_log, progress))
    log_source.receive(
        engagement_record(3, "ann", (60, 3), tier="bronze", on="2024-01-01")
    )
    await_all(customers.publish_scores(log_source.stream, change_log, progress))
    published_rows = collect_sorted_rows(change_log.recent(), "batch_id", "customer_id")
    assert published_rows == [(0, "ann"), (0, "bo"), (1, "ann")]
    current_scores = collect_sorted_rows(
        change_log.current(), "loyalty_tier", "engagement_score"
    )
    assert current_scores == [("gold", 6.0), ("unrated", None)]


def test_alerts_are_deduplicated_across_restarts(
    spark, space, tmp_path, progress, run_and_crash
):
    web_source = ParquetStreamSource(spark, tmp_path / "in", WEB_DELIVERY)
    web_source.receive(
        web_record(1, "ann", ("t1", 6000.0), ("t2", 5000.0), (None, 7000.0))
    )
    run_and_crash(customers.raise_alerts(web_source.stream, space.folder, progress))
    web_source.receive(web_record(2, "ann", ("t1", 9000.0), ("t2", 5001.0)))
    await_all(customers.raise_alerts(web_source.stream, space.folder, progress))
    alerts_df = spark.read.parquet(space.folder)
    assert collect_sorted_rows(alerts_df, "txn_id", "txn_amount") == [
        ("t1", 6000.0),
        ("t2", 5001.0),
    ]


def test_alerts_contain_one_source_record_per_high_value_transaction(spark, folder):
    counts = fetch_sql_row(
        """
        WITH copies AS (
            SELECT customer_id, txn_id, txn_amount, txn_currency, txn_status, region
            FROM {{delivered_transactions}}
            WHERE txn_amount > 5000 AND customer_id IS NOT NULL AND txn_id IS NOT NULL
        )
        SELECT count(*) AS alerts, count(DISTINCT (customer_id, txn_id)) AS keys,
               (SELECT count(DISTINCT (customer_id, txn_id)) FROM copies) AS expected,
               (SELECT count(*) FROM (FROM alerts EXCEPT FROM copies)) AS invented
        FROM alerts
        """,
        folder,
        alerts=stream_high_value_alerts(spark, folder),
    )
    assert counts["alerts"] == counts["keys"] == counts["expected"]
    assert counts["invented"] == 0


def test_stream_join_buffers_rows_until_both_sides_arrive(
    spark, space, tmp_path, progress, run_and_crash
):
    web_source = ParquetStreamSource(spark, tmp_path / "web", WEB_DELIVERY)
    log_source = ParquetStreamSource(spark, tmp_path / "logs", ENGAGEMENT_DELIVERY)
    purchase = {"transactions": [{"txn_id": "t1", "timestamp": "2025-01-02T23:59:59Z"}]}
    visit = {"sessions": [{"date": "2025-01-02", "pages_viewed": [None, "checkout"]}]}
    web_source.receive(
        purchase | {"customer_id": "ann"}, purchase | {"customer_id": "cy"}
    )
    log_source.receive(visit | {"customer_id": "bo"}, visit | {"customer_id": "cy"})
    run_and_crash(
        customers.match_checkouts(
            web_source.stream, log_source.stream, space.folder, progress
        )
    )
    customer_ids = ["ann", "bo", "cy"]
    web_source.receive(*(purchase | {"customer_id": name} for name in customer_ids))
    log_source.receive(*(visit | {"customer_id": name} for name in customer_ids))
    await_all(
        customers.match_checkouts(
            web_source.stream, log_source.stream, space.folder, progress
        )
    )
    matches = collect_sorted_rows(spark.read.parquet(space.folder))
    assert matches == [(name, "t1", date(2025, 1, 2)) for name in customer_ids]


def test_skewed_join_key_is_distributed_across_state_stores(
    spark, space, tmp_path, progress
):
    web_source = ParquetStreamSource(spark, tmp_path / "web", WEB_DELIVERY)
    log_source = ParquetStreamSource(spark, tmp_path / "logs", ENGAGEMENT_DELIVERY)
    transactions = [
        {"txn_id": f"t{n}", "timestamp": "2025-01-02T10:00:00Z"} for n in range(6000)
    ]
    sessions = [{"date": "2025-01-02", "pages_viewed": ["checkout"]}]
    log_source.receive({"customer_id": "ann", "sessions": sessions})
    for batch in (transactions[:10], transactions):
        web_source.receive({"customer_id": "ann", "transactions": batch})
        await_all(
            customers.match_checkouts(
                web_source.stream, log_source.stream, space.folder, progress
            )
        )
    matches_df = spark.read.parquet(space.folder)
    assert matches_df.count() == matches_df.distinct().count() == len(transactions)
    rows_per_task = collect_sorted_rows(
        matches_df.groupBy("_metadata.file_name").count(), "count"
    )
    assert (
        max(rows_per_task)[0]
        < 1.5 * len(transactions) / spark.sparkContext.defaultParallelism + 50
    )


def test_stream_join_prunes_unused_fields_and_disables_state_row_tracking(
    spark, space, tmp_path, progress, capsys
):
    web_source = ParquetStreamSource(spark, tmp_path / "web", WEB_DELIVERY)
    log_source = ParquetStreamSource(spark, tmp_path / "logs", ENGAGEMENT_DELIVERY)
    # The invalid timestamps are synthetic test data.
    noon = "2025-01-02T12:00:00Z"
    txn_timestamps = [
        ("t", noon),
        ("t", noon),
        ("", noon),
        (None, noon),
        ("u", "2025-01-02"),
        ("v", None),
    ]
    transactions = [
        None,
        *(
            {"txn_id": txn_id, "timestamp": timestamp}
            for txn_id, timestamp in txn_timestamps
        ),
    ]
    sessions = [
        {"date": day, "pages_viewed": ["checkout"]} for day in ("2025-01-02", None)
    ] * 2
    records = [
        {"customer_id": name, "transactions": transactions} for name in ("ann", None)
    ]
    web_source.receive(
        *records, {"customer_id": "ann"}, {"customer_id": "ann", "transactions": []}
    )
    log_source.receive(
        *({"customer_id": name, "sessions": sessions} for name in ("ann", None))
    )
    original_conf = spark.conf.getAll
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        (query,) = customers.match_checkouts(
            web_source.stream, log_source.stream, space.folder, progress
        )
        await_all([query])
        query.explain()
    assert spark.conf.getAll == original_conf
    matches = collect_sorted_rows(spark.read.parquet(space.folder))
    assert matches == [("ann", txn_id, date(2025, 1, 2)) for txn_id in ("", "t")]
    scanned_fields = re.findall(
        r"ReadSchema: \S*transactions:array<struct<(.*?)>", capsys.readouterr().out
    )
    assert set(scanned_fields) == {"txn_id:string,timestamp:string"}
    state_operators = query.lastProgress.stateOperators
    assert all(
        operator.numRowsUpdated > 0 and operator.numRowsTotal <= 0
        for operator in state_operators
    )


def test_csv_lines_are_ingested_exactly_once(
    spark, space, tmp_path, progress, run_and_crash
):
    (tmp_path / "in").mkdir()
    lines_df = stream_lines(spark, str(tmp_path / "in"), files_per_batch=5)
    table = space.table("lines")
    quarantine_dir = space.path("quarantine")
    # The line with missing fields is synthetic test data.
    (tmp_path / "in" / "a.csv").write_text("1,P,PEG,2,,1.5,,Home\ntoo,short\n")
    run_and_crash(retail.ingest_csv_lines(lines_df, table, quarantine_dir, progress))
    (tmp_path / "in" / "b.csv").write_text(
        '"1",P,PEG,02,"",1.50,,Home\n2,P,PEG,2,,1.5,,\n'
    )
    await_all(retail.ingest_csv_lines(lines_df, table, quarantine_dir, progress))
    assert collect_sorted_rows(spark.table(table), "invoice_id", "country") == [
        ("1", "Home"),
        ("2", None),
    ]
    assert collect_sorted_rows(BatchLog(spark, quarantine_dir).read()) == [
        ("a.csv", "too,short")
    ]


def test_csv_micro_batch_limits_output_file_count(spark, space, tmp_path, progress):
    (tmp_path / "in").mkdir()
    # The lines with missing fields are synthetic test data.
    csv_text = (
        "".join(f"{n},P,PEG,2,,1.5,,Land {min(n % 60, 19)}\n" for n in range(3000))
        + "x\nx\n"
    )
    (tmp_path / "in" / "a.csv").write_text(csv_text)
    lines_df = stream_lines(spark, str(tmp_path / "in"), 5)
    table = space.table("lines")
    await_all(
        retail.ingest_csv_lines(lines_df, table, space.path("quarantine"), progress)
    )
    assert spark.table(table).count() == 3000
    assert len(spark.table(table).inputFiles()) < 20 + 8
    assert BatchLog(spark, space.path("quarantine")).read().count() == 2


def test_late_arriving_line_updates_hourly_revenue(
    spark, space, tmp_path, progress, run_and_crash
):
    source = ParquetStreamSource(spark, tmp_path / "in", RETAIL_SCHEMA)
    table = space.table("hours")
    pending_dir = space.path("pending")
    old_line = retail_line("1", invoicedate="2024-01-01 08:00:00")
    source.receive(old_line, retail_line("2"))
    run_and_crash(
        retail.maintain_hourly_revenue(source.stream, table, pending_dir, progress)
    )
    source.receive(
        old_line, retail_line("R1", quantity=-1, invoicedate="2024-01-01 08:59:59")
    )
    await_all(
        retail.maintain_hourly_revenue(source.stream, table, pending_dir, progress)
    )
    hourly_df = spark.table(table).withColumn("hour", F.hour("hour_start"))
    assert collect_sorted_rows(
        hourly_df, "hour", "line_count", "return_count", "net_amount"
    ) == [
        (8, 2, 1, 1.5),
        (10, 1, 0, 3.0),
    ]


def test_most_duplicates_are_dropped_before_reaching_state_store(
    spark, tmp_path, progress
):
    source = ParquetStreamSource(spark, tmp_path / "in", "key string, copy int")
    source.receive(
        *[("flood", n) for n in range(30_000)], (None, 1), (None, 2), ("", 3)
    )
    writer = deduplicate_stream(source.stream, ["key"]).writeStream.option(
        "path", str(tmp_path / "out")
    )
    query = progress.start("flood", writer)
    await_all([query])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "key") == [
        (None,),
        ("",),
        ("flood",),
    ]
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 300
