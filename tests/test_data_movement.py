"""Tests for how much data the jobs shuffle, sort and write, and how they partition it."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shopweave.analytics import estimates, fuzzy_matching
from shopweave.analytics import queries as analytics
from shopweave.analytics import retail as reports
from shopweave.models import forecasts
from shopweave.models import queries as models
from shopweave.models.anomalies import detect_anomalous_lines
from shopweave.operators import sizing
from shopweave.operators.joins import left_join
from shopweave.plans.customer.merge import CustomerMerge
from shopweave.plans.retail.clean import clean_lines
from shopweave.plans.retail.extracts import ExtractLoader, combine_as_csv
from shopweave.plans.retail.job import RetailJob
from shopweave.plans.retail.queries import retail_csv_export
from shopweave.quality.retail import reconciliation_report
from shopweave.schemas import RETAIL_SOURCE
from shopweave.session import session_settings, clone_session
from shopweave.sinks import catalog
from shopweave.sinks.buckets import BucketedState
from shopweave.sinks.compaction import TableCompactor
from shopweave.sinks.files import stage
from shopweave.sources.tables import retail_extracts
from shopweave.streaming.replay import create_parquet_feed
from tests.comparison import collect_sorted_rows, rows_read
from tests.records import (
    create_df,
    create_engagement_df,
    create_retail_df,
    retail_line,
    web,
    web_record,
)
from tests.test_query_plans import get_physical_plan


def shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def create_two_customer_table(spark, space):
    merger = CustomerMerge(spark, space.path("state"), space.database, buckets=1)
    web_df = web(
        spark, web_record(1, "ann", ("t", 1.0)), web_record(2, "bo", ("t", 2.0))
    )
    merger.merge("first", web_df, create_engagement_df(spark))
    return merger


@pytest.fixture
def writes(monkeypatch):
    """Capture each target's latest write plan, keyed by the last word of its path or table name."""
    plans = {}

    def make_spy(original_write):
        def write_spy(writer, target, *args, **options):
            plans[re.findall(r"\w+", target)[-1]] = get_physical_plan(writer._df)
            original_write(writer, target, *args, **options)

        return write_spy

    for name in ("parquet", "csv", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return plans


def test_purge_stores_remaining_rows_once(spark, space):
    state = BucketedState(spark, space.folder, F.col("id"), buckets=2)
    state.write("numbers", spark.range(20), [0, 1])
    state.commit([0, 1])
    state.purge([0, 1], lambda df: df.filter("id >= 5"))
    files = Path(urlparse(space.folder).path).rglob("*.parquet")
    entries = [
        entry for file in files for entry in pq.ParquetFile(file).read().to_pylist()
    ]
    assert sorted(entry["id"] for entry in entries if entry["is_row"]) == list(
        range(5, 20)
    )
    assert state.read("numbers").count() == 15


def test_erasure_avoids_shuffle_and_recovers_from_interrupted_write(
    spark, space, writes, monkeypatch
):
    merger = create_two_customer_table(spark, space)

    def erase_customer():
        ids_df = create_df(spark, "customer_id string", [("ann",)])
        merger.erase(ids_df, lambda df: df.filter("customer_id != 'ann'"))

    def truncate_partition_and_fail(_, table_name, __):
        catalog.truncate_partition(spark, table_name, {"region": "NORTH", "bucket": 0})
        raise InterruptedError

    expected_rows = collect_sorted_rows(merger.rows().filter("customer_id = 'bo'"))
    erase_customer()
    assert shuffles(writes[merger.table]) == 0
    assert collect_sorted_rows(merger.rows()) == expected_rows
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "replace_partitions", truncate_partition_and_fail)
        erase_customer()
    erase_customer()
    assert collect_sorted_rows(merger.rows()) == expected_rows


def test_merge_shuffles_stored_transactions_once(spark, space, writes):
    merger = create_two_customer_table(spark, space)
    merger.merge(
        "second",
        web(spark, web_record(3, "ann", ("t", 3.0))),
        create_engagement_df(spark),
    )
    assert shuffles(writes["transactions"]) == 1
    assert collect_sorted_rows(merger.rows(), "customer_id", "txn_amount") == [
        ("ann", 3.0),
        ("bo", 2.0),
    ]


def test_merge_joins_and_writes_in_same_stage(spark, space, writes):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merger = create_two_customer_table(spark, space)
        merger.merge(
            "second",
            web(spark, web_record(3, "ann", ("t", 3.0))),
            create_engagement_df(spark),
        )
    exchanges = re.findall(r"\bExchange (\w+)", writes[merger.table])
    assert sorted(exchanges) == ["hashpartitioning"] + 3 * [
        "shufflepartitionidpassthrough"
    ]
    assert collect_sorted_rows(merger.rows(), "customer_id", "txn_amount") == [
        ("ann", 3.0),
        ("bo", 2.0),
    ]


def test_skewed_join_has_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "_TASK_ROWS", 100)
    skewed_df = spark.range(1000).withColumn("key", F.least("id", F.lit(200)))
    partitioner = sizing.CoPartitioner(
        skewed_df, F.expr("int(key % 2)"), [0, 1], "key", spread_by="id"
    )
    lookup_df = spark.range(201).selectExpr("id AS key", "-id AS value")
    joined_rows = left_join(
        partitioner.deal(skewed_df),
        partitioner.copy(lookup_df),
        ["key"],
        within=["task"],
    ).collect()
    assert sorted((row.id, row.value) for row in joined_rows) == [
        (n, -min(n, 200)) for n in range(1000)
    ]
    assert max(Counter(row.task for row in joined_rows).values()) < 150


def test_name_has_one_blocking_key_per_similarity_group(spark):
    # Synthetic names.
    names = ["anna berg", "berg anna", "anna borg", "carl dunn"]
    spellings = [(name, " ".join(sorted(name.split()))) for name in names]
    profiles_df = create_df(spark, "spelling string, sorted_spelling string", spellings)
    keyed_rows = fuzzy_matching._add_name_blocking_keys(profiles_df).collect()
    blocking_keys = {row.spelling: set(row.names) for row in keyed_rows}
    assert [len(blocking_keys[name]) for name in names] == [2, 2, 1, 1]
    assert (
        blocking_keys["anna berg"]
        & blocking_keys["berg anna"]
        & blocking_keys["anna borg"]
    )
    assert not any(
        blocking_keys["carl dunn"] & blocking_keys[name] for name in names[:3]
    )


def test_merge_reuses_curated_rows_for_table_and_load_timestamps(spark, space, writes):
    merger = create_two_customer_table(spark, space)
    timestamps_before = dict(
        collect_sorted_rows(merger.rows(), "customer_id", "load_timestamp")
    )
    merger.merge(
        "second",
        web(spark, web_record(3, "ann", ("t", 3.0))),
        create_engagement_df(spark),
    )
    assert "Join" not in writes["stamps"]
    assert "row_number" not in writes[merger.table]
    timestamps_after = dict(
        collect_sorted_rows(merger.rows(), "customer_id", "load_timestamp")
    )
    assert timestamps_after["ann"] > timestamps_before["ann"]
    assert timestamps_after["bo"] == timestamps_before["bo"]


def test_merge_writes_load_timestamps_without_shuffle(spark, space, writes):
    create_two_customer_table(spark, space)
    assert shuffles(writes["stamps"]) == 0


@pytest.fixture
def source(spark, space, monkeypatch):
    """Stage 2,000 lines, half of them identical, and lower thresholds so they count as large."""
    monkeypatch.setattr(sizing, "_CROWD_ROWS", 200)
    invoice_numbers = F.explode(F.sequence(F.lit(1), F.lit(2000)))
    lines_df = create_retail_df(spark, retail_line()).withColumn(
        "invoice", invoice_numbers
    )
    lines_df = lines_df.withColumn("invoice", F.expr("string(least(invoice, 1001))"))
    staged_df = stage(lines_df, space.path("retail_extracts.parquet"))
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing, "_TASK_BYTES", sizing.source_bytes(staged_df) // num_tasks
    )
    return staged_df


def test_skewed_duplicates_are_aggregated_before_shuffle(source):
    clean_df = clean_lines(source)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*HashAggregate", get_physical_plan(clean_df)
    )
    assert sorted(int(row.invoice_id) for row in clean_df.collect()) == list(
        range(1, 1002)
    )


def test_appending_new_months_shuffles_once_without_line_keys(
    spark, space, source, writes
):
    loader = ExtractLoader(spark, space.path("ledger"), space.database)
    loader.load(
        "february",
        create_retail_df(spark, retail_line(invoicedate="2025-02-01 10:15:00")),
    )
    assert loader.load("march", source.filter("invoice != '1001'")).table_rows == 1001
    plan = writes[loader.table]
    assert shuffles(plan) == 1
    assert "sha2" not in plan.partition("Exchange")[2]


def test_overlapping_append_samples_and_counts_extract_once(spark, space, long_extract):
    loader = ExtractLoader(spark, space.path("ledger"), space.database)
    loader.load("one", create_retail_df(spark, retail_line("0")))
    raw_df = retail_extracts(spark, long_extract)
    num_rows_read = rows_read(spark, lambda: loader.load("two", raw_df))
    assert loader.load("two", raw_df) == ("two", 2000, 999, 2997.0, 1000)
    # Six extract scans: one for months, one for skew detection, and two for each half (range
    # bounds and shuffle). The remaining rows are read from the table.
    assert num_rows_read // 2000 == 6


def test_compaction_preserves_row_clustering(spark, space):
    df = spark.range(12_000, numPartitions=12).withColumn("part", F.lit("only"))
    catalog.replace_table(df, space.table("appended"), ["part"], cluster=False)
    compacted_df = TableCompactor(
        spark, space.table("appended"), space.path("pending"), 20_000
    ).run()
    file_by_id = dict(compacted_df.select("id", "_metadata.file_name").collect())
    assert len(set(file_by_id.values())) > 1
    assert (
        sum(file_by_id[row_id] != file_by_id[row_id + 1] for row_id in range(11_999))
        < 500
    )


def test_single_task_splits_large_csv_into_multiple_files(spark, space):
    single_line_df = create_retail_df(spark, retail_line(description="two\nlines"))
    lines_df = spark.range(300_000, numPartitions=1).crossJoin(
        F.broadcast(single_line_df)
    )
    combined_df = combine_as_csv(lines_df, space.path("combined"))
    assert len(combined_df.inputFiles()) == 2
    assert collect_sorted_rows(combined_df.groupBy("description").count()) == [
        ("two\nlines", 300_000)
    ]


def test_only_anomaly_candidates_are_shuffled_by_customer(spark):
    normal_lines = [retail_line(str(i)) for i in range(20)]
    lines_df = clean_lines(
        create_retail_df(spark, *normal_lines, retail_line("odd", quantity=2000))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        anomalies_df = detect_anomalous_lines(lines_df)
        plan = get_physical_plan(anomalies_df)
    assert not re.search(r"Exchange hashpartitioning\(coalesce\(product_id", plan)
    assert re.search(
        r"Exchange hashpartitioning.*\n(.*Project.*\n)?.*Filter.*lot_scatter", plan
    )
    assert collect_sorted_rows(anomalies_df, "invoice_id", "reason") == [
        ("odd", "quantity_too_high")
    ]


def test_retail_job_shuffles_once(spark, space, source, writes):
    job = RetailJob(spark, space.path("export"), space.path("staging"), space.database)
    metrics = job.run(source.filter("invoice != '1001'"))
    assert (metrics.rows_read, metrics.rows_clean, metrics.table_rows) == (
        1000,
        1000,
        1000,
    )
    assert sum(map(shuffles, writes.values())) == 1


def get_range_shuffle_tasks(plan):
    """Return the partition count of the range shuffle used for deduplication."""
    return int(
        re.search(
            r"Exchange rangepartitioning\(country.*invoicedate.*?, (\d+)\)", plan
        )[1]
    )


def test_reconciliation_task_count_scales_with_input(source):
    report_df = reconciliation_report(source)
    doubled_report_df = reconciliation_report(source.union(source))
    assert (
        get_range_shuffle_tasks(get_physical_plan(doubled_report_df))
        >= 2 * get_range_shuffle_tasks(get_physical_plan(report_df)) - 1
    )
    counts = dict(report_df.collect())
    assert (counts["read"], counts["duplicate"], counts["clean"]) == (2000, 999, 1001)


@pytest.fixture
def checkpoints(source, monkeypatch):
    """Capture the physical plan of every checkpoint, in call order."""
    plans = []
    original_checkpoint = type(source).checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(source), "checkpoint", checkpoint_spy)
    return plans


def test_product_catalog_on_large_source_uses_more_tasks_than_cores(
    spark, source, checkpoints
):
    assert collect_sorted_rows(
        reports.product_catalog(clean_lines(source)), "line_count"
    ) == [(1001,)]
    assert (
        get_range_shuffle_tasks(checkpoints[0]) > spark.sparkContext.defaultParallelism
    )


def test_ranking_on_large_source_uses_more_tasks_than_cores(spark, source, checkpoints):
    assert collect_sorted_rows(
        reports.product_ranking(clean_lines(source)), "net_amount"
    ) == [(3003.0,)]
    assert (
        get_range_shuffle_tasks(checkpoints[0]) > spark.sparkContext.defaultParallelism
    )


def test_feed_is_partitioned_by_delivery_without_sort(
    spark, space, source, monkeypatch
):
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    create_parquet_feed(source, RETAIL_SOURCE, space.path("feed"))
    delivery_counts_df = (
        spark.read.parquet(space.path("feed/outbox")).groupBy("delivery").count()
    )
    assert collect_sorted_rows(delivery_counts_df) == [(0, 667), (1, 667), (2, 666)]
    assert writer_limits[0] > 3


def test_export_on_large_source_uses_more_tasks_than_cores(
    spark, space, source, writes
):
    assert collect_sorted_rows(
        retail_csv_export(spark, space.folder)
    ) == collect_sorted_rows(clean_lines(source))
    assert (
        get_range_shuffle_tasks(writes["export"])
        > spark.sparkContext.defaultParallelism
    )


def test_invoice_totals_avoid_per_product_shuffle(spark, space):
    raw_lines = [
        retail_line(stockcode=code, quantity=n)
        for code in ("P", "Q", None)
        for n in (1, 2)
    ]
    totals_df = reports.invoice_totals(
        stage(clean_lines(create_retail_df(spark, *raw_lines)), space.path("lines"))
    )
    assert shuffles(get_physical_plan(totals_df)) == 1
    assert collect_sorted_rows(totals_df, "line_count", "product_count") == [(6, 2)]


def test_forecast_on_large_source_uses_more_tasks_than_cores(spark, space, checkpoints):
    assert (
        collect_sorted_rows(
            models.retail_demand_forecast(spark, space.folder), "product_id"
        )
        == [("P",)] * 4
    )
    assert (
        get_range_shuffle_tasks(checkpoints[0]) > spark.sparkContext.defaultParallelism
    )


def test_sketches_on_large_source_use_more_tasks_than_cores(spark, source):
    sketches_df = estimates.build_customer_sketches(clean_lines(source))
    assert (
        get_range_shuffle_tasks(get_physical_plan(sketches_df))
        > spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_rows(sketches_df, "line_count") == [(1001,)]


def test_rfm_scores_on_large_source_use_more_tasks_than_cores(
    spark, source, checkpoints
):
    assert collect_sorted_rows(
        reports.rfm_scores(clean_lines(source)), "frequency"
    ) == [(1001,)]
    assert (
        get_range_shuffle_tasks(checkpoints[0]) > spark.sparkContext.defaultParallelism
    )


@pytest.fixture
def long_extract(spark, tmp_path, monkeypatch):
    """Return a directory with one Parquet file of 1,000 lines, each written twice.

    The file has 20 row groups, and the target task size is lowered so it counts as large.
    """
    lines = [retail_line(str(i), stockcode="PPPQ"[i % 4]) for i in range(1000)]
    file = tmp_path / "retail_extracts.parquet"
    pq.write_table(
        create_retail_df(spark, *lines, *lines).toArrow(), file, row_group_size=100
    )
    num_tasks = max(32, 2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(sizing, "_TASK_BYTES", file.stat().st_size // num_tasks)
    return str(tmp_path)


@pytest.fixture
def splits(monkeypatch):
    """Capture the row count of each input partition of the deduplication shuffle."""
    partition_sizes = []
    original_in_ranges = sizing.in_ranges

    def in_ranges_spy(df, keys):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_in_ranges(df, keys)

    monkeypatch.setattr(sizing, "in_ranges", in_ranges_spy)
    return partition_sizes


def test_product_catalog_reads_large_source_in_small_splits(
    spark, long_extract, splits
):
    products_df = analytics.retail_product_catalog(spark, long_extract)
    assert collect_sorted_rows(products_df, "product_id", "line_count") == [
        ("P", 750),
        ("Q", 250),
    ]
    assert sum(splits) == 2000
    assert max(splits) <= 600


def test_small_splits_preserve_session_state_and_cache(spark, long_extract):
    original_conf = spark.conf.getAll
    lines_df = retail_extracts(spark, long_extract).cache()
    try:
        assert retail_extracts(spark, long_extract).storageLevel.useMemory
    finally:
        lines_df.unpersist()
    assert lines_df.sparkSession is spark
    assert spark.conf.getAll == original_conf
    assert spark.catalog.listTables("global_temp", "source_*") == []


def test_cloned_session_inherits_sql_and_filesystem_settings(spark):
    inherited_conf = {
        "spark.sql.caseSensitive": "true",
        "fs.s3a.connection.maximum": "7",
    }
    overrides = {"spark.sql.shuffle.partitions": "3"}
    with session_settings(spark, inherited_conf):
        cloned_session = clone_session(spark, overrides)
    assert (inherited_conf | overrides).items() <= cloned_session.conf.getAll.items()


def test_ranking_reads_large_source_in_small_splits(spark, long_extract, splits):
    ranking_df = analytics.retail_product_ranking(spark, long_extract)
    ranks = collect_sorted_rows(
        ranking_df, "product_id", "product_rank", "cumulative_share"
    )
    assert ranks == [("P", 1, 0.75), ("Q", 2, 1.0)]
    assert sum(splits) == 2000
    assert max(splits) <= 600


def test_forecast_reads_large_source_in_small_splits(spark, long_extract, splits):
    forecast_df = models.retail_demand_forecast(spark, long_extract)
    assert (
        collect_sorted_rows(forecast_df, "product_id", "actual_units")
        == [("P", 0)] * 4 + [("Q", 0)] * 4
    )
    assert sum(splits) == 2000
    assert max(splits) <= 600


@pytest.fixture
def wide_range(spark, space, monkeypatch):
    """Yield cleaned lines for 2,000 products, where product n has quantity n.

    The target task size is lowered so the session's two shuffle partitions are too few.
    """
    lines = [
        retail_line(stockcode=str(n), quantity=n, price=1.0) for n in range(1, 2001)
    ]
    staged_df = stage(create_retail_df(spark, *lines).coalesce(1), space.path("lines"))
    num_tasks = max(32, 2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(
        sizing, "_TASK_BYTES", sizing.source_bytes(staged_df) // num_tasks
    )
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session_settings(spark, settings):
        yield clean_lines(staged_df)


@pytest.fixture
def stored_shares(wide_range, monkeypatch):
    """Capture the fraction of rows in the largest partition of each checkpoint."""
    fractions = []
    original_checkpoint = type(wide_range).checkpoint

    def checkpoint_spy(df):
        fractions.append(
            get_max_partition_fraction(checkpointed_df := original_checkpoint(df))
        )
        return checkpointed_df

    monkeypatch.setattr(type(wide_range), "checkpoint", checkpoint_spy)
    return fractions


def get_max_partition_fraction(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_high_cardinality_ranking_uses_small_partitions(
    spark, wide_range, stored_shares
):
    original_conf = spark.conf.getAll
    ranking_df = reports.product_ranking(wide_range)
    assert max(*stored_shares, get_max_partition_fraction(ranking_df)) < 0.25
    ranks = sorted(
        ranking_df.select("product_rank", "net_units", "cumulative_share").collect()
    )
    assert ranks == [
        (n, 2001 - n, n * (4001 - n) / (2000 * 2001)) for n in range(1, 2001)
    ]
    assert spark.conf.getAll == original_conf


def test_high_cardinality_forecast_uses_small_partitions(
    spark, wide_range, stored_shares
):
    original_conf = spark.conf.getAll
    forecast_df = forecasts.forecast_demand(wide_range, date(2025, 3, 3), weeks=1)
    assert max(*stored_shares, get_max_partition_fraction(forecast_df)) < 0.25
    units = sorted(
        (int(row.product_id), row.forecast_units) for row in forecast_df.collect()
    )
    assert units == [(n, pytest.approx(n / 2)) for n in range(1, 2001)]
    assert spark.conf.getAll == original_conf
