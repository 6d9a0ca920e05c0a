"""Tests for customer job behavior: validation, staging, recovery and incremental writes."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopweave.plans.customer import publish
from shopweave.plans.customer.curate import curated_rows, preview
from shopweave.plans.customer.documents import build_customer_documents
from shopweave.plans.customer.erasure import CustomerStores
from shopweave.plans.customer.job import CustomerJob
from shopweave.plans.customer.merge import CustomerMerge
from shopweave.plans.customer.queries import read_curated
from shopweave.plans.customer.snapshots import publish_snapshots
from shopweave.plans.customer.tier_history import TierHistory
from shopweave.schemas import ARCHIVED_LINE, PAYLOAD, SchemaMismatch
from shopweave.session import session_settings
from shopweave.sinks import catalog
from shopweave.sinks.buckets import MissingState
from tests.comparison import list_data_files, collect_sorted_rows
from tests.records import (
    engagement_record,
    create_df,
    create_engagement_df,
    web,
    web_record,
)

FIRST = datetime(2025, 6, 15)
SECOND = datetime(2026, 6, 15)


@pytest.fixture
def sources(spark):
    return (
        web(
            spark,
            web_record(1, "ann", ("t1", 4500.5), ("t2", 1200.0)),
            web_record(2, "bo", ("t3", 16000.0), ("t4", 5000.0), region="EAST"),
            web_record(3, "cy", region=""),
        ),
        create_engagement_df(
            spark,
            engagement_record(1, "ann", (320, 3), (145, 2)),
            engagement_record(2, "bo", (210, 2), tier="silver", points=2**31),
            engagement_record(3, "never bought", (60, 1)),
        ),
    )


@pytest.fixture
def job(spark, space):
    return CustomerJob(spark, space.path("staging"), space.database, run_time=FIRST)


def test_job_scores_flags_and_keeps_customers_without_transactions(spark, job, sources):
    result_df = job.run(*sources)
    columns = [
        "customer_id",
        "txn_amount",
        "loyalty_tier",
        "engagement_score",
        "is_high_value",
    ]
    assert collect_sorted_rows(result_df, *columns, "region") == [
        ("ann", 1200.0, "gold", 27.13, False, "NORTH"),
        ("ann", 4500.5, "gold", 27.13, False, "NORTH"),
        ("bo", 5000.0, "silver", 10.5, False, "EAST"),
        ("bo", 16000.0, "silver", 10.5, True, "EAST"),
        ("cy", 0.0, "unrated", None, False, None),
    ]
    assert [row["engagement_score"] for row in preview(result_df).collect()] == [
        27.13,
        27.13,
        10.5,
    ]
    metadata = catalog.describe_table(spark, job.table_name)
    assert (metadata["file_format"], metadata["partition_column"]) == (
        "parquet",
        "region",
    )


def test_rerun_overwrites_all_outputs(spark, job, sources):
    job.run(*sources)
    result_df = job.run(
        web(spark, web_record(1, "dee", ("t9", 1.0))), create_engagement_df(spark)
    )
    assert collect_sorted_rows(result_df, "customer_id") == [("dee",)]
    stages = ("transactions", "engagement", "curated")
    assert [spark.read.parquet(job.folder(name)).count() for name in stages] == [
        1,
        0,
        1,
    ]


def test_schema_mismatch_names_missing_or_mistyped_column(job, sources):
    web_df, engagement_df = sources
    missing_city_df = web_df.withColumn(
        "contact", F.col("contact").dropFields("address.city")
    )
    with pytest.raises(
        SchemaMismatch, match="web source: column contact.address.city is missing"
    ):
        job.run(missing_city_df, engagement_df)
    with pytest.raises(
        SchemaMismatch, match="engagement source: column loyalty is missing$"
    ):
        job.run(web_df, engagement_df.drop("loyalty"))
    with pytest.raises(SchemaMismatch, match="column region is int, not string"):
        job.run(web_df.withColumn("region", F.lit(1)), engagement_df)


def test_resume_reuses_finished_stages_and_discards_partial_output(spark, job, sources):
    job.stage_sources(*sources)
    staged_files = list_data_files(spark, job.folder("transactions")) + list_data_files(
        spark, job.folder("engagement")
    )
    partial_df = curated_rows(
        web(spark, web_record(1, "partial")), create_engagement_df(spark)
    )
    partial_df.write.parquet(job.folder("curated"))
    assert not spark.catalog.tableExists(job.table_name)

    result_df = replace(job, resume=True).run(*sources)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        curated_rows(*sources, FIRST)
    )
    assert set(staged_files) <= set(list_data_files(spark, job.staging_dir))


def test_resume_ignores_stages_from_another_run(spark, job, sources):
    job.run(*sources)
    later_job = replace(job, run_time=SECOND, resume=True)
    result_df = later_job.run(
        web(spark, web_record(1, "dee")), create_engagement_df(spark)
    )
    assert collect_sorted_rows(result_df, "customer_id") == [("dee",)]


def test_declared_table_enforces_schema_and_reports_overflow(spark, space, sources):
    curated_df = curated_rows(*sources)
    table_name = space.table("declared")
    report_path = space.path("report")
    for _ in range(2):
        stored_df = publish.overwrite_declared_table(
            curated_df.select(sorted(curated_df.columns)), table_name, report_path
        )
    assert stored_df.count() == 5
    assert dict(stored_df.dtypes)["loyalty_points"] == "int"
    assert collect_sorted_rows(spark.read.parquet(report_path)) == [("bo", 2**31)]
    with pytest.raises(
        SchemaMismatch, match="city is missing; column town is not declared"
    ):
        publish.overwrite_declared_table(
            curated_df.withColumnRenamed("city", "town"), table_name, report_path
        )


def test_refresh_does_not_rewrite_other_region_partitions(spark, space, sources):
    table_name = space.table("curated")
    original_files = catalog.replace_table(
        curated_rows(*sources, FIRST), table_name, ["region"]
    ).inputFiles()
    for _ in range(2):
        refreshed_df = publish.refresh_regions(
            curated_rows(*sources, SECOND), table_name, ["EAST", "NOWHERE"]
        )
    assert set(original_files) & set(refreshed_df.inputFiles()) == {
        path for path in original_files if "=EAST" not in path
    }
    assert collect_sorted_rows(
        refreshed_df.groupBy("region", F.year("load_timestamp")).count()
    ) == [
        (None, 2025, 1),
        ("EAST", 2026, 2),
        ("NORTH", 2025, 2),
    ]


def test_sorted_export_writes_sorted_files_that_do_not_overlap(spark, space, awkward):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_df = publish.export_sorted(
            read_curated(spark, awkward), space.path("export")
        )
    files = sorted(exported_df.inputFiles())
    row_numbers = [
        row["row_no"] for path in files for row in spark.read.parquet(path).collect()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, exported_df.count() + 1))


def test_merge_recovers_from_interrupted_partition_overwrite(
    spark, space, sources, monkeypatch
):
    merger = CustomerMerge(spark, space.path("state"), space.database)
    merger.merge("first", *sources, FIRST)
    batch = (
        web(
            spark,
            web_record(0, "ann", ("t1", 1.0)),
            web_record(4, "cy", region="EAST"),
            web_record(5, "never bought", ("t5", 2.0)),
        ),
        create_engagement_df(
            spark, engagement_record(4, "bo", (30, 2), tier="bronze", on="2024-01-01")
        ),
    )

    def truncate_partition_and_fail(df, table_name, partition_by):
        catalog.truncate_partition(
            spark, table_name, {"region": "NORTH", "bucket": df.first().bucket}
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "replace_partitions", truncate_partition_and_fail)
        merger.merge("second", *batch, SECOND)
    merger.merge("second", *batch, SECOND)

    result_df = merger.rows().withColumn("year", F.year("load_timestamp"))
    assert collect_sorted_rows(
        result_df, "txn_amount", "loyalty_tier", "total_sessions", "region", "year"
    ) == [
        (0.0, "unrated", 0, "EAST", 2026),
        (2.0, "gold", 1, "NORTH", 2026),
        (1200.0, "gold", 2, "NORTH", 2025),
        (4500.5, "gold", 2, "NORTH", 2025),
        (5000.0, "silver", 2, "EAST", 2026),
        (16000.0, "silver", 2, "EAST", 2026),
    ]
    files = list_data_files(spark, space.folder)
    merger.merge("second", *batch)
    assert list_data_files(spark, space.folder) == files


def test_late_arriving_record_splits_tier_period(spark, space):
    history = TierHistory(spark, space.table("history"), space.path("state"))
    history.merge(
        "first",
        create_engagement_df(
            spark,
            engagement_record(1, "ann", points=1, on="2025-01-01"),
            engagement_record(2, "ann", points=3, on="2025-03-01"),
            engagement_record(3, "bo"),
        ),
    )
    late_df = create_engagement_df(
        spark, engagement_record(4, "ann", tier="silver", points=2, on="2025-02-01")
    )
    history.merge("late", late_df)
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    assert collect_sorted_rows(history.merge("the same again", late_df)) == [
        ("ann", january, february, "gold", None, 1, False),
        ("ann", february, march, "silver", "gold", 2, False),
        ("ann", march, None, "gold", "silver", 3, True),
        ("bo", january, None, "gold", None, 1, True),
    ]


def test_merge_does_not_read_or_rewrite_unaffected_buckets(spark, space):
    merger = CustomerMerge(spark, space.path("state"), space.database, buckets=4)
    customer_ids = [f"c{i}" for i in range(40)]
    web_df = web(
        spark, *(web_record(1, customer_id, ("t", 1.0)) for customer_id in customer_ids)
    )
    merger.merge(
        "all",
        web_df,
        create_engagement_df(
            spark, *(engagement_record(1, customer_id) for customer_id in customer_ids)
        ),
    )
    stored_df = spark.table(space.table(publish.DEFAULT_TABLE))
    target_partition = (
        f"bucket={stored_df.filter(F.col('customer_id') == 'c0').first().bucket}"
    )

    files = Path(urlparse(space.folder).path).rglob("*.parquet")
    unaffected_files = {
        file: file.read_bytes() for file in files if target_partition not in file.parts
    }
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    merger.merge(
        "one",
        web(spark, web_record(2, "c0", ("t", 2.0), region="EAST")),
        create_engagement_df(spark),
    )
    for file, content in unaffected_files.items():
        assert file.read_bytes() == b"unreadable"
        file.write_bytes(content)
    # Three unaffected buckets, each with a file in the table and in all three state datasets.
    assert len(unaffected_files) == 3 * 4
    assert collect_sorted_rows(
        merger.rows().groupBy("region", "txn_amount").count()
    ) == [
        ("EAST", 2.0, 1),
        ("NORTH", 1.0, 39),
    ]


def test_tier_history_merge_requires_state(spark, space):
    engagement_df = create_engagement_df(spark, engagement_record(1, "ann"))
    TierHistory(spark, space.table("history"), space.path("state")).merge(
        "first", engagement_df
    )
    with pytest.raises(MissingState):
        TierHistory(spark, space.table("history"), space.path("other")).merge(
            "second", engagement_df
        )


def test_erased_customer_is_purged_and_not_reingested(spark, space):
    merger = CustomerMerge(spark, space.path("state"), space.database, buckets=2)
    stores = CustomerStores(merger, space.folder)

    def ingest_batch(batch_id):
        customer_ids = ["K-7", " k-7", "K-77"]
        # Synthetic payloads with truncated JSON bodies.
        payloads = [
            (10 * batch_id + i, None, 200, f'{{"id": "{customer_id}')
            for i, customer_id in enumerate(customer_ids)
        ]
        stores.deliver(
            str(batch_id),
            web(
                spark,
                *(
                    web_record(batch_id, customer_id, (f"t{batch_id}", 1.0))
                    for customer_id in customer_ids
                ),
            ),
            create_engagement_df(
                spark,
                *(
                    engagement_record(batch_id, customer_id, (60, 1))
                    for customer_id in customer_ids
                ),
            ),
            create_df(spark, PAYLOAD, payloads),
            create_df(spark, ARCHIVED_LINE, []),
        )

    ingest_batch(1)
    ingest_batch(2)
    stores.erase(create_df(spark, "customer_id string", [("K-7 ",), ("k-7",), (None,)]))
    for file in Path(urlparse(space.folder).path).rglob("*.parquet"):
        id_match = re.search(r"(?i)k-7\b", str(pq.ParquetFile(file).read().to_pylist()))
        assert not id_match or file.parent.name == "erased_ids"
    ingest_batch(3)
    assert collect_sorted_rows(stores.erased_ids()) == [("k-7",)]
    assert [df.count() for df in stores.contents().values()] == [3, 3, 1, 3]


def test_rerun_overwrites_only_snapshots_in_date_range(spark, space):
    table_name = space.table("snapshots")
    months = [date(2025, month, 1) for month in (2, 3, 4, 5)]
    publish_snapshots(
        web(spark, web_record(1, "ann")),
        create_engagement_df(spark),
        months[0],
        months[3],
        table_name,
    )
    late_df = web(spark, web_record(2, "bo", pulled_at=datetime(2025, 3, 1)))
    published_df = publish_snapshots(
        late_df, create_engagement_df(spark), months[1], months[2], table_name
    )
    assert collect_sorted_rows(published_df, "snapshot_date", "customer_id") == [
        (months[0], "ann"),
        (months[2], "bo"),
        (months[3], "ann"),
    ]


def test_documents_are_paginated(spark):
    record = web_record(
        1, "ann", *((txn_id, 1.0) for txn_id in ("c", None, "a", "d", "b"))
    )
    pages_df = build_customer_documents(
        curated_rows(web(spark, record), create_engagement_df(spark)), page_rows=2
    )
    assert collect_sorted_rows(
        pages_df, "page_no", "transactions.txn_id", "loyalty.loyalty_tier"
    ) == [
        (1, [None, "a"], "unrated"),
        (2, ["b", "c"], "unrated"),
        (3, ["d"], "unrated"),
    ]
