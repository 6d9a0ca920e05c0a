"""Tests for how often deliveries and erasures scan their sources and stored tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shopweave.plans.customer.erasure import CustomerStores
from shopweave.plans.customer.merge import CustomerMerge
from shopweave.schemas import ARCHIVED_LINE, PAYLOAD
from shopweave.sinks import catalog
from tests.comparison import collect_sorted_rows, rows_read
from tests.records import (
    engagement_record,
    create_df,
    create_engagement_df,
    web,
    web_record,
)


def create_df_with_read_counter(spark, schema, rows):
    """Return a DataFrame of the given rows and an accumulator that counts rows read from it."""
    read_counter = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(rows, 1).map(
        lambda row: read_counter.add(1) or row
    )
    return spark.createDataFrame(rdd, schema), read_counter


@pytest.fixture
def stores(spark, space):
    curated = CustomerMerge(spark, space.path("state"), space.database, buckets=4)
    return CustomerStores(curated, space.folder)


def test_replace_where_scans_only_partitions_without_new_rows(spark, space):
    table = space.table("parts")
    schema = "id int, region string, bucket int"
    regions = ["kept", None, "a b/c%"]
    existing_rows = [(n, region, n % 2) for n in range(100) for region in regions]
    catalog.replace_table(
        create_df(spark, schema, existing_rows), table, ["region", "bucket"]
    )
    for file in Path(urlparse(space.folder).path).rglob("region=a*/*/*.parquet"):
        file.rename(file.with_name(f"by hand 100% {file.name}"))

    new_df = create_df(spark, schema, [(-1, "kept", 0), (-2, "", 0)])
    in_first_bucket = F.col("bucket") == 0
    assert (
        rows_read(spark, lambda: catalog.replace_where(new_df, table, in_first_bucket))
        == 50
    )
    assert collect_sorted_rows(spark.table(table).filter(in_first_bucket)) == [
        (-2, None, 0),
        (-1, "kept", 0),
    ]
    assert spark.table(table).filter(~in_first_bucket).count() == 150


def test_raw_records_and_erasure_requests_are_read_once(spark, stores):
    # The truncated lines and the failed HTTP request are synthetic test data.
    raw_lines = [(1, '{"ann'), (1, '{"cy'), (2, '{"bo'), (2, '{"bo')]
    archive_rows = [
        {"line_id": n, "file_name": "log", "line_text": text} for n, text in raw_lines
    ]
    lines_df, lines_read = create_df_with_read_counter(
        spark, ARCHIVED_LINE, archive_rows
    )
    request_rows = [(" ANN",), ("ann",), ("",), (None,)]
    requests_df, requests_read = create_df_with_read_counter(
        spark, "customer_id string", request_rows
    )
    web_df = web(
        spark, *(web_record(1, name, ("t", 1.0)) for name in ("Ann", "bo", "bo", ""))
    )
    engagement_df = create_engagement_df(
        spark, engagement_record(1, None), engagement_record(2, "ann ")
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    stores.erase(requests_df)
    stores.deliver(
        "first",
        web_df,
        engagement_df,
        create_df(spark, PAYLOAD, [(3, None, 503, None)]),
        lines_df,
    )
    empty_dfs = create_df(spark, PAYLOAD, []), create_df(spark, ARCHIVED_LINE, [])
    stores.deliver(
        "erased",
        web_df.filter("customer_id = 'Ann'"),
        create_engagement_df(spark),
        *empty_dfs,
    )

    contents = stores.contents()
    assert collect_sorted_rows(contents["curated"], "customer_id") == [("",), ("bo",)]
    assert collect_sorted_rows(contents["web_stage"], "customer_id") == [
        ("",),
        ("bo",),
        ("bo",),
    ]
    assert collect_sorted_rows(contents["engagement_stage"], "customer_id") == [(None,)]
    assert collect_sorted_rows(contents["quarantine"], "source_id", "raw_text") == [
        *raw_lines[2:],
        (3, None),
    ]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert (lines_read.value, requests_read.value) == (
        len(raw_lines),
        len(request_rows),
    )
