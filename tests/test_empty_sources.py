"""Tests that jobs succeed and return no rows when their source tables are empty."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopweave.models import queries as models
from shopweave.plans.customer import queries as customer
from shopweave.plans.ingest import queries as ingest
from shopweave.plans.retail import queries as retail
from shopweave.streaming import queries as streaming


@pytest.fixture(scope="module")
def empty_tables(awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        customer.customer_360_from_json,
        retail.retail_csv_to_table,
        ingest.json_inferred_flatten,
        streaming.stream_web_landing,
        streaming.stream_customer_360,
        streaming.stream_engagement_scores,
        streaming.stream_high_value_alerts,
        streaming.stream_checkout_matching,
        streaming.stream_retail_load,
        streaming.stream_retail_hourly_revenue,
        models.churn_prediction,
        models.customer_segments,
        models.retail_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
