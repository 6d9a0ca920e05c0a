"""Entry points that run the customer jobs on a directory of source tables.

Each call writes to its own workspace. Incremental jobs run as a backfill: records delivered before
``first_load`` form the initial load, and the remaining records are loaded as of ``second_load``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.dates import utc_start_of_day
from shopweave.operators.diff import diff
from shopweave.plans.customer import documents, engagement, publish
from shopweave.plans.customer.curate import curated_rows, preview, stitched_rows
from shopweave.plans.customer.erasure import CustomerStores
from shopweave.plans.customer.job import CustomerJob
from shopweave.plans.customer.merge import CustomerMerge
from shopweave.plans.customer.publish import DEFAULT_TABLE
from shopweave.plans.customer.snapshots import publish_snapshots
from shopweave.plans.customer.tier_history import TierHistory
from shopweave.plans.customer.web import TRANSACTION_KEY, flat_transactions
from shopweave.sinks.files import stage
from shopweave.sources import tables
from shopweave.sources.text_files import unpack_archive
from shopweave.workspace import Workspace

FIRST_LOAD = date(2025, 10, 1)
SECOND_LOAD = date(2026, 2, 1)

# Columns that identify a row or a person, used to audit an erasure.
_AUDIT_COLUMNS = (
    """store customer_id email region txn_id txn_amount loyalty_tier total_sessions
    engagement_score source source_id unit_no raw_text""".split()
)

Sources = tuple[DataFrame, DataFrame]


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the web and engagement source tables."""
    return tables.web_customers(spark, data_dir), tables.engagement_logs(
        spark, data_dir
    )


def read_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated rows from the source tables without writing anything."""
    return curated_rows(*read_sources(spark, data_dir))


def publish_curated(spark: SparkSession, data_dir: str) -> str:
    """Publish the curated rows without staging intermediate data and return the table name."""
    table = Workspace(spark, "customers").table(DEFAULT_TABLE)
    publish.replace_by_region(read_curated(spark, data_dir), table)
    return table


def _split_sources(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[Sources, Sources]:
    web, logs = read_sources(spark, data_dir)
    earlier_web, later_web = tables.split_by_delivery(web, "pulled_at", cutoff)
    earlier_logs, later_logs = tables.split_by_delivery(logs, "landed_at", cutoff)
    return (earlier_web, earlier_logs), (later_web, later_logs)


def customer_360_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full customer job on nested records and return the published table."""
    workspace = Workspace(spark, "customers")
    job = CustomerJob(spark, workspace.path("staging"), workspace.database)
    return job.run(*read_sources(spark, data_dir))


def customer_360_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full customer job on raw API payloads and engagement files."""
    workspace = Workspace(spark, "customers")
    logs_dir = unpack_archive(
        tables.engagement_lines(spark, data_dir), workspace.path("engagement")
    )
    job = CustomerJob(spark, workspace.path("staging"), workspace.database)
    return job.run_from_json(
        workspace.path("landing"), logs_dir, tables.web_payloads(spark, data_dir)
    )


def analytics_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated table and preview high-value and engaged-customer transactions."""
    return preview(spark.table(publish_curated(spark, data_dir)))


def web_transactions_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one row per delivered transaction, keeping customers with no transactions."""
    transactions = flat_transactions(tables.web_customers(spark, data_dir))
    return stage(transactions, Workspace(spark, "staging").path("transactions"))


def sessions_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered session, with its device, page count and loyalty state."""
    return engagement.flat_sessions(tables.engagement_logs(spark, data_dir))


def engagement_rollup_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage session metrics per customer and loyalty state."""
    rollup = engagement.loyalty_state_rollup(tables.engagement_logs(spark, data_dir))
    return stage(
        engagement.rollup_metrics(rollup),
        Workspace(spark, "staging").path("engagement"),
    )


def stitch_staged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged engagement to staged transactions, keeping every web row as delivered."""
    job = CustomerJob(spark, Workspace(spark, "staging").folder)
    return stitched_rows(*job.stage_sources(*read_sources(spark, data_dir)))


def curated_declared_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated rows into a table with a predefined schema."""
    workspace = Workspace(spark, "customers")
    curated = stage(read_curated(spark, data_dir), workspace.path("curated"))
    return publish.overwrite_declared_table(
        curated, workspace.table(DEFAULT_TABLE), workspace.path("unfit_points")
    )


def curated_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated rows sorted by customer, each with its position."""
    return publish.export_sorted(
        read_curated(spark, data_dir), Workspace(spark, "export").folder
    )


def customer_360_upsert(
    spark: SparkSession,
    data_dir: str,
    first_load: date = FIRST_LOAD,
    second_load: date = SECOND_LOAD,
) -> DataFrame:
    """Publish the initial batch, upsert the incremental batch, and return the table."""
    initial_batch, incremental_batch = _split_sources(spark, data_dir, first_load)
    workspace = Workspace(spark, "customers")
    target = CustomerMerge(spark, workspace.path("state"), workspace.database)
    target.merge(first_load.isoformat(), *initial_batch, utc_start_of_day(first_load))
    target.merge(
        second_load.isoformat(), *incremental_batch, utc_start_of_day(second_load)
    )
    return target.rows()


def customer_360_region_refresh(
    spark: SparkSession,
    data_dir: str,
    regions: Sequence[str] = ("EAST", "SOUTH"),
    first_load: date = FIRST_LOAD,
    second_load: date = SECOND_LOAD,
) -> DataFrame:
    """Publish the initial batch, refresh ``regions`` from all records, and return the table."""
    initial_batch, _ = _split_sources(spark, data_dir, first_load)
    table = Workspace(spark, "customers").table(DEFAULT_TABLE)
    publish.replace_by_region(
        curated_rows(*initial_batch, utc_start_of_day(first_load)), table
    )
    current = curated_rows(
        *read_sources(spark, data_dir), utc_start_of_day(second_load)
    )
    return publish.refresh_regions(current, table, regions)


def curated_run_diff(
    spark: SparkSession, data_dir: str, first_load: date = FIRST_LOAD
) -> DataFrame:
    """Report the curated rows and columns changed by records delivered since ``first_load``."""
    initial_batch, _ = _split_sources(spark, data_dir, first_load)
    current = read_curated(spark, data_dir)
    return diff(
        curated_rows(*initial_batch),
        current,
        TRANSACTION_KEY,
        ignore=["load_timestamp"],
    )


def loyalty_tier_history(
    spark: SparkSession, data_dir: str, first_load: date = FIRST_LOAD
) -> DataFrame:
    """Merge an initial and an incremental batch into the tier history and return it."""
    logs = tables.engagement_logs(spark, data_dir)
    initial_batch, incremental_batch = tables.split_by_delivery(
        logs, "landed_at", first_load
    )
    workspace = Workspace(spark, "loyalty")
    history = TierHistory(
        spark, workspace.table("loyalty_tier_history"), workspace.path("state")
    )
    history.merge(f"before {first_load}", initial_batch)
    return history.merge(f"since {first_load}", incremental_batch)


def customer_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 2, 1),
    last: date = SECOND_LOAD,
) -> DataFrame:
    """Publish a point-in-time snapshot of every customer as of the start of each month."""
    table = Workspace(spark, "customers").table("customer_snapshots")
    return publish_snapshots(*read_sources(spark, data_dir), first, last, table)


def customer_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated rows as JSON documents per customer, then read back and flatten them."""
    curated = read_curated(spark, data_dir)
    output_dir = Workspace(spark, "documents").folder
    return documents.flatten_documents(documents.export_documents(curated, output_dir))


def customer_erasure(
    spark: SparkSession, data_dir: str, first_load: date = FIRST_LOAD
) -> DataFrame:
    """Load and erase in two batches split at ``first_load``, and return every store's contents."""
    initial_batch, incremental_batch = _split_sources(spark, data_dir, first_load)
    payloads = tables.web_payloads(spark, data_dir)
    payloads = tables.split_by_delivery(payloads, "pulled_at", first_load)
    requests = tables.erasure_requests(spark, data_dir)
    requests = tables.split_by_delivery(requests, "requested_at", first_load)
    lines = tables.engagement_lines(spark, data_dir)

    workspace = Workspace(spark, "customers")
    stores = CustomerStores(
        CustomerMerge(spark, workspace.path("state"), workspace.database),
        workspace.folder,
    )
    stores.deliver(
        f"before {first_load}", *initial_batch, payloads[0], lines.filter(F.lit(False))
    )
    stores.erase(requests[0])
    stores.deliver(f"since {first_load}", *incremental_batch, payloads[1], lines)
    stores.erase(requests[1])
    store_dfs = (
        df.withColumn("store", F.lit(name)) for name, df in stores.contents().items()
    )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), store_dfs
    ).select(_AUDIT_COLUMNS)
