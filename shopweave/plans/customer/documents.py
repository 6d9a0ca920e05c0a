"""Export the curated table as nested JSON documents for per-customer lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.ordered import with_running_aggregates
from shopweave.schemas import CURATED_ROW
from shopweave.sinks.files import overwrite_writer

# Maps each nested object in a document to the curated columns it contains.
_NESTED_OBJECT_COLUMNS = {
    "loyalty": ["loyalty_tier", "loyalty_points"],
    "engagement": [
        "total_sessions",
        "total_engagement_sec",
        "avg_pages_per_session",
        "engagement_score",
    ],
}
_EXPORTED_COLUMNS = [
    name for name in CURATED_ROW.names if name not in ("customer_id", "load_timestamp")
]
_TRANSACTION_COLUMNS = [
    name
    for name in _EXPORTED_COLUMNS
    if not any(name in columns for columns in _NESTED_OBJECT_COLUMNS.values())
]


def build_customer_documents(curated: DataFrame, page_rows: int = 1000) -> DataFrame:
    """Build one document per customer and page of transactions, ordered by timestamp and id.

    Pagination bounds the document size, and no task ever holds all rows of a large customer.
    """
    order_by = ["txn_timestamp", "txn_id"]
    numbered = with_running_aggregates(
        curated.drop("load_timestamp"), ["customer_id"], order_by, {"nth": F.lit(1)}
    )
    page_no = F.expr(f"int((nth - 1) DIV {page_rows} + 1) AS page_no")
    transactions = F.collect_list(
        F.struct("nth", F.struct(*_TRANSACTION_COLUMNS).alias("element"))
    )
    return numbered.groupBy("customer_id", page_no).agg(
        *(
            F.first(F.struct(*columns)).alias(name)
            for name, columns in _NESTED_OBJECT_COLUMNS.items()
        ),
        F.sort_array(transactions)["element"].alias("transactions"),
    )


def export_documents(
    curated: DataFrame, output_dir: str, page_rows: int = 1000
) -> DataFrame:
    """Overwrite ``output_dir`` with the documents as JSON Lines and read them back."""
    documents = build_customer_documents(curated, page_rows)
    overwrite_writer(documents).json(output_dir, ignoreNullFields=False)
    return curated.sparkSession.read.json(output_dir, documents.schema, mode="FAILFAST")


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents into curated rows with ``page_no`` and the in-page position ``txn_no``."""
    exploded = documents.select(
        "*", F.posexplode("transactions").alias("place", "element")
    )
    key_columns = ["customer_id", "page_no", (F.col("place") + 1).alias("txn_no")]
    flattened = exploded.select(
        *key_columns, "element.*", *(f"{name}.*" for name in _NESTED_OBJECT_COLUMNS)
    )
    return flattened.select("customer_id", "page_no", "txn_no", *_EXPORTED_COLUMNS)
