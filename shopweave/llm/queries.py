"""Queries that run the corpus operators on a data directory's tables with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.llm.decontamination import build_contamination_report, find_leaks
from shopweave.llm.embedding_dedup import cluster_embeddings
from shopweave.llm.html_extraction import extract_main_text
from shopweave.llm.license_scan import scan_licenses
from shopweave.llm.packing import pack_pieces
from shopweave.llm.simhash import cluster_by_simhash
from shopweave.llm.suffix_dedup import remove_spans, mark_repeats
from shopweave.llm.tokenizing import tokenize_documents, resolve_tokenizer_path
from shopweave.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from shopweave.llm.url_filter import compile_rules, apply_url_rules

SEQUENCE_TOKENS = 2048

# Crawl policy rules as (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Hold out 20% of the documents to evaluate the toxicity model.
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings at cosine similarity >= 0.93 and keep one per cluster."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), group_column="label"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked according to the crawl policy."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, compile_rules(rules)).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = build_checksummed_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def build_checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence and add a CRC-32 of their token ids."""
    pieces = tokenize_documents(documents, resolve_tokenizer_path(), SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a SHA-256 of the remainder."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped_text = remove_spans(spark, F.col("row.text"), F.col("spans"))
    marked = mark_repeats(documents).withColumn("kept", deduped_text)
    return marked.selectExpr(
        "row.doc_id",
        "bigint(zeroifnull(octet_length(row.text))) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains leaked benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return build_contamination_report(documents, leaks)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "boilerplate_chars"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_by_simhash(read_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, train_model_with_holdout(documents, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def train_model_with_holdout(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.filter(f"NOT {HOLDOUT_PREDICATE}"))
