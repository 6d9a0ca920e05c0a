"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All but the last preserve their input
columns, including any extra ones. Null text is treated as empty, rows with a null id are never
treated as duplicates, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.llm.decontamination import find_leaks
from shopweave.llm.packing import pack_pieces
from shopweave.llm.queries import (
    SEQUENCE_TOKENS,
    build_checksummed_pieces,
    read_table,
    train_model_with_holdout,
)
from shopweave.llm.simhash import drop_near_duplicates
from shopweave.llm.suffix_dedup import drop_repeated_spans
from shopweave.llm.toxicity import drop_toxic
from shopweave.session import build_session
from shopweave.workspace import materialize, scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs, train_model_with_holdout(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest document id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in an earlier document and recompute ``n_chars`` if present."""
    deduplicated = drop_repeated_spans(docs, min_bytes=50)
    updated_columns = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return deduplicated.withColumns(updated_columns)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the benchmark table in ``sf_dir``."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ids and assign each piece a position in a sequence."""
    return pack_pieces(build_checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, persisting intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with scratch(spark) as store:
        for stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on a folder of tables and write the packed pieces."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new Parquet folder")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
