"""Train and apply the toxicity classifier defined in :mod:`compression_model`."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.llm import compression_model
from shopweave.llm.batches import make_arrow_udf, split_batch, map_partitions
from shopweave.llm.compression_model import (
    NUM_FEATURES,
    CompressionDictionaries,
    train_dictionaries,
)
from shopweave.workspace import Materializer, scratch

_NUM_FOLDS = 4
_SAMPLE_SCHEMA = pa.schema(
    {"hash": pa.int64(), "label": pa.int32(), "weight": pa.float64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class compression dictionaries and calibration coefficients, a few hundred KB at most."""

    toxic: bytes
    ordinary: bytes
    calibration: tuple[float, ...]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    texts_per_class: int = 20_000,
    bytes_per_class: int = 10 << 20,
) -> ToxicityModel:
    """Train a classifier on the documents labelled 1 (toxic) or 0 in ``labels``.

    The model is fitted on a deterministic random sample of untruncated, deduplicated texts, capped
    at ``texts_per_class`` and ``bytes_per_class`` for each class. Calibration is weighted to restore
    the original class proportions. Ids are used only to join texts to labels.

    Rows with a null id, text or label are ignored, and a text with conflicting labels is treated as
    toxic. If either class has no examples, the model gives every text the same score.
    """
    texts = documents.select(id_column, text_column).toDF("doc_id", "text").dropna()
    doc_labels = labels.select(id_column, F.col(label_column).cast("int")).toDF(
        "doc_id", "label"
    )
    with scratch(documents.sparkSession) as materializer:
        sample = _sample_texts(
            texts, doc_labels, texts_per_class, bytes_per_class, materializer
        )
        # Fit once per held-out fold to compute out-of-fold features, plus once on the full sample.
        fold_samples = sample.selectExpr(
            "*", f"explode(sequence(0, {_NUM_FOLDS})) AS left_out"
        )
        schema = "left_out int, toxic binary, ordinary binary, examples array<double>"
        partitioned = fold_samples.repartitionById(_NUM_FOLDS + 1, "left_out")
        fits = sorted(map_partitions(partitioned, _fit_fold, schema).collect())

    examples = np.array([value for fit in fits for value in fit.examples])
    label, weight, *features = examples.reshape(-1, 2 + NUM_FEATURES).T
    weight = weight * len(weight) / max(weight.sum(), 1)
    calibration = compression_model.calibrate(np.column_stack(features), label, weight)
    toxic, ordinary = (fits[-1].toxic, fits[-1].ordinary) if fits else (b"", b"")
    return ToxicityModel(bytes(toxic), bytes(ordinary), tuple(calibration.tolist()))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that each text, taken as a whole, is toxic.

    The score depends only on the text. Null and empty texts score the same as text with no toxic
    wording. All rows are preserved, and any existing ``score`` column is overwritten.
    """
    return documents.withColumn(
        "score", _build_score_column(documents, model, text_column)
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below ``threshold``, adding no columns."""
    return documents.filter(
        _build_score_column(documents, model, text_column) < threshold
    )


def _build_score_column(
    documents: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    return make_arrow_udf(
        documents.sparkSession, partial(_score_batch, model), "double"
    )(text_column)


def _sample_texts(
    texts: DataFrame,
    labels: DataFrame,
    max_texts: int,
    max_bytes: int,
    materializer: Materializer,
) -> DataFrame:
    """Draw a stratified sample, selecting by hash to avoid shuffling unsampled texts."""
    texts = texts.withColumn("hash", F.xxhash64("text"))
    sizes = texts.selectExpr("doc_id", "hash", "octet_length(text) AS bytes")
    labelled = sizes.join(labels.filter("label IN (0, 1)"), "doc_id").filter(
        f"bytes <= {max_bytes}"
    )
    deduplicated = materializer(
        labelled.groupBy("hash", "bytes").agg(F.max("label").alias("label"))
    )
    sample_rows = []
    for label, class_size in deduplicated.groupBy("label").count().collect():
        # Hashes are uniformly distributed, so this prefilter keeps the smallest and few others.
        max_hash = min(2**65 * (max_texts + 20) // class_size - 2**63, 2**63 - 1)
        candidates = deduplicated.filter(
            (F.col("label") == label) & (F.col("hash") <= max_hash)
        )
        smallest = candidates.orderBy("hash").limit(max_texts).toArrow()
        hashes = (
            smallest["hash"]
            .to_numpy()[np.cumsum(smallest["bytes"]) <= max_bytes]
            .tolist()
        )
        sample_rows += [
            {"hash": h, "label": label, "weight": class_size / len(hashes)}
            for h in hashes
        ]
    sample_keys = texts.sparkSession.createDataFrame(
        pa.Table.from_pylist(sample_rows, _SAMPLE_SCHEMA)
    )
    return (
        texts.drop("doc_id")
        .join(F.broadcast(sample_keys), "hash")
        .dropDuplicates(["hash"])
    )


def _fit_fold(sample: pa.Table) -> pa.Table:
    sample, held_out_fold = sample.sort_by("hash"), sample["left_out"][0].as_py()
    sample = pa.Table.from_batches(
        chunk for batch in sample.to_batches() for chunk in split_batch(batch)
    )
    is_training = pa.array(sample["hash"].to_numpy() % _NUM_FOLDS != held_out_fold)
    training = sample.filter(is_training)
    dictionaries = train_dictionaries(
        training["text"], training["label"].to_numpy() == 1
    )
    examples = [
        np.column_stack(
            [batch["label"], batch["weight"], dictionaries.measure(batch["text"])]
        ).ravel()
        for batch in sample.filter(pc.invert(is_training)).to_batches()
    ]
    return pa.table(
        {
            "left_out": pa.array([held_out_fold], pa.int32()),
            "toxic": [dictionaries.toxic],
            "ordinary": [dictionaries.ordinary],
            "examples": [np.concatenate([np.empty(0), *examples])],
        }
    )


@lru_cache(maxsize=1)
def _get_dictionaries(model: ToxicityModel) -> CompressionDictionaries:
    """Return the dictionaries, cached per worker so tasks reuse their memoized compression gains."""
    return CompressionDictionaries(model.toxic, model.ordinary)


def _score_batch(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    features = _get_dictionaries(model).measure(texts)
    return pa.array(
        compression_model.predict_probabilities(features, np.array(model.calibration))
    )
