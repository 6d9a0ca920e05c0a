"""Refund probability model for transactions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.models.training import fit_linear, assemble_features
from shopweave.operators.joins import lookup_join
from shopweave.plans.customer.web import TRANSACTION_KEY, with_txn_date
from shopweave.session import run_concurrently
from shopweave.sinks.files import stage
from shopweave.workspace import checkpoint

_CATEGORICAL_COLUMNS = ("txn_category", "txn_currency", "customer_id")
_FOLDS = 5
# Smoothing strength: a value's refund rate outweighs the base rate beyond this many transactions.
_PRIOR_TRANSACTIONS = 20
_FEATURES = [
    *(f"{column}_risk[fold]" for column in _CATEGORICAL_COLUMNS),
    "log1p(greatest(txn_amount, 0))",
]


def predict_refund_probabilities(
    transactions: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on settled transactions before the cutoff and score those on or after it.

    Category, currency and customer are target encoded as smoothed log odds ratios against the base
    refund rate, which handles any cardinality and encodes unseen values as zero. Training rows use
    out-of-fold encodings to prevent target leakage.
    """
    fold_id = F.pmod(F.xxhash64(*TRANSACTION_KEY), F.lit(_FOLDS))
    settled = checkpoint(
        with_txn_date(transactions)
        .filter("txn_id IS NOT NULL AND txn_date IS NOT NULL")
        .filter(F.col("txn_status").isin("completed", "refunded"))
        .select(
            *_CATEGORICAL_COLUMNS,
            "txn_id",
            "txn_amount",
            (F.col("txn_status") == "refunded").alias("refunded"),
            F.when(F.col("txn_date") < cutoff, fold_id).otherwise(_FOLDS).alias("fold"),
        )
    )
    train_df = settled.filter(F.col("fold") < _FOLDS)
    test_df = settled.filter(F.col("fold") == _FOLDS)
    base_rate = train_df.agg((F.count_if("refunded") + 1) / (F.count("*") + 2)).first()[
        0
    ]
    staged_encodings = run_concurrently(
        settled.sparkSession,
        *(
            partial(
                stage,
                _out_of_fold_log_odds(train_df, name, base_rate),
                f"{model_dir}/{name}",
            )
            for name in _CATEGORICAL_COLUMNS
        ),
    )
    encodings = dict(zip(_CATEGORICAL_COLUMNS, staged_encodings))
    model = fit_linear(
        _join_risk_features(train_df, encodings),
        _FEATURES,
        F.col("refunded"),
        "binomial",
        f"{model_dir}/weights",
    )
    scored = model.transform(
        assemble_features(_join_risk_features(test_df, encodings), _FEATURES)
    )
    return scored.selectExpr(
        *TRANSACTION_KEY,
        "refunded",
        "least(greatest(prediction, 1e-9), 1 - 1e-9) AS refund_probability",
    )


def _out_of_fold_log_odds(
    train_df: DataFrame, column: str, base_rate: float
) -> DataFrame:
    """Return each value's log odds ratios: one per held-out fold, then one over all folds."""

    def log_odds_ratio(is_included: Column) -> Column:
        refunded = F.count_if(is_included & F.col("refunded")) / base_rate
        not_refunded = F.count_if(is_included & ~F.col("refunded")) / (1 - base_rate)
        return F.log(
            (refunded + _PRIOR_TRANSACTIONS) / (not_refunded + _PRIOR_TRANSACTIONS)
        )

    by_fold = [log_odds_ratio(F.col("fold") != fold) for fold in range(_FOLDS + 1)]
    return train_df.groupBy(column).agg(F.array(*by_fold).alias(f"{column}_risk"))


def _join_risk_features(df: DataFrame, encodings: Mapping[str, DataFrame]) -> DataFrame:
    for column, encoding_df in encodings.items():
        df = lookup_join(df, encoding_df, [column])
    return df
