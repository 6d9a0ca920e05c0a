"""Model tests: label correctness, holdout performance against baselines, and data leakage."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopweave.models import (
    anomalies,
    forecasts,
    profiles,
    propensity,
    queries,
    refunds,
)
from shopweave.models.recommendations import recommend
from shopweave.plans.customer.queries import read_sources
from shopweave.plans.customer.web import current_transactions
from shopweave.plans.retail.clean import clean_lines
from shopweave.plans.retail.queries import read_clean_lines
from tests.comparison import (
    assert_matches_sql,
    data_dir,
    collect_sorted_rows,
    run_sql,
    fetch_sql_row,
)
from tests.records import create_retail_df, retail_line


@pytest.fixture
def has_signal(folder):
    """Return whether the dataset has predictive signal; the edge-case tables are random."""
    return folder == data_dir("sf0.01")


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_beats_recency_baseline(spark, folder, has_signal):
    result_df = queries.churn_prediction(spark, folder)
    labels_sql = "SELECT customer_id, churned FROM {{quarter_outcomes}}"
    assert_matches_sql(result_df.drop("churn_probability"), labels_sql, folder)
    result_pdf = run_sql(
        """SELECT result.*, DATE '2025-10-01' - max(txn_date) AS recency
           FROM result JOIN {{current_transactions}} USING (customer_id)
           WHERE txn_date < '2025-10-01' GROUP BY ALL""",
        folder,
        result=result_df,
    ).to_pandas()
    assert result_pdf.churn_probability.between(0, 1).all()
    if has_signal:
        baseline_auc = compute_roc_auc(result_pdf.recency, result_pdf.churned)
        assert (
            compute_roc_auc(result_pdf.churn_probability, result_pdf.churned)
            > baseline_auc + 0.01
        )


def test_propensity_beats_prior_high_value_count_baseline(spark, folder, has_signal):
    result_df = queries.high_value_propensity(spark, folder)
    labels_sql = "SELECT * EXCLUDE (churned) FROM {{quarter_outcomes}}"
    assert_matches_sql(result_df.drop("propensity"), labels_sql, folder)
    result_pdf = result_df.toPandas()
    assert result_pdf.propensity.between(0, 1).all()
    if has_signal:
        baseline_auc = compute_roc_auc(
            result_pdf.prior_high_value, result_pdf.bought_high_value
        )
        assert (
            compute_roc_auc(result_pdf.propensity, result_pdf.bought_high_value)
            > baseline_auc + 0.01
        )


def test_refund_risk_beats_base_rate(spark, folder, has_signal):
    result_df = queries.refund_risk(spark, folder)
    labels_sql = """SELECT * EXCLUDE (txn_date) FROM {{settled_transactions}}
                WHERE txn_date >= '2025-10-01'"""
    assert_matches_sql(result_df.drop("refund_probability"), labels_sql, folder)
    result_pdf = result_df.toPandas()
    assert result_pdf.refund_probability.between(0, 1, inclusive="neither").all()

    def log_loss(probability):
        return -np.log(
            np.where(result_pdf.refunded, probability, 1 - probability)
        ).mean()

    if has_signal:
        base_rate_sql = """SELECT avg(refunded::INT) AS rate FROM {{settled_transactions}}
                  WHERE txn_date < '2025-10-01'"""
        assert log_loss(result_pdf.refund_probability) < 0.97 * log_loss(
            fetch_sql_row(base_rate_sql, folder)["rate"]
        )


def test_tier_prediction_beats_majority_class_baseline(spark, folder, has_signal):
    result_df = queries.loyalty_tier_prediction(spark, folder)
    assert_matches_sql(
        result_df.drop("predicted_tier"), "{{tiers_of_visitors}}", folder
    )
    result_pdf = result_df.toPandas()
    assert result_pdf.predicted_tier.isin(profiles.TIERS).all()
    if has_signal:
        labelled_pdf = result_pdf[result_pdf.loyalty_tier.isin(profiles.TIERS)]
        baseline_accuracy = labelled_pdf.loyalty_tier.value_counts(normalize=True).max()
        assert (
            labelled_pdf.predicted_tier == labelled_pdf.loyalty_tier
        ).mean() >= baseline_accuracy + 0.1


def test_segments_are_compact_and_converged(spark, folder, has_signal):
    result_df = queries.customer_segments(spark, folder)
    assert_matches_sql(result_df.drop("segment"), "{{customer_measures}}", folder)
    result_pdf = result_df.toPandas()
    features = np.log1p(
        result_pdf[profiles.METRIC_COLUMNS].fillna(0).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(result_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[result_pdf.segment == segment].mean(0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == result_pdf.segment).mean() >= 0.97
    if has_signal:
        assert ((features - centroids[result_pdf.segment]) ** 2).sum() <= 0.3 * (
            features**2
        ).sum()


def test_recommendations_are_unpurchased_complete_and_beat_popularity_baseline(
    spark, folder, has_signal
):
    metrics = fetch_sql_row(
        """
        WITH bought AS (
            SELECT customer_id, product_id, min(invoice_date) < '2025-10-01' AS earlier,
                   max(invoice_date) >= '2025-10-01' AS later
            FROM {{dated_purchases}}
            WHERE customer_id <> 'UNKNOWN' AND product_id IS NOT NULL GROUP BY ALL
        ), eligible AS (
            SELECT customer_id, product_id, later IS TRUE AS bought_later,
                   row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id)
                       AS place
            FROM (SELECT DISTINCT customer_id FROM bought WHERE earlier)
            CROSS JOIN (SELECT product_id, count(*) AS buyers
                        FROM bought WHERE earlier GROUP BY ALL)
            LEFT JOIN bought USING (customer_id, product_id)
            WHERE earlier IS NOT TRUE
        ), popular AS (FROM eligible WHERE place <= 10)
        SELECT count(*) AS offered, count(*) FILTER (bought_later) AS hits,
               (SELECT count(*) FROM popular) AS expected,
               (SELECT count(*) FROM popular WHERE bought_later) AS popular_hits,
               (SELECT count(*) FROM eligible
                SEMI JOIN result USING (customer_id, product_id, bought_later)) AS valid,
               (SELECT count(*) FROM (SELECT customer_id, place FROM popular
                                      INTERSECT SELECT customer_id, rec_rank FROM result)) AS ranked
        FROM result
        """,
        folder,
        result=queries.retail_recommendations(spark, folder),
    )
    assert (
        metrics["offered"]
        == metrics["expected"]
        == metrics["valid"]
        == metrics["ranked"]
    )
    if has_signal:
        assert metrics["hits"] > 1.2 * metrics["popular_hits"]


def test_demand_forecast_beats_last_week_baseline(spark, folder, has_signal):
    result_df = queries.retail_demand_forecast(spark, folder)
    labels_sql = "SELECT * EXCLUDE (last_week) FROM {{weekly_units}}"
    assert_matches_sql(result_df.drop("forecast_units"), labels_sql, folder)
    result_pdf = result_df.toPandas()
    assert result_pdf.forecast_units.between(0, np.inf, inclusive="left").all()
    if has_signal:
        baseline_sql = (
            "SELECT sum(abs(last_week - actual_units)) AS error FROM {{weekly_units}}"
        )
        baseline = fetch_sql_row(baseline_sql, folder)
        assert (
            result_pdf.forecast_units - result_pdf.actual_units
        ).abs().sum() < 0.9 * int(baseline["error"])


def test_spend_forecast_beats_last_quarter_baseline(spark, folder, has_signal):
    result_df = queries.retail_spend_forecast(spark, folder)
    assert_matches_sql(result_df.drop("predicted_spend"), "{{quarterly_spend}}", folder)
    log_spend_pdf = np.log1p(result_df.drop("customer_id").toPandas())
    assert log_spend_pdf.predicted_spend.between(0, np.inf, inclusive="left").all()
    if has_signal:
        msle = (log_spend_pdf.sub(log_spend_pdf.actual_spend, axis=0) ** 2).mean()
        assert msle.predicted_spend < msle.previous_spend


def assert_same_predictions(actual_df, expected_df, *key_columns):
    actual, expected = (
        collect_sorted_rows(df, *key_columns, df.columns[-1])
        for df in (actual_df, expected_df)
    )
    assert {row[:-1]: row[-1] for row in actual} == pytest.approx(
        {r[:-1]: r[-1] for r in expected}
    )


def test_customer_models_do_not_leak_future_data(spark, space):
    web_df, logs_df = read_sources(spark, data_dir("sf0.001"))
    transactions_df = current_transactions(web_df)
    cutoff = queries.CUTOFF
    is_before_cutoff = F.col("txn_timestamp") < cutoff.isoformat()
    past_logs_df = logs_df.withColumn(
        "sessions",
        F.filter("sessions", lambda session: session["date"] < cutoff.isoformat()),
    )
    assert_same_predictions(
        propensity.predict_churn(transactions_df, logs_df, cutoff, space.path("a")),
        propensity.predict_churn(
            transactions_df.where(is_before_cutoff),
            past_logs_df,
            cutoff,
            space.path("b"),
        ),
        "customer_id",
    )
    relabelled_df = transactions_df.where(~is_before_cutoff).replace(
        "completed", "refunded", "txn_status"
    )
    assert_same_predictions(
        refunds.predict_refund_probabilities(transactions_df, cutoff, space.path("c")),
        refunds.predict_refund_probabilities(
            transactions_df.where(is_before_cutoff).union(relabelled_df),
            cutoff,
            space.path("d"),
        ),
        "customer_id",
        "txn_id",
    )


def test_retail_forecasts_do_not_leak_future_data(spark, space):
    lines_df = read_clean_lines(spark, data_dir("sf0.001"))
    cutoff = queries.CUTOFF
    history_df = lines_df.where(F.col("invoice_date") < cutoff)
    assert_same_predictions(
        forecasts.forecast_spending(lines_df, cutoff, space.path("a")),
        forecasts.forecast_spending(history_df, cutoff, space.path("b")),
        "customer_id",
    )
    assert_same_predictions(
        forecasts.forecast_demand(lines_df, cutoff),
        forecasts.forecast_demand(history_df, cutoff),
        "product_id",
        "week_start",
    )


def test_recommendations_do_not_leak_future_data(spark, space):
    lines_df = read_clean_lines(spark, data_dir("sf0.001"))
    cutoff = queries.CUTOFF
    history_df = lines_df.where(F.col("invoice_date") < cutoff)
    with_future, without_future = (
        collect_sorted_rows(
            recommend(input_df, cutoff, space.path(name)).drop("bought_later")
        )
        for name, input_df in (("all", lines_df), ("past", history_df))
    )
    assert with_future == without_future


def test_recommends_only_known_products_not_yet_purchased(spark, space):
    baskets = {
        "ann": "tea",
        "bo": "tea pot",
        "cy": "peg",
        "dee": "peg rug",
        "eve": "peg",
    }
    lines = [
        retail_line(customer, customer_id=customer, stockcode=product)
        for customer, products in baskets.items()
        for product in products.split()
    ]
    holdout_fields = {"customer_id": "ann", "invoicedate": "2025-10-01 00:00:00"}
    lines += [
        retail_line("later", stockcode=code, **holdout_fields)
        for code in ("tea", "rug", "new")
    ]
    recommendations_df = recommend(
        clean_lines(create_retail_df(spark, *lines)), queries.CUTOFF, space.folder
    )
    top_row, *other_rows = collect_sorted_rows(
        recommendations_df.where("customer_id = 'ann'").drop("customer_id")
    )
    assert top_row == (1, "pot", False)
    assert sorted(row[1:] for row in other_rows) == [("peg", False), ("rug", True)]


def test_flags_data_entry_errors_but_not_wholesale_orders(spark):
    rng = random.Random(4)
    normal_lines = [
        retail_line(
            str(n),
            customer_id=str(n % 20),
            quantity=rng.randint(1, 4),
            price=2 + n / 999,
        )
        for n in range(300)
    ]
    wholesale_lines = [
        retail_line(f"w{n}", customer_id="whole", quantity=200 + n) for n in range(20)
    ]
    # The data entry errors are synthetic.
    edge_case_lines = [
        retail_line("no point", price=215.0),
        retail_line("point moved", price=0.02, customer_id=None),
        retail_line("code as quantity", quantity=210, price=2.0),
        retail_line("gift", price=0.0),
        retail_line("new product", stockcode="Q", price=900.0),
    ]
    flagged_df = anomalies.detect_anomalous_lines(
        clean_lines(
            create_retail_df(spark, *normal_lines, *wholesale_lines, *edge_case_lines)
        )
    )
    assert collect_sorted_rows(flagged_df, "invoice_id", "reason") == [
        ("code as quantity", "quantity_too_high"),
        ("no point", "price_too_high"),
        ("point moved", "price_too_low"),
    ]
