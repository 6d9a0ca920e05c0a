"""Tests that compare samples, sketches and the iterative solver with exact results."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from shopweave.analytics import estimates, queries
from shopweave.quality.queries import curated_preview_sample
from tests.comparison import collect_sorted_rows, run_sql


def load_session_pages(data_dir):
    sessions = run_sql(
        "SELECT pages FROM {{delivered_sessions}} WHERE pages IS NOT NULL", data_dir
    )
    return sessions["pages"].to_pylist()


def test_approx_active_customers_within_tolerance_at_every_grain(spark, folder):
    exact = run_sql(
        """
        SELECT ['country_month', 'country', 'month', 'all'][1 + grouping(country, month)] AS grain,
               country, month, count(*) AS lines, count(DISTINCT customer_id) AS customers
        FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM {{clean_lines}})
        WHERE month IS NOT NULL AND customer_id <> 'UNKNOWN'
        GROUP BY CUBE (country, month)
        """,
        folder,
    )
    expected = {tuple(row.values())[:-1]: row["customers"] for row in exact.to_pylist()}
    actual = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(queries.approx_active_customers(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_amount_quantiles_within_rank_error(spark, folder):
    exact = run_sql(
        """SELECT txn_currency, list(txn_amount ORDER BY txn_amount) AS amounts
           FROM {{current_transactions}} WHERE txn_id IS NOT NULL GROUP BY ALL""",
        folder,
    )
    amounts_by_currency = dict(zip(*exact.to_pydict().values()))
    actual = collect_sorted_rows(queries.approx_amount_quantiles(spark, folder))
    assert len(actual) == 6 * len(amounts_by_currency)
    for currency, percentile, count, high_value_share, amount in actual:
        amounts = np.array(amounts_by_currency[currency])
        assert (count, high_value_share) == (
            len(amounts),
            pytest.approx((amounts > 5000).mean()),
        )
        ranks = np.flatnonzero(amounts == amount) + 1
        assert np.abs(ranks - count * percentile / 100).min() <= count / 1000 + 1


def assert_frequent_routes(actual, path_counts, inverse_support):
    total = path_counts.total()
    assert {row[:3] for row in actual} >= {
        p for p, n in path_counts.items() if n >= total / inverse_support
    }
    for *path, estimate, reported_total in actual:
        assert reported_total == total
        assert path_counts[tuple(path)] >= total / inverse_support / 2
        assert abs(estimate - path_counts[tuple(path)]) <= total / inverse_support / 2


def test_frequent_paths_within_error_bounds(spark, folder):
    trigrams = (
        path
        for pages in load_session_pages(folder)
        for path in zip(pages, pages[1:], pages[2:])
    )
    path_counts = Counter(path for path in trigrams if None not in path)
    assert_frequent_routes(
        collect_sorted_rows(queries.approx_frequent_paths(spark, folder)),
        path_counts,
        1000,
    )


def test_frequent_paths_when_rare_paths_exceed_sketch_capacity(spark):
    last_page_expr = (
        "CASE WHEN id % 49 = 0 THEN 'a' WHEN id % 110 = 0 THEN 'b' ELSE string(id) END"
    )
    logs_df = spark.range(100_000).selectExpr(
        f"array(named_struct('pages_viewed', array('x', 'y', {last_page_expr}))) AS sessions"
    )
    path_counts = Counter(tuple(row[0][0][0]) for row in logs_df.collect())
    assert_frequent_routes(
        collect_sorted_rows(estimates.find_frequent_paths(logs_df, one_in=50)),
        path_counts,
        50,
    )
    assert estimates.find_frequent_paths(logs_df.filter("size(sessions) > 1")).isEmpty()


def test_checkout_probabilities_match_exact_solution(spark, folder):
    transitions, views = Counter(), Counter()
    for pages in load_session_pages(folder):
        pages = [page for page in pages if page is not None]
        pages = pages[: pages.index("checkout") + 1] if "checkout" in pages else pages
        views.update(pages)
        transitions.update(zip(pages, pages[1:]))
    page_index = {page: i for i, page in enumerate(views)}
    coefficients = np.eye(len(views))
    for (page, next_page), transition_count in transitions.items():
        coefficients[page_index[page], page_index[next_page]] -= (
            transition_count / views[page]
        )
    expected = np.linalg.solve(coefficients, np.eye(len(views))[page_index["checkout"]])

    actual = collect_sorted_rows(queries.page_checkout_probability(spark, folder))
    assert {page: count for page, count, _ in actual} == views
    probabilities = {page: probability for page, _, probability in actual}
    assert probabilities == pytest.approx(dict(zip(views, expected)), abs=1e-10)


def test_preview_is_unbiased_one_percent_sample_stratified_by_region(spark, folder):
    sample_df = curated_preview_sample(spark, folder)
    region_stats = run_sql(
        """
        WITH curated AS (
            SELECT customer_id, txn_id, region, txn_amount, loyalty_tier, engagement_score,
                   is_high_value, count(*) OVER (PARTITION BY region) AS region_rows
            FROM {{curated_rows}}
        ), marked AS (
            SELECT *, to_json(curated) IN (SELECT to_json(drawn) FROM drawn) AS is_drawn,
                   2 - ntile(2) OVER (PARTITION BY region ORDER BY customer_id, txn_id)
                       AS lower_half
            FROM curated
        )
        SELECT count(*) AS size, count(*) FILTER (is_drawn) AS drawn,
               avg(is_high_value::INT) FILTER (is_drawn) - avg(is_high_value::INT) AS value_bias,
               avg(lower_half) FILTER (is_drawn) - avg(lower_half) AS order_bias
        FROM marked GROUP BY region
        """,
        folder,
        drawn=sample_df,
    ).to_pylist()
    assert sample_df.count() == sum(stats["drawn"] for stats in region_stats)
    for stats in region_stats:
        assert stats["drawn"] == math.ceil(stats["size"] / 100)
        bias = max(abs(stats["value_bias"]), abs(stats["order_bias"]))
        assert bias <= 2 / stats["drawn"] ** 0.5
