from __future__ import annotations

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shopweave.functions import dates, money, scoring, text
from shopweave.session import session_settings
from tests.records import create_df


@pytest.fixture(autouse=True, params=[("true", "UTC"), ("false", "America/St_Johns")])
def mode_and_zone(spark, request):
    config_keys = ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")
    with session_settings(spark, dict(zip(config_keys, request.param))):
        yield


def evaluate(spark, schema, rows, expression):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def test_engagement_score_matches_exact_value_rounded_to_two_decimals(spark):
    rng = random.Random(3)
    cases = [(465, 5, 2), (-465, 5, 2), (0, 0, 1), (2**40, 3 * 10**12 + 1, 10**12)]
    cases += [
        (rng.randint(-900, 9000), rng.randint(0, 60), rng.randint(1, 20))
        for _ in range(999)
    ]
    expected = []
    for seconds, views, page_list_count in cases:
        exact = Fraction(seconds, 60) * (Fraction(views, page_list_count) + 1)
        expected.append(
            math.copysign(math.floor(abs(exact) * 100 + Fraction(1, 2)) / 100, exact)
        )
    score = scoring.engagement_score("s", "v", "n")
    assert evaluate(spark, "s bigint, v bigint, n bigint", cases, score) == expected
    assert expected[:2] == [27.13, -27.13]


def test_engagement_score_is_null_without_page_lists(spark):
    score = scoring.engagement_score("s", "v", "n")
    rows = [(60, 0, 0), (60, None, None)]
    assert evaluate(spark, "s bigint, v bigint, n bigint", rows, score) == [None, None]


def test_high_value_threshold_is_exclusive(spark):
    amounts = [(5000.0,), (5000.01,), (None,)]
    flags = evaluate(spark, "a double", amounts, scoring.is_high_value("a"))
    assert flags == [False, True, False]


def test_line_total_uses_decimal_arithmetic(spark):
    cases = [
        (3, 0.145),
        (-3, 0.145),
        (1, 1.005),
        (1, 0.004999999999999999),
        (2**31 - 1, 9.9e15),
    ]
    expected = [
        float(
            (quantity * Decimal(repr(price))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for quantity, price in cases
    ]
    totals = evaluate(
        spark, "q int, p double", [*cases, (2, 1e300)], money.line_total("q", "p")
    )
    assert totals == [*expected, 2e300]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-1-5",
        "2025-01-05 ",
        "2025-01-05\n",
        "0000-01-01",
        None,
    ]
    inputs = ["2024-02-29", *invalid_dates]
    parsed = evaluate(spark, "t string", [(t,) for t in inputs], dates.parse_date("t"))
    assert parsed == [date(2024, 2, 29), *[None] * 6]


def test_timestamps_are_parsed_and_truncated_in_utc(spark):
    timestamp = dates.parse_utc_timestamp("t")
    parts = F.struct(
        F.unix_seconds(timestamp),
        dates.to_utc_date(timestamp),
        F.unix_seconds(dates.truncate_to_utc_hour(timestamp)),
    )
    inputs = [
        "1970-01-02 01:00:07",
        "1969-12-31 23:59:59",
        "1970-01-01 24:00:00",
        "1970-01-01",
    ]
    assert evaluate(spark, "t string", [(t,) for t in inputs], parts) == [
        (90_007, date(1970, 1, 2), 90_000),
        (-1, date(1969, 12, 31), -3_600),
        (None, None, None),
        (None, None, None),
    ]


def test_hash_columns_distinguishes_nulls_empty_strings_and_column_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("a", None)]
    hashes = evaluate(spark, "x string, y string", rows, text.hash_columns("x", "y"))
    assert len(set(map(bytes, hashes))) == 5
    assert hashes[0] == hashes[-1]


def test_normalize_words_lowercases_and_strips_accents_and_punctuation(spark):
    rows = [(' Zoë  O\'Nørd, "Jr" 🌿',), ("タコフ Ke\u0301v",)]
    words = evaluate(spark, "t string", rows, text.normalize_words("t"))
    assert words == [["zoe", "onord", "jr"], ["タコフ", "kev"]]
