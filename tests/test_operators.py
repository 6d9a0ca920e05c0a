"""Test operators against brute-force reference implementations on skewed data."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopweave.operators import joins, ordered
from shopweave.operators.absorption import absorption_probabilities
from shopweave.operators.components import connected_components
from shopweave.operators.cooccurrence import top_cooccurring_items
from shopweave.operators.diff import diff
from shopweave.operators.inner_products import top_items_per_user
from shopweave.operators.itemsets import frequent_itemsets
from shopweave.operators.sampling import stratified_sample
from shopweave.session import session_settings
from tests.comparison import collect_sorted_rows
from tests.records import create_df


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span partitions even on small data."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def chance():
    return random.Random(7)


def generate_skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", None, "", f"k{rng.randrange(20)}"])


def test_joins_treat_null_keys_as_documented(spark):
    left_df = create_df(spark, "key string, n int", [("a", 1), (None, 2), ("b", 3)])
    right_df = create_df(
        spark, "key string, label string", [("a", "A"), (None, "N"), ("c", "C")]
    )
    joined_df = joins.lookup_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df, "n", "label") == [
        (1, "A"),
        (2, "N"),
        (3, None),
    ]
    assert collect_sorted_rows(
        joins.left_join(left_df, right_df, ["key"]), "label"
    ) == [(None,), (None,), ("A",)]
    assert collect_sorted_rows(joins.semi_join(left_df, right_df, ["key"])) == [
        (None, 2),
        ("a", 1),
    ]
    assert collect_sorted_rows(joins.anti_join(left_df, right_df, ["key"])) == [
        ("b", 3)
    ]


def test_diff_reports_added_removed_and_changed_keys(spark):
    schema = "key string, b int, a int, stamp int"
    old_df = create_df(
        spark, schema, [("same", None, 1, 0), ("gone", 1, 1, 0), (None, 1, None, 0)]
    )
    new_df = create_df(
        spark, schema, [("same", None, 1, 9), ("new", 1, 1, 9), (None, 2, 1, 9)]
    )
    assert collect_sorted_rows(diff(old_df, new_df, ["key"], ignore=["stamp"])) == [
        (None, "changed", "a,b"),
        ("gone", "removed", None),
        ("new", "added", None),
    ]


def test_running_aggregates_span_partitions(spark, chance):
    rows = [
        (generate_skewed_key(chance), n, chance.choice([None, chance.randint(-9, n)]))
        for n in range(600)
    ]
    values_by_key, expected = defaultdict(list), []
    for key, position, value in rows:
        values_by_key[key] += [] if value is None else [value]
        aggregates = (
            (sum(values_by_key[key]), max(values_by_key[key]))
            if values_by_key[key]
            else (None, None)
        )
        expected.append((position, *aggregates))
    df = create_df(spark, "key string, place int, value int", rows)
    result_df = ordered.with_running_aggregates(
        df, ["key"], ["place"], {"sum": df.value}, {"max": df.value}
    )
    assert collect_sorted_rows(result_df, "place", "sum", "max") == expected


@pytest.mark.parametrize("size", [0, 3, 500])
def test_row_numbers_are_ordered_and_consecutive(spark, chance, size):
    values = chance.sample(range(10_000), size)
    df = create_df(spark, "value int", [(value,) for value in values])
    result_df = ordered.with_row_number(df, [F.desc("value")], "place")
    assert result_df.collect() == list(enumerate(sorted(values, reverse=True), 1))


def test_exact_median(spark, chance):
    rows = [
        (generate_skewed_key(chance), chance.choice([None, 2.0, chance.random()]))
        for _ in range(700)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    medians_df = ordered.exact_median(
        create_df(spark, "key string, x double", rows), ["key"], "x", "mid"
    )
    assert dict(medians_df.collect()) == {
        k: statistics.median(v) for k, v in groups.items() if v
    }


def test_quantile_bands_assign_ties_to_same_band(spark, chance):
    values = [chance.choice([0, 0, chance.randint(-50, 50)]) for _ in range(300)]
    df = create_df(spark, "value int", [(value,) for value in values])
    banded_df = ordered.with_quantile_bands(df, {"band": F.col("value")}, 5)
    expected = [
        (v, 5 * sum(other < v for other in values) // len(values) + 1) for v in values
    ]
    assert collect_sorted_rows(banded_df) == sorted(expected)


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, chance):
    def generate_events(count):
        return [
            (generate_skewed_key(chance), chance.choice([None, *range(40)]), n)
            for n in range(count)
        ]

    left_rows = generate_events(400)
    right_rows = generate_events(150)
    expected = []
    for left_key, left_ts, left_id in left_rows:
        candidates = [
            (right_ts, right_id)
            for right_key, right_ts, right_id in right_rows
            if None not in (right_key, right_ts, left_ts)
            and right_key == left_key
            and right_ts <= left_ts
        ]
        expected.append((left_id, *max(candidates, default=(None, None))))
    result_df = ordered.as_of_join(
        create_df(spark, "key string, asked int, number int", left_rows),
        create_df(spark, "key string, noted int, entry int", right_rows),
        ["key"],
        "asked",
        "noted",
    )
    assert collect_sorted_rows(result_df, "number", "noted", "entry") == expected


def test_stratified_sample_selects_smallest_hashes_per_stratum(spark):
    df = spark.range(200_000).selectExpr(
        "id", "IF(id < 3, NULL, least(id DIV 500, 2)) AS part"
    )
    sample_df = stratified_sample(df.repartition(5), "part", ["id"], 100, 42, "size")
    hashed_pdf = df.withColumn("ticket", F.xxhash64(F.lit(42), "id")).toPandas()
    expected = [
        (row_id, len(stratum))
        for _, stratum in hashed_pdf.groupby("part", dropna=False)
        for row_id in stratum.nsmallest(math.ceil(len(stratum) / 100), "ticket")["id"]
    ]
    assert collect_sorted_rows(sample_df, "id", "size") == sorted(expected)


def test_connected_components_handles_chains_stars_and_self_loops(spark, chance):
    node_ids = [f"n{i}" for i in chance.sample(range(1000), 400)]
    groups = [
        node_ids[:200],
        node_ids[200:340],
        *(node_ids[i : i + 2] for i in range(340, 400, 2)),
    ]
    edges = list(zip(groups[0], groups[0][1:])) + [
        ("alone", "alone"),
        (None, node_ids[0]),
    ]
    edges += [(group[-1], node_id) for group in groups[1:] for node_id in group] * 2
    nodes_by_component = defaultdict(list)
    components_df = connected_components(create_df(spark, "a string, b string", edges))
    for node, component in components_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups)
    )
    assert all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )


def test_connected_components_handles_long_chain_without_stalling_planner(spark):
    edges_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    sizes_df = connected_components(edges_df).groupBy("component").count()
    assert collect_sorted_rows(sizes_df, "count") == [(20_001,)]


@pytest.mark.parametrize("states, basis_size", [(400, 30), (9, 5)])
def test_absorption_probabilities_match_linear_system_solution(
    spark, chance, states, basis_size
):
    state_names = ["goal", "trap", *map(str, range(states - 2))]
    transitions = Counter({("goal", None): 9, ("trap", "trap"): 50, ("trap", None): 1})
    for state in state_names[2:]:
        transitions[state, None] += 20
        transitions.update(
            (state, next_state) for next_state in chance.choices(state_names, k=4)
        )
    transitions.update({("0", "1"): 10_000, ("1", "0"): 10_000, ("1", "goal"): 10})

    coefficients = np.zeros((states, states))
    visits = Counter()
    for (state, next_state), count in transitions.items():
        visits[state] += count
        coefficients[state_names.index(state), state_names.index(state)] += count
        if next_state:
            coefficients[
                state_names.index(state), state_names.index(next_state)
            ] -= count
    expected = np.linalg.solve(coefficients, np.eye(states)[0] * visits["goal"])

    transitions_df = create_df(
        spark,
        "state string, next_state string, times bigint",
        [(*pair, n) for pair, n in transitions.items()],
    )
    rows = absorption_probabilities(
        transitions_df, "goal", basis_size=basis_size
    ).collect()
    probabilities = {row["state"]: row["probability"] for row in rows}
    assert probabilities == pytest.approx(dict(zip(state_names, expected)), abs=1e-9)
    assert (probabilities["goal"], probabilities["trap"]) == (1, 0)
    assert {row["state"]: row["visits"] for row in rows} == visits


def test_absorption_converges_for_rare_cycle_with_low_exit_probability(spark):
    transitions = [
        ("a", "b", 100),
        ("b", "a", 99),
        ("b", "goal", 1),
        ("goal", None, 10**9 + 1),
    ]
    transitions += [("hub", "goal", 10**9), ("hub", None, 3 * 10**9)]
    transitions_df = create_df(
        spark, "state string, next_state string, times bigint", transitions
    )
    probabilities = dict(
        collect_sorted_rows(
            absorption_probabilities(transitions_df, "goal"), "state", "probability"
        )
    )
    assert probabilities == pytest.approx(
        {"a": 1, "b": 1, "goal": 1, "hub": 0.25}, abs=1e-9
    )


def create_basket_items_df(spark, baskets):
    rows = [(f"b{i}", item) for i, basket in enumerate(baskets) for item in basket]
    return create_df(spark, "basket string, item string", rows)


@pytest.mark.parametrize("large_basket", [1, 8, 500])
def test_top_cooccurring_items_counts_large_baskets_exactly(
    spark, chance, large_basket
):
    items = [f"i{i:02}" for i in range(70)]
    baskets = [chance.sample(items[:50], chance.randint(1, 4)) for _ in range(60)]
    baskets += [items[2:], chance.sample(items, 40), chance.sample(items, 12)]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in items:
        ranked_items = sorted(
            (-n, right) for (left, right), n in pair_counts.items() if left == item
        )
        expected += [
            (item, right, -n, rank)
            for rank, (n, right) in enumerate(ranked_items[:3], 1)
        ]
    assert collect_sorted_rows(
        top_cooccurring_items(create_basket_items_df(spark, baskets), 3, large_basket)
    ) == sorted(expected)


def test_frequent_itemsets_of_every_size(spark, chance):
    baskets = [chance.sample("abcdefghi", chance.randint(1, 7)) for _ in range(60)]
    baskets.append([*"abcdefghi", *map(str, range(3000))])
    support_counts = {
        subset: sum(set(subset) <= set(basket) for basket in baskets)
        for size in range(1, 10)
        for subset in combinations("abcdefghi", size)
    }
    actual = collect_sorted_rows(
        frequent_itemsets(create_basket_items_df(spark, baskets), 5)
    )
    assert actual == sorted(
        (list(subset), n) for subset, n in support_counts.items() if n >= 5
    )
    assert max(len(items) for items, _ in actual) >= 5


@pytest.mark.parametrize("items_per_pass", [15, 1000])
def test_top_items_per_user_matches_brute_force_scoring(spark, items_per_pass):
    rng = np.random.default_rng(5)
    user_factors = rng.normal(size=(30, 3)).astype("float32")
    item_factors = (rng.normal(size=(40, 3)) * rng.exponential(size=(40, 1))).astype(
        "float32"
    )
    owned_mask = rng.random((30, 40)) < 0.3
    owned_mask[0], owned_mask[1, 2:], owned_mask[2] = True, True, False
    expected = [
        (user, item, rank)
        for user, ranking in enumerate(np.argsort(-user_factors @ item_factors.T))
        for rank, item in enumerate(ranking[~owned_mask[user, ranking]][:4], 1)
    ]
    schema = "id int, features array<float>"
    top_items_df = top_items_per_user(
        create_df(spark, schema, list(enumerate(user_factors.tolist()))),
        create_df(spark, schema, list(enumerate(item_factors.tolist()))),
        create_df(spark, "user int, item int", np.argwhere(owned_mask).tolist()),
        4,
        items_per_pass,
    )
    assert collect_sorted_rows(top_items_df, "user", "item", "rank") == sorted(expected)
