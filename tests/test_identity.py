"""Tests for fuzzy account matching. All names and contact details are synthetic."""

from __future__ import annotations

import random
from itertools import combinations
from string import ascii_lowercase, digits

from pyspark.sql import functions as F

from shopweave.analytics.fuzzy_matching import find_fuzzy_duplicates
from shopweave.analytics.identity import unified_customers
from tests.comparison import collect_sorted_rows
from tests.records import web, web_record


def make_account_record(
    customer_id, name, postcode="AB 12", city="Elmby", country="Home", **contact
):
    address = {"zip": postcode, "city": city, "country": country}
    return web_record(0, customer_id, name=name, contact=contact | {"address": address})


def collect_identity_groups(records_df):
    grouped = find_fuzzy_duplicates(records_df).groupBy("group_id")
    groups_df = grouped.agg(F.sort_array(F.collect_list("customer_id")))
    assert all(
        group_id == members[0] for group_id, members in collect_sorted_rows(groups_df)
    )
    return [members for _, members in collect_sorted_rows(groups_df)]


def test_similar_names_match_only_unlinked_accounts_with_similar_addresses(spark):
    records_df = web(
        spark,
        make_account_record("a1", "Marlo Quennick"),
        make_account_record("a2", "QUENNICK, Märlo", postcode="ab12", city="Elmbi"),
        make_account_record("b1", "Tovin Arkwell"),
        make_account_record("b2", "Tovin Arkewll", postcode=None),
        make_account_record("b3", "Tovin Arkwell", postcode="ZZ 99", city="Farport"),
        make_account_record("c1", "Sella Dunmere", email="sd@x.example"),
        make_account_record("c2", "Sella Dunmere", email=" SD@x.example"),
        make_account_record("d1", "Orrin Vaskell"),
        make_account_record(" D1", "Orrin Vaskell"),
        make_account_record("e1", "Al"),
        make_account_record("e2", "El"),
        make_account_record("f1", None),
        make_account_record("f2", ""),
        make_account_record(None, "Marlo Quennick"),
        make_account_record("g1", "Pell Harrowgate", postcode="11111"),
        make_account_record("g2", "Pell Harrowgate", postcode="11112", city="Elmbi"),
        make_account_record("h1", "Ysolde Brannock"),
        make_account_record("h2", "Ysolde K. Brannock"),
        make_account_record("h3", "Ysolde Brannock", city="Farport", country="Abroad"),
        make_account_record("h4", "Ysolde Brannock", country="Abroad"),
        make_account_record("h5", "Ysolde Brannock", postcode="ZZ 99"),
    )
    assert collect_identity_groups(records_df) == [
        ["a1", "a2"],
        ["b1", "b2"],
        ["g1", "g2"],
        ["h1", "h2"],
    ]


def test_precision_and_recall_with_typos_and_shared_names(spark):
    rng = random.Random(3)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def inject_typo(text):
        i = rng.randrange(len(text) - 1)
        a, b = text[i : i + 2]
        return (
            text[:i] + rng.choice([a + b, b + a, a, a + a + b, "x" + b]) + text[i + 2 :]
        )

    names, cities = (
        [random_string(ascii_lowercase, 7) for _ in range(count)] for count in (15, 3)
    )
    people = [
        (" ".join(rng.sample(names, 2)), random_string(digits, 6), rng.choice(cities))
        for _ in range(400)
    ]
    accounts = [
        make_account_record(f"{n:03}", *person) for n, person in enumerate(people)
    ]
    accounts += [
        make_account_record(f"{n:03}+", *map(inject_typo, people[n]))
        for n in range(200)
    ]
    predicted_pairs = {
        pair
        for group in collect_identity_groups(web(spark, *accounts))
        for pair in combinations(group, 2)
    }
    true_positives = predicted_pairs & {(f"{n:03}", f"{n:03}+") for n in range(200)}
    assert len(true_positives) >= 0.97 * max(len(predicted_pairs), 200)


def test_matches_all_pairs_with_edit_distance_one(spark):
    rng = random.Random(2)
    names = sorted(
        {"".join(rng.choices("abcde", k=rng.randint(5, 6))) for _ in range(150)}
    )

    def has_edit_distance_one(left, right):
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(left, right)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    duplicates_df = find_fuzzy_duplicates(
        web(spark, *(make_account_record(name, name) for name in names))
    )
    group_by_customer = dict(
        collect_sorted_rows(duplicates_df, "customer_id", "group_id")
    )
    similar_pairs = [
        pair for pair in combinations(names, 2) if has_edit_distance_one(*pair)
    ]
    assert len(similar_pairs) > 20 and len(set(group_by_customer.values())) > 10
    assert all(
        group_by_customer[left] == group_by_customer[right]
        for left, right in similar_pairs
    )


def test_groups_many_identical_accounts_without_enumerating_all_pairs(spark):
    customer_ids = [f"c{i:03}" for i in range(300)]
    assert collect_identity_groups(
        web(
            spark,
            *(
                make_account_record(customer_id, "Guest Buyer")
                for customer_id in customer_ids
            ),
        )
    ) == [customer_ids]


def test_emails_and_phones_link_accounts_transitively(spark):
    chain = [
        make_account_record(
            f"c{(n * 37) % 500:03}",
            "x",
            email=f"{n // 2}@x.example",
            phone=f"+{(n + 1) // 2}",
        )
        for n in range(500)
    ]
    unified_df = unified_customers(
        web(spark, *chain, make_account_record("alone", "x", email="none", phone="-"))
    )
    assert collect_sorted_rows(
        unified_df.groupBy("unified_id", "group_size").count()
    ) == [
        ("alone", 1, 1),
        ("c000", 500, 500),
    ]
