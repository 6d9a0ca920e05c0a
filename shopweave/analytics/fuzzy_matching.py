"""Accounts that are probably one person, judged by name and address together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.analytics.identity import normalize_contact_keys, extract_identity_keys
from shopweave.functions.text import empty_to_null, normalize_id, normalize_words
from shopweave.operators.components import connected_components
from shopweave.operators.joins import lookup_join, semi_join, anti_join
from shopweave.workspace import materialize

# One way of writing a name and an address, which any number of accounts may share.
_PROFILE_COLUMNS = ["spelling", "sorted_spelling", "postcode", "city", "country"]
# What a postcode or city adds to the likeness of two addresses. Equal ones add 1, others nothing.
_MISTYPED, _MISSING = 0.8, 0.5


def find_fuzzy_duplicates(web: DataFrame, min_score: float = 0.8) -> DataFrame:
    """One row per account that seems to be the same person as another, with its ``group_id``.

    Case, accents, punctuation, word order and middle initials are ignored. Beyond that the name,
    the postcode and the city may each have a typo: a character that is wrong, missing, added or
    swapped with its neighbour. Two accounts are linked if the likeness of their names, and its
    mean with that of their addresses, reach ``min_score``. So one part of an address may be
    missing, but none may be plainly different, and neither may the country.

    A group is all accounts that links connect, named after the smallest id. It is left out if all
    its links are between accounts that agree in id, email or phone anyway. ``matched_customer_id``
    and ``score`` tell of the account's best link.
    """
    listings = materialize(_get_customer_profiles(web))
    profiles = listings.groupBy(_PROFILE_COLUMNS).agg(
        F.min("customer_id").alias("first_account")
    )
    profiles = materialize(
        profiles.withColumn("profile", F.xxhash64(F.to_json(F.array(_PROFILE_COLUMNS))))
    )
    alike = lookup_join(listings, profiles, _PROFILE_COLUMNS, "inner").select(
        "customer_id", "first_account", *(F.struct(_PROFILE_COLUMNS) for _ in range(2))
    )
    pairs = (
        alike.toDF("a", "b", "one", "other")
        .union(_generate_candidate_pairs(profiles))
        .filter("a != b")
    )
    name, address = _compute_similarities()
    scored = pairs.filter(name >= min_score).select(
        "a", "b", ((name + address) / 2).alias("score")
    )
    links = materialize(scored.filter(F.col("score") >= min_score))

    groups = connected_components(links).toDF("customer_id", "group_id")
    held = extract_identity_keys(
        web, {**normalize_contact_keys(), "id": normalize_id("customer_id")}
    ).dropna()
    offered = lookup_join(
        links, held.withColumnRenamed("customer_id", "a"), ["a"], "inner"
    )
    known = semi_join(
        offered, held.withColumnRenamed("customer_id", "b"), ["b", "kind", "value"]
    )
    news = anti_join(links, known, ["a", "b"]).selectExpr("a AS customer_id")
    reported = semi_join(groups, semi_join(groups, news, ["customer_id"]), ["group_id"])

    ends = links.selectExpr(
        "stack(2, a, b, b, a) AS (customer_id, matched_customer_id)", "score"
    )
    best = F.expr("max(struct(score, matched_customer_id)) AS best")
    return reported.join(ends.groupBy("customer_id").agg(best), "customer_id").select(
        "customer_id", "group_id", "best.matched_customer_id", "best.score"
    )


def _get_customer_profiles(web: DataFrame) -> DataFrame:
    """Every profile under which each ``customer_id`` has been delivered."""
    written = web.dropna(subset="customer_id").select(
        "customer_id", "name", "contact.address.*"
    )
    named = written.distinct().withColumn("words", normalize_words("name"))
    full_words = F.filter("words", lambda word: F.length(word) > 1)
    words = F.when(F.size(full_words) > 1, full_words).otherwise(F.col("words"))
    parts = ("zip", "city", "country")
    places = (empty_to_null(F.array_join(normalize_words(part), "")) for part in parts)
    spellings = (F.array_join(ordered, " ") for ordered in (words, F.sort_array(words)))
    listed = named.select("customer_id", *spellings, *places).toDF(
        "customer_id", *_PROFILE_COLUMNS
    )
    return listed.filter("spelling != ''").distinct()


def _deletion_variants_sql(text: str) -> str:
    """SQL for the text and every way of leaving out one character. A typo keeps one in common."""
    return f"transform(sequence(0, length({text})), n -> left({text}, n) || substr({text}, n + 2))"


def _add_name_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Add ``names``: keys that two profiles share exactly if they share a shortened name.

    Most shortened forms belong to one name alone, and many others to the same few names. A key
    stands for such a set of names, so a profile gets a few keys where it has dozens of forms.
    """
    named = profiles.withColumn("name_id", F.xxhash64("spelling"))
    forms = f"explode(array_union({_deletion_variants_sql('spelling')}, {_deletion_variants_sql('sorted_spelling')}))"
    holders = F.bit_xor("name_id").over(Window.partitionBy("form"))
    shared = (
        named.select("name_id", "spelling", "sorted_spelling")
        .distinct()
        .selectExpr("name_id", f"{forms} AS form")
        .withColumn("form", F.xxhash64("form"))
        .withColumn("holders", holders)
        .filter("holders != name_id")
        .groupBy("name_id")
        .agg(F.collect_set("holders").alias("shared"))
    )
    names = F.coalesce("shared", F.array("name_id"))
    return lookup_join(named, shared, ["name_id"]).select(
        *profiles.columns, names.alias("names")
    )


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """The first accounts and profiles of the pairs that may be a typo apart in name and postcode.

    Only as many profiles can share a shortened name and postcode as there are ways to insert a
    character, however crowded a place is. A city is looked up only for lack of a postcode.
    """
    keyed = materialize(
        _add_name_blocking_keys(profiles).select("profile", "names", "postcode", "city")
    )
    places = f"array_union(coalesce({_deletion_variants_sql('postcode')}, array()), array('in ' || city))"
    keys = (
        keyed.selectExpr("*", "postcode IS NULL AS unplaced", f"{places} AS places")
        .selectExpr("profile", "unplaced", "places", "explode(names) AS name")
        .selectExpr("profile", "unplaced", "name", "explode_outer(places) AS place")
        .filter("place IS NOT NULL")
        .selectExpr(
            "xxhash64(name, place)",
            "profile",
            "unplaced OR NOT startswith(place, 'in ')",
        )
    )
    # With the same rows on both sides, the join shuffles them only once.
    others = keys.toDF("key", "met", "met_probes").hint("merge")
    pairs = (
        keys.toDF("key", "profile", "probes")
        .join(others, "key")
        .filter("profile < met AND (probes OR met_probes)")
        .selectExpr("stack(2, profile, met, probes, met, profile, met_probes)")
        .toDF("profile", "met", "probes")
        .filter("probes")
        .select("profile", "met")
        .distinct()
    )
    details = profiles.select("profile", "first_account", F.struct(_PROFILE_COLUMNS))
    return (
        pairs.join(details.toDF("profile", "a", "one"), "profile")
        .join(details.toDF("met", "b", "other"), "met")
        .select("a", "b", "one", "other")
    )


def _compute_similarities() -> tuple[Column, Column]:
    """How alike the names and the addresses of the profiles ``one`` and ``other`` are."""

    def edits(part: str) -> Column:
        one = F.col(f"one.{part}")
        other = F.col(f"other.{part}")
        letters = [F.sort_array(F.split(text, "")) for text in (one, other)]
        distance = F.levenshtein(one, other, threshold=2)
        is_swap = (distance == 2) & (letters[0] == letters[1])
        return (
            F.when(is_swap, 1).when(distance < 0, F.length(one) + 2).otherwise(distance)
        )

    def name(part: str) -> Column:
        return 1 - edits(part) / F.greatest(
            F.length(f"one.{part}"), F.length(f"other.{part}")
        )

    def place(part: str) -> Column:
        by_edits = F.get(F.lit([1.0, _MISTYPED]), edits(part))
        return F.when(edits(part).isNull(), _MISSING).otherwise(F.zeroifnull(by_edits))

    address = F.when(edits("country") > 0, 0.0).otherwise(
        (place("postcode") + place("city")) / 2
    )
    return F.greatest(name("spelling"), name("sorted_spelling")), address
