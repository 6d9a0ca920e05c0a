from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
import xxhash

from shopweave.llm import queries
from shopweave.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    cluster_by_simhash,
)
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    prose,
)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_groups_brute_force(rows):
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return fingerprints, find_connected_components(fingerprints, edges)


def test_fingerprints_match_reference_for_edge_cases(spark, chance):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\vTWO",
        "É é\u00a0x K",
        "a b c d",
        prose(chance, 50_000),
    ]
    rows = list(enumerate(texts))
    fingerprints_df = compute_fingerprints(
        create_documents_df(spark, [*rows, rows[6], (None, "no id")])
    )
    assert [
        (doc_id, fingerprint % 2**64)
        for doc_id, fingerprint in collect_sorted_rows(fingerprints_df)
    ] == [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]


@pytest.mark.parametrize("bucket_size", [12, 512])
def test_clusters_match_brute_force_for_any_bucket_size(spark, chance, bucket_size):
    original = prose(chance, 300)
    texts = [
        apply_random_edits(chance, original, chance.randint(0, 6)) for _ in range(300)
    ]
    texts += [prose(chance, 50) for _ in range(50)] + [None, "", " "]
    rows = list(zip(chance.sample(range(-500, 500), len(texts)), texts))
    _, expected = find_groups_brute_force(rows)
    clusters_df = cluster_by_simhash(
        create_documents_df(spark, rows), bucket_size=bucket_size
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "component_id") == sorted(
        expected.items()
    )
    assert 60 < len(set(expected.values())) < 300


def test_dedup_keeps_one_row_per_cluster(spark, chance):
    text = prose(chance, 80)
    other_text = prose(chance, 80)
    rows = [
        (3, text),
        (1, text.replace(" ", "\n")),
        (2, other_text),
        (2, other_text),
        (None, text),
    ]
    input_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[4],
        rows[1],
        rows[2],
    ]


def test_dedup_matches_brute_force_with_many_exact_duplicates(spark, chance):
    original = prose(chance, 300)
    texts = [
        apply_random_edits(chance, original, chance.randint(0, 6)) for _ in range(100)
    ] + [original] * 500
    rows = list(zip(chance.sample(range(-500, 500), len(texts)), texts))
    _, component_ids = find_groups_brute_force(rows)
    actual = collect_sorted_rows(
        drop_near_duplicates(create_documents_df(spark, rows)), "doc_id"
    )
    assert actual == [(doc_id,) for doc_id in sorted(set(component_ids.values()))]


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_simhash(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    rows = collect_sorted_rows(
        queries.read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    fingerprints, component_ids = find_groups_brute_force(rows)
    assert collect_sorted_rows(queries.simhash_duplicates(spark, input_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
