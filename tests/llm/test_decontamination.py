from __future__ import annotations

import math

import numpy as np
import pytest

from shopweave.llm import arrays, queries
from shopweave.llm.bm25 import BlockMaxIndex, compute_term_weights
from shopweave.llm.decontamination import build_contamination_report, find_leaks
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import create_documents_df, apply_random_edits, prose, table

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "block_size, threshold", [(1, 0.5), (4, 0.3), (32, 0.5), (4, 0.01)]
)
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(3)
    term_probs = 2 / np.arange(3, 303)
    entry_term_mask = (rng.random((300, 300)) < term_probs) | np.eye(300, dtype=bool)
    weights = entry_term_mask * rng.random(entry_term_mask.shape)
    weights /= weights.sum(axis=1, keepdims=True)
    query_term_mask = np.vstack(
        [
            rng.random((400, 300)) < 2 * term_probs,
            entry_term_mask[:50],
            np.zeros((1, 300)),
        ]
    )

    entries, terms = np.nonzero(entry_term_mask)
    index = BlockMaxIndex(terms, entries, weights[entry_term_mask], block_size)
    hit_batches = index.search(
        arrays.lengths_to_offsets(query_term_mask.sum(axis=1)),
        np.nonzero(query_term_mask)[1],
        threshold,
    )
    hits = sorted(hit for batch in hit_batches for hit in zip(*batch))
    scores = query_term_mask @ weights.T
    assert [list(hit[:2]) for hit in hits] == np.argwhere(scores >= threshold).tolist()
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_term_weights_match_normalized_bm25(spark):
    entries_df = spark.createDataFrame(
        [(1, [*"aab"]), (2, ["b"])], "entry int, words array<string>"
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    a = math.log(2) * 2 / (2 + length_norm)
    b = math.log(1.2) / (1 + length_norm)
    weights = {
        entry: dict(terms)
        for entry, terms in compute_term_weights(entries_df).collect()
    }
    assert weights == {
        1: pytest.approx({"a": a / (a + b), "b": b / (a + b)}),
        2: {"b": 1},
    }


@pytest.mark.parametrize("index_bytes", [20_000, 1 << 20])
def test_detects_injected_benchmark_items_at_any_offset(spark, chance, index_bytes):
    items = [prose(chance, num_words) for num_words in (8, 15, 32, 33, 64, 300)]
    contaminated = [
        (n % 6, f"{prose(chance, n)} {items[n % 6]} {prose(chance, n % 3 * 40)}")
        for n in range(90)
    ]
    contaminated += [
        (2, items[2].upper().replace(" ", "!!\n")),
        (4, apply_random_edits(chance, items[4], 4)),
        (5, " ".join(items[5].split()[:150])),
        (1, f"{prose(chance, 80_000)} {items[1]}"),
    ]
    clean = [prose(chance, 300) for _ in range(100)] + [None, "", "…"]
    clean += [" ".join(reversed(item.split())) for item in items]
    clean += [" ".join(items[5].split()[:30])]
    rows = list(enumerate([text for _, text in contaminated] + clean))
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [*enumerate(items), (0, items[0]), (7, None), (8, "ba")],
    )
    leaks_df = find_leaks(
        create_documents_df(spark, [*rows, rows[0]]),
        benchmark_df,
        index_bytes=index_bytes,
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == list(
        enumerate(item_id for item_id, _ in contaminated)
    )


def test_question_and_answer_overlap_are_scored_separately(spark, chance):
    question = prose(chance, 20)
    answer = prose(chance, 6)
    short_question = prose(chance, 10)
    items = [
        (1, question, answer),
        (2, short_question, prose(chance, 5)),
        (None, prose(chance, 9), None),
    ]
    texts = [f"{question}? A: {answer}", question, answer, short_question, items[2][1]]
    corpus_df = create_documents_df(spark, [*enumerate(texts), (None, question)])
    benchmark_df = table(spark, f"{BENCHMARK_SCHEMA}, answer string", items)
    report_df = build_contamination_report(
        corpus_df, find_leaks(corpus_df, benchmark_df, answer_column="answer")
    )
    assert collect_sorted_rows(
        report_df, "doc_id", "contaminated", "question_overlap", "answer_overlap"
    ) == [
        (None, True, 1, 0),
        (0, True, 1, 1),
        (1, True, 1, 0),
        (2, False, 0, 0),
        (3, False, 0, 0),
        (4, True, 1, 0),
    ]


def compute_contamination_overlaps(item_words, doc_words):
    doc_ngrams = {tuple(doc_words[i : i + 4]) for i in range(len(doc_words) - 3)}
    match_starts = [
        i
        for i in range(len(item_words) - 3)
        if tuple(item_words[i : i + 4]) in doc_ngrams
    ]
    matched_positions = {i + offset for i in match_starts for offset in range(4)}
    question_length = (len(item_words) + 1) // 2
    answer_matches = sum(i >= question_length for i in matched_positions)
    overlaps = (
        len(matched_positions) - answer_matches
    ) / question_length, answer_matches / (len(item_words) - question_length)
    return (
        overlaps
        if min(overlaps) >= 0.5 or max(overlaps) >= 0.5 and len(matched_positions) >= 13
        else None
    )


@pytest.mark.parametrize("index_bytes", [20_000, 1 << 20])
def test_partial_and_fragmented_overlaps_match_reference(spark, chance, index_bytes):
    items = [
        prose(chance, num_words).split()
        for num_words in (4, 16, 26, 32, 40, 50, 70, 100)
    ]
    excerpts = [[item[i : i + 13]] for item in items for i in range(len(item))]
    excerpts += [[item[i : i + 25]] for item in items for i in range(len(item))]
    excerpts += [[item[i : i + 4] for i in range(0, len(item), 5)] for item in items]
    documents = [
        [
            word
            for fragment in fragments
            for word in prose(chance, 70).split() + fragment
        ]
        for fragments in excerpts
    ]
    expected = [
        (doc_id, item_id, *overlaps)
        for doc_id, doc_words in enumerate(documents)
        for item_id, item in enumerate(items)
        if (overlaps := compute_contamination_overlaps(item, doc_words))
    ]
    corpus_df = create_documents_df(spark, enumerate(map(" ".join, documents)))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    leaks_df = find_leaks(corpus_df, benchmark_df, index_bytes=index_bytes)
    actual = collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert len(actual) == len(expected)
    assert actual == expected


def test_empty_corpus_or_benchmark_returns_no_leaks(spark, chance):
    rows = [(1, prose(chance, 20))]
    assert (
        find_leaks(
            create_documents_df(spark, []), table(spark, BENCHMARK_SCHEMA, rows)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            create_documents_df(spark, rows), table(spark, BENCHMARK_SCHEMA, [])
        ).collect()
        == []
    )


def test_sample_corpus_contamination_matches_substring_search(spark):
    source_dir = data_dir("sf0.1")
    items = [
        row.text.upper()
        for row in queries.read_table(spark, source_dir, "benchmark").collect()
    ]
    rows = collect_sorted_rows(
        queries.read_table(spark, source_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, source_dir), "doc_id", "contaminated"
    ) == [(doc_id, any(map(text.upper().__contains__, items))) for doc_id, text in rows]
