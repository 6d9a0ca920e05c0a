from __future__ import annotations

import hashlib
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopweave.llm import arrays, parcels, queries, suffix_ranges, suffix_screen
from shopweave.llm.suffix_dedup import drop_repeated_spans, mark_repeats
from shopweave.llm.suffix_sort import multikey_quicksort
from shopweave.workspace import materialize
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import create_documents_df, apply_random_edits, prose


def find_spans_brute_force(rows, width=50):
    """Return each row's byte spans covered by windows also in a document with a smaller ID."""
    seen_windows = set()
    spans = {row: [] for row in rows}
    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    )
    for _, doc_rows in groupby(rows_with_id, lambda row: row[0]):
        doc_windows = set()
        for row in doc_rows:
            data = (row[1] or "").encode()
            duplicate_mask = bytearray(len(data))
            for offset in range(len(data) - width + 1):
                doc_windows.add(window := data[offset : offset + width])
                if window in seen_windows:
                    duplicate_mask[offset : offset + width] = b"x" * width
            spans[row] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        seen_windows |= doc_windows
    return spans


def assert_duplicate_spans(spark, rows, width=50, **options):
    expected = find_spans_brute_force(rows, width)
    marked_rows = mark_repeats(
        create_documents_df(spark, rows), min_bytes=width, **options
    ).collect()
    assert len(marked_rows) == len(rows)
    assert {
        tuple(row[:2]): list(map(tuple, spans)) for row, spans in marked_rows
    } == expected


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4), max_size=80
    )
)
def test_multikey_quicksort_returns_sort_order_and_run_starts(rows):
    strings = np.array(rows, np.uint8).reshape(-1, 4).repeat(5, axis=1)
    order, run_starts = multikey_quicksort(strings)
    sorted_rows = strings[order].tolist()
    assert sorted(order) == list(range(len(rows)))
    assert sorted_rows == sorted(sorted_rows)
    assert run_starts.tolist() == sorted(
        {sorted_rows.index(row) for row in sorted_rows}
    )


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark, chance):
    original = prose(chance, 400)
    passage = prose(chance, 60)
    texts = [
        original,
        original,
        *(apply_random_edits(chance, original, n) for n in range(1, 25)),
    ]
    texts += [
        f"{prose(chance, 20)} {passage[n:]} {prose(chance, 20)}" for n in range(40)
    ]
    texts += [f"<{n}{original[100 : 100 + n]}{n}>" for n in range(40, 54)]
    texts += [
        "a" * 5000,
        "a" * 49,
        "b" + "a" * 50,
        "ab" * 3000,
        "ba" * 40,
        "\0" * 60,
        "\0" * 51,
    ]
    texts += [None, "", "é" * 30, "é" * 26, prose(chance, 60_000) + passage]
    chance.shuffle(texts)
    rows = [(index * 2**33 - 2**36, text) for index, text in enumerate(texts)]
    duplicate_text = prose(chance, 40)
    rows += [
        rows[5],
        (None, original),
        (7, duplicate_text),
        (7, f"x {duplicate_text} {passage}"),
        (8, duplicate_text),
    ]
    assert_duplicate_spans(spark, rows, passes=2, suffixes_per_bucket=900)


@pytest.mark.parametrize("width", [16, 21])
def test_binary_alphabet_texts_match_brute_force(spark, chance, width):
    texts = (
        "".join(chance.choices("ab", [3, 1], k=chance.randint(0, 300)))
        for _ in range(150)
    )
    assert_duplicate_spans(
        spark, list(enumerate(texts)), width, passes=1, suffixes_per_bucket=700
    )


def test_shared_phrases_well_below_window_width_yield_few_candidates(chance):
    phrases = [chance.randbytes(30) for _ in range(500)]
    texts = [
        chance.randbytes(60) + phrase + chance.randbytes(60) for phrase in 2 * phrases
    ]
    segments = suffix_screen.extract_segments(
        *arrays.flatten_bytes(pa.array(texts)), np.arange(1000), 50
    )
    assert (
        len(
            suffix_screen.expand_candidate_suffixes(
                suffix_screen.select_candidates(segments)
            )[0]
        )
        < 200
    )


def test_range_partitioning_batches_suffixes_and_splits_skewed_keys(spark, chance):
    texts = [chance.randbytes(5049), b"a" * 5049]
    excerpts_df = spark.createDataFrame(
        [(doc_id, 0, text, list(range(5000))) for doc_id, text in enumerate(texts)],
        "doc_id long, place long, excerpt binary, suffixes array<int>",
    )
    bounds = suffix_ranges.compute_range_bounds(excerpts_df, 50, 1000, materialize)
    rows = suffix_ranges.range_partition_suffixes(
        excerpts_df, 50, bounds, range(len(bounds) + 1)
    ).toArrow()
    suffixes = parcels.unpack_plain(rows, suffix_ranges.make_suffix_dtype(50))
    expected = [
        (text[i : i + 50], doc_id, i)
        for doc_id, text in enumerate(texts)
        for i in range(5000)
    ]
    assert sorted(suffixes.tolist()) == sorted(expected)
    assert len(rows) < 50
    assert max(map(len, rows["parcel"].to_pylist())) < 2500 * suffixes.itemsize


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-2, 2), st.integers(-(2**63), 2**63 - 1))))
def test_multi_column_argsort_is_stable(rows):
    order = arrays.argsort_by_columns(*np.array(rows, np.int64).reshape(-1, 2).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


def test_span_removal_preserves_utf8_boundaries_and_other_columns(spark):
    shared = "0123456789" * 6
    rows = [(1, f"é{shared}é"), (2, f"a©{shared}èz"), (3, shared), (4, None), (5, "")]
    input_df = create_documents_df(spark, rows)
    deduped_df = drop_repeated_spans(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, "az"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_produces_no_duplicate_spans(spark):
    assert mark_repeats(create_documents_df(spark, []), passes=1).collect() == []


def test_sample_corpus_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    rows = collect_sorted_rows(
        queries.read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    expected = []
    for (doc_id, text), spans in find_spans_brute_force(rows).items():
        deduped_bytes = bytearray(text.encode())
        for start, end in reversed(spans):
            del deduped_bytes[start:end]
        size = len(text.encode())
        expected += [
            (
                doc_id,
                size,
                size - len(deduped_bytes),
                len(spans),
                hashlib.sha256(deduped_bytes).hexdigest(),
            )
        ]
    assert collect_sorted_rows(queries.repeated_passages(spark, input_dir)) == expected
