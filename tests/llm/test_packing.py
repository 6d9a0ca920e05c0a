from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopweave.llm import queries
from shopweave.llm.packing import assemble_sequences, pack_pieces, plan_bins
from shopweave.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    tokenize_documents,
    resolve_tokenizer_path,
)
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import create_documents_df, prose, table

PIECE_SCHEMA = "doc_id long, piece int, length long"


def get_validated_sequence_lengths(packed_df):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_maximizes_fill_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, bin_count in plan_bins(Counter(lengths), 20):
        for _ in range(bin_count):
            *others, longest = sorted(remaining.elements())
            candidate_totals = (
                longest + sum(subset)
                for n in range(10)
                for subset in combinations(others, n)
            )
            assert sum(pattern.elements()) == max(
                total for total in candidate_totals if total <= 20
            )
            assert pattern <= remaining
            remaining -= pattern
    assert not remaining


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, chance, vocabulary):
    fragments = [
        *"aZ7é€😀'.\0 \n\t\r\x1c\x85\u00a0\u2003\u3000",
        " ",
        " ",
        "'s",
        "<|endoftext|>",
    ]
    texts = [
        "".join(chance.choices(fragments, k=chance.randint(1, 40))) for _ in range(500)
    ]
    texts += [None, "", prose(chance, 30_000)]
    tokenizer_path = resolve_tokenizer_path(vocabulary)
    token_ids_by_doc = defaultdict(list)
    for doc_id, piece, start, length, token_ids in collect_sorted_rows(
        tokenize_documents(
            create_documents_df(spark, enumerate(texts)), tokenizer_path, max_tokens=16
        )
    ):
        assert start == len(token_ids_by_doc[doc_id]) and (
            length == 16 or piece == 0 < length < 16
        )
        token_ids_by_doc[doc_id] += np.frombuffer(token_ids, TOKEN_ID_DTYPE).tolist()
    encode = Tokenizer.from_file(tokenizer_path).encode
    assert [*token_ids_by_doc.values()] == [
        [*encode(text or "", add_special_tokens=False).ids, 0] for text in texts
    ]


def test_packed_sequences_round_trip_all_pieces(spark, chance):
    rows = [(doc_id, prose(chance, chance.randint(0, 40))) for doc_id in range(200)]
    pieces_df = tokenize_documents(
        create_documents_df(spark, [*rows, rows[0], (None, None)]),
        resolve_tokenizer_path(),
        64,
    )
    unpacked = Counter()
    for _, token_ids, doc_ids, lengths in assemble_sequences(
        pack_pieces(pieces_df, 64)
    ).collect():
        assert sum(lengths) <= 64
        pieces = np.split(
            np.frombuffer(token_ids, TOKEN_ID_DTYPE), np.cumsum(lengths)[:-1]
        )
        unpacked.update(zip(doc_ids, (piece.tobytes() for piece in pieces)))
    assert unpacked == Counter(collect_sorted_rows(pieces_df, "doc_id", "token_ids"))


def test_packs_without_padding_where_best_fit_decreasing_is_suboptimal(spark):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate([4, 3, 3] * 40)]
    packed_df = pack_pieces(table(spark, PIECE_SCHEMA, rows), capacity=10)
    assert get_validated_sequence_lengths(packed_df) == [10] * 40
    assert set(collect_sorted_rows(packed_df, "rank", "row")) == {("extra", "extra")}


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_pieces(
            queries.build_checksummed_pieces(create_documents_df(spark, []))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark, PIECE_SCHEMA, [(1, 0, 0), (2, 0, None), (3, 0, 11), (4, 0, 10)]
            ),
            10,
        )


def test_packs_sample_corpus_with_high_utilization(spark):
    input_dir = data_dir("sf0.01")
    encode = Tokenizer.from_file(resolve_tokenizer_path()).encode
    rows = collect_sorted_rows(
        queries.read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    token_ids_by_doc = {
        doc_id: np.array(
            [*encode(text, add_special_tokens=False).ids, 0], TOKEN_ID_DTYPE
        )
        for doc_id, text in rows
    }
    packed_df = queries.packed_pieces(spark, input_dir)
    for doc_id, start, length, crc in collect_sorted_rows(
        packed_df, "doc_id", "start", "length", "ids_crc32"
    ):
        assert crc == zlib.crc32(token_ids_by_doc[doc_id][start : start + length])
    lengths = get_validated_sequence_lengths(packed_df)
    assert max(lengths) == 2048 and sum(lengths) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert sum(lengths) / (2048 * len(lengths)) > 0.99
