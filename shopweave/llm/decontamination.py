"""Detecting training documents that leak benchmark items.

Items are split into sections, which are the entries of a BM25 index. Documents are split into
passages that overlap by a whole section, so a copy of a section always falls within one passage.
Each passage is used as a query, and every section it retrieves is verified against it word by word.

A leak can consist of isolated n-gram matches, so a section's retrieval threshold is the score of
its lowest-scoring n-gram. To keep that cheap, queries omit words outside any indexed n-gram.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.functions.text import hash_columns
from shopweave.llm import arrays
from shopweave.llm.batches import make_arrow_udf, map_batches, union_all
from shopweave.llm.bm25 import BlockMaxIndex, compute_term_weights
from shopweave.operators.joins import lookup_join
from shopweave.workspace import materialize, scratch

SECTION_WORDS = 32
# An item's word overlaps with a passage if it is part of a shared n-gram of this length.
NGRAM_WORDS = 4

# Words of context on each side of a section, needed to match n-grams that cross its boundaries.
_CONTEXT_WORDS = NGRAM_WORDS - 1
_VERIFY_BATCH_SIZE = 2048
_UNKNOWN_WORD, _PAST_SECTION = -1, -2
_EPSILON = 1e-9


def find_leaks(
    documents_df: DataFrame,
    items_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    question_column: str = "text",
    answer_column: str | None = None,
    min_overlap: float = 0.5,
    min_matched_words: int = 13,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per leak: ``doc_id``, ``item_id``, ``score`` and question and answer overlaps.

    A passage retrieves every section with which it shares an n-gram of ``NGRAM_WORDS`` words, and
    ``score`` is the largest fraction of a section's own BM25 score that such a passage reaches.
    A document leaks an item if ``question_overlap`` and ``answer_overlap``, the fractions of
    question and answer words it matches, both reach ``min_overlap``. Either is enough if at least
    ``min_matched_words`` words match. Without an ``answer_column``, an item is treated as a text
    completion task whose second half is the answer. Case and punctuation are ignored.

    The index is broadcast in shards of about ``index_bytes``, with one pass over all documents per
    shard. Null texts are treated as empty, an empty question or answer has a null overlap and is
    ignored, and an item of fewer than ``NGRAM_WORDS`` words matches nothing. Items are
    deduplicated, and rows with the same id, including null, form one document. Other columns are
    dropped.
    """
    spark = documents_df.sparkSession
    texts_df = documents_df.select(id_column, text_column).toDF("doc_id", "text")
    hit_fields = StructType.fromDDL("entry binary, score double, matched long")
    schema = StructType([texts_df.schema["doc_id"], *hit_fields])
    with scratch(spark) as store:
        sections_df = store(
            _split_into_sections(items_df, item_column, question_column, answer_column)
        )
        entries_df = sections_df.select("entry", "words", "context", "lead")
        entries_df = store(entries_df.join(compute_term_weights(sections_df), "entry"))
        size_expr = "sum(2 * octet_length(concat_ws('', context)) + 80 * size(context))"
        n_shards = (entries_df.selectExpr(size_expr).first()[0] or 0) // index_bytes + 1
        hit_dfs = []
        for shard in range(n_shards):
            shard_entries = entries_df.filter(
                f"pmod(xxhash64(entry), {n_shards}) = {shard}"
            ).toArrow()
            broadcast_index = spark.sparkContext.broadcast(
                _SectionIndex(shard_entries) if len(shard_entries) else None
            )
            search_df = texts_df.filter(F.lit(len(shard_entries) > 0))
            hit_dfs.append(
                store(
                    map_batches(
                        search_df, partial(_search_batch, broadcast_index), schema
                    )
                )
            )
            broadcast_index.destroy()

        overlaps_df = _aggregate_overlaps(union_all(hit_dfs), sections_df)
        both_overlap = f"least(question_overlap, answer_overlap) >= {min_overlap}"
        either_overlaps = f"greatest(question_overlap, answer_overlap) >= {min_overlap}"
        leaks_df = overlaps_df.filter(
            f"{both_overlap} OR {either_overlaps} AND repeated_words >= {min_matched_words}"
        )
        return materialize(leaks_df.drop("repeated_words"))


def build_contamination_report(
    documents_df: DataFrame, leaks_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return each document's ``contaminated`` flag, leaked items, and maximum overlaps and score."""
    metric_columns = ["question_overlap", "answer_overlap", "score"]
    per_document_df = leaks_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in metric_columns),
    )
    joined_df = lookup_join(
        documents_df.select(id_column).toDF("doc_id"), per_document_df, ["doc_id"]
    )
    return joined_df.selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "bigint(zeroifnull(array_size(item_ids))) AS n_items",
        "concat_ws(',', CAST(item_ids AS array<string>)) AS item_ids",
        *(f"zeroifnull({name}) AS {name}" for name in metric_columns),
    )


def _split_into_sections(
    items_df: DataFrame,
    item_column: str,
    question_column: str,
    answer_column: str | None,
) -> DataFrame:
    """Split items into sections of ``words``, keyed by ``entry``.

    The first ``asked`` words belong to the question. ``context`` also includes the item's
    neighbouring words, ``lead`` of which precede the section.
    """
    tokenize = make_arrow_udf(items_df.sparkSession, arrays.words, "array<string>")
    tokens_df = items_df.select(
        item_column,
        tokenize(question_column),
        tokenize(F.col(answer_column) if answer_column else F.lit("")),
    )
    tokens_df = tokens_df.toDF("item_id", "question", "answer").distinct()
    combined_df = tokens_df.withColumn(
        "item", hash_columns(*tokens_df.columns)
    ).selectExpr(
        "item",
        "item_id",
        "concat(question, answer) AS words",
        "bigint(size(question) + size(answer)) AS item_words",
        f"{'size(question)' if answer_column else '(size(question) + 1) DIV 2'} AS question_words",
        f"ceil((size(question) + size(answer)) / {SECTION_WORDS}) AS sections",
    )
    sections_df = combined_df.filter(f"item_words >= {NGRAM_WORDS}").selectExpr(
        "*",
        """inline(transform(sequence(1, sections), n -> named_struct(
            'start', (n - 1) * item_words DIV sections, 'end', n * item_words DIV sections)))""",
    )
    sections_df = sections_df.withColumn(
        "lead", F.least("start", F.lit(_CONTEXT_WORDS))
    )
    return sections_df.withColumn("entry", hash_columns("item", "start")).selectExpr(
        "entry",
        "item",
        "item_id",
        "question_words",
        "item_words - question_words AS answer_words",
        "slice(words, int(start + 1), int(end - start)) AS words",
        f"slice(words, int(start - lead + 1), int(lead + end - start + {_CONTEXT_WORDS})) AS context",
        "lead",
        "int(greatest(least(question_words, end) - start, 0)) AS asked",
    )


def _aggregate_overlaps(hits_df: DataFrame, sections_df: DataFrame) -> DataFrame:
    """Aggregate the matched words of all passages and sections per document and item."""
    merged_hits_df = hits_df.groupBy("doc_id", "entry").agg(
        F.max("score").alias("score"), F.bit_or("matched").alias("matched")
    )
    group_keys = ["doc_id", "item", "item_id", "question_words", "answer_words"]
    grouped = lookup_join(
        merged_hits_df, sections_df.drop("words", "context", "lead"), ["entry"]
    ).groupBy(*group_keys)
    return grouped.agg(
        F.max("score").alias("score"),
        F.expr("sum(bit_count(matched)) AS repeated_words"),
        F.expr("sum(bit_count(shiftright(matched, asked))) AS answered"),
    ).selectExpr(
        "doc_id",
        "item_id",
        "round(score, 9) AS score",
        "try_divide(repeated_words - answered, question_words) AS question_overlap",
        "try_divide(answered, answer_words) AS answer_overlap",
        "repeated_words",
    )


class _SectionIndex:
    """The inverted index, n-gram hashes and term ids for one shard of sections."""

    def __init__(self, entries: pa.Table) -> None:
        terms = entries["terms"].combine_chunks()
        context = entries["context"].combine_chunks()
        term_strings, weights = terms.flatten().flatten()
        encoded = pa.concat_arrays(
            [term_strings, context.flatten()]
        ).dictionary_encode()
        self.keys = entries["entry"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.lengths = arrays.list_lengths(entries["words"].combine_chunks())

        positions = np.arange(SECTION_WORDS + 2 * _CONTEXT_WORDS) - _CONTEXT_WORDS
        context_positions = positions + entries["lead"].to_numpy()[:, None]
        has_word = (context_positions >= 0) & (
            context_positions < arrays.list_lengths(context)[:, None]
        )
        self.words = np.full(has_word.shape, _PAST_SECTION, np.int32)
        self.words[has_word] = self.numbers(context)
        is_ngram = has_word[:, :-_CONTEXT_WORDS] & has_word[:, _CONTEXT_WORDS:]
        self.runs = pa.array(_hash_ngrams(self.words)[is_ngram]).unique()

        term_ids = encoded.indices.to_numpy()[: len(term_strings)]
        weights = weights.to_numpy()
        section_ids = arrays.lengths_to_segment_ids(arrays.list_lengths(terms))
        term_mask = self.words[section_ids] == term_ids[:, None]
        self.shares = np.zeros(has_word.shape)
        self.shares[section_ids, term_mask.argmax(axis=1)] = weights
        posting_ids, ngram_starts = np.nonzero(
            sliding_window_view(term_mask, NGRAM_WORDS, axis=1).any(axis=2)
        )
        ngram_scores = np.zeros(is_ngram.shape)
        np.add.at(
            ngram_scores, (section_ids[posting_ids], ngram_starts), weights[posting_ids]
        )
        min_scores = ngram_scores.min(axis=1, where=is_ngram, initial=1) * (
            1 - _EPSILON
        )
        # Normalize by each section's lowest n-gram score, so that every section's threshold is 1.
        self.postings = BlockMaxIndex(
            term_ids, section_ids, (weights / min_scores[section_ids]).clip(max=1)
        )
        self.indexed_terms = int(term_ids.max()) + 1

    def in_runs(self, term_ids: np.ndarray) -> np.ndarray:
        """Mask terms as unknown if they have no postings or are not part of an indexed n-gram."""
        is_indexed = pc.is_in(pa.array(_hash_ngrams(term_ids)), self.runs)
        ngram_starts = np.flatnonzero(is_indexed.to_numpy(zero_copy_only=False))
        positions = (ngram_starts + np.arange(NGRAM_WORDS)[:, None]).ravel()
        positions = positions[term_ids[positions] < self.indexed_terms]
        masked_ids = np.full_like(term_ids, _UNKNOWN_WORD)
        masked_ids[positions] = term_ids[positions]
        return masked_ids

    def numbers(self, words: pa.ListArray) -> np.ndarray:
        """Return the term id of every word in the flattened lists."""
        return (
            pc.index_in(words.flatten(), self.vocabulary)
            .fill_null(_UNKNOWN_WORD)
            .to_numpy()
        )


def _hash_ngrams(term_ids: np.ndarray) -> np.ndarray:
    """Hash the n-gram that starts at each position along the last axis."""
    term_ids, ngram_count = term_ids.astype(np.uint64), max(
        term_ids.shape[-1] - _CONTEXT_WORDS, 0
    )
    hashes = term_ids[..., :ngram_count]
    for offset in range(1, NGRAM_WORDS):
        hashes = (
            arrays.hash_integers(hashes) + term_ids[..., offset : offset + ngram_count]
        )
    return hashes


def _search_batch(shared: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    index: _SectionIndex = shared.value
    words = arrays.words(batch["text"])
    term_ids = index.numbers(words)
    lengths = arrays.list_lengths(words)
    passages, doc_indices = _split_into_passages(term_ids, lengths)
    query_terms, _ = _split_into_passages(index.in_runs(term_ids), lengths)
    has_ngram = (query_terms != _UNKNOWN_WORD).any(axis=1)
    passages = passages[has_ngram]
    doc_indices = doc_indices[has_ngram]
    sorted_terms = np.sort(query_terms[has_ngram], axis=1)
    is_distinct = np.diff(sorted_terms, axis=1, prepend=np.int32(_UNKNOWN_WORD)) > 0
    queries = (
        arrays.lengths_to_offsets(is_distinct.sum(axis=1)),
        sorted_terms[is_distinct],
    )

    hits = [(np.empty(0, np.int64),) * 2 + (np.empty(0), np.empty(0, np.int64))]
    for results in index.postings.search(*queries, threshold=1):
        for start in range(0, len(results[0]), _VERIFY_BATCH_SIZE):
            passage_ids, section_ids, _ = (
                values[start : start + _VERIFY_BATCH_SIZE] for values in results
            )
            word_matches = (
                index.words[section_ids][:, :, None]
                == passages[passage_ids][:, None, :]
            )
            scores = (word_matches.any(axis=2) * index.shares[section_ids]).sum(axis=1)
            bitmasks = (_build_match_bitmasks(word_matches) >> _CONTEXT_WORDS) & (
                (1 << index.lengths[section_ids]) - 1
            )
            hits.append(
                [
                    values[bitmasks != 0]
                    for values in (passage_ids, section_ids, scores, bitmasks)
                ]
            )
    passage_ids, section_ids, scores, bitmasks = map(np.concatenate, zip(*hits))
    results = [
        batch["doc_id"].take(doc_indices[passage_ids]),
        index.keys.take(section_ids),
        scores,
        bitmasks,
    ]
    return pa.record_batch(results, ["doc_id", "entry", "score", "matched"])


def _split_into_passages(
    term_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of term ids, two sections long, and the document index for each passage."""
    chunk_counts = np.maximum(-(-lengths // SECTION_WORDS), 2)
    chunk_offsets = arrays.lengths_to_offsets(chunk_counts)
    padded = np.full((chunk_offsets[-1], SECTION_WORDS), _UNKNOWN_WORD, np.int32)
    padded.ravel()[
        arrays.concat_ranges(chunk_offsets[:-1] * SECTION_WORDS, lengths)
    ] = term_ids
    starts = arrays.concat_ranges(chunk_offsets[:-1], chunk_counts - 1)
    return np.hstack(
        [padded[starts], padded[starts + 1]]
    ), arrays.lengths_to_segment_ids(chunk_counts - 1)


def _build_match_bitmasks(matches: np.ndarray) -> np.ndarray:
    """Convert each pair's word equality matrix to a bitmask of context words in a shared n-gram."""
    for _ in range(NGRAM_WORDS - 1):
        matches = matches[:, :-1, :-1] & matches[:, 1:, 1:]
    start_bits = matches.any(axis=2) @ (1 << np.arange(matches.shape[1]))
    return np.bitwise_or.reduce([start_bits << offset for offset in range(NGRAM_WORDS)])
