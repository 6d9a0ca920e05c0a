"""BM25 weighting and threshold retrieval using block-max WAND (Ding and Suel, 2011).

Blocks are entry ID ranges, so all block upper bounds can be summed up front and only live blocks
scanned (Dimopoulos, Nepomnyachiy and Suel, 2013). Search is vectorized across a batch of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm import arrays
from shopweave.operators.joins import lookup_join

# Number of most common terms whose block maxima are stored in a dense matrix.
_DENSE_TERMS = 96
# Working memory limits, as counts of (query, block) upper bounds and of cursors.
_MAX_BOUNDS, _MAX_CURSORS = 1 << 18, 1 << 19
# Prevents rounding error from pruning an entry that just meets the threshold.
_SCORE_TOLERANCE = 1e-4


def compute_term_weights(
    entries: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Compute normalized BM25 term weights for each ``entry`` from its ``words``.

    The output ``terms`` column pairs each term with its ``share`` of the score. Shares sum to one
    per entry, so a single threshold works for entries of any length.
    """
    num_entries, avg_length = entries.agg(F.count("*"), F.avg(F.size("words"))).first()
    occurrences = entries.selectExpr(
        "entry", "size(words) AS length", "explode(words) AS term"
    )
    postings = occurrences.groupBy("entry", "length", "term").agg(
        F.count("*").alias("times")
    )
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p((num_entries - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = k1 * (1 - b + b * F.col("length") / (avg_length or 1))
    weight = idf * F.col("times") * (k1 + 1) / (F.col("times") + length_norm)
    weighted = lookup_join(postings, doc_freqs, ["term"]).withColumn("weight", weight)
    totals = weighted.groupBy("entry").agg(
        F.expr("collect_list(struct(term, weight)) AS terms"),
        F.sum("weight").alias("total"),
    )
    shares_expr = (
        "transform(terms, t -> named_struct('term', t.term, 'share', t.weight / total))"
    )
    return totals.selectExpr("entry", f"{shares_expr} AS terms")


class BlockMaxIndex:
    """A block-max inverted index over postings with integer term and entry IDs."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 4,
    ) -> None:
        self.block_size = block_size
        self.blocks = int(entries.max()) // block_size + 1
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.weights = weights[order]
        self.postings = terms.astype(np.int64) * self.blocks * block_size + self.entries

        # Each list holds one term's postings within a single block.
        starts, sizes = arrays.runs(self.postings // block_size)
        self.list_keys = self.postings[starts] // block_size
        self.list_blocks = self.entries[starts] // block_size
        self.list_offsets = arrays.lengths_to_offsets(sizes)
        self.list_maxima = np.maximum.reduceat(self.weights, starts)
        self.lists_per_term = np.bincount(terms[starts])
        self.first_lists = arrays.lengths_to_offsets(self.lists_per_term)

        dense_terms = np.argsort(-self.lists_per_term)[:_DENSE_TERMS]
        self.dense_rows = np.full(len(self.lists_per_term), -1)
        self.dense_rows[dense_terms] = np.arange(len(dense_terms))
        rows, list_ids = self._lists_of(dense_terms)
        self.dense_maxima = np.zeros((len(dense_terms), self.blocks), np.float32)
        self.dense_maxima[rows, self.list_blocks[list_ids]] = self.list_maxima[list_ids]

    def search(
        self, offsets: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query IDs, entry IDs, scores) that meet a positive threshold.

        Each query consists of the distinct terms between two consecutive offsets. Its score for
        an entry is the sum of those terms' weights in that entry.
        """
        batch_size = max(1, _MAX_BOUNDS // max(self.blocks, _DENSE_TERMS))
        for batch_start in range(0, len(offsets) - 1, batch_size):
            batch_offsets = offsets[batch_start : batch_start + batch_size + 1]
            query_lengths = np.diff(batch_offsets)
            upper_bounds = self._upper_bounds(
                query_lengths, terms[batch_offsets[0] : batch_offsets[-1]]
            )
            live_queries, live_blocks = np.nonzero(
                upper_bounds >= threshold - _SCORE_TOLERANCE
            )
            for chunk in arrays.iter_chunk_slices(
                query_lengths[live_queries], _MAX_CURSORS
            ):
                query_ids = live_queries[chunk]
                block_ids = live_blocks[chunk]
                pair_ids = arrays.lengths_to_segment_ids(query_lengths[query_ids])
                query_terms = terms[
                    arrays.concat_ranges(
                        batch_offsets[query_ids], query_lengths[query_ids]
                    )
                ].astype(np.int64)
                keys = query_terms * self.blocks + block_ids[pair_ids]
                list_ids = np.searchsorted(self.list_keys, keys)
                exists = self.list_keys.take(list_ids, mode="clip") == keys
                for matched_pairs, entries, scores in self._wand(
                    pair_ids[exists], list_ids[exists], threshold
                ):
                    yield batch_start + query_ids[matched_pairs], entries, scores

    def _lists_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.lists_per_term[terms]
        return arrays.lengths_to_segment_ids(counts), arrays.concat_ranges(
            self.first_lists[terms], counts
        )

    def _upper_bounds(self, query_lengths: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Sum the block maxima of the query's terms for each (query, block) pair."""
        query_ids = arrays.lengths_to_segment_ids(query_lengths)
        dense_rows = self.dense_rows[terms]
        query_matrix = np.zeros(
            (len(query_lengths), len(self.dense_maxima) + 1), np.float32
        )
        query_matrix[query_ids, dense_rows] = 1
        sparse_positions = np.flatnonzero(dense_rows < 0)
        term_indices, list_ids = self._lists_of(terms[sparse_positions])
        flat_indices = (
            query_ids[sparse_positions[term_indices]] * self.blocks
            + self.list_blocks[list_ids]
        )
        sparse_bounds = np.bincount(
            flat_indices, self.list_maxima[list_ids], len(query_lengths) * self.blocks
        )
        return query_matrix[:, :-1] @ self.dense_maxima + sparse_bounds.reshape(
            len(query_lengths), self.blocks
        )

    def _wand(
        self, pair_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND on each live (query, block) pair, advancing one cursor per posting list."""
        cursors = self.list_offsets[list_ids]
        while len(pair_ids):
            sort_keys = (
                pair_ids * self.block_size + self.entries[cursors] % self.block_size
            )
            order = np.argsort(sort_keys, kind="stable")
            pair_ids = pair_ids[order]
            list_ids = list_ids[order]
            cursors = cursors[order]
            entries, (starts, sizes) = self.entries[cursors], arrays.runs(pair_ids)

            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            cumulative_bounds = np.concatenate(
                [[0], np.cumsum(self.list_maxima[list_ids])]
            )
            pivot_indices = (
                np.searchsorted(
                    cumulative_bounds,
                    cumulative_bounds[starts] + threshold - _SCORE_TOLERANCE,
                )
                - 1
            )
            has_pivot = pivot_indices < starts + sizes
            pivots = entries.take(np.maximum(pivot_indices, starts), mode="clip")
            is_aligned = has_pivot & (entries[starts] == pivots)
            scores = np.add.reduceat(
                self.weights[cursors] * (entries == np.repeat(pivots, sizes)), starts
            )
            is_match = is_aligned & (scores >= threshold)
            yield pair_ids[starts[is_match]], pivots[is_match], scores[is_match]

            is_active = np.repeat(has_pivot, sizes)
            gaps = np.repeat(pivots + is_aligned, sizes) - entries
            to_advance = np.flatnonzero(is_active & (gaps > 0))
            cursors[to_advance] = np.searchsorted(
                self.postings, self.postings[cursors[to_advance]] + gaps[to_advance]
            )
            is_active &= cursors < self.list_offsets[list_ids + 1]
            pair_ids = pair_ids[is_active]
            list_ids = list_ids[is_active]
            cursors = cursors[is_active]
