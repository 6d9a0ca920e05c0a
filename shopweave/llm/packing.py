"""Sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bins are planned from a histogram of piece lengths.
The histogram has at most ``capacity`` entries regardless of corpus size, so a single plan covers
the whole corpus. Each piece is then assigned to a slot by its rank.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.arrays import lengths_to_offsets
from shopweave.llm.batches import make_arrow_udf
from shopweave.operators.ordered import with_row_number
from shopweave.workspace import materialize


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    The input needs ``doc_id``, ``piece`` and ``length`` columns, as produced by
    :func:`~shopweave.llm.tokenizing.tokenize_documents`. Offsets start at 0 and leave no gaps.
    Pieces of equal length are assigned in ``doc_id``, ``piece`` order, and each duplicate row gets
    its own slot. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved.
    """
    # Rank only lengths and row addresses, so token ids are shuffled at most once.
    materialized = materialize(pieces.select(F.struct("*").alias("row"))).selectExpr(
        "row", "struct(_metadata.file_name, _metadata.row_index) AS address"
    )
    sort_keys = materialized.select("row.length", "row.doc_id", "row.piece", "address")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(sort_keys.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    length, per_bin, num_bins, first_bin, first_offset = _build_slot_table(
        counts, capacity
    )
    first_rank = lengths_to_offsets(per_bin * num_bins) + 1

    def assign_slots(ranks: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_rank, ranks.to_numpy(), "right") - 1
        bin_idx, piece_idx = np.divmod(
            ranks.to_numpy() - first_rank[slot], per_bin[slot]
        )
        fields = [
            first_bin[slot] + bin_idx,
            first_offset[slot] + piece_idx * length[slot],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    slot_col = make_arrow_udf(
        pieces.sparkSession, assign_slots, "sequence_id long, offset long"
    )("rank")
    assignments = with_row_number(sort_keys, sort_keys.columns, "rank").select(
        "address", slot_col.alias("place")
    )
    row = F.col("row").withField("sequence_id", F.col("place.sequence_id"))
    row = row.withField("offset", F.col("place.offset"))
    return (
        materialized.join(assignments, "address", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' ``token_ids``, ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    A bin starts with the longest remaining piece and adds the combination that minimizes slack.
    That pattern stays optimal while enough pieces remain, so all its bins are allocated at once.
    """
    remaining = Counter(counts)
    lengths = sorted(counts)
    while lengths:
        longest, slack = lengths[-1], capacity - lengths[-1]
        candidates = reversed(lengths[: bisect_right(lengths, slack)])
        pattern = _solve_subset_sum(
            ((size, remaining[size] - (size == longest)) for size in candidates), slack
        )
        pattern[longest] += 1
        num_bins = min(remaining[size] // count for size, count in pattern.items())
        for size, count in pattern.items():
            remaining[size] -= count * num_bins
            if not remaining[size]:
                lengths.remove(size)
        yield pattern, num_bins


def _solve_subset_sum(
    available: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Solve subset sum with a bitset in which bit n is set if a total of n tokens is reachable.

    Long pieces are tried first and the search stops at an exact fit, which saves the short
    pieces for the bins that need them.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for size, count in available:
        for _ in range(count):
            next_reachable = (reachable | reachable << size) & capacity_mask
            if next_reachable == reachable:
                break
            steps.append((size, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[size] += 1
            total -= size
    return selected


def _build_slot_table(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Return arrays of length, pieces per bin, bin count, first bin and first offset.

    There is one entry per piece length and packing pattern, sorted by length.
    """
    slots, first_bin = [], 0
    for pattern, num_bins in plan_bins(counts, capacity):
        offset = 0
        for size, count in sorted(pattern.items(), reverse=True):
            slots.append((size, count, num_bins, first_bin, offset))
            offset += size * count
        first_bin += num_bins
    return np.array(sorted(slots), np.int64).reshape(-1, 5).T
