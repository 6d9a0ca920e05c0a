"""Vectorized multikey quicksort (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np

from shopweave.llm.arrays import lengths_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and the start of each run of equal rows.

    Each partition is split three ways around a pivot digit, and only rows equal to the pivot
    advance to the next digit, so a common prefix is read once. Digits are eight bytes wide, and
    all active partitions are split in the same iteration.
    """
    num_rows, width = strings.shape
    digits = np.pad(strings, ((0, 0), (0, -width % 8))).view(">u8").astype(np.uint64)
    order = np.arange(num_rows)
    is_run_start = np.zeros(num_rows, bool)
    rng = np.random.default_rng(0)

    rows = np.arange(num_rows)
    digit = digits[:, 0].copy()
    start = np.array([0])
    size = np.array([num_rows])
    depth = np.array([0])
    while len(rows):
        offsets = lengths_to_offsets(size)[:-1]
        a, b, c = digit[offsets + (rng.random((3, len(size))) * size).astype(np.int64)]
        pivot = np.repeat(np.clip(a, np.minimum(b, c), np.maximum(b, c)), size)
        masks = digit < pivot, digit == pivot, digit > pivot
        num_less, num_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks[:2]
        )
        indices = np.concatenate([np.flatnonzero(mask) for mask in masks])

        start = np.concatenate([start, start + num_less, start + num_less + num_equal])
        equals_pivot = np.repeat([False, True, False], len(size))
        depth = np.tile(depth, 3) + equals_pivot
        size = np.concatenate([num_less, num_equal, size - num_less - num_equal])
        is_active = (size > 1) & (depth < digits.shape[1])
        is_active_row = np.repeat(is_active, size)
        finished = np.flatnonzero(~is_active & (size > 0))
        order[concat_ranges(start[finished], size[finished])] = rows[
            indices[~is_active_row]
        ]
        is_run_start[start[finished]] = True

        indices = indices[is_active_row]
        active = np.flatnonzero(is_active)
        rows, digit = rows[indices], digit[indices]
        start = start[active]
        size = size[active]
        depth = depth[active]
        equals_pivot = equals_pivot[active]
        needs_next_digit = np.repeat(equals_pivot, size)
        digit[needs_next_digit] = digits[
            rows[needs_next_digit], np.repeat(depth[equals_pivot], size[equals_pivot])
        ]
    return order, np.flatnonzero(is_run_start)
