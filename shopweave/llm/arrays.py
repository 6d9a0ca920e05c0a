"""Vectorized NumPy and Arrow helpers for processing batches of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment ID, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def argsort_by_columns(*columns: np.ndarray) -> np.ndarray:
    """Return stable sort indices for integer columns, with the first as the primary sort key.

    Sorting values is several times faster than argsort, so each index is packed into the low
    bits of an integer. The high bits hold the column values, one radix digit per pass.
    """
    order = positions = np.arange(len(columns[0]))
    index_bits = len(order).bit_length()
    for column in reversed(columns if index_bits else ()):
        values = column.astype(np.uint64) - column.min().astype(np.uint64)
        for shift in range(0, int(values.max()).bit_length(), 64 - index_bits):
            packed = np.sort(
                values[order] >> shift << index_bits | positions.view(np.uint64)
            )
            order = order[packed.view(np.int64) & (1 << index_bits) - 1]
    return order


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to zero."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit Fibonacci hashes with evenly distributed high bits."""
    return values.astype(np.uint64, copy=False) * _GOLDEN_RATIO


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last element, is below ``limit``."""
    for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string. Nulls count as empty."""

    def mix_bits(hashes: np.ndarray) -> np.ndarray:
        for shift in (32, 29, 32):
            hashes = hash_integers(hashes ^ hashes >> np.uint64(shift))
        return hashes

    data, offsets = flatten_bytes(values)
    byte_windows = np.ndarray(
        len(data) + 1, np.uint64, np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    sizes = np.diff(offsets)
    block_counts = (sizes >> 3) + 1
    block_indices = concat_ranges(0, block_counts)
    last_indices = np.cumsum(block_counts) - 1
    blocks = byte_windows[np.repeat(offsets[:-1], block_counts) + 8 * block_indices]
    # A string's last block has fewer than eight valid bytes; mask the rest and set a sentinel bit.
    sentinel = np.uint64(1) << (8 * (sizes & 7)).astype(np.uint64)
    blocks[last_indices] = blocks[last_indices] & sentinel - np.uint64(1) | sentinel
    prefix_sums = np.cumsum(mix_bits(mix_bits(blocks) + block_indices.view(np.uint64)))
    return np.diff(prefix_sums[last_indices], prepend=np.uint64(0))


def from_bytes(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets without copying the bytes."""
    offset_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting the values at the given offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets).cast(pa.int32()), pa.array(values)
    )


def list_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list. Nulls count as empty."""
    return pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)


def words(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lowercase alphanumeric words. Nulls produce an empty list."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]+", " ")
    data, offsets = flatten_bytes(pc.utf8_lower(cleaned))
    in_word = _IS_WORD_BYTE.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    tokens = from_bytes(
        data[in_word], lengths_to_offsets(ends - starts + 1), pa.string()
    )
    return to_list_array(np.searchsorted(starts, offsets), tokens)


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest ID in its connected component, given the edge endpoints."""
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root
