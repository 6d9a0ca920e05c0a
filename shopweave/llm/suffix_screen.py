"""Prefilter a corpus down to the few candidate suffixes needed to find its repeated bytes.

A *window* is the first ``width`` bytes of a suffix. Its *seed* (hashed into the ``lead`` field) is
the half-width substring at its minimizer (Roberts et al., 2004), so equal windows have equal seeds.
Consecutive windows with the same seed form a *segment*, which ends with the first window of the
next segment.

- A segment whose seed occurs in no other document cannot match and needs no suffixes.
- Identical segments match in full, and their first and last windows together cover all of their
  bytes, so only those two suffixes are needed.
- When segments share a seed but differ, individual windows may still match. Each window has at
  least half of its remaining bytes on one side of the seed, its *flank*. The earliest copy of each
  such segment needs the suffixes of the windows whose flank is shared with another document.

Hashes are only used to select candidates. No byte is removed unless the suffix sort finds a match.
"""

from __future__ import annotations

import numpy as np

from shopweave.llm.arrays import (
    lengths_to_offsets,
    argsort_by_columns,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    hash_integers,
    segment_sums,
)

# The first ``split`` windows contain the flank ``before`` the seed; the rest, the one ``after`` it.
SEGMENT_DTYPE = np.dtype(
    [
        ("lead", "u8"),
        ("content", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("reach", "i2"),
    ]
    + [("split", "i2"), ("before", "u1"), ("after", "u1")]
)
# Selects the suffixes at ``start`` and ``start + reach``, plus all in between if ``whole`` is set.
CANDIDATE_DTYPE = np.dtype(
    [("doc_id", "i8"), ("start", "i4"), ("reach", "i2"), ("whole", "?")]
)

# A seed is a hot key if it occurs in more documents or segments than this within a batch.
_CROWDED_DOCUMENTS, _CROWDED_STRETCHES = 16, 2048
_PLACEHOLDER = -1
_BLOCK_SIZE = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def extract_segments(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Extract all segments from the texts in ``data``, which are delimited by ``offsets``."""
    if len(data) < width:
        return np.empty(0, SEGMENT_DTYPE)
    u64_view = np.ndarray(len(data) - 7, np.uint64, data, strides=1)
    seed_width = width // 2
    minimizers = _find_minimizers(
        u64_view, len(data) - width + 1, width - seed_width + 1
    )

    is_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_start[offsets[offsets < len(minimizers)]] = True
    starts = np.flatnonzero(is_start)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    last_window = offsets[text_idx + 1] - width
    extent = np.minimum(np.append(starts[1:], len(data)), last_window) - starts
    starts, text_idx, extent = (
        values[extent >= 0] for values in (starts, text_idx, extent)
    )

    segments = np.empty(len(starts), SEGMENT_DTYPE)
    minimizers = minimizers[starts].astype(np.int64)
    segments["lead"] = _hash_byte_ranges(u64_view, minimizers, np.array([seed_width]))
    segments["content"] = _hash_byte_ranges(
        u64_view, starts, extent + width
    ) >> np.uint64(32)
    segments["doc_id"], segments["start"], segments["reach"] = (
        doc_ids[text_idx],
        starts - offsets[text_idx],
        extent,
    )
    flank_width = (width - seed_width + 1) // 2
    segments["split"] = split = np.clip(
        minimizers - flank_width + 1 - starts, 0, extent + 1
    )
    segments["before"] = _hash_byte(u64_view, minimizers - flank_width, split > 0)
    segments["after"] = _hash_byte(
        u64_view, minimizers + seed_width + flank_width - 8, split <= extent
    )
    return segments


def route_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's segments and the partition key that assigns each one to a bucket.

    The key is the seed hash. Hot seeds are salted, so that a passage shared by a large fraction of
    the documents does not skew a single task. A placeholder record in both the salted and the
    unsalted bucket signals that the seed has more segments elsewhere.
    """
    segments = segments.take(argsort_by_columns(segments["lead"]))
    starts, sizes = runs(segments["lead"])
    doc_counts = np.diff(
        np.searchsorted(
            runs(segments["lead"], segments["doc_id"])[0], lengths_to_offsets(sizes)
        )
    )
    is_hot = (doc_counts > _CROWDED_DOCUMENTS) | (sizes > _CROWDED_STRETCHES)
    seeds = segments["lead"][starts]
    partition_keys = np.where(
        is_hot, seeds ^ hash_integers(segments["doc_id"][starts]), seeds
    )
    placeholders = segments[starts[is_hot]]
    placeholders["reach"] = _PLACEHOLDER
    return (
        np.concatenate([segments, placeholders, placeholders]),
        np.concatenate(
            [np.repeat(partition_keys, sizes), partition_keys[is_hot], seeds[is_hot]]
        ),
    )


def select_candidates(segments: np.ndarray) -> np.ndarray:
    """Select candidates from a bucket, which holds all of each seed's segments or a placeholder."""
    segments = segments.take(np.argsort(segments["lead"]))
    is_partial = _any_in_run(segments["lead"], segments["reach"] == _PLACEHOLDER)
    shared_idx = np.flatnonzero(
        is_partial | _differ_in_run(segments["lead"], segments["doc_id"])
    )
    seed_ids = lengths_to_segment_ids(runs(segments["lead"][shared_idx])[1])
    shared_idx = shared_idx[
        argsort_by_columns(seed_ids, segments["content"][shared_idx])
    ]
    segments, is_partial = segments.take(shared_idx), is_partial[shared_idx]
    starts, sizes = runs(seed_ids, segments["content"])
    is_later_copy = segments["doc_id"] > np.repeat(
        np.minimum.reduceat(segments["doc_id"], starts), sizes
    )
    is_segment = segments["reach"] != _PLACEHOLDER

    def find_flank_matches(flank: str, has_windows: np.ndarray) -> np.ndarray:
        earliest = np.flatnonzero(is_segment & ~is_later_copy & has_windows)
        keys = seed_ids[earliest] << 8 | segments[flank][earliest]
        order = argsort_by_columns(keys)
        earliest = earliest[order]
        may_match = is_partial[earliest] | _differ_in_run(
            keys[order], segments["doc_id"][earliest]
        )
        return segments.take(earliest[may_match])

    duplicates = segments.compress(
        is_segment
        & (is_partial | _any_in_run(lengths_to_segment_ids(sizes), is_later_copy))
    )
    left_matches = find_flank_matches("before", segments["split"] > 0)
    right_matches = find_flank_matches("after", segments["split"] <= segments["reach"])
    return np.concatenate(
        [
            _build_candidates(duplicates, 0, duplicates["reach"], whole=False),
            _build_candidates(left_matches, 0, left_matches["split"] - 1, whole=True),
            _build_candidates(
                right_matches,
                right_matches["split"],
                right_matches["reach"],
                whole=True,
            ),
        ]
    )


def expand_candidate_suffixes(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the document id and start offset of each distinct candidate suffix, sorted by both."""
    doc_ids, doc_idx = np.unique(candidates["doc_id"], return_inverse=True)
    starts = doc_idx << 32 | candidates["start"]
    counts = np.where(candidates["whole"], candidates["reach"], 1)
    positions = np.sort(
        np.concatenate([concat_ranges(starts, counts), starts + candidates["reach"]])
    )
    positions = positions[runs(positions)[0]]
    return doc_ids[positions >> 32], positions & 0xFFFFFFFF


def _build_candidates(
    segments: np.ndarray,
    first_window: np.ndarray | int,
    last_window: np.ndarray,
    whole: bool,
) -> np.ndarray:
    """Build one candidate per segment, spanning ``first_window`` to ``last_window``."""
    candidates = np.empty(len(segments), CANDIDATE_DTYPE)
    candidates["doc_id"], candidates["start"] = (
        segments["doc_id"],
        segments["start"] + first_window,
    )
    candidates["reach"], candidates["whole"] = last_window - first_window, whole
    return candidates


def _any_in_run(keys: np.ndarray, flags: np.ndarray) -> np.ndarray:
    starts, sizes = runs(keys)
    return np.repeat(segment_sums(flags, np.append(starts, len(keys))) > 0, sizes)


def _differ_in_run(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    changes = np.zeros(len(keys), bool)
    changes[1:] = (keys[1:] == keys[:-1]) & (values[1:] != values[:-1])
    return _any_in_run(keys, changes)


def _find_minimizers(
    u64_view: np.ndarray, num_windows: int, num_positions: int
) -> np.ndarray:
    """Find the leftmost minimum-hash position among the first ``num_positions`` of each window."""
    minimizers = np.empty(num_windows, np.uint32)
    for start in range(0, num_windows, _BLOCK_SIZE):
        end = min(start + _BLOCK_SIZE, num_windows) + num_positions - 1
        minima = hash_integers(u64_view[start:end]) & ~_LOW_32_BITS_MASK | np.arange(
            start, end, dtype=np.uint64
        )
        covered = 1
        while covered < num_positions:
            step = min(covered, num_positions - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        minimizers[start : start + len(minima)] = minima & _LOW_32_BITS_MASK
    return minimizers


def _hash_byte(
    u64_view: np.ndarray, positions: np.ndarray, is_valid: np.ndarray
) -> np.ndarray:
    return (hash_integers(u64_view[positions * is_valid]) >> np.uint64(56)) * is_valid


def _hash_byte_ranges(
    u64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    digest = hash_integers(lengths)
    for offset in range(0, lengths.max(initial=0), 8):
        digest = hash_integers(
            digest ^ u64_view[starts + np.minimum(offset, lengths - 8)]
        )
        digest ^= digest >> np.uint64(29)
    return digest
