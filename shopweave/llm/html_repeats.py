"""Detect blocks repeated across pages using a suffix array over markup and word tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopweave.llm import arrays
from shopweave.llm.html_blocks import Block

_PAGE_END = -1


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for classifying repeated text as boilerplate.

    A block is repeated if at least ``min_cover`` of it is covered by substrings of ``min_tokens``
    or more tokens that occur in multiple pages. Only pages with ``own_tokens`` consecutive tokens
    of unique content are counted, so duplicates of an article do not turn it into boilerplate.

    Outside the page body, two such pages are enough. Articles quote each other, so within the body
    the threshold is ``site_share`` of the pages and at least ``site_pages``. Regular paragraphs
    of an ``<article>`` are always kept.
    """

    min_tokens: int = 6
    min_cover: float = 0.7
    own_tokens: int = 12
    site_share: float = 0.8
    site_pages: int = 4


class SharedSubstrings:
    """An index from each token position in a set of pages to the id of the substring at it.

    Positions too close to the end of a page map to the empty substring, which every page contains.
    """

    def __init__(self, rule: RepetitionConfig, *parts: np.ndarray) -> None:
        self._rule, self._parts = rule, parts
        page_sizes, block_sizes, is_content, self._numbers = parts
        self._is_prose = is_content.astype(bool)
        self._starts = arrays.lengths_to_offsets(block_sizes)[
            :-1
        ] + arrays.lengths_to_segment_ids(page_sizes)
        self._ends = self._starts + block_sizes
        self._pages = len(page_sizes)
        self._page_of = arrays.lengths_to_segment_ids(
            arrays.segment_sums(block_sizes, arrays.lengths_to_offsets(page_sizes)) + 1
        )

    @classmethod
    def of(cls, pages: list[list[Block]], rule: RepetitionConfig) -> SharedSubstrings:
        """Build an index for pages that need no cross-shard comparison."""
        tokens, _, layout = _tokenize_pages(pages)
        return cls(rule, *layout, _find_canonical_positions(tokens, rule.min_tokens))

    @classmethod
    def digested(
        cls, pages: list[list[Block]], rule: RepetitionConfig
    ) -> tuple[SharedSubstrings, np.ndarray]:
        """Return an index with substring ids assigned in digest order, and the sorted digests."""
        tokens, vocabulary, layout = _tokenize_pages(pages)
        canonical_positions = _find_canonical_positions(tokens, rule.min_tokens)
        positions = np.flatnonzero(canonical_positions == np.arange(len(tokens)))
        digests = np.append(
            _hash_substrings(tokens, vocabulary, positions[:-1], rule.min_tokens),
            np.uint64(0),
        )
        order = np.argsort(digests)
        substring_ids = np.zeros(len(tokens), np.int64)
        substring_ids[positions[order]] = np.arange(len(positions))
        return cls(rule, *layout, substring_ids[canonical_positions]), digests[order]

    @classmethod
    def unpacked(cls, packed: np.ndarray, rule: RepetitionConfig) -> SharedSubstrings:
        """Deserialize an index from the output of :meth:`packed`."""
        return cls(rule, *np.split(packed[3:].astype(np.int64), np.cumsum(packed[:3])))

    def packed(self) -> np.ndarray:
        """Serialize the index, excluding its config, into a single array."""
        sizes = [len(part) for part in self._parts[:3]]
        return np.concatenate([sizes, *self._parts]).astype(np.int32)

    def page_counts(self, cross_shard_ids: np.ndarray | None = None) -> np.ndarray:
        """Count the pages containing each substring, considering only pages with unique content.

        ``cross_shard_ids`` identifies substrings that also occur in other shards of the host.
        """
        counts = np.bincount(self._numbers)
        is_repeated = (counts > 1)[self._numbers]
        substring_page_keys = np.sort(
            self._numbers[is_repeated] * self._pages + self._page_of[is_repeated]
        )
        substring_ids, page_ids = np.divmod(
            substring_page_keys[arrays.runs(substring_page_keys)[0]], self._pages
        )
        is_shared = np.bincount(substring_ids, minlength=len(counts)) > 1
        if cross_shard_ids is not None:
            is_shared[cross_shard_ids] = True
        is_unique_content = self._prose() & ~self._covered(is_shared)
        run_starts, run_lengths = arrays.runs(is_unique_content)
        is_distinct = np.zeros(self._pages, bool)
        is_distinct[
            self._page_of[
                run_starts[
                    is_unique_content[run_starts]
                    & (run_lengths >= self._rule.own_tokens)
                ]
            ]
        ] = True
        counts[substring_ids] = counts[self._numbers[~is_distinct[self._page_of]]] = 0
        return counts + np.bincount(
            substring_ids[is_distinct[page_ids]], minlength=len(counts)
        )

    def repeated_blocks(self, counts: np.ndarray) -> np.ndarray:
        """Return two flags per block: repeated on multiple pages, and repeated site-wide.

        ``counts`` must be the :meth:`page_counts` for the whole host.
        """
        rule = self._rule
        flags = []
        distinct_pages = counts[self._numbers[-1]]
        for min_pages in (2, max(rule.site_pages, rule.site_share * distinct_pages)):
            prefix_sums = arrays.lengths_to_offsets(self._covered(counts >= min_pages))
            covered_counts = prefix_sums[self._ends] - prefix_sums[self._starts]
            flags.append(covered_counts >= rule.min_cover * (self._ends - self._starts))
        return np.array(flags)

    def _covered(self, substring_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens covered by the selected substrings."""
        is_start = substring_mask[self._numbers] & (self._numbers != self._numbers[-1])
        is_covered = is_start.copy()
        for offset in range(1, self._rule.min_tokens):
            is_covered[offset:] |= is_start[:-offset]
        return is_covered

    def _prose(self) -> np.ndarray:
        """Return a mask of the tokens in blocks that are not structural boilerplate."""
        bounds = np.column_stack([self._starts, self._ends])[self._is_prose].ravel()
        lengths = np.diff(bounds, prepend=0, append=len(self._numbers))
        return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def find_repeated_suffixes(
    tokens: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array entries sharing ``prefix_length`` tokens, and their group sizes.

    Uses prefix doubling with discarding: a suffix is dropped once its prefix is unique.
    Negative tokens never match.
    """
    clipped_tokens = tokens.astype(np.int64).clip(min=-1)
    rank = np.where(
        np.bincount(clipped_tokens + 1)[clipped_tokens + 1] > 1, clipped_tokens, -1
    )
    sorted_length = 1
    while True:
        step = min(sorted_length, prefix_length - sorted_length)
        shifted_rank = rank[step:]
        suffixes = np.flatnonzero(
            (rank[: len(shifted_rank)] >= 0) & (shifted_rank >= 0)
        )
        keys = rank[suffixes] * (rank.max(initial=0) + 1) + shifted_rank[suffixes]
        order = arrays.argsort_by_columns(keys)
        _, sizes = arrays.runs(keys[order])
        suffixes = suffixes[order[np.repeat(sizes > 1, sizes)]]
        sizes = sizes[sizes > 1]
        sorted_length += step
        if sorted_length == prefix_length:
            return suffixes, sizes
        rank = np.full(len(tokens), -1)
        rank[suffixes] = arrays.lengths_to_segment_ids(sizes)


def _find_canonical_positions(tokens: np.ndarray, substring_length: int) -> np.ndarray:
    """Map each token position to the canonical position of the substring starting there.

    The last position represents the empty substring.
    """
    positions = np.arange(len(tokens))
    suffixes, sizes = find_repeated_suffixes(tokens, substring_length)
    positions[suffixes] = np.repeat(
        suffixes[arrays.lengths_to_offsets(sizes)[:-1]], sizes
    )
    page_ends = np.flatnonzero(tokens == _PAGE_END) + 1
    positions[(page_ends[:, None] - 1 - np.arange(substring_length)).clip(min=0)] = (
        len(tokens) - 1
    )
    return positions


def _hash_substrings(
    tokens: np.ndarray,
    vocabulary: pa.Array,
    positions: np.ndarray,
    substring_length: int,
) -> np.ndarray:
    """Hash the substrings at ``positions`` by content, so digests are comparable across shards."""
    vocabulary_hashes = arrays.hash_strings(vocabulary)
    count = max(len(tokens) - substring_length + 1, 0)
    # The end-of-page sentinel also gets a hash, although no substring contains it.
    token_hashes = np.append(vocabulary_hashes, np.uint64(0))[tokens]
    digests = np.zeros(count, np.uint64)
    for offset in range(substring_length):
        digests = arrays.hash_integers(digests ^ token_hashes[offset : offset + count])
        digests ^= digests >> np.uint64(29)
    return digests[positions]


def _tokenize_pages(
    pages: list[list[Block]],
) -> tuple[np.ndarray, pa.Array, list[np.ndarray]]:
    """Tokenize pages and return the token ids, vocabulary and layout.

    The layout holds the blocks per page, the tokens per block and a mask of content blocks. Each
    block is encoded as an opening markup token, its words and a closing markup token.
    """
    page_sizes = np.array([len(page) for page in pages])
    blocks = [block for page in pages for block in page]
    data, offsets = arrays.flatten_bytes(
        pa.array([block.text + " " for block in blocks], pa.string())
    )
    word_offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    encoded_words = arrays.from_bytes(
        data, word_offsets, pa.string()
    ).dictionary_encode()
    lengths = np.diff(np.searchsorted(word_offsets, offsets)) + 2
    starts = arrays.lengths_to_offsets(lengths)[:-1] + arrays.lengths_to_segment_ids(
        page_sizes
    )
    paths, path_ids = np.unique([block.path for block in blocks], return_inverse=True)
    # Word tokens keep their trailing space, so they cannot collide with markup tokens.
    tags = pa.array(
        [f"{bracket} {path}" for path in paths for bracket in "<>"], pa.string()
    )

    tokens = np.full(lengths.sum() + len(pages), _PAGE_END)
    tokens[arrays.concat_ranges(starts + 1, lengths - 2)] = (
        encoded_words.indices.to_numpy()
    )
    tokens[starts] = len(encoded_words.dictionary) + 2 * path_ids
    tokens[starts + lengths - 1] = tokens[starts] + 1
    is_content = np.array([not block.furniture for block in blocks], bool)
    return (
        tokens,
        pa.concat_arrays([encoded_words.dictionary, tags]),
        [page_sizes, lengths, is_content],
    )
