"""Toxicity classification by comparing how well two zstandard dictionaries compress a text.

Toxic documents consist mostly of ordinary words, so dictionaries trained on whole documents differ
far more from noise than from the few toxic terms. The toxic dictionary is therefore trained on the
words that distinguish toxic documents, and the ordinary one on hard negatives: the ordinary words
most easily mistaken for them.

Each word is compressed as its own frame, which lets a batch compress each distinct word once. A
word's *gain* is the number of bytes that the toxic dictionary saves over the ordinary one. The
features count the words that reach each of several gain thresholds, over a sliding window and over
the whole text. A logistic regression, fitted on held-out documents, combines them into a score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from shopweave.llm import arrays
from shopweave.llm.memo import WordCache

WINDOW_WORDS = 128
GAIN_THRESHOLDS = (2, 3, 4, 5, 6)
NUM_FEATURES = 2 * len(GAIN_THRESHOLDS)

_WORD_COUNT_SCHEMA = pa.schema(
    {"word": pa.string(), "toxic": pa.int64(), "ordinary": pa.int64()}
)
_COMPRESSION_LEVEL = 9
_TOXIC_BYTES, _ORDINARY_BYTES = 32 << 10, 96 << 10
# Prevents one very long word, such as an encoded image, from filling a dictionary.
_TRAINED_FRAME_BYTES = 128
_STEM_LENGTHS = (4, 5, 6, 7, 64)
# A stem is discriminative if toxicity odds of _LIFT times the baseline explain its occurrences
# better than the baseline odds do, by a log-likelihood ratio above _EVIDENCE.
_LIFT, _EVIDENCE = 100, 9.5
# Zstandard stores a frame raw unless it saves several bytes. Padding makes small savings measurable.
_PADDING = b"\n" * 24


class CompressionDictionaries:
    """The contents of the toxic and the ordinary dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary = toxic, ordinary
        toxic_size_fn = _make_compressed_size_fn(toxic)
        ordinary_size_fn = _make_compressed_size_fn(ordinary)

        def compute_gains(words: list[str]) -> list[int]:
            return [
                ordinary_size_fn(frame) - toxic_size_fn(frame)
                for frame in map(_frame_word, words)
            ]

        self._gains = WordCache(compute_gains, pa.int32(), max_bytes=12 << 20)

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Compute two features per text and gain threshold: peak window hits and overall hit rate."""
        words = arrays.words(texts)
        gains = self._gains(words.flatten()).to_numpy()
        lengths = arrays.list_lengths(words)
        text_ends = np.cumsum(lengths)
        features = []
        for threshold in GAIN_THRESHOLDS:
            hits = np.flatnonzero(gains >= threshold)
            text_ids = np.searchsorted(text_ends, hits, "right")
            window_ends = np.minimum(hits + WINDOW_WORDS, text_ends[text_ids])
            peak_hits = np.zeros(len(texts), np.int64)
            np.maximum.at(
                peak_hits,
                text_ids,
                np.searchsorted(hits, window_ends) - np.arange(len(hits)),
            )
            n_windows = (lengths + WINDOW_WORDS / 4) / WINDOW_WORDS
            features += [
                np.log1p(peak_hits),
                np.sqrt(np.bincount(text_ids, None, len(texts)) / n_windows),
            ]
        return np.column_stack(features)


def train_dictionaries(
    texts: pa.ChunkedArray, toxic: np.ndarray
) -> CompressionDictionaries:
    """Train both dictionaries. They are empty if no words distinguish the toxic texts."""
    vocabulary, toxic_counts, ordinary_counts = _count_document_frequencies(
        texts, toxic
    )
    if not toxic_counts.any() or not ordinary_counts.any():
        return CompressionDictionaries(b"", b"")
    stem_scores = _score_stems(vocabulary, toxic_counts, ordinary_counts)
    is_toxic_word = (stem_scores > _EVIDENCE) & (toxic_counts > ordinary_counts)

    def build_frames(mask: np.ndarray) -> list[bytes]:
        return [_frame_word(word) for word in vocabulary.filter(mask).to_pylist()]

    toxic_content = _train_dictionary(
        build_frames(is_toxic_word), stem_scores[is_toxic_word], _TOXIC_BYTES
    )
    is_ordinary_word = (ordinary_counts > 0) & ~is_toxic_word
    base_size_fn = _make_compressed_size_fn(b"")
    toxic_size_fn = _make_compressed_size_fn(toxic_content)
    savings = np.zeros(len(vocabulary))
    savings[is_ordinary_word] = [
        base_size_fn(frame) - toxic_size_fn(frame)
        for frame in build_frames(is_ordinary_word)
    ]
    priorities = savings[savings > 0] + np.log2(ordinary_counts[savings > 0])
    return CompressionDictionaries(
        toxic_content,
        _train_dictionary(build_frames(savings > 0), priorities, _ORDINARY_BYTES),
    )


def calibrate(
    features: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression by damped Newton steps; return intercept and coefficients.

    The penalty shrinks towards a low constant score, which is the result if there are no examples.
    """
    design_matrix = np.column_stack([np.ones(len(features)), features])
    prior = np.append(-2.0, np.zeros(NUM_FEATURES))
    penalty = 0.2
    coefficients = prior
    for _ in range(100):
        scores = predict_probabilities(features, coefficients)
        gradient = design_matrix.T @ (sample_weights * (scores - toxic)) + penalty * (
            coefficients - prior
        )
        hessian = (
            design_matrix.T * sample_weights * scores * (1 - scores)
        ) @ design_matrix
        step = np.linalg.solve(hessian + penalty * np.eye(len(prior)), gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return coefficients


def predict_probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return calibrated toxicity scores between 0 and 1."""
    return 0.5 + 0.5 * np.tanh(
        (coefficients[0] + (features * coefficients[1:]).sum(axis=1)) / 2
    )


def _frame_word(word: str) -> bytes:
    """Encode a word padded with spaces. The longer leading padding favours prefix matches."""
    return f"  {word} ".encode()


def _make_compressed_size_fn(content: bytes) -> Callable[[bytes], int]:
    """Return a function that computes a frame's compressed size with the given dictionary.

    The dictionary is loaded as raw content, since its entropy tables would bias sizes by language.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=64,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    raw_dict = zstandard.ZstdCompressionDict(
        content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        compression_params=params, dict_data=raw_dict
    ).compress
    return lambda frame: len(compress(frame + _PADDING))


def _train_dictionary(
    frames: list[bytes], priorities: np.ndarray, max_bytes: int
) -> bytes:
    """Train a dictionary on the top-priority frames, or concatenate them if too few to train on."""
    ranked_frames = (frames[i] for i in np.argsort(-priorities, kind="stable"))
    frames = [frame[:_TRAINED_FRAME_BYTES] for frame in ranked_frames]
    frames = frames[
        : np.searchsorted(np.cumsum([len(frame) for frame in frames]), max_bytes)
    ]
    if sum(map(len, frames)) < 2048 or len(frames) < 16:
        return b"".join(frames)
    return zstandard.train_dictionary(
        max_bytes, frames, k=200, d=6, split_point=1.0
    ).as_bytes()


def _count_document_frequencies(
    texts: pa.ChunkedArray, toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and each word's toxic and ordinary document frequencies."""
    batches = []
    for chunk, offset in zip(
        texts.chunks, arrays.lengths_to_offsets([len(chunk) for chunk in texts.chunks])
    ):
        words = arrays.words(chunk)
        encoded = words.flatten().dictionary_encode()
        text_ids = offset + arrays.lengths_to_segment_ids(arrays.list_lengths(words))
        pairs = np.sort(text_ids << 32 | encoded.indices.to_numpy())
        pairs = pairs[arrays.runs(pairs)[0]]
        bins = 2 * pairs.astype(np.int32) + toxic[pairs >> 32]
        counts = np.bincount(bins, minlength=2 * len(encoded.dictionary))
        batches.append(
            pa.record_batch(
                [encoded.dictionary, counts[1::2], counts[::2]], _WORD_COUNT_SCHEMA
            )
        )
    grouped = pa.Table.from_batches(batches, _WORD_COUNT_SCHEMA).group_by(
        "word", use_threads=False
    )
    totals = grouped.aggregate([("toxic", "sum"), ("ordinary", "sum")]).sort_by("word")
    vocabulary = totals["word"].combine_chunks()
    return vocabulary, totals["toxic_sum"].to_numpy(), totals["ordinary_sum"].to_numpy()


def _score_stems(
    vocabulary: pa.Array, toxic: np.ndarray, ordinary: np.ndarray
) -> np.ndarray:
    """Return the highest toxicity log-likelihood ratio among each word's stems, floored at zero.

    ``toxic`` and ``ordinary`` are each word's document frequencies in the two classes.
    """
    base_rate = toxic.sum() / (toxic.sum() + ordinary.sum())
    lifted_rate = _LIFT * base_rate / (_LIFT * base_rate + 1 - base_rate)
    log_ratios = toxic * np.log(lifted_rate / base_rate) + ordinary * np.log(
        (1 - lifted_rate) / (1 - base_rate)
    )
    terminated_words = pc.binary_join_element_wise(vocabulary, "", " ")
    scores = np.zeros(len(vocabulary))
    for length in _STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        scores = np.maximum(scores, np.bincount(stem_ids, log_ratios)[stem_ids])
    return scores
