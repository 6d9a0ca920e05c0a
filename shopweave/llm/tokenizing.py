"""Tokenize documents and split them into chunks of token ids."""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from shopweave.llm import arrays
from shopweave.llm.batches import map_batches
from shopweave.llm.memo import WordCache

TOKEN_ID_DTYPE = np.dtype("<u4")

_PUNCTUATION = ".,:;!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    Each document is tokenized and terminated with ``end_id``. Documents longer than ``max_tokens``
    are split so that only the first chunk can be partial. Token ids are stored as little-endian
    32-bit integers in a binary column. ``tokenizer_path`` must point to a ``tokenizers`` file that
    every executor can read.

    Null or empty text produces one chunk containing only ``end_id``. Rows are processed
    independently, even if their ids are null or duplicated. Other columns are dropped.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = _get_encoder(tokenizer_path).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // max_tokens)
        doc_idx = arrays.lengths_to_segment_ids(chunk_counts)
        chunk_idx = arrays.concat_ranges(0, chunk_counts)
        end = (
            doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_tokens
        )
        length = np.minimum(end, max_tokens)
        byte_offsets = arrays.lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "token_ids": arrays.from_bytes(ids, byte_offsets, pa.binary()),
            }
        )

    texts = documents.select(id_column, text_column).toDF("doc_id", "text")
    chunk_schema = StructType.fromDDL(
        "piece int, start long, length long, token_ids binary"
    )
    return map_batches(
        texts, tokenize_batch, StructType([texts.schema["doc_id"], *chunk_schema])
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_ids = WordCache(self._ids, pa.binary())
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        # The byte-level regex never merges a word with trailing whitespace or punctuation.
        self.words_are_independent = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and all(
                set(token.content).isdisjoint(f" \n{_PUNCTUATION}")
                for token in added_tokens
            )
            and not any(token.rstrip for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self.words_are_independent:
            encoded = pa.array(self._ids(texts.fill_null("").to_pylist()), pa.binary())
            text_bounds = np.arange(len(texts) + 1)
        else:
            data, offsets = arrays.flatten_bytes(texts)
            word_bounds = _find_word_boundaries(data, offsets)
            encoded = self.word_ids(arrays.from_bytes(data, word_bounds, pa.string()))
            text_bounds = np.searchsorted(word_bounds, offsets)
        ids, byte_offsets = arrays.flatten_bytes(encoded)
        return (
            ids.view(TOKEN_ID_DTYPE),
            byte_offsets[text_bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(path)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions at which ``data`` can safely be split into words.

    These are the text offsets, spaces or newlines after a known non-whitespace character, and
    punctuation after an ASCII letter.
    """
    is_non_space = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _IS_PUNCTUATION.take(data[1:])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
