"""Memoize per-word computations across the batches processed by a worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CALL_WORDS = 4096


class WordCache:
    """Memoize a per-word function without eviction, since frequent words tend to appear early.

    Words and results are stored in two Arrow arrays totalling at most ``max_bytes``, a fifth of
    the memory a dict would need.
    """

    def __init__(
        self,
        function: Callable[[list[str]], list],
        kind: pa.DataType,
        max_bytes: int = 20 << 20,
    ) -> None:
        self._function = function
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = pa.array([], kind)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded_words = words.dictionary_encode()
        match_indices = pc.index_in(self._words, encoded_words.dictionary)
        result_indices = np.full(len(encoded_words.dictionary), -1)
        result_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        cache_misses = encoded_words.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )

        batches = (
            cache_misses[start : start + _CALL_WORDS]
            for start in range(0, len(cache_misses), _CALL_WORDS)
        )
        batch_results = (
            self._function(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        )
        cached_results = self._results
        results = pa.concat_arrays(
            [
                cached_results,
                *(pa.array(values, cached_results.type) for values in batch_results),
            ]
        )
        if self._words.nbytes + cache_misses.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = (
                pa.concat_arrays([self._words, cache_misses]),
                results,
            )
        return results.take(result_indices).take(encoded_words.indices)
