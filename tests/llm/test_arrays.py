from __future__ import annotations

import numpy as np
import pyarrow as pa

from shopweave.llm import arrays
from shopweave.llm.batches import BATCH_BYTES, split_batch
from shopweave.llm.memo import WordCache


def test_tokenizes_each_text_separately_ignoring_case_and_punctuation():
    texts = pa.array(["skipped", "It’s ÉTÉ—2.0", "next", None, "", " ?! "])[1:]
    assert arrays.words(texts).to_pylist() == [
        ["it", "s", "été", "2", "0"],
        ["next"],
        [],
        [],
        [],
    ]


def test_split_batch_respects_byte_limit_and_preserves_rows():
    texts = [
        "x" * size for size in [10] * 50 + [2 * BATCH_BYTES] + [BATCH_BYTES // 5] * 20
    ]
    batches = list(split_batch(pa.record_batch({"text": texts})))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes <= BATCH_BYTES or len(batch) == 1 for batch in batches)


def test_components_are_labeled_by_smallest_node():
    left = np.array([5, 4, 3, 6])
    right = np.array([4, 3, 1, 2])
    assert arrays.label_components(7, left, right).tolist() == [0, 1, 2, 1, 1, 1, 2]


def test_word_cache_reuses_earliest_entries_and_respects_size_limit():
    computed = []
    length_cache = WordCache(
        lambda words: computed.extend(words) or [*map(len, words)], pa.int8(), 24
    )
    for words in (["a", "bb", "a"], [], ["x" * 30, "bb"], ["a", "x" * 30]):
        assert length_cache(pa.array(words, pa.string())).to_pylist() == [
            *map(len, words)
        ]
    assert computed == ["a", "bb", "x" * 30, "x" * 30]
