"""Deduplication across all micro-batches of a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Null keys compare equal.

    Streaming ``dropDuplicates`` has no map-side combine: it shuffles every duplicate to the task
    that holds the key's state. Each Arrow batch is therefore deduplicated locally first, so a row
    delivered a million times reaches that task a few hundred times. A salted ``dropDuplicates``
    would achieve this without Python, but shuffles every row twice and doubles the state.
    """
    keys = list(keys)

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        keys
    )
