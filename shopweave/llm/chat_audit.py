"""Digests of parsed formatted conversations, used to validate them against their source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopweave.llm.batches import split_batch, map_batches
from shopweave.llm.chat_format import read_turns, unescape

_DIGEST_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
"""


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Hash the output of :func:`~shopweave.llm.chat_format.format_conversations`.

    Returns one row per conversation. ``turns_sha256`` covers the role and text, each followed by a
    newline, of all ``n_turns`` turns. ``loss_chars`` and ``loss_sha256`` cover the unescaped text
    under the loss mask. The parts of a long conversation are hashed incrementally and are never
    all held in memory at once.
    """
    digest_schema = StructType.fromDDL(_DIGEST_SCHEMA)
    schema = StructType([*formatted_df.schema, *digest_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_single_part(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            row if row["part"] else _digest_conversation(row["conv_id"], [row])
            for row in batch.to_pylist()
        ]
        return pa.RecordBatch.from_pylist(rows, arrow_schema)

    def digest_multipart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in split_batch(batch)
            for row in chunk.to_pylist()
        )
        conversations = groupby(rows, lambda row: (row["conv_id"], bool(row["part"])))
        digests = (
            _digest_conversation(key, parts) if is_split else next(parts)
            for (key, is_split), parts in conversations
        )
        while output_rows := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    # Hash single-part conversations first, so that only multipart text is shuffled.
    partial_df = map_batches(formatted_df, digest_single_part, schema)
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(digest_multipart, schema).select(
        "conv_id", *digest_schema.names
    )


def _digest_conversation(
    conv_id: Any, parts: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in read_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
