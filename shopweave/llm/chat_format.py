"""Formatting conversations as training text with a loss mask.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles and texts are escaped by adding
a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes. Escaped content
cannot contain a special token, and removing the added backslash restores the original.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm import arrays
from shopweave.llm.batches import make_arrow_udf
from shopweave.operators.joins import semi_join, anti_join
from shopweave.operators.ordered import with_running_aggregates
from shopweave.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPED_MARKER_PATTERN = re.compile(r"<\\(\\*)\|")
_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"


def format_conversations(
    turns_df: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format each conversation as a row of ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    The spans are half-open, counted in code points, and cover the texts of ``trained_role``. A
    conversation of more than ``turns_per_part`` turns is split across rows so that no task has to
    hold it in memory; concatenating their texts gives the full conversation. ``part`` starts at 1
    for split conversations and is 0 otherwise.

    Turns are ordered by turn number, nulls last, with ties broken by role and text. Duplicate rows
    are kept as repeated turns. Null roles and texts are treated as empty, and rows with a null id
    form one conversation. Other columns are dropped.
    """
    df = turns_df.select(id_column, turn_column, role_column, text_column)
    df = df.toDF("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    df = df.withColumn("unnumbered", F.isnull("turn"))
    sort_keys = ["unnumbered", "turn", "role", "text"]

    turn_counts_df = df.groupBy("conv_id").count()
    oversized_df = materialize(turn_counts_df.filter(F.col("count") > turns_per_part))
    ranked_df = with_running_aggregates(
        semi_join(df, oversized_df, ["conv_id"]),
        ["conv_id"],
        sort_keys,
        {"nth": F.lit(1)},
    )
    multipart_df = ranked_df.selectExpr(
        *df.columns, f"ceil(nth / {turns_per_part}) AS part"
    )
    single_part_df = anti_join(df, oversized_df, ["conv_id"]).withColumn(
        "part", F.lit(0)
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_keys))).alias("turns")
    parts_df = (
        single_part_df.unionByName(multipart_df)
        .groupBy("conv_id", "part")
        .agg(sorted_turns)
    )

    def assemble(conversations: pa.Array) -> pa.Array:
        return _assemble_conversations(conversations, trained_role)

    formatted = make_arrow_udf(turns_df.sparkSession, assemble, _FORMATTED_SCHEMA)(
        "turns"
    )
    return parts_df.withColumn("out", formatted).select("conv_id", "part", "out.*")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into the original role and text of each turn."""
    return [
        (unquote(unescape(role)), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(content: str) -> str:
    """Reverse the special-token escaping applied during formatting."""
    return _ESCAPED_MARKER_PATTERN.sub(r"<\1|", content)


def _escape(contents: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(contents, r"<(\\*)\|", r"<\\\1|")


def _assemble_conversations(conversations: pa.Array, trained_role: str) -> pa.Array:
    """Build the text and loss spans, writing each turn's five segments into one exact-size buffer."""
    conv_offsets = arrays.lengths_to_offsets(arrays.list_lengths(conversations))
    turns = conversations.flatten()
    roles = turns.field("role")
    texts = turns.field("text")
    encoded_roles = pc.replace_substring(
        pc.replace_substring(roles, "%", "%25"), "\n", "%0A"
    )
    start, newline, end = (
        pa.repeat(marker, len(turns)) for marker in (TURN_START, "\n", TURN_END)
    )
    segments = [start, _escape(encoded_roles), newline, _escape(texts), end]

    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = arrays.lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        target_indices = arrays.concat_ranges(
            byte_offsets[i : -1 : len(segments)], byte_lengths[:, i]
        )
        output[target_indices] = arrays.flatten_bytes(segment)[0]
    formatted = arrays.from_bytes(
        buffer, byte_offsets[conv_offsets * len(segments)], pa.string()
    )

    char_lengths = np.column_stack([pc.utf8_length(segment) for segment in segments])
    turn_starts = arrays.lengths_to_offsets(char_lengths.sum(axis=1))
    conv_starts = np.repeat(turn_starts[conv_offsets[:-1]], np.diff(conv_offsets))
    text_ends = turn_starts[1:] - conv_starts - len(TURN_END)
    is_trained_role = pc.equal(roles, trained_role).to_numpy(zero_copy_only=False)
    bounds = [
        (text_ends - char_lengths[:, 3])[is_trained_role],
        text_ends[is_trained_role],
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    loss_spans = arrays.to_list_array(
        arrays.lengths_to_offsets(is_trained_role)[conv_offsets], spans
    )
    return pa.StructArray.from_arrays([formatted, loss_spans], ["text", "loss_spans"])
