"""Backfill a streaming job from archived tables.

The archive is split into batches regardless of event time, so the job sees late and duplicate rows
as it would in production. The job is stopped before the last batch and resumed from its
checkpoint, mirroring the cutover from a backfill to the live feed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopweave import storage
from shopweave.sinks.files import concurrent_output_writers
from shopweave.sources.tables import stream_records
from shopweave.sources.text_files import stream_lines, unpack_archive
from shopweave.streaming.control import await_all

NUM_BATCHES = 3


@dataclass(frozen=True)
class ReplayFeed:
    """A file stream over ``folder/inbox``, fed by moving staged batches from ``folder/outbox``."""

    stream: DataFrame
    folder: str

    def deliver(self, batch_index: int) -> None:
        """Move all files of a staged batch into the input directory at once. Skip empty batches."""
        spark = self.stream.sparkSession
        staged_dir = f"{self.folder}/outbox/delivery={batch_index}"
        if storage.exists(spark, staged_dir):
            storage.move(spark, staged_dir, f"{self.folder}/inbox/{batch_index}")


def create_parquet_feed(
    records: DataFrame, schema: StructType, feed_dir: str
) -> ReplayFeed:
    """Create a feed that replays records as a stream of Parquet files with the given schema."""
    batched_records = _assign_batches(records.to(schema))
    with concurrent_output_writers(records.sparkSession):
        batched_records.write.partitionBy("delivery").parquet(f"{feed_dir}/outbox")
    files_per_batch = _init_input_dir(records.sparkSession, feed_dir)
    stream = stream_records(
        records.sparkSession, f"{feed_dir}/inbox", schema, files_per_batch
    )
    return ReplayFeed(stream, feed_dir)


def create_text_feed(lines: DataFrame, feed_dir: str) -> ReplayFeed:
    """Create a feed that replays archived lines as a stream of text files."""
    unpack_archive(_assign_batches(lines), f"{feed_dir}/outbox", ["delivery"])
    files_per_batch = _init_input_dir(lines.sparkSession, feed_dir)
    return ReplayFeed(
        stream_lines(lines.sparkSession, f"{feed_dir}/inbox", files_per_batch), feed_dir
    )


def replay(
    start_queries: Callable[[], Sequence[StreamingQuery]], *feeds: ReplayFeed
) -> None:
    """Run the queries until the feeds are exhausted, restarting once before the last batch."""
    *initial_batches, last_batch = range(NUM_BATCHES)
    for batch_indices in (initial_batches, [last_batch]):
        for feed in feeds:
            for batch_index in batch_indices:
                feed.deliver(batch_index)
        await_all(start_queries())


def _assign_batches(df: DataFrame) -> DataFrame:
    """Assign rows to batches round-robin, storing the batch index in ``delivery``."""
    batch_index = F.pmod(F.monotonically_increasing_id(), F.lit(NUM_BATCHES))
    return df.withColumn("delivery", batch_index)


def _init_input_dir(spark: SparkSession, feed_dir: str) -> int:
    """Create the empty input directory and return the files per staged batch, used per trigger."""
    storage.make_folder(spark, f"{feed_dir}/inbox")
    num_files = spark.read.format("binaryFile").load(f"{feed_dir}/outbox").count()
    return max(1, math.ceil(num_files / NUM_BATCHES))
