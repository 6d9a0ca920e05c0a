"""Start streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopweave.session import session_settings

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Applied unless overridden in the session config.
STATE_DEFAULTS = {
    _PROVIDER: _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a job's streaming queries.

    Restarting a job with the same ``folder`` resumes it from its checkpoints. Without an
    ``interval`` (e.g. "1 minute"), a query processes all available input and then stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def start(
        self, name: str, writer: DataStreamWriter, table: str | None = None
    ) -> StreamingQuery:
        """Start or resume the named query, writing to ``table`` if one is given."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.folder}/{name}"
        )
        with session_settings(self.spark, self._state_settings()):
            return writer.toTable(table) if table else writer.start()

    def _state_settings(self) -> dict[str, str]:
        # Stateful shuffles are never coalesced, so default to one state store per core.
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        defaults = STATE_DEFAULTS | {"spark.sql.shuffle.partitions": num_cores}
        if self.spark.conf.get(_PROVIDER, _ROCKSDB) == _ROCKSDB:
            # With state format 3, a join uses one state store per partition instead of four.
            defaults["spark.sql.streaming.join.stateFormatVersion"] = "3"
        return {key: self.spark.conf.get(key, value) for key, value in defaults.items()}


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
