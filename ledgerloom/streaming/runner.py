"""Start and manage checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.session import session_settings
from ledgerloom.sources.scratch import ScratchScope
from ledgerloom.sources.warehouse import Warehouse

CHECKPOINT_DIR = "_checkpoints"
POLL_SECONDS = 120

# State has one row per address, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


@dataclass
class StreamRunner:
    """Runs the streaming queries that keep a target warehouse's tables up to date.

    With ``once``, each query processes the available data and terminates before the next one starts. Otherwise all
    queries poll until stopped. Checkpoints are stored in the target, so a new runner on the same target resumes
    from them. Any in-flight batch is then replayed, which is safe because every job in this package is idempotent.

    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after a query's first start.
    """

    target: Warehouse
    poll_seconds: int = POLL_SECONDS
    once: bool = False
    state_partitions: int | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handle_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Start a query that passes each micro-batch's new rows, or updated aggregates, to ``handle_batch``.

        Anything the handler materializes is cleaned up after each batch, so the query can run indefinitely.
        """

        def handle_and_clean_up(batch: DataFrame, batch_id: int) -> None:
            with ScratchScope() as scope, scope.adopting():
                handle_batch(batch, batch_id)

        trigger = (
            {"availableNow": True}
            if self.once
            else {"processingTime": f"{self.poll_seconds} seconds"}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(handle_and_clean_up)
            .option(
                "checkpointLocation", (self.target.root / CHECKPOINT_DIR / name).path
            )
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so override it only while the query starts.
        with _QUERY_START_LOCK, session_settings(
            stream_df.sparkSession, self._settings()
        ):
            query = writer.start()
        self.queries.append(query)
        if self.once:
            query.awaitTermination()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        running = list(self.queries)
        try:
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()

    def _settings(self) -> dict[str, str]:
        """Return config overrides: the state partition count and any state store defaults not set on the session."""
        spark = self.target.spark
        partitions = self.state_partitions or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        defaults = {
            name: value
            for name, value in STATE_STORE_CONFIG.items()
            if spark.conf.get(name, None) is None
        }
        return {**defaults, "spark.sql.shuffle.partitions": str(partitions)}
