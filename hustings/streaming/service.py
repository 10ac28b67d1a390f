"""Manage the lifecycle of a job's streaming queries."""

import math
import time
from collections.abc import Callable, Sequence
from contextlib import closing
from datetime import UTC, datetime
from enum import Enum, auto
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hustings.session import session_settings, get_shuffle_partitions
from hustings.sources.folders import Folder
from hustings.sources.scratch import cached
from hustings.sources.store import ElectionStore
from hustings.streaming.ranges import get_batch_size, split_by_seq_range

BatchHandler = Callable[[DataFrame, str], None]
# A job takes the service that runs its queries, the store, and its input streams.
Job = Callable[..., None]

_POLL_SECONDS = 0.25
_MIN_STATE_PARTITIONS = 8
# Coalesce small batches of state updates into fewer tasks to avoid writing one small file per state partition.
_MIN_ROWS_PER_TASK = 10_000
_REPORT_IDLE_TRIGGERS = {"spark.sql.streaming.noDataProgressEventInterval": "0ms"}
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StateSize(Enum):
    """The amount of state a query keeps between batches."""

    NONE = auto()
    SMALL = auto()
    """Totals by candidate, place or time, whose number does not grow with the electorate."""
    LARGE = auto()
    """An entry per voter or ballot, which must be kept off the heap."""


class StreamingService:
    """A context manager that runs streaming queries concurrently and stops them together.

    Start the queries inside ``with StreamingService(...) as service``. Exiting the block awaits their termination; as
    soon as one fails, the others are stopped and its error is raised.

    Args:
        checkpoint: Root checkpoint directory. Each query stores its offsets and state under its own name.
        interval: Trigger interval, such as ``"5 seconds"``, for running continuously. If omitted, the queries
            process all available input and stop.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, interval: str | None = None
    ):
        self._spark = spark
        self._checkpoint = checkpoint
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._earlier: list[StreamingQuery] = []
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            self.stop()

    def next_stage(self) -> None:
        """Begin a new pipeline stage. Call this before starting queries that read the output of earlier ones.

        With the ``availableNow`` trigger, this blocks until the upstream queries finish, so downstream input is
        complete. Otherwise the stages run concurrently, and queries started by ``each_range`` wait for the upstream
        queries to catch up before every batch.
        """
        if "availableNow" in self._trigger:
            self._wait()
        else:
            self._earlier = list(self.queries)

    def state_folder(self, name: str) -> str:
        """Return the directory for tables that must stay consistent with the checkpoint of query ``name``."""
        return f"{self._checkpoint}/{name}/tables"

    def stop(self) -> None:
        """Stop every query that is still running."""
        for query in reversed(self.queries):
            query.stop()

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        state_size: StateSize = StateSize.NONE,
    ) -> None:
        """Call ``handler(batch, label)`` for every non-empty micro-batch, caching the batch during the call.

        A batch retried after a failure keeps the same label, and a query with a new checkpoint never reuses a
        label.
        """

        def coalesce_if_stateful(df: DataFrame, num_partitions: int) -> DataFrame:
            return df if state_size is StateSize.NONE else df.coalesce(num_partitions)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # This coalesce moves no rows, but drops an aggregation's sort order, which Spark 4.1 can fail to cache.
            with cached(
                coalesce_if_stateful(batch, get_shuffle_partitions(batch.sparkSession))
            ) as df:
                # The count also commits the state of a replayed batch, whose writes may all be skipped.
                if count := df.count():
                    handler(
                        coalesce_if_stateful(df, math.ceil(count / _MIN_ROWS_PER_TASK)),
                        _make_batch_label(batch, batch_id),
                    )

        settings = self._state_settings(state_size)
        # No-data micro-batches only emit closed windows, and only in append mode.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            mode == "append"
        )
        self._start(
            name,
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
            settings,
        )

    def each_backlog(self, name: str, stream: DataFrame, handler: BatchHandler) -> None:
        """Like ``each_batch``, but without caching, for a stateless stream whose handler reads each batch once."""
        writer = stream.writeStream.foreachBatch(
            lambda batch, batch_id: handler(batch, _make_batch_label(batch, batch_id))
        )
        self._start(name, writer, {})

    def each_range(self, name: str, stream: DataFrame, handler: BatchHandler) -> None:
        """Like ``each_backlog``, but pass the available input to the handler in bounded, ascending ``seq`` ranges."""
        upstream_queries = list(self._earlier)
        batch_size = self._pinned_batch_rows(name)

        def process_backlog(backlog: DataFrame, label: str) -> None:
            _await_fresh_batches(upstream_queries)
            with closing(split_by_seq_range(backlog, batch_size)) as ranges:
                for range_index, batch in enumerate(ranges):
                    handler(batch, f"{label}-{range_index}")

        self.each_backlog(name, stream, process_backlog)

    def to_folders(
        self, name: str, stream: DataFrame, path: str, partition_by: Sequence[str]
    ) -> None:
        """Append a stream to partitioned Parquet using Spark's file sink, which has built-in exactly-once semantics."""
        self._start(
            name,
            stream.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", path),
            {},
        )

    def _pinned_batch_rows(self, name: str) -> int:
        """Return the batch size, persisted on the query's first start so a retried backlog is split identically."""
        state_dir = Folder(self._spark, self.state_folder(name))
        if not state_dir.names("batch-rows=*"):
            state_dir.write_file(f"batch-rows={get_batch_size(self._spark)}", b"")
        return int(state_dir.names("batch-rows=*")[0].partition("=")[2])

    def _wait(self) -> None:
        running = self.queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]

    def _state_settings(self, state_size: StateSize) -> dict[str, str]:
        if state_size is StateSize.SMALL:
            # Each partition commits a state store in every batch, so more partitions than cores only adds latency.
            cores = max(
                self._spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
            )
            return {
                "spark.sql.shuffle.partitions": str(
                    min(get_shuffle_partitions(self._spark), cores)
                )
            }
        return dict(_ROCKSDB_SETTINGS) if state_size is StateSize.LARGE else {}

    def _start(
        self, name: str, writer: DataStreamWriter, settings: dict[str, str]
    ) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._checkpoint}/{name}"
        ).trigger(**self._trigger)
        # A query copies the session configuration when it starts.
        with session_settings(self._spark, settings | _REPORT_IDLE_TRIGGERS):
            self.queries.append(writer.start())


def _make_batch_label(batch: DataFrame, batch_id: int) -> str:
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _await_fresh_batches(queries: Sequence[StreamingQuery]) -> None:
    """Block until each query completes a trigger started after this call, so all earlier input has been processed."""
    now = datetime.now(UTC)
    for query in queries:
        while not (
            (progress := query.lastProgress)
            and datetime.fromisoformat(progress["timestamp"]) > now
        ):
            if not query.isActive:
                raise RuntimeError(
                    "An earlier stage of the job stopped before it had caught up"
                )
            time.sleep(_POLL_SECONDS)


def run_job(
    job: Job,
    store: ElectionStore,
    streams: Sequence[DataFrame],
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Run ``job`` in its own ``StreamingService``, resuming from its checkpoint."""
    with StreamingService(store.spark, checkpoint, interval) as service:
        job(service, store, *streams)
