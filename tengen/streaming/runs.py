"""Checkpointing, output and lifecycle management for a streaming job run.

::

    output/run-000001/checkpoint/   Spark's offsets and state
    output/run-000001/results/      job output
    output/run-000001/signals/      timestamps that advance an input's watermark without data
    output/run-000001/ended/        end-of-input markers
    output/run-000001/reached/      per-input high-water marks as of the last progress report (multi-input jobs)
"""

from __future__ import annotations

import logging
import math
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tengen.functions.clock import MIN_TIMESTAMP_MICROS, MAX_TIMESTAMP_MICROS
from tengen.session import settings
from tengen.sources.locations import Location
from tengen.sources.store import Store
from tengen.streaming.feeds import Feed

logger = logging.getLogger(__name__)

_RUN_NAME = re.compile(r"run-(\d+)")
_PARTITIONS = "spark.sql.shuffle.partitions"

# State keyed by dataset and hour is tiny, so it uses the session's shuffle partition count divided by this.
_SMALL_STATE_DIVISOR = 4

# State keyed by game or player gets at least one partition per this many bytes of initial backlog.
_BACKLOG_BYTES_PER_PARTITION = 8 << 20
_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

# Applied unless the session overrides them. Per-game or per-player state outgrows the heap, so it is kept on disk.
# Tracking its row count for progress reports would add a read to every write, about a quarter of such a job's runtime.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Required for correctness: the slowest input determines the global watermark, and windows close without new data.
_CLOCK_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def to_stream_time(timestamp: Column | str) -> Column:
    """Shift a timestamp forward by whole days. Spark's watermark starts in 1970, so earlier rows would be late."""
    return timestamp_micros(unix_micros(timestamp) - MIN_TIMESTAMP_MICROS)


def from_stream_time(timestamp: Column | str) -> Column:
    """Convert stream time back to the original timestamp."""
    return timestamp_micros(unix_micros(timestamp) + MIN_TIMESTAMP_MICROS)


class StreamRun:
    """A streaming job run. Resumes the latest run in the output directory, or starts a new one with ``fresh``.

    The state partition count is fixed when the run first starts: ``state_partitions`` if given, otherwise the
    session's shuffle partition count, scaled up for a large input backlog. With ``strict``, rows that arrive
    after their window has closed fail the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        fresh: bool = False,
        trigger_seconds: int = 0,
        state_partitions: int | None = None,
        strict: bool = False,
    ) -> None:
        root = Location(spark, output_dir)
        latest_run_id = max(
            (
                int(match[1])
                for match in map(_RUN_NAME.fullmatch, root.names())
                if match
            ),
            default=0,
        )
        self.spark = spark
        self.folder = (
            root / f"run-{latest_run_id + 1 if fresh else max(latest_run_id, 1):06d}"
        )
        self.results_dir = (self.folder / "results").path
        self.store = Store(spark, self.results_dir)
        self.strict = strict
        self._trigger_seconds = trigger_seconds
        self._state_partitions = state_partitions
        self._open_inputs: set[str] = set()
        self._reached: dict[str, int] = {}
        self._own_marks: dict[str, Location] = {}
        self._sweeps: list[Callable[[], None]] = []
        self._backlog_bytes = 0

    def pinned(self, name: str, loader: Callable[[], DataFrame]) -> DataFrame:
        """Return a static table's snapshot from the run's first start. ``loader`` is not called again on restart."""
        snapshot_store = Store(self.spark, (self.folder / name).path)
        if not snapshot_store.is_empty():
            return snapshot_store.latest().read(name)
        with snapshot_store.commit() as commit:
            return commit.write(name, loader())

    def read(self, feed: Feed) -> DataFrame:
        """Register the feed as an input of this run and return its DataFrame."""
        self._backlog_bytes += feed.backlog_bytes
        if feed.sweep:
            self._sweeps.append(feed.sweep)
            feed.sweep()
        return feed.rows

    def sweep(self) -> None:
        """Ingest the input files that Spark's file source skips."""
        for sweep in self._sweeps:
            sweep()

    def clocked(self, feed: Feed, delay_seconds: int, name: str = "feed") -> DataFrame:
        """Read the feed and add a ``clock`` column (arrival in stream time) with a watermark of ``delay_seconds``.

        End-of-input and progress signals appear as extra control rows with nulls in all data columns.
        """
        signals_dir = self.folder / "signals" / name
        end_marker = self.folder / "ended" / name
        signals_dir.make_folder()
        self._open_inputs.add(name)
        self._reached[name] = max(
            map(int, self._marks(name)), default=MIN_TIMESTAMP_MICROS
        )
        # Spark checkpoints only the slowest input's watermark, so each input's progress is signalled again on restart.
        if end_marker.exists():
            logger.warning(
                "The %s of %s has ended. New rows count only in a fresh run.",
                name,
                self.folder.path,
            )
        if feed.complete or end_marker.exists():
            self.end_input(name)
        elif self._reached[name] > MIN_TIMESTAMP_MICROS:
            self._signal(name, self._reached[name])
        signal_time = timestamp_micros(col("value").cast("long")).alias("arrival_time")
        return (
            self.read(feed)
            .unionByName(
                self.spark.readStream.text(signals_dir.path).select(signal_time),
                allowMissingColumns=True,
            )
            .withColumn("clock", to_stream_time("arrival_time"))
            .withWatermark("clock", f"{delay_seconds} seconds")
        )

    def _marks(self, name: str) -> list[str]:
        return [
            marker
            for marker in (self.folder / "reached" / name).names()
            if not marker.startswith(".")
        ]

    def _signal(self, name: str, micros: int) -> None:
        (self.folder / "signals" / name).add_file(uuid.uuid4().hex, str(micros))

    def end_input(self, name: str | None = None) -> None:
        """Mark the named input, or all inputs, as ended. This cannot be undone within the run."""
        for input_name in sorted(
            self._open_inputs & {name} if name else self._open_inputs
        ):
            self._open_inputs.remove(input_name)
            (self.folder / "ended" / input_name).make_folder()
            self._signal(input_name, MAX_TIMESTAMP_MICROS)

    def note_arrival(self, name: str, micros: int) -> None:
        """Persist an input's high-water mark in a multi-input run, so a restart need not wait for its next row."""
        if (
            len(self._reached) > 1
            and name in self._open_inputs
            and micros > self._reached[name]
        ):
            markers_dir = self.folder / "reached" / name
            markers_dir.add_file(str(micros), "")
            if name in self._own_marks:
                self._own_marks[name].remove()
            self._reached[name], self._own_marks[name] = micros, markers_dir / str(
                micros
            )

    def _start(self, writer: DataStreamWriter, small_state: bool) -> StreamingQuery:
        conf = self.spark.conf
        # Each partition commits a state store in every batch, and Spark never coalesces a stream's state partitions.
        default_partitions = math.ceil(
            int(conf.get(_PARTITIONS)) / (_SMALL_STATE_DIVISOR if small_state else 1)
        )
        backlog_partitions = (
            0
            if small_state
            else math.ceil(self._backlog_bytes / _BACKLOG_BYTES_PER_PARTITION)
        )
        # With changelog checkpointing, every store keeps recent writes in memory, which adds up over a large backlog.
        defaults = _STATE_DEFAULTS | (
            {_CHANGELOG: "false"} if backlog_partitions > default_partitions else {}
        )
        query_conf = {
            key: conf.get(key, None) or value for key, value in defaults.items()
        }
        query_conf[_PARTITIONS] = str(
            self._state_partitions or max(default_partitions, backlog_partitions)
        )
        writer = writer.option("checkpointLocation", (self.folder / "checkpoint").path)
        with settings(self.spark, query_conf | _CLOCK_SETTINGS):
            return writer.trigger(
                processingTime=f"{self._trigger_seconds} seconds"
            ).start()

    def start_table(self, rows: DataFrame, small_state: bool = False) -> LiveJob:
        """Start a query that appends the stream to a Parquet table with exactly-once semantics.

        Set ``small_state`` when state is keyed by dataset and hour, not by game or player, and needs few partitions.
        """
        query = self._start(
            rows.writeStream.format("parquet").option("path", self.results_dir),
            small_state,
        )
        return LiveJob(
            self,
            query,
            lambda: self.spark.read.schema(rows.schema.toDDL()).parquet(
                self.results_dir
            ),
        )

    def start_batches(
        self,
        rows: DataFrame,
        publish: Callable[[DataFrame, str], None],
        results: Callable[[], DataFrame],
        output_mode: str = "append",
        small_state: bool = False,
    ) -> LiveJob:
        """Start a query that calls ``publish`` with each micro-batch and the tag it must use for its commit.

        A committed batch that Spark replays after a restart is recomputed to rebuild state, but not published again.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            tag = f"batch-{batch_id}"
            if self.store.has(tag):
                batch_df.write.format("noop").mode("append").save()
            else:
                publish(batch_df, tag)

        query = self._start(
            rows.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            small_state,
        )
        return LiveJob(self, query, results)


@dataclass
class LiveJob:
    """A running streaming job. ``results()`` reads its output so far, including output from before a restart.

    ``n_late`` counts the rows filtered out as late by their own timestamps since the job was started. ``n_dropped``
    is nonzero if other rows arrived out of order and were dropped by the watermark. It is a lower bound, because
    Spark counts a task's rows for the same window only once.
    """

    run: StreamRun
    query: StreamingQuery
    results: Callable[[], DataFrame]
    n_late: int = 0
    n_dropped: int = 0
    _last_batch: int = field(default=-1, repr=False)

    def _review_progress(self) -> None:
        dropped_before = self.n_dropped
        for progress in self.query.recentProgress:
            if (
                progress.batchId > self._last_batch
                and "addBatch" in progress.durationMs
            ):
                self._last_batch = progress.batchId
                self.n_dropped += sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                for name, metrics in progress.observedMetrics.items():
                    self.n_late += metrics["n_late"]
                    self.run.note_arrival(name, metrics["newest_arrival"])
        if self.n_dropped > dropped_before:
            logger.warning(
                "At least %d rows came after their window had closed, and are not counted",
                self.n_dropped,
            )

    def _check(self) -> None:
        self._review_progress()
        if self.n_dropped and self.run.strict:
            self.query.stop()
            raise ValueError(
                f"At least {self.n_dropped} rows came after their window had closed"
            )

    def _process_all(self) -> None:
        self.run.sweep()
        self.query.processAllAvailable()
        self._check()

    def catch_up(self) -> DataFrame:
        """Block until all available data is processed, and return the results so far."""
        self._process_all()
        return self.results()

    def follow(
        self, poll_interval_seconds: int = 10, sweep_interval_seconds: int = 3600
    ) -> None:
        """Monitor the query until it is stopped or fails."""
        next_sweep = time.monotonic() + sweep_interval_seconds
        while not self.query.awaitTermination(poll_interval_seconds):
            self._check()
            if time.monotonic() >= next_sweep:
                self.run.sweep()
                next_sweep = time.monotonic() + sweep_interval_seconds
        self._check()

    def stop(self) -> None:
        """Stop the query. Restarting the job with the same output directory resumes from its checkpoint."""
        self.query.stop()
        self._review_progress()

    def finish(self) -> DataFrame:
        """Process all available data, close the remaining windows, stop the query and return the final results."""
        try:
            self._process_all()
            self.run.end_input()
            self.query.processAllAvailable()
        finally:
            self.stop()
        return self.results()
