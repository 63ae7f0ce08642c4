"""Streaming job execution: checkpointing, starting offsets and run modes."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.runtime import LIVE_DEFAULTS, configure
from tillstream.sources.files import Location
from tillstream.sources.stored import SnapshotTable
from tillstream.sources.tables import stream_files
from tillstream.sources.topics import (
    OFFSETS_SCHEMA,
    Topics,
    is_kafka,
    get_next_offsets,
    stream_topics,
)
from tillstream.streaming.signals import END_OF_TIME, WatermarkSignals

log = logging.getLogger(__name__)

BATCH_SECONDS = 2

# Called with a batch's DataFrame and label; see the ``sinks`` module.
Sink = Callable[[DataFrame, str], None]

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_SIGNAL = "_signal"
_SIGNALS_FOLDER = "run-signals"
_RATE_LIMIT_OPTIONS = (
    "maxfilespertrigger",
    "maxbytespertrigger",
    "maxoffsetspertrigger",
)


class Mode(StrEnum):
    """Run mode that determines when a job stops.

    ``LIVE`` runs at the job's batch interval until it is stopped. ``CATCH_UP`` stops after processing the data
    available at startup, and can be resumed. ``DRAIN`` marks the input as complete: it processes the remaining
    data, closes all open batches and windows, and ends the run permanently.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    DRAIN = "drain"


class StartPosition(StrEnum):
    """Starting offsets for a new run. A resumed run continues from its checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


@dataclass
class MicroBatch:
    """The rows and metadata passed to a job's handler on each trigger.

    ``label`` is unique across runs and stable across retries, so it serves as an idempotency key for writes.
    ``is_last`` marks the final micro-batch of a drained run. ``has_rejects`` is true if any row has a non-null
    ``reason``.

    Times are epoch microseconds, or None. ``oldest`` and ``newest`` are the minimum and maximum ``arrival_ts``.
    As of this micro-batch, a live job has read all data that was available in its sources at ``wall_time``.
    """

    rows: DataFrame
    number: int
    label: str
    is_last: bool
    has_rejects: bool
    oldest: int | None
    newest: int | None
    wall_time: int | None
    _at_end: ExitStack

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until the micro-batch ends."""
        self._at_end.callback(df.unpersist)
        return df.persist()

    def write_meanwhile(self, sink: Sink, df: DataFrame) -> None:
        """Write to a sink in a background thread. The micro-batch waits for the write and propagates its failure."""
        executor = self._at_end.enter_context(ThreadPoolExecutor(max_workers=1))
        future = executor.submit(
            inheritable_thread_target(df.sparkSession)(sink), df, self.label
        )
        self._at_end.callback(future.result)


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job. Restarting the job with the same ``checkpoint`` resumes the run.

    ``lateness_seconds`` is how far one partition or input may lag behind another; batches and windows stay open
    that long. ``source_options`` are passed to Spark's reader, for rate limits and broker credentials.
    ``trigger_seconds`` overrides a live job's trigger interval without changing its batch boundaries.

    With ``wall_clock`` enabled, an idle live job advances by wall-clock time. Disable it to replay historical data
    incrementally. ``partitions`` maps each Kafka topic to its partition count; see ``build_kafka_options``.
    ``after_batch`` is called at the end of each micro-batch, before Spark polls for more input.
    """

    checkpoint: str
    mode: Mode = Mode.LIVE
    start_at: StartPosition = StartPosition.EARLIEST
    lateness_seconds: int = 10
    source_options: Mapping[str, str] = field(default_factory=dict)
    trigger_seconds: int | None = None
    wall_clock: bool = True
    partitions: Mapping[str, int] = field(default_factory=dict)
    after_batch: Callable[[], None] | None = None

    @property
    def late_rows(self) -> str:
        """Path of the Parquet table for rows that arrived after their batch closed. Created on the first late row."""
        return f"{self.checkpoint}/late_rows"

    def read_records(self, spark: SparkSession, source: str, schema: str) -> DataFrame:
        """Stream typed records from Parquet files."""
        return stream_files(spark, source, schema, self.source_options)

    def read_topics(
        self,
        spark: SparkSession,
        source: str,
        topics: Topics,
        start: DataFrame | None = None,
    ) -> DataFrame:
        """Stream raw messages from Kafka or from captured files. ``start`` offsets override ``start_at``."""
        options = dict(self.source_options)
        if start is None and self.start_at == StartPosition.LATEST:
            if is_kafka(source):
                options["startingOffsets"] = "latest"
            else:
                start = self._offsets_at_first_start(spark, source)
        return stream_topics(spark, source, topics, start, options, self.partitions)

    def state_path(self, name: str) -> str:
        """Return the path of a state table scoped to this run."""
        return f"{self.checkpoint}/tables/{name}"

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether a job has already been started with this checkpoint."""
        return Location(spark, f"{self.checkpoint}/query").exists()

    def started_at(self, spark: SparkSession) -> int:
        """Return the time the run was first started, in epoch seconds."""
        return int(self._identity(spark).partition("-")[0])

    def signals(self, spark: SparkSession) -> WatermarkSignals:
        """Return the run's source of clock ticks and the end-of-input signal."""
        return WatermarkSignals(spark, f"{self.checkpoint}/{_SIGNALS_FOLDER}")

    def watermark_before(self, spark: SparkSession, batch_id: int) -> int:
        """Return the previous micro-batch's watermark in epoch milliseconds, which Spark uses to drop late rows."""
        if batch_id == 0:
            return 0
        offset_log_file = Location(
            spark, f"{self.checkpoint}/query/offsets/{batch_id - 1}"
        )
        return json.loads(offset_log_file.read_text().splitlines()[1])[
            "batchWatermarkMs"
        ]

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        batch_seconds: int = BATCH_SECONDS,
        output_mode: str = "append",
        when_idle: Callable[[], bool] | None = None,
        needed: Callable[[int], Column] | None = None,
    ) -> StreamingQuery:
        """Start the query, calling ``handler`` for each non-empty micro-batch and the final one of a drained run.

        Clock-driven jobs pass ``when_idle``. In live mode, the handler then also runs on empty micro-batches
        whenever ``when_idle`` returns true. A rate-limited drain blocks until it has processed the backlog.

        ``needed`` maps a batch ID to a filter condition, which is applied before the micro-batch is cached.
        """
        interval = (
            batch_seconds if self.trigger_seconds is None else self.trigger_seconds
        )
        spark = configure(
            stream.sparkSession,
            LIVE_DEFAULTS if self.mode == Mode.LIVE and interval > 0 else None,
        )
        signals = self.signals(spark)
        run_id = self._identity(spark)
        started_queries = []
        if signals.has_ended() and self.mode != Mode.DRAIN:
            raise ValueError(
                f"the run in {self.checkpoint} was drained; further input needs a new checkpoint"
            )

        def emit_tick() -> None:
            if self.mode == Mode.LIVE and self.wall_clock and when_idle is not None:
                signals.tick(
                    _last_idle_time(started_queries)
                    if self._is_rate_limited()
                    else time.time()
                )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if needed is not None:
                batch_df = batch_df.where(isnotnull(_SIGNAL) | needed(batch_id))
            _handle_micro_batch(handler, when_idle, batch_df, batch_id, run_id)
            if self.after_batch is not None:
                self.after_batch()
            emit_tick()

        trigger = (
            {"processingTime": f"{interval} seconds"}
            if self.mode == Mode.LIVE
            else {"availableNow": True}
        )
        writer = (
            stream.unionByName(
                signals.stream().select(struct("micros").alias(_SIGNAL)),
                allowMissingColumns=True,
            )
            .writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.checkpoint}/query")
            .trigger(**trigger)
        )
        if self.mode == Mode.DRAIN and not signals.has_ended():
            if self._is_rate_limited():
                # Process the backlog first so the end-of-input signal cannot arrive before rate-limited rows.
                await_termination(writer.start())
            signals.end()
        emit_tick()
        started_queries.append(writer.start())
        return started_queries[0]

    def deliver(
        self,
        stream: DataFrame,
        sink: Sink,
        batch_seconds: int = BATCH_SECONDS,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that writes each micro-batch directly to a sink."""
        return self.start(
            stream,
            lambda batch: sink(batch.rows, batch.label),
            batch_seconds,
            output_mode,
        )

    def _is_rate_limited(self) -> bool:
        return any(key.lower() in _RATE_LIMIT_OPTIONS for key in self.source_options)

    def _offsets_at_first_start(self, spark: SparkSession, source: str) -> DataFrame:
        offsets_table = SnapshotTable(
            spark, self.state_path("start_offsets"), OFFSETS_SCHEMA
        )
        messages_df = (
            spark.read.schema(schemas.TOPIC_MESSAGES)
            .option("recursiveFileLookup", True)
            .parquet(source)
        )
        offsets_table.create(get_next_offsets(messages_df))
        return offsets_table.read()

    def _identity(self, spark: SparkSession) -> str:
        folder = Location(spark, f"{self.checkpoint}/identity")
        new_run_id = f"{int(time.time())}-{uuid.uuid4().hex[:8]}"
        folder.create_once(
            lambda path: Location(spark, f"{path}/{new_run_id}").make_folder()
        )
        return folder.names()[0]


def await_termination(query: StreamingQuery) -> None:
    """Block until the query ends, propagating any failure. An interrupt stops the query but not the session."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _last_idle_time(started_queries: list[StreamingQuery]) -> float | None:
    """Return the last completed micro-batch's start time if it had no input (and so no backlog), otherwise None."""
    progress = started_queries[0].lastProgress if started_queries else None
    if progress is None:
        return None
    data_sources = [
        source
        for source in progress.sources
        if not source.description.endswith(f"/{_SIGNALS_FOLDER}]")
    ]
    is_idle = all(source.startOffset == source.endOffset for source in data_sources)
    return datetime.fromisoformat(progress.timestamp).timestamp() if is_idle else None


def _handle_micro_batch(
    handler: Callable[[MicroBatch], None],
    when_idle: Callable[[], bool] | None,
    df: DataFrame,
    batch_id: int,
    run_id: str,
) -> None:
    with ExitStack() as stack:
        # Spark disables adaptive query execution for stateful streams. The handler runs plain batch queries,
        # which need it to size shuffle partitions and split skewed joins.
        conf = df.sparkSession.conf
        stack.callback(conf.set, _AQE_ENABLED_CONF, conf.get(_AQE_ENABLED_CONF))
        conf.set(_AQE_ENABLED_CONF, "true")
        stack.callback(df.unpersist)
        arrival = (
            unix_micros("arrival_ts")
            if "arrival_ts" in df.columns
            else lit(None).cast("long")
        )
        rejected = count("reason") > 0 if "reason" in df.columns else lit(False)
        # This reads every partition, which stateful operators require even if a retry has nothing left to write.
        aggs = [
            count_if(isnull(_SIGNAL)),
            F.max(f"{_SIGNAL}.micros"),
            F.min(arrival),
            F.max(arrival),
            rejected,
        ]
        row_count, signal_micros, min_arrival, max_arrival, has_rejects = (
            df.persist().agg(*aggs).first()
        )
        is_last = signal_micros == END_OF_TIME
        if (
            row_count
            or is_last
            or (signal_micros is not None and when_idle is not None and when_idle())
        ):
            data_df = df.where(isnull(_SIGNAL)).drop(_SIGNAL)
            wall_time = None if is_last else signal_micros
            label = f"{run_id}-{batch_id:010d}"
            handler(
                MicroBatch(
                    data_df,
                    batch_id,
                    label,
                    is_last,
                    has_rejects,
                    min_arrival,
                    max_arrival,
                    wall_time,
                    stack,
                )
            )
            log.info("micro-batch %d is done: %d rows", batch_id, row_count)
