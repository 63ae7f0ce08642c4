"""Whole batches and windows of arrival time, however triggers and restarts happen to cut the stream."""

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.time import MICROS_PER_SECOND
from tillstream.operators.intervals import with_batch_ts
from tillstream.sources.stored import SnapshotTable
from tillstream.streaming.run import MicroBatch, StreamRun
from tillstream.streaming.signals import END_OF_TIME
from tillstream.streaming.sinks import parquet_sink

log = logging.getLogger(__name__)

_IS_PROGRESS = "_is_progress"


class Released(NamedTuple):
    """The rows of the batches that have just become complete, with their ``batch_ts``.

    ``clock`` is the stream's time: every row that arrived before it has now been released. At the end of a drained
    run it is the greatest arrival time. ``since`` is the clock of the release before.
    """

    rows: DataFrame
    since: Column
    clock: Column
    is_last: bool

    def closed_windows(self, windows: DataFrame) -> DataFrame:
        """The rows whose ``window_end`` has been reached with this release. The end of a run reaches them all."""
        return windows.where(
            (col("window_end") > self.since)
            & ((col("window_end") <= self.clock) | self.is_last)
        )


class _Progress(NamedTuple):
    """The start of the oldest open batch and the greatest arrival time, in epoch microseconds."""

    horizon: int = -END_OF_TIME
    newest: int = -END_OF_TIME


class BatchBuffer:
    """Holds rows back until their batch is complete, so that jobs can rely on batch contents and arrival order.

    A batch is complete the run's allowed lateness after its end, going by the newest row or, while a live job has no
    input, by the wall clock. Only the rows that are still needed are stored. Unlike a watermark this loses no row:
    one that misses its batch goes to the run's ``late_rows``. A job that gives no result per batch can ask to
    ``keep_late`` rows, which are then released at once under their own ``batch_ts``.
    """

    def __init__(
        self,
        run: StreamRun,
        seconds: int,
        *,
        window_seconds: int | None = None,
        keep_late: bool = False
    ):
        """With ``window_seconds``, a release has all rows of the windows that it closes. They slide by ``seconds``."""
        window_seconds = seconds if window_seconds is None else window_seconds
        if not 1 <= seconds <= window_seconds:
            raise ValueError(
                "a batch or slide must last at least one second, and a window at least as long"
            )
        self._run = run
        self._interval = seconds
        self._keep_late = keep_late
        self._seconds = math.gcd(seconds, window_seconds)
        self._overlap = (window_seconds - self._seconds) * MICROS_PER_SECOND
        self._held: SnapshotTable | None = None
        self._progress: _Progress | None = None

    def start(
        self,
        stream: DataFrame,
        handle: Callable[[MicroBatch], None],
        timed: bool = False,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the run. Without input, ``handle`` is called while rows are held, or always if the job is ``timed``."""
        return self._run.start(
            stream,
            handle,
            self._interval,
            output_mode,
            lambda: timed or self._may_hold_rows(),
        )

    def release(
        self,
        batch: MicroBatch,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Released:
        """Add the micro-batch's ``rows`` to those held back, and give out the complete batches.

        ``merge`` may combine new and held rows before they are divided.
        """
        new = with_batch_ts(rows, self._seconds)
        batch_ts = col("batch_ts")
        held, before = self._load(new, batch.label)
        if (
            not self._keep_late
            and batch.oldest is not None
            and batch.oldest < before.horizon
        ):
            log.warning(
                "micro-batch %d: rows missed their batch and go to %s",
                batch.number,
                self._run.late_rows,
            )
            batch.write_meanwhile(
                parquet_sink(self._run.late_rows),
                new.where(batch_ts < _timestamp_literal(before.horizon)),
            )
            new = new.where(batch_ts >= _timestamp_literal(before.horizon))

        waiting = new.unionByName(held)
        if merge is not None:
            waiting = batch.cache(merge(waiting))
        self._progress = after = self._advance(before, batch)
        if batch.is_last:
            return Released(
                waiting,
                _timestamp_literal(before.horizon),
                _timestamp_literal(max(after)),
                is_last=True,
            )
        needed = waiting.where(
            batch_ts >= _timestamp_literal(after.horizon - self._overlap)
        )
        batch.write_meanwhile(self._held.replace, _append_progress_row(needed, after))
        horizon = _timestamp_literal(after.horizon)
        return Released(
            waiting.where(batch_ts < horizon),
            _timestamp_literal(before.horizon),
            horizon,
            is_last=False,
        )

    def _load(self, new: DataFrame, label: str) -> tuple[DataFrame, _Progress]:
        if self._held is None:
            schema = _append_progress_row(new, _Progress()).schema
            self._held = SnapshotTable(
                new.sparkSession, self._run.state_path("open_batches"), schema
            )
        stored = self._held.read(before=label)
        if self._progress is None:
            found = (
                stored.where(_IS_PROGRESS)
                .select(unix_micros("batch_ts"), unix_micros("arrival_ts"))
                .collect()
            )
            self._progress = _Progress(*found[0]) if found else _Progress()
        return stored.where(isnull(_IS_PROGRESS)).drop(_IS_PROGRESS), self._progress

    def _advance(self, before: _Progress, batch: MicroBatch) -> _Progress:
        now = batch.wall_time if batch.newest is None else batch.newest
        if now is None:
            return before
        trusted = now - self._run.lateness_seconds * MICROS_PER_SECOND
        horizon = max(
            before.horizon, trusted - trusted % (self._seconds * MICROS_PER_SECOND)
        )
        return _Progress(
            horizon,
            before.newest if batch.newest is None else max(before.newest, batch.newest),
        )

    def _may_hold_rows(self) -> bool:
        return (
            self._progress is None
            or self._progress.newest >= self._progress.horizon - self._overlap
        )


def _append_progress_row(rows: DataFrame, progress: _Progress) -> DataFrame:
    """The rows and one more that says how far the stream has got, so that both are stored in one write."""
    times = [
        _timestamp_literal(progress.horizon).alias("batch_ts"),
        _timestamp_literal(progress.newest).alias("arrival_ts"),
    ]
    marker = rows.sparkSession.range(1, numPartitions=1).select(
        *times, lit(True).alias(_IS_PROGRESS)
    )
    return rows.unionByName(marker, allowMissingColumns=True)


def _timestamp_literal(micros: int) -> Column:
    return timestamp_micros(lit(micros))
