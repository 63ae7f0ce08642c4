"""Apply a user-supplied transformation or SQL statement to each batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, Sink, StreamRun

BATCH_VIEW = "stream"
SELECT_ALL = f"SELECT * FROM {BATCH_VIEW}"

Transform = Callable[[DataFrame], DataFrame]


def start_per_batch(
    stream: DataFrame,
    transform: Transform,
    sink: Sink,
    run: StreamRun,
    batch_seconds: int = BATCH_SECONDS,
) -> StreamingQuery:
    """Apply ``transform`` to complete batches of a stream with an ``arrival_ts`` column, and write to ``sink``.

    The transformation receives a static DataFrame, so it can sort and use window functions. While the job is
    catching up, it receives several batches at once, distinguished by the ``batch_ts`` column.
    """
    batch_buffer = BatchBuffer(run, batch_seconds)

    def process_batch(batch: MicroBatch) -> None:
        sink(transform(batch_buffer.release(batch, batch.rows).rows), batch.label)

    return batch_buffer.start(stream, process_batch)


def start_per_window(
    stream: DataFrame,
    transform: Transform,
    sink: Sink,
    run: StreamRun,
    window_seconds: int,
    slide_seconds: int,
) -> StreamingQuery:
    """Write the results of each sliding arrival-time window to ``sink`` once, when the window closes.

    ``transform`` receives a static DataFrame. Its result must include a ``window_end`` column.
    """
    window_buffer = BatchBuffer(run, slide_seconds, window_seconds=window_seconds)

    def process_batch(batch: MicroBatch) -> None:
        released = window_buffer.release(batch, batch.rows)
        sink(released.closed_windows(transform(released.rows)), batch.label)

    return window_buffer.start(stream, process_batch)


def sql_transform(statement: str = SELECT_ALL) -> Transform:
    """Return a transformation that registers its input as the temp view ``stream`` and runs the statement.

    Each streaming query has its own session, so concurrent jobs don't see each other's view.
    """

    def run_statement(df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(BATCH_VIEW)
        return df.sparkSession.sql(statement)

    return run_statement
