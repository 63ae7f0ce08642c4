"""Control stream that sends clock ticks and an end-of-input signal to a streaming job.

Spark triggers a micro-batch only when a source has new data. Signals are read as a streaming source, so writing
one triggers a micro-batch, and a retry of that micro-batch replays the same signal.
"""

import uuid
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.time import MICROS_PER_SECOND
from tillstream.sources.files import CreatedLocation, Location

# End-of-input sentinel, in epoch microseconds beyond any four-digit year.
END_OF_TIME = 10**18

_END_MARKER = "drained"
# Retain recent ticks: each is read by the micro-batch after the one that wrote it, and that read may be retried.
_RETAINED_TICKS = 3


class WatermarkSignals:
    """A directory of one-line files, each with an optional watermark before which all input has been read."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder).make_folder()
        self._ticks: deque[CreatedLocation] = deque()

    def stream(self) -> DataFrame:
        """Stream one row per signal, with its timestamp in the ``micros`` column."""
        return self._spark.readStream.text(self._folder.path).select(
            col("value").try_cast("long").alias("micros")
        )

    def has_ended(self) -> bool:
        """Return whether the input has been marked as complete."""
        return (self._folder / _END_MARKER).exists()

    def end(self) -> None:
        """Mark the input as complete."""
        self._write(_END_MARKER, END_OF_TIME)

    def tick(self, epoch_seconds: float | None) -> None:
        """Write a tick to trigger another micro-batch, including the timestamp if known."""
        micros = (
            None if epoch_seconds is None else int(epoch_seconds * MICROS_PER_SECOND)
        )
        self._ticks.append(self._write(f"tick-{uuid.uuid4().hex}", micros))
        if len(self._ticks) > _RETAINED_TICKS:
            self._ticks.popleft().remove()

    def _write(self, name: str, micros: int | None) -> CreatedLocation | None:
        return (self._folder / name).create_once(
            lambda path: Location(self._spark, path).write_text(f"{micros}\n")
        )
