"""Lineage truncation by materializing to the shared work directory, so that progress survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation

from tillstream.runtime import configure, work_folder
from tillstream.sources.files import CreatedLocation, Location

_pending_cleanup: ContextVar[list[CreatedLocation]] = ContextVar("intermediate folders")


@contextmanager
def removing_intermediates() -> Iterator[None]:
    """On exit, delete the data that this thread materialized in the block. Results must be consumed before then."""
    token = _pending_cleanup.set([])
    try:
        yield
    finally:
        for location in _pending_cleanup.get():
            location.remove()
        _pending_cleanup.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute and store a DataFrame for reuse. Spark then plans with its actual size instead of an estimate."""
    return _materialize_to_parquet(rows)[0]


class Iterations:
    """The materialized inputs and state checkpoints of an iterative algorithm.

    As a context manager it deletes them all on exit, so the result must be consumed before then.
    """

    def __init__(self) -> None:
        self._inputs: list[CreatedLocation] = []
        self._states: list[CreatedLocation] = []

    def __enter__(self) -> "Iterations":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for location in self._inputs + self._states:
            location.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize an input that is needed across all iterations."""
        materialized, location = _materialize_to_parquet(rows)
        self._inputs.append(location)
        return materialized

    def save(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next state and return it with metrics observed on write. Retains only the last two states."""
        observation = Observation()
        materialized, location = _materialize_to_parquet(
            rows.observe(
                observation, *[value.alias(name) for name, value in metrics.items()]
            )
        )
        self._states.append(location)
        if len(self._states) > 2:
            self._states.pop(0).remove()
        return materialized, observation.get


def _materialize_to_parquet(rows: DataFrame) -> tuple[DataFrame, CreatedLocation]:
    spark = configure(rows.sparkSession)
    location = Location(spark, work_folder(spark, "rows")).create_once(
        rows.write.parquet
    )
    _pending_cleanup.get([]).append(location)
    return spark.read.schema(rows.schema).parquet(location.path), location
