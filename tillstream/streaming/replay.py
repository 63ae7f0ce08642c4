"""Replay historical data through a streaming job for reproducible reruns."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, percentile_approx, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.plans.sizing import estimate_size_bytes
from tillstream.runtime import work_folder
from tillstream.sources.files import CreatedLocation, Location
from tillstream.sources.tables import read_table, table_path
from tillstream.sources.topics import Topics, in_topics
from tillstream.streaming.run import Mode, StreamRun, await_termination

# Session config for the input file bytes per micro-batch. The default scales with cluster size.
MICRO_BATCH_BYTES_CONF = "spark.tillstream.microBatchBytes"
_MICRO_BATCH_BYTES_PER_CORE = 64 * 2**20
_MIN_ROWS_PER_FILE = 10_000
_DATASET = "dataset"

StartJob = Callable[[StreamRun], StreamingQuery]


class Replay:
    """Stages numbered datasets and delivers them to a job's source directories, one per micro-batch.

    All progress is persisted in the replay directory, so a new ``Replay`` on it resumes where the last one stopped.
    """

    def __init__(self, spark: SparkSession, replay_dir: str):
        self._folder = Location(spark, replay_dir)
        self.output = f"{self._folder.path}/output"
        self.checkpoint = f"{self._folder.path}/checkpoint"
        self._disposable: CreatedLocation | None = None

    @classmethod
    def temporary(cls, spark: SparkSession, replay_dir: str | None = None) -> "Replay":
        """Create a replay, by default in a new work directory, that deletes any input copy it made when finished."""
        replay = cls(spark, replay_dir or work_folder(spark, "replay"))
        replay._disposable = (replay._folder / "delivered").create_once(
            lambda path: Location(spark, path).make_folder()
        )
        return replay

    def prepare(
        self,
        input_name: str,
        df: DataFrame,
        dataset_id: Column,
        rows_per_file: int | None = None,
    ) -> "Replay":
        """Stage an input, partitioned by the integer ``dataset_id``. Datasets are replayed in ascending order."""
        writer = df.withColumn(_DATASET, dataset_id.cast("bigint")).write.partitionBy(
            _DATASET
        )
        (self._folder / "waiting" / input_name).create_once(
            writer.option("maxRecordsPerFile", rows_per_file or 0).parquet
        )
        return self

    def prepare_in_arrival_order(
        self, inputs: Mapping[str, DataFrame], least_datasets: int = 2
    ) -> "Replay":
        """Stage all inputs, split at the approximate arrival-time quantiles of the first input.

        The dataset count is chosen so that each is a moderately sized micro-batch with one file per core. Rows with
        a null arrival time go in the first dataset.
        """
        spark = self._folder.spark
        if set(inputs) <= set(self._inputs()):
            return self
        total_bytes = sum(estimate_size_bytes(df) for df in inputs.values())
        num_datasets = max(
            least_datasets, math.ceil(total_bytes / _get_micro_batch_bytes(spark))
        )
        first_df = next(iter(inputs.values()))
        arrival_micros = unix_micros("arrival_ts")
        quantiles = [i / num_datasets for i in range(1, num_datasets)]
        boundaries, row_count = first_df.agg(
            percentile_approx(arrival_micros, quantiles, accuracy=100 * num_datasets),
            count("*"),
        ).first()
        rows_per_file = max(
            _MIN_ROWS_PER_FILE,
            row_count // (num_datasets * spark.sparkContext.defaultParallelism),
        )
        for input_name, df in inputs.items():
            self.prepare(
                input_name,
                df,
                _count_boundaries_below(arrival_micros, boundaries or []),
                rows_per_file,
            )
        return self

    def source(self, input_name: str) -> str:
        """Return the directory from which the job streams the given input."""
        return (self._folder / "delivered" / input_name).make_folder().path

    def play(self, start_job: StartJob, stop_after: int | None = None) -> None:
        """Replay all pending datasets, or only the next ``stop_after``. The last dataset overall drains the job.

        Each dataset is delivered only after the job has read the previous one, so datasets are never split or merged.
        """
        delivered_ids = self._datasets("delivered")
        pending_ids = [
            dataset_id
            for dataset_id in self._datasets("waiting")
            if dataset_id not in delivered_ids
        ]
        # Retry the latest delivery first: the previous run may have stopped before it was complete or consumed.
        *earlier_ids, final_id = delivered_ids[-1:] + pending_ids[:stop_after] or [None]
        if delivered_ids and earlier_ids:
            self._play_to_resumed_job(start_job, earlier_ids.pop(0), Mode.CATCH_UP)
        if earlier_ids:
            self._play_to_running_job(start_job, earlier_ids)
        is_last = not pending_ids or final_id == pending_ids[-1]
        self._play_to_resumed_job(
            start_job, final_id, Mode.DRAIN if is_last else Mode.CATCH_UP
        )
        if is_last and self._disposable is not None:
            self._disposable.remove()

    def _play_to_running_job(self, start_job: StartJob, dataset_ids: list[int]) -> None:
        """Replay datasets through a single running query, keeping its state loaded.

        Delivery happens at the end of each micro-batch, so all inputs become visible together.
        """
        remaining_ids = iter(dataset_ids)

        def deliver_next() -> None:
            self._deliver(next(remaining_ids, None))

        deliver_next()
        query = start_job(
            StreamRun(
                self.checkpoint,
                trigger_seconds=0,
                wall_clock=False,
                after_batch=deliver_next,
            )
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _play_to_resumed_job(
        self, start_job: StartJob, dataset_id: int | None, mode: Mode
    ) -> None:
        self._deliver(dataset_id)
        await_termination(start_job(StreamRun(self.checkpoint, mode)))

    def _inputs(self) -> list[str]:
        return (self._folder / "waiting").names()

    def _datasets(self, subdir: str) -> list[int]:
        location = self._folder / subdir
        partition_names = {
            name
            for input_name in location.names()
            for name in (location / input_name).names()
        }
        return sorted(
            int(name.removeprefix(f"{_DATASET}=")) for name in partition_names
        )

    def _deliver(self, dataset_id: int | None) -> None:
        for input_name in self._inputs():
            dataset_dir = self._folder / f"waiting/{input_name}/{_DATASET}={dataset_id}"
            if dataset_dir.exists():
                dataset_dir.move_to(
                    Location(
                        dataset_dir.spark,
                        f"{self.source(input_name)}/{_DATASET}={dataset_id}",
                    )
                )


def replay_tables(spark: SparkSession, data_dir: str, *table_names: str) -> Replay:
    """Stage input tables for a job that depends on arrival order."""
    inputs = {name: read_table(spark, data_dir, name) for name in table_names}
    return Replay.temporary(spark).prepare_in_arrival_order(inputs)


def replay_topics(spark: SparkSession, data_dir: str, topics: Topics) -> Replay:
    """Stage the topics' captured messages as the ``topic_messages`` input for a job that depends on arrival order."""
    messages = read_table(spark, data_dir, "topic_messages").where(in_topics(topics))
    return Replay.temporary(spark).prepare_in_arrival_order(
        {"topic_messages": messages}
    )


def stream_in_place(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_job: Callable[..., StreamingQuery],
    **job_kwargs: object,
) -> str:
    """Run an order-independent job directly on an input table's files and return its output directory."""
    work_dir = work_folder(spark, "stream")
    run = create_catch_up_run(spark, f"{work_dir}/checkpoint")
    await_termination(
        start_job(
            spark,
            source=table_path(data_dir, table_name),
            output=f"{work_dir}/output",
            run=run,
            **job_kwargs,
        )
    )
    return f"{work_dir}/output"


def create_catch_up_run(spark: SparkSession, checkpoint: str) -> StreamRun:
    """Create a run that processes existing files in micro-batches sized for this cluster."""
    return StreamRun(
        checkpoint,
        Mode.CATCH_UP,
        source_options={"maxBytesPerTrigger": str(_get_micro_batch_bytes(spark))},
    )


def _count_boundaries_below(
    value: Column, boundaries: list[int], offset: int = 0
) -> Column:
    """Count the sorted boundaries below ``value`` using binary search. The count is 0 for a null value."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    count_if_above = _count_boundaries_below(
        value, boundaries[mid + 1 :], offset + mid + 1
    )
    return when(value > boundaries[mid], count_if_above).otherwise(
        _count_boundaries_below(value, boundaries[:mid], offset)
    )


def _get_micro_batch_bytes(spark: SparkSession) -> int:
    default = _MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(MICRO_BATCH_BYTES_CONF, str(default)))
