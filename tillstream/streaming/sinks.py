"""Output sinks for streaming jobs.

A sink is any callable that takes a batch's rows and label. It should be idempotent, since it may be retried with
the same label and rows after a failure. The ``append`` and ``upsert`` methods of stored tables are sinks.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.sources.avro import write_avro
from tillstream.sources.files import Location
from tillstream.sources.messages import (
    REJECTS_SCHEMA,
    get_rejected_messages,
    get_valid_records,
)
from tillstream.sources.stored import AppendTable
from tillstream.sources.topics import send_to_kafka
from tillstream.streaming.run import MicroBatch, Sink

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

_MESSAGE_SCHEMA = "topic string, msg_key string, msg_value string"


def parquet_sink(path: str) -> Sink:
    """Return a sink that appends each batch to a Parquet table using the batch's schema."""
    return lambda rows, label: AppendTable(rows.sparkSession, path, rows.schema).append(
        rows, label
    )


def read_parquet_sink(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by a ``parquet_sink``."""
    return spark.read.option("recursiveFileLookup", True).parquet(path)


def avro_sink(path: str, schema: dict) -> Sink:
    """Return a sink that writes each batch under ``path`` as Avro files with the given schema."""

    def write_batch(rows: DataFrame, label: str) -> None:
        folder = Location(rows.sparkSession, f"{path}/batch-{label}")
        folder.create_once(lambda staging_path: write_avro(rows, staging_path, schema))

    return write_batch


def console_sink(rows: DataFrame, label: str) -> None:
    """Print the first rows of each batch."""
    print(f"batch {label}")
    rows.show(PREVIEW_ROWS, truncate=False)


class Quarantine:
    """Stores rejected messages in the ``quarantine`` table under a job's output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = AppendTable(spark, f"{output}/quarantine", REJECTS_SCHEMA)

    def sift(self, batch: MicroBatch) -> DataFrame:
        """Quarantine rows that have a rejection ``reason`` and return the valid records."""
        if batch.has_rejects:
            batch.write_meanwhile(self.table.append, get_rejected_messages(batch.rows))
        return get_valid_records(batch.rows)


class PublishError(RuntimeError):
    """A batch of messages could not be published. The batch is retried when the job resumes."""


class Outbox:
    """Publishes messages to a job's ``messages`` output table and, if ``brokers`` is set, to Kafka.

    The table stores each message exactly once, along with its source ``columns``. A batch is appended only after
    the brokers acknowledge it, so Kafka receives a duplicate batch only if the job fails between those two steps.
    """

    def __init__(
        self, spark: SparkSession, output: str, columns: str, brokers: str | None = None
    ):
        self.sent = AppendTable(
            spark, f"{output}/messages", f"{columns}, {_MESSAGE_SCHEMA}"
        )
        self.failed = AppendTable(
            spark, f"{output}/failed_sends", f"{_MESSAGE_SCHEMA}, error string"
        )
        self._brokers = brokers

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish rows from ``messages.encode``. Failures are logged, recorded in ``failed_sends`` and raised."""
        if self.sent.has(label):
            return
        try:
            if self._brokers:
                send_to_kafka(messages, self._brokers)
            self.sent.append(messages, label)
        except Exception as error:
            self._report_failure(messages, label, error)
            raise PublishError(f"batch {label} was not published") from error

    def records(self) -> DataFrame:
        """Return the source records of all published messages, without the topic, key and value columns."""
        return self.sent.read().drop("topic", "msg_key", "msg_value")

    def _report_failure(
        self, messages: DataFrame, label: str, error: Exception
    ) -> None:
        summary = str(error).partition("\n\tat ")[0]
        log.error("batch %s was not published: %s", label, summary)
        try:
            self.failed.append(messages.withColumn("error", lit(summary)), label)
        except Exception:
            log.exception("the unsent messages of batch %s could not be stored", label)
