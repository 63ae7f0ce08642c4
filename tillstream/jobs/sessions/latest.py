"""Streaming upsert of each id's latest event into a keyed store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.operators.ranking import last_per_key
from tillstream.sources.stored import KeyedTable
from tillstream.streaming.run import MicroBatch, StreamRun

_LATEST_EVENTS_SCHEMA = (
    f"{schemas.USER_EVENT_STORE}, last_seq bigint, updated_ts timestamp"
)


def latest_events_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the event store table, with the ``seq`` and arrival time of each row that came from the stream."""
    return KeyedTable(spark, f"{output}/latest_events", _LATEST_EVENTS_SCHEMA, ["id"])


def start_latest_events(
    spark: SparkSession, source: str, store: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Upsert a stream of user events into a copy of the event store, keeping the latest event per id.

    Incoming events are compared with the stored row, so an older event never overwrites a newer one, even across runs.
    """
    table = latest_events_table(spark, output)
    table.create(store.withColumns({"last_seq": lit(None), "updated_ts": lit(None)}))

    def upsert_batch(batch: MicroBatch) -> None:
        candidates = batch.rows.unionByName(
            table.lookup(batch.rows, before=batch.label)
        )
        table.upsert(
            last_per_key(candidates, ["id"], ["updated_ts", "last_seq"]), batch.label
        )

    events = run.read_records(spark, source, schemas.USER_EVENTS).where(
        col("id").isNotNull()
    )
    return run.start(
        events.withColumnsRenamed({"seq": "last_seq", "arrival_ts": "updated_ts"}),
        upsert_batch,
    )
