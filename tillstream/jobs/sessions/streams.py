"""Streaming sessionization: one job closes sessions on an end marker, the other also on an inactivity timeout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.time import MINUTE, plus_seconds
from tillstream.jobs.sessions import building
from tillstream.operators.lookup import join_skewed
from tillstream.operators.ordered import OrderedRows, previous_row, running_sum
from tillstream.operators.ranking import last_per_key
from tillstream.plans.sizing import estimate_size_bytes
from tillstream.sources.messages import USER_EVENT, USER_EVENT_TOPIC, decode
from tillstream.sources.stored import AppendTable, KeyedTable, SnapshotTable
from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, StreamRun
from tillstream.streaming.sinks import Quarantine

_TIMED_SESSIONS_SCHEMA = "id bigint, session_no bigint, start_ts timestamp, end_ts timestamp, event_count bigint, outcome string"
# How often, in micro-batches, the session job checks whether to snapshot the events of open sessions.
SET_ASIDE_EVERY = 16


class SessionTables:
    """Output tables of the session job. All of them can be read while the job is running."""

    def __init__(self, spark: SparkSession, output: str):
        # Sessions are seeded from the store as it was before the run, so keep it separate from the updated copy.
        self.initial_store = KeyedTable(
            spark, f"{output}/initial_store", schemas.USER_EVENT_STORE, ["id"]
        )
        self.store = KeyedTable(
            spark, f"{output}/store", schemas.USER_EVENT_STORE, ["id"]
        )
        self.events = AppendTable(
            spark, f"{output}/events", building.NUMBERED_EVENTS_SCHEMA
        )
        self.closed = AppendTable(
            spark, f"{output}/closed_sessions", building.HEADERS_SCHEMA
        )
        self.latest = KeyedTable(
            spark, f"{output}/latest_sessions", building.HEADERS_SCHEMA, ["id"]
        )
        self._open_events = SnapshotTable(
            spark, f"{output}/open_events", building.NUMBERED_EVENTS_SCHEMA
        )

    def open_sessions(self) -> DataFrame:
        """Return the elements of all sessions open after the latest batch, including those of inactive ids.

        Reads only the latest snapshot of open-session events and those appended since, however long the job has run.
        """
        # Reading in this order guarantees that every header has its events, even with concurrent writes.
        label = self._open_events.last_label()
        snapshot = self._open_events.written_as(label)
        headers = self._open_headers()
        events = snapshot.unionByName(self.events.read_after(label))
        return building.build_session_elements(
            headers, events, self.initial_store.read()
        )

    def all_sessions(self) -> DataFrame:
        """Return the elements of all sessions, closed or open."""
        headers = self.closed.read().unionByName(self._open_headers())
        return building.build_session_elements(
            headers, self.events.read(), self.initial_store.read()
        )

    def set_open_events_aside(self, label: str) -> None:
        """Snapshot the events of open sessions after batch ``label`` is written, if enough new events have arrived.

        Waiting until the new data is a quarter of the state to be read keeps the amortized cost per event constant.
        """
        previous_label = self._open_events.last_label()
        snapshot = self._open_events.written_as(previous_label)
        new_events = self.events.read_after(previous_label)
        if (
            4 * estimate_size_bytes(new_events)
            >= estimate_size_bytes(snapshot) + self.latest.stored_bytes()
        ):
            events = snapshot.unionByName(new_events)
            join_keys = ["id", "session_no"]
            self._open_events.replace(
                join_skewed(events, self._open_headers(), join_keys, "left_semi"), label
            )

    def _open_headers(self) -> DataFrame:
        return self.latest.read().where("NOT closed")


def start_user_sessions(
    spark: SparkSession,
    source: str,
    store: DataFrame,
    output: str,
    run: StreamRun,
    *,
    topic: str = USER_EVENT_TOPIC,
    batch_seconds: int = BATCH_SECONDS,
) -> StreamingQuery:
    """Sessionize the user-event topic, and upsert each closed session into a copy of the event store."""
    tables = SessionTables(spark, output)
    quarantine = Quarantine(spark, output)
    batch_buffer = BatchBuffer(run, batch_seconds, keep_late=True)
    tables.initial_store.create(building.normalize_events(store))
    tables.store.create(tables.initial_store.read())

    def process_batch(batch: MicroBatch) -> None:
        events = batch_buffer.release(batch, quarantine.sift(batch)).rows
        latest = batch.cache(tables.latest.lookup(events, before=batch.label))
        stored = batch.cache(tables.initial_store.lookup(events))
        tables.events.append(
            building.number_events(events, stored, latest).rows, batch.label
        )
        headers = batch.cache(
            building.build_session_headers(
                tables.events.read(batch.label), latest.where("NOT closed")
            )
        )
        closed = headers.where("closed")
        if any_closed := not closed.isEmpty():
            batch.write_meanwhile(
                tables.store.upsert, building.build_store_upserts(closed, stored)
            )
        # This write order ensures readers never see a session without its events, or as both open and closed.
        tables.latest.upsert(last_per_key(headers, ["id"], ["session_no"]), batch.label)
        if any_closed:
            tables.closed.append(closed, batch.label)
        if (batch.number + 1) % SET_ASIDE_EVERY == 0:
            tables.set_open_events_aside(batch.label)

    return batch_buffer.start(
        decode(run.read_topics(spark, source, topic), {topic: USER_EVENT}),
        process_batch,
    )


class TimedSessionTables:
    """Output tables of the session timeout job."""

    def __init__(self, spark: SparkSession, output: str):
        self.ended = AppendTable(
            spark, f"{output}/ended_sessions", _TIMED_SESSIONS_SCHEMA
        )
        self.latest = KeyedTable(
            spark, f"{output}/latest_sessions", _TIMED_SESSIONS_SCHEMA, ["id"]
        )

    def open_sessions(self) -> DataFrame:
        """Return the sessions that have neither received an end marker nor timed out."""
        return self.latest.read().where(col("outcome") == "open")

    def all_sessions(self) -> DataFrame:
        """Return one row per session, with an ``outcome`` of 'marker', 'timeout' or 'open'."""
        return self.ended.read().unionByName(self.open_sessions())


def start_session_timeouts(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    timeout_seconds: int = 30 * MINUTE,
    batch_seconds: int = BATCH_SECONDS,
) -> StreamingQuery:
    """Close sessions on their end marker or after more than ``timeout_seconds`` of inactivity.

    A session times out even if its id sends no further events. The job stores each id's latest session as state,
    and a trigger processes only the sessions that receive events or time out.
    """
    tables = TimedSessionTables(spark, output)
    batch_buffer = BatchBuffer(run, batch_seconds)

    def process_batch(batch: MicroBatch) -> None:
        events, prev_watermark, watermark, _ = batch_buffer.release(batch, batch.rows)
        is_open = col("outcome") == "open"
        end_ts = col("end_ts")
        is_expiring = (end_ts >= plus_seconds(prev_watermark, -timeout_seconds)) & (
            end_ts < plus_seconds(watermark, -timeout_seconds)
        )
        ids = events.select("id").union(
            tables.latest.keys_where(is_open & is_expiring, before=batch.label)
        )
        latest = tables.latest.lookup(ids, before=batch.label)
        sessions = batch.cache(
            _update_sessions(latest, events, timeout_seconds, watermark)
        )
        batch.write_meanwhile(tables.ended.append, sessions.where(~is_open))
        tables.latest.upsert(
            last_per_key(sessions, ["id"], ["session_no"]), batch.label
        )

    events = building.normalize_events(
        run.read_records(spark, source, schemas.USER_EVENTS)
    ).drop("data")
    return batch_buffer.start(events, process_batch, timed=True)


def _update_sessions(
    latest: DataFrame, events: DataFrame, timeout_seconds: int, watermark: Column
) -> DataFrame:
    """Merge events into open or new sessions, and return each session with its outcome as of ``watermark``."""
    event_sessions = events.select(
        "id",
        "seq",
        "arrival_ts",
        "is_last",
        col("arrival_ts").alias("start_ts"),
        col("arrival_ts").alias("end_ts"),
        lit(1).alias("event_count"),
    )
    # An id's latest session has a null arrival time, so it sorts first and seeds the running sum with its session_no.
    prior_sessions = latest.withColumns(
        dict.fromkeys(["is_last", "had_ended"], col("outcome") != "open")
    )
    partial_sessions = event_sessions.unionByName(
        prior_sessions, allowMissingColumns=True
    )
    same_session = ~col("previous.is_last") & (
        col("start_ts") <= plus_seconds("previous.end_ts", timeout_seconds)
    )
    numbered = (
        OrderedRows.of(
            partial_sessions, ["id"], schemas.ARRIVAL_ORDER, guide=event_sessions
        )
        .with_columns(previous=previous_row("end_ts", "is_last"))
        .with_columns(
            session_no=running_sum(
                coalesce("session_no", when(same_session, 0).otherwise(1))
            )
        )
        .where(~col("had_ended").eqNullSafe(True))
    )
    has_timed_out = plus_seconds(F.max("end_ts"), timeout_seconds) < watermark
    return numbered.rows.groupBy("id", "session_no").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("event_count").alias("event_count"),
        when(bool_or("is_last"), "marker")
        .when(has_timed_out, "timeout")
        .otherwise("open")
        .alias("outcome"),
    )
