"""Entry points that run the session jobs and their individual steps on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.jobs.sessions import building, history, latest, streams
from tillstream.plans.lineage import materialize
from tillstream.runtime import work_folder
from tillstream.sources.messages import USER_EVENT_TOPIC
from tillstream.sources.tables import read_table
from tillstream.streaming.replay import replay_tables, replay_topics, stream_in_place


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_events")


def _read_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_event_store")


def _replay_session_job(spark: SparkSession, data_dir: str) -> streams.SessionTables:
    replay = replay_topics(spark, data_dir, USER_EVENT_TOPIC)
    store = _read_event_store(spark, data_dir)
    source = replay.source("topic_messages")
    replay.play(
        lambda run: streams.start_user_sessions(
            spark, source, store, replay.output, run
        )
    )
    return streams.SessionTables(spark, replay.output)


def user_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the user-event topic through the session job, and return the elements of all sessions."""
    return _replay_session_job(spark, data_dir).all_sessions()


def session_store_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the user-event topic through the session job, and return the updated event store."""
    return _replay_session_job(spark, data_dir).store.read()


def keyed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each historical event with the event store record for its id."""
    enriched = building.with_stored_event(
        _read_events(spark, data_dir), _read_event_store(spark, data_dir)
    )
    return enriched.select(
        "seq",
        "id",
        col("stored.data").alias("stored_data"),
        col("stored.is_last").alias("stored_is_last"),
    )


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize historical events, and return the elements of all sessions."""
    store = _read_event_store(spark, data_dir)
    numbered = building.number_events(_read_events(spark, data_dir), store).rows
    numbered = materialize(
        numbered.select("id", "session_no", "event_no", "data", "is_last", "closes")
    )
    return building.build_session_elements(
        building.build_session_headers(numbered), numbered, store
    )


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements of the sessions still open after all historical events."""
    return sessionize(spark, data_dir).where("NOT closed").drop("closed")


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all closed historical sessions into a copy of the event store, and return the result."""
    store = _read_event_store(spark, data_dir)
    target = streams.SessionTables(spark, work_folder(spark, "store")).store
    target.create(building.normalize_events(store))
    headers = building.build_session_headers(
        building.number_events(_read_events(spark, data_dir), store).rows
    )
    target.upsert(building.build_store_upserts(headers, store), "history")
    return target.read()


def user_session_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all sessions from historical events, and return per-session metrics."""
    return history.backfill_sessions(
        _read_events(spark, data_dir),
        _read_event_store(spark, data_dir),
        work_folder(spark, "sessions"),
    )


def open_session_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions open at the end of each day."""
    return history.open_session_snapshots(
        _read_events(spark, data_dir), _read_event_store(spark, data_dir)
    )


def session_common_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common exit paths of closed sessions."""
    return history.common_endings(
        _read_events(spark, data_dir), _read_event_store(spark, data_dir)
    )


def session_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical events through the job that also closes sessions after 30 minutes of inactivity."""
    replay = replay_tables(spark, data_dir, "user_events")
    replay.play(
        lambda run: streams.start_session_timeouts(
            spark, replay.source("user_events"), replay.output, run
        )
    )
    return streams.TimedSessionTables(spark, replay.output).all_sessions()


def latest_event_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream historical events into a copy of the event store, keeping the latest event per id."""
    output = stream_in_place(
        spark,
        data_dir,
        "user_events",
        latest.start_latest_events,
        store=_read_event_store(spark, data_dir),
    )
    return latest.latest_events_table(spark, output).read()
