"""Session backfill and reports over historical events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    flatten,
    floor,
    format_string,
    lead,
    lit,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from tillstream.functions.time import DAY, interval_start, plus_seconds, utc_day
from tillstream.jobs.sessions.building import (
    number_events,
    normalize_events,
    with_stored_event,
)
from tillstream.operators.intervals import explode_batches
from tillstream.operators.ordered import (
    OrderedRows,
    RunningAggregate,
    nearest_non_null,
    previous_row,
)
from tillstream.operators.ranking import last_per_key, global_top_k
from tillstream.sources.stored import SnapshotTable

_EVENTS_PER_CHUNK = 10_000
# Spark limits a row to 2 GB. _ELEMENT_BYTES is the approximate overhead per element, excluding its data.
MAX_RECORD_BYTES = 2**31 - 2**20
_ELEMENT_BYTES = 48


def backfill_sessions(
    events: DataFrame,
    store: DataFrame,
    output: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Rebuild all sessions into the snapshot table ``sessions``, and return one row of metrics per session.

    Each session is one record, whose ``events`` array is ordered newest first with the stored event last. A session
    larger than ``max_record_bytes`` fails the job with an error identifying it, leaving the previous output intact.
    """
    records = _build_session_records(events, store, max_record_bytes)
    table = SnapshotTable(events.sparkSession, f"{output}/sessions", records.schema)
    table.replace(records)
    return table.read().drop("events")


def _build_session_records(
    events: DataFrame, store: DataFrame, max_record_bytes: int
) -> DataFrame:
    # Sort a long session's events in parallel chunks, so the final task only has to concatenate them.
    chunk_no = floor(_event_count() / _EVENTS_PER_CHUNK).alias("chunk_no")
    numbered_element = struct(
        "event_no", struct("id", "data", "is_last").alias("element")
    )
    numbered = _with_session_start(number_events(events, store)).rows
    chunks = numbered.groupBy("id", "session_no", chunk_no).agg(
        bool_or("closes").alias("closed"),
        F.min("arrival_ts").alias("start_ts"),
        F.max("arrival_ts").alias("end_ts"),
        F.sum(coalesce(octet_length("data"), lit(0)) + _ELEMENT_BYTES).alias("bytes"),
        sort_array(collect_list(numbered_element), asc=False)["element"].alias(
            "events"
        ),
    )
    within_limit = (
        F.sum("bytes").over(Window.partitionBy("id", "session_no")) <= max_record_bytes
    )
    error_msg = format_string(
        "session %d of id %d is too large for one record", "session_no", "id"
    )
    validated = chunks.withColumn(
        "chunk_no",
        when(within_limit, col("chunk_no")).otherwise(raise_error(error_msg)),
    )
    sessions = validated.groupBy("id", "session_no").agg(
        bool_or("closed").alias("closed"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        flatten(
            sort_array(collect_list(struct("chunk_no", "events")), asc=False)["events"]
        ).alias("events"),
    )
    has_stored = col("stored").isNotNull()
    stored_element = struct("id", "stored.data", "stored.is_last")
    return with_stored_event(sessions, store).select(
        *sessions.drop("events").columns,
        size("events").cast("bigint").alias("event_count"),
        element_at("events", -1)["data"].alias("first_data"),
        element_at("events", 1)["data"].alias("last_data"),
        has_stored.alias("has_stored"),
        col("stored.data").alias("stored_data"),
        when(has_stored, array_append("events", stored_element))
        .otherwise(col("events"))
        .alias("events"),
    )


def open_session_snapshots(events: DataFrame, store: DataFrame) -> DataFrame:
    """Return the sessions open at the end of each day, including those with no events that day."""
    day = interval_start("arrival_ts", DAY)
    states = _with_session_start(number_events(events, store)).rows.select(
        "id",
        day.alias("day"),
        "event_no",
        "closes",
        col("opening.arrival_ts").alias("opened_ts"),
        col("arrival_ts").alias("last_ts"),
        col("data").alias("last_data"),
        _event_count().alias("event_count"),
    )
    # Forward-fill the end-of-day state until the id's next active day. The window has one row per day.
    before_next_active_day = plus_seconds(
        lead("day").over(Window.partitionBy("id").orderBy("day")), -DAY
    )
    last_day = normalize_events(events).agg(F.max(day)).scalar()
    eod_states = last_per_key(states, ["id", "day"], ["event_no"])
    open_states = eod_states.withColumn(
        "holds_until", coalesce(before_next_active_day, last_day)
    ).where("NOT closes")
    daily = explode_batches(
        with_stored_event(open_states, store),
        col("day"),
        col("holds_until"),
        DAY,
        "snapshot",
    )
    return daily.select(
        utc_day("snapshot").alias("snapshot_day"),
        "id",
        "opened_ts",
        "last_ts",
        "last_data",
        (col("event_count") + col("stored").isNotNull().cast("int")).alias(
            "element_count"
        ),
    )


def common_endings(events: DataFrame, store: DataFrame, top: int = 100) -> DataFrame:
    """Return the most common exit paths of closed sessions, based on the data of their last three events."""
    step_cols = ["step_1", "step_2", "step_3"]
    numbered = number_events(events, store)
    closing_events = _with_session_start(
        numbered, before_previous=previous_row("previous.data")
    ).rows.where("closes")
    exit_paths = (
        closing_events.where(_event_count() >= len(step_cols))
        .select("before_previous.data", "previous.data", "data", _event_count())
        .toDF(*step_cols, "event_count")
        .dropna(subset=step_cols)
        .groupBy(*step_cols)
        .agg(count("*").alias("session_count"), avg("event_count").alias("mean_events"))
    )
    ranked = global_top_k(
        exit_paths, [desc("session_count"), *step_cols], top, "ending_rank"
    )
    return ranked.select("ending_rank", *exit_paths.columns)


def _with_session_start(
    numbered: OrderedRows, **extra_cols: RunningAggregate
) -> OrderedRows:
    """Add ``opening``, a struct with the number and arrival time of the first event of each event's session."""
    is_start = coalesce("previous.closes", lit(True))
    return numbered.with_columns(
        opening=nearest_non_null(when(is_start, struct("event_no", "arrival_ts"))),
        **extra_cols,
    )


def _event_count() -> Column:
    """Return the number of events in the session up to and including the current row."""
    return col("event_no") - col("opening.event_no") + 1
