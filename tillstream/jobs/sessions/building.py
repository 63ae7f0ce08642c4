"""Sessionization logic for grouping events into sessions.

An event opens a session if its id has no open session. Each session is seeded with the id's event store row, if
there is one, and closes after an event once any of its elements has ``is_last`` set. If the stored row has it set,
each event therefore closes its own session. Null flags are treated as false.

Sessions are stored as numbered event rows plus one small header each, never as arrays, because a session grows
without bound if its id never sends an end marker.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct

from tillstream.operators.lookup import join_lookup, join_skewed
from tillstream.operators.ordered import OrderedRows, previous_row, running_sum
from tillstream.operators.ranking import last_per_key
from tillstream.schemas import ARRIVAL_ORDER

NUMBERED_EVENTS_SCHEMA = "id bigint, session_no bigint, event_no bigint, data string, is_last boolean, closes boolean"
HEADERS_SCHEMA = (
    "id bigint, session_no bigint, closed boolean, "
    "oldest struct<event_no: bigint, data: string, is_last: boolean>, newest_event_no bigint"
)


def normalize_events(df: DataFrame) -> DataFrame:
    """Drop events or stored rows with a null id, and fill null ``is_last`` values with false."""
    return df.where(col("id").isNotNull()).fillna({"is_last": False})


def with_stored_event(df: DataFrame, store: DataFrame) -> DataFrame:
    """Add a ``stored`` struct with the event store's ``data`` and ``is_last`` for each id, or null if unmatched."""
    return join_lookup(
        df,
        normalize_events(store).select("id", struct("data", "is_last").alias("stored")),
        "id",
    )


def number_events(
    events: DataFrame, store: DataFrame, latest_headers: DataFrame | None = None
) -> OrderedRows:
    """Add ``session_no`` and ``event_no``, both 1-based per id, and a ``closes`` flag for session-ending events.

    ``previous`` holds ``closes`` and ``data`` from the id's preceding event. Numbering resumes from
    ``latest_headers``, which contains the header of each id's most recent session.
    """
    valid_events = normalize_events(events).select(
        "id", *ARRIVAL_ORDER, "data", "is_last"
    )
    stored_end_markers = store.where("is_last").select(
        "id", col("is_last").alias("stored_is_last")
    )
    closes_session = coalesce("stored_is_last", "is_last")
    counter_increments = join_lookup(valid_events, stored_end_markers, "id").select(
        *valid_events.columns,
        closes_session.alias("closes"),
        closes_session.cast("int").alias("closings"),
        lit(1).alias("events")
    )
    if latest_headers is not None:
        # The prior counts have a null arrival time, so they sort before the id's new events.
        closed_session_count = col("session_no") - (~col("closed")).cast("int")
        prior_counts = latest_headers.select(
            "id",
            closed_session_count.alias("closings"),
            col("newest_event_no").alias("events"),
        )
        counter_increments = counter_increments.unionByName(
            prior_counts, allowMissingColumns=True
        )
    return (
        OrderedRows.of(counter_increments, ["id"], ARRIVAL_ORDER, guide=valid_events)
        .with_columns(
            session_no=running_sum(col("closings"), include_current=False, start=1),
            event_no=running_sum(col("events")),
            previous=previous_row("closes", "data"),
        )
        .where(col("arrival_ts").isNotNull())
    )


def build_session_headers(
    numbered_events: DataFrame, existing_headers: DataFrame | None = None
) -> DataFrame:
    """Aggregate numbered events into one ``HEADERS_SCHEMA`` row per session, merging in any ``existing_headers``."""
    partial_headers = numbered_events.select(
        "id",
        "session_no",
        col("closes").alias("closed"),
        struct("event_no", "data", "is_last").alias("oldest"),
        col("event_no").alias("newest_event_no"),
    )
    if existing_headers is not None:
        partial_headers = partial_headers.unionByName(existing_headers)
    return partial_headers.groupBy("id", "session_no").agg(
        bool_or("closed").alias("closed"),
        F.min("oldest").alias("oldest"),
        F.max("newest_event_no").alias("newest_event_no"),
    )


def build_session_elements(
    headers: DataFrame, numbered_events: DataFrame, store: DataFrame
) -> DataFrame:
    """Return one row per session element. ``element_no`` runs from newest to oldest, so the stored event is last."""
    session_keys = ["id", "session_no"]
    newest_event_no = col("newest_event_no")
    session_events = join_skewed(
        numbered_events, headers.drop("oldest"), session_keys
    ).where(col("event_no") <= newest_event_no)
    event_elements = session_events.select(
        *session_keys,
        (newest_event_no - col("event_no") + 1).alias("element_no"),
        "data",
        "is_last",
        lit(False),
        "closed"
    )
    stored_elements = headers.join(normalize_events(store), "id").select(
        *session_keys,
        newest_event_no - col("oldest.event_no") + 2,
        "data",
        "is_last",
        lit(True),
        "closed"
    )
    return event_elements.union(stored_elements).toDF(
        *session_keys, "element_no", "data", "is_last", "from_store", "closed"
    )


def build_store_upserts(headers: DataFrame, store: DataFrame) -> DataFrame:
    """Return one upsert per id, equivalent to writing every element of the closed sessions to a store keyed by id.

    Sessions are written in closing order, each from its newest element to its oldest. With last-write-wins
    semantics, the final value is the oldest element of the id's latest closed session, so only that row is needed.
    """
    latest_closed = last_per_key(
        headers.where("closed").select("id", "session_no", "oldest"),
        ["id"],
        ["session_no"],
    )
    oldest_element = coalesce("stored", col("oldest").dropFields("event_no"))
    return (
        with_stored_event(latest_closed, store)
        .select("id", oldest_element.alias("element"))
        .select("id", "element.*")
    )
