"""DuckDB reference queries for the session jobs. They assume the time zone is set to UTC."""

from tillstream.sources.sql import DECODED_USER_EVENTS

_EVENT_STORE = (
    "(SELECT id, data, coalesce(is_last, false) AS is_last FROM user_event_store)"
)
_HISTORICAL_EVENTS = "(SELECT * REPLACE (coalesce(is_last, false) AS is_last) FROM user_events WHERE id IS NOT NULL)"
_STREAMED_EVENTS = f"(SELECT seq, arrival_ts, id, data, is_last FROM {DECODED_USER_EVENTS} WHERE reason IS NULL)"


def _sessionize_sql(events: str) -> str:
    return f"""(
        SELECT *, 1 + count(*) FILTER (closes) OVER (
            PARTITION BY id ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS session_no
        FROM (
            SELECT event.*, event.is_last OR coalesce(kept.is_last, false) AS closes,
                kept.id IS NOT NULL AS has_stored, kept.data AS stored_data
            FROM {events} event LEFT JOIN {_EVENT_STORE} kept ON kept.id = event.id
        )
    )"""


def _session_elements_sql(events: str) -> str:
    return f"""
    WITH events AS {_sessionize_sql(events)},
    elements AS (
        SELECT id, session_no, arrival_ts, seq, data, is_last, false AS from_store FROM events
        UNION ALL BY NAME
        SELECT *, true AS from_store FROM (SELECT DISTINCT id, session_no FROM events) JOIN {_EVENT_STORE} USING (id)
    )
    SELECT id, session_no,
        row_number() OVER (PARTITION BY id, session_no ORDER BY from_store, arrival_ts DESC, seq DESC) AS element_no,
        data, is_last, from_store, bool_or(is_last) OVER (PARTITION BY id, session_no) AS closed
    FROM elements
    """


def _updated_store_sql(events: str) -> str:
    return f"""
    SELECT DISTINCT ON (id) id, data, is_last
    FROM (SELECT * FROM ({_session_elements_sql(events)}) WHERE closed UNION ALL BY NAME SELECT *, 0 AS session_no FROM {_EVENT_STORE})
    ORDER BY session_no DESC, element_no DESC
    """


TOPIC_SESSION_ELEMENTS = _session_elements_sql(_STREAMED_EVENTS)

STORE_AFTER_TOPIC = _updated_store_sql(_STREAMED_EVENTS)

EVENTS_WITH_STORED = f"""
SELECT seq, id, kept.data AS stored_data, kept.is_last AS stored_is_last
FROM user_events LEFT JOIN {_EVENT_STORE} kept USING (id)
"""

SESSION_ELEMENTS = _session_elements_sql(_HISTORICAL_EVENTS)

OPEN_SESSION_ELEMENTS = (
    f"SELECT * EXCLUDE (closed) FROM ({SESSION_ELEMENTS}) WHERE NOT closed"
)

STORE_AFTER_HISTORY = _updated_store_sql(_HISTORICAL_EVENTS)

SESSION_METRICS = f"""
SELECT id, session_no, bool_or(closes) AS closed, min(arrival_ts) AS start_ts, max(arrival_ts) AS end_ts,
    count(*) AS event_count, first(data ORDER BY arrival_ts, seq) AS first_data,
    last(data ORDER BY arrival_ts, seq) AS last_data, has_stored, stored_data
FROM {_sessionize_sql(_HISTORICAL_EVENTS)} GROUP BY ALL
"""

OPEN_SESSIONS_PER_DAY = f"""
WITH days AS (
    SELECT unnest(generate_series(min(arrival_ts)::DATE, max(arrival_ts)::DATE, INTERVAL 1 DAY))::DATE AS snapshot_day
    FROM {_HISTORICAL_EVENTS}
)
SELECT snapshot_day, id, min(arrival_ts) AS opened_ts, max(arrival_ts) AS last_ts,
    last(data ORDER BY arrival_ts, seq) AS last_data, count(*) + has_stored::INT AS element_count
FROM days JOIN {_sessionize_sql(_HISTORICAL_EVENTS)} ON arrival_ts::DATE <= snapshot_day
GROUP BY snapshot_day, id, session_no, has_stored HAVING NOT bool_or(closes)
"""

COMMON_EXIT_PATHS = f"""
WITH sessions AS (
    SELECT list(data ORDER BY arrival_ts, seq) AS steps
    FROM {_sessionize_sql(_HISTORICAL_EVENTS)} GROUP BY id, session_no HAVING bool_or(closes)
),
endings AS (
    SELECT steps[-3] AS step_1, steps[-2] AS step_2, steps[-1] AS step_3, count(*) AS session_count,
        avg(len(steps)) AS mean_events
    FROM sessions WHERE step_1 IS NOT NULL AND step_2 IS NOT NULL AND step_3 IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY session_count DESC, step_1, step_2, step_3))::INT AS ending_rank, *
FROM endings QUALIFY ending_rank <= 100
"""

SESSIONS_WITH_TIMEOUT = f"""
WITH marked AS (
    SELECT *, coalesce(lag(is_last) OVER sent OR arrival_ts > lag(arrival_ts) OVER sent + INTERVAL 30 MINUTE, true)
        AS opens
    FROM {_HISTORICAL_EVENTS} WINDOW sent AS (PARTITION BY id ORDER BY arrival_ts, seq)
)
SELECT id, session_no, min(arrival_ts) AS start_ts, max(arrival_ts) AS end_ts, count(*) AS event_count,
    CASE WHEN bool_or(is_last) THEN 'marker'
        WHEN end_ts + INTERVAL 30 MINUTE < (SELECT max(arrival_ts) FROM marked) THEN 'timeout'
        ELSE 'open' END AS outcome
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS session_no FROM marked)
GROUP BY id, session_no
"""

LATEST_EVENTS = """
SELECT DISTINCT ON (id) id, data, is_last, seq AS last_seq, arrival_ts AS updated_ts
FROM (SELECT * FROM user_events WHERE id IS NOT NULL UNION ALL BY NAME SELECT * FROM user_event_store)
ORDER BY arrival_ts DESC NULLS LAST, seq DESC
"""
