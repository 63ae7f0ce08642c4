"""DuckDB reference SQL for the topic queries. Assumes the time zone is set to UTC."""

from tillstream.sources import sql
from tillstream.sources.sql import interval_start

_BATCHED = (
    f"(SELECT *, {interval_start('arrival_ts', 10)} AS batch_ts FROM topic_messages)"
)
_IS_GATEWAY = "topic = 'gateway-europe-raw-sensors'"
_DECODED = " UNION ALL BY NAME ".join(
    [
        sql.DECODED_PAGE_VIEWS,
        sql.DECODED_PAYMENTS,
        sql.DECODED_SALES,
        sql.DECODED_CART_EVENTS,
        sql.DECODED_USER_EVENTS,
    ]
)

TYPED_MESSAGES = f"""
SELECT topic, partition_id, msg_offset, arrival_ts, page_view_id, user_id, url, event_time, to_user_id, item_id,
    amount, kind, id, data, is_last
FROM ({_DECODED}) WHERE reason IS NULL
"""

REJECTED_MESSAGES = f"""
SELECT topic, partition_id, msg_offset, arrival_ts, reason, msg_value FROM ({_DECODED}) WHERE reason IS NOT NULL
"""

FIELD_PROFILE = f"""
WITH fields AS (
    SELECT topic, arrival_ts, objects, entry.key AS field_name,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type
    FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS objects FROM {sql.JSON_OBJECTS} WHERE body IS NOT NULL),
        json_each(body) entry
)
SELECT topic, field_name, json_type, count(*) AS msg_count, count(*) / max(objects) AS share,
    min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen
FROM fields GROUP BY ALL
"""

_READINGS = r"""
SELECT arrival_ts, topic, partition_id, msg_offset, make_timestamptz(fields[1]::BIGINT * 1000) AS reading_time,
    fields[2] AS truck_id, fields[3] AS kind, CASE WHEN kind = 'speed' THEN fields[4]::DOUBLE END AS speed,
    CASE WHEN kind = 'position' THEN fields[4]::DOUBLE END AS latitude, fields[5]::DOUBLE AS longitude
FROM (SELECT *, string_split(msg_value, ',') AS fields FROM topic_messages WHERE ends_with(topic, '-raw-sensors'))
WHERE regexp_full_match(fields[1], '[0-9]{1,13}') AND fields[2] <> ''
    AND (fields[3], len(fields)) IN (('speed', 4), ('position', 5))
    AND list_bool_and([regexp_full_match(number, '-?[0-9]+(\.[0-9]+)?') FOR number IN fields[4:]])
"""

SENSOR_READINGS = f"SELECT * EXCLUDE (arrival_ts) FROM ({_READINGS})"

SPEEDING_ALERTS = f"""
WITH placed AS (
    SELECT *, last_value(latitude IGNORE NULLS) OVER so_far AS last_latitude,
        last_value(longitude IGNORE NULLS) OVER so_far AS last_longitude
    FROM ({_READINGS}) WINDOW so_far AS (PARTITION BY truck_id ORDER BY arrival_ts, topic, partition_id, msg_offset)
)
SELECT topic, partition_id, msg_offset, truck_id, reading_time,
    greatest(speed, lag(speed) OVER speeds, lag(speed, 2) OVER speeds) AS peak_speed,
    last_latitude AS latitude, last_longitude AS longitude
FROM placed WHERE kind = 'speed'
WINDOW speeds AS (PARTITION BY truck_id ORDER BY arrival_ts, topic, partition_id, msg_offset)
QUALIFY speed > 80 AND lag(speed) OVER speeds > 80 AND lag(speed, 2) OVER speeds > 80
    AND coalesce(lag(speed, 3) OVER speeds, 0) <= 80
"""

FLEET_MILEAGE = f"""
WITH positions AS (
    SELECT DISTINCT ON (truck_id, reading_time) * FROM ({_READINGS})
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    ORDER BY arrival_ts, topic, partition_id, msg_offset
),
legs AS (
    SELECT *, sin(radians(latitude - lag(latitude) OVER trip) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(lag(latitude) OVER trip))
        * sin(radians(longitude - lag(longitude) OVER trip) / 2) ^ 2 AS haversine
    FROM positions WINDOW trip AS (PARTITION BY truck_id ORDER BY reading_time)
)
SELECT truck_id, time_bucket(INTERVAL 15 MINUTE, reading_time) AS period_start, count(*) AS position_count,
    sum(2 * 6371 * asin(least(sqrt(coalesce(haversine, 0)), 1))) AS distance_km,
    arg_max(latitude, reading_time) AS last_latitude, arg_max(longitude, reading_time) AS last_longitude
FROM legs GROUP BY ALL
"""

BATCH_REPORTS = f"""
WITH busy AS (
    SELECT topic, partition_id, batch_ts, count(*) AS messages, min(msg_offset) AS low, max(msg_offset) + 1 AS high,
        max(batch_ts) OVER (PARTITION BY topic) AS topic_last
    FROM {_BATCHED} GROUP BY topic, partition_id, batch_ts
),
grid AS (
    SELECT topic, partition_id, unnest(generate_series(min(batch_ts), max(topic_last), INTERVAL 10 SECOND)) AS batch_ts
    FROM busy GROUP BY topic, partition_id
),
filled AS (
    SELECT *, max(high) OVER (PARTITION BY topic, partition_id ORDER BY batch_ts) AS until_offset
    FROM grid LEFT JOIN busy USING (topic, partition_id, batch_ts)
)
SELECT topic, batch_ts, partition_id,
    coalesce(lag(until_offset) OVER (PARTITION BY topic, partition_id ORDER BY batch_ts), low) AS from_offset,
    until_offset, coalesce(messages, 0) AS partition_count,
    coalesce(sum(messages) OVER (PARTITION BY topic, batch_ts), 0)::BIGINT AS batch_count
FROM filled
"""

GATEWAY_BATCH_REPORTS = (
    f"SELECT * EXCLUDE (topic) FROM ({BATCH_REPORTS}) WHERE {_IS_GATEWAY}"
)

BATCH_COUNTS = (
    f"SELECT DISTINCT topic, batch_ts, batch_count AS msg_count FROM ({BATCH_REPORTS})"
)

BATCH_PREVIEWS = f"""
SELECT *, (row_number() OVER (PARTITION BY topic, batch_ts ORDER BY arrival_ts, partition_id, msg_offset))::INT
    AS preview_no
FROM {_BATCHED} QUALIFY preview_no <= 20
"""

GATEWAY_ACTIVITY_PER_KEY = f"""
SELECT batch_ts, msg_key, count(*) AS msg_count, coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
    last(msg_value ORDER BY arrival_ts, partition_id, msg_offset) AS last_msg_value
FROM {_BATCHED} WHERE {_IS_GATEWAY} GROUP BY ALL
"""

OFFSET_RANGES_PER_RUN = """
SELECT run_no, topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
    count(*) AS msg_count
FROM (
    SELECT *, if(msg_offset <= max(msg_offset) FILTER (arrival_ts < '2025-03-17 00:30:00+00')
        OVER (PARTITION BY topic, partition_id), 1, 2) AS run_no
    FROM topic_messages
)
GROUP BY ALL
"""

OFFSET_GAPS = """
SELECT topic, partition_id, lag(msg_offset) OVER logged + 1 AS gap_from, msg_offset AS gap_until,
    gap_until - gap_from AS missing_count, lag(arrival_ts) OVER logged AS before_ts, arrival_ts AS after_ts
FROM topic_messages WINDOW logged AS (PARTITION BY topic, partition_id ORDER BY msg_offset) QUALIFY missing_count > 0
"""

PARTITION_LOAD = """
WITH keyed AS (
    SELECT *, date_trunc('minute', arrival_ts) AS minute_start,
        count(msg_key) OVER (PARTITION BY topic, partition_id, minute_start, msg_key) AS key_count
    FROM topic_messages
)
SELECT topic, partition_id, minute_start, count(*) AS msg_count,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY topic, minute_start) AS topic_share,
    first(msg_key ORDER BY key_count DESC, msg_key) AS top_key, max(key_count) AS top_key_count
FROM keyed GROUP BY topic, partition_id, minute_start
"""

RATE_ANOMALIES = f"""
SELECT *, avg(msg_count) OVER earlier AS baseline,
    CASE WHEN 10 * msg_count > sum(msg_count) OVER earlier THEN 'spike'
        WHEN 90 * msg_count < sum(msg_count) OVER earlier THEN 'drop' END AS direction
FROM ({BATCH_COUNTS})
WINDOW earlier AS (PARTITION BY topic ORDER BY batch_ts ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 30 AND direction IS NOT NULL
"""

IDLE_PERIODS = """
SELECT topic, partition_id, arrival_ts AS silent_from,
    lead(arrival_ts) OVER (PARTITION BY topic, partition_id ORDER BY arrival_ts) AS resumed_at
FROM topic_messages QUALIFY coalesce(resumed_at, max(arrival_ts) OVER ()) >= arrival_ts + INTERVAL 60 SECOND
"""
