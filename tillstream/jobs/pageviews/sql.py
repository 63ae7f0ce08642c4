"""DuckDB SQL equivalents of the page-view queries. Assumes the session time zone is UTC."""

from tillstream.sources.sql import DECODED_PAGE_VIEWS, interval_start

_FIELDS = "page_view_id, user_id, url, event_time"
_BATCH = interval_start("arrival_ts", 2)
_ORDER = f"{_BATCH}, floor(epoch_us(event_time) / 1000), arrival_ts, seq"
_IS_COMPLETE = "page_view_id IS NOT NULL AND user_id IS NOT NULL AND url IS NOT NULL AND event_time IS NOT NULL"
_STREAMED_VIEWS = f"(SELECT * FROM {DECODED_PAGE_VIEWS} WHERE reason IS NULL)"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

COMPLETE_VIEWS = f"(SELECT * FROM page_views WHERE {_IS_COMPLETE})"
EVENT_TIMESTAMP = "floor(epoch_us(event_time) / 1000000)::DOUBLE"


def _deduplicate_sql(views: str, order_by: str = _ORDER) -> str:
    return f"(SELECT * FROM {views} QUALIFY row_number() OVER (PARTITION BY page_view_id ORDER BY {order_by}) = 1)"


def _counted_views_sql(views: str, order_by: str = _ORDER) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY {order_by}) AS views_counter
        FROM {_deduplicate_sql(views, order_by)} WHERE NOT contains(url, 'bot')
    )"""


def _drop_out_of_order_sql(views: str, order_by: str) -> str:
    return f"""(
        SELECT * FROM {views} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
        QUALIFY coalesce(event_time > max(event_time) OVER (PARTITION BY user_id ORDER BY {order_by} {_PRECEDING_ROWS_FRAME}), true)
    )"""


def _avro_records_sql(views: str) -> str:
    return f"SELECT page_view_id, user_id, url, {EVENT_TIMESTAMP} AS event_timestamp, views_counter FROM {views}"


_CLEAN_VIEWS = (
    f"(SELECT * FROM {_deduplicate_sql(COMPLETE_VIEWS)} WHERE NOT contains(url, 'bot'))"
)

_VIEWS_WITH_PREVIOUS_URL = f"""(
    SELECT *, CASE WHEN event_time <= lag(event_time) OVER viewing + INTERVAL 30 MINUTE
        THEN lag(url) OVER viewing END AS from_url
    FROM {_CLEAN_VIEWS} WINDOW viewing AS (PARTITION BY user_id ORDER BY event_time, page_view_id)
)"""

CLEANED_TOPIC = _avro_records_sql(_counted_views_sql(_STREAMED_VIEWS))

CLEANED_HISTORY_AS_AVRO = _avro_records_sql(_counted_views_sql(COMPLETE_VIEWS))

CLEANED_TOPIC_AFTER_HISTORY = f"""
WITH views AS (
    SELECT false AS streamed, arrival_ts, [seq] AS seq, {_FIELDS} FROM {COMPLETE_VIEWS}
    UNION ALL SELECT true, arrival_ts, seq, {_FIELDS} FROM {_STREAMED_VIEWS}
)
SELECT {_FIELDS}, views_counter FROM {_counted_views_sql("views", f"streamed, {_ORDER}")} WHERE streamed
"""

CLEANED_HISTORY = f"SELECT {_FIELDS}, arrival_ts::DATE AS arrival_day, views_counter FROM {_counted_views_sql(COMPLETE_VIEWS)}"

STRICTLY_CLEANED_HISTORY = f"SELECT {_FIELDS}, views_counter FROM {_counted_views_sql(_drop_out_of_order_sql(COMPLETE_VIEWS, _ORDER))}"

VIEWS_WITHOUT_BOTS = "SELECT * FROM page_views WHERE NOT contains(url, 'bot')"

DEDUPLICATED_VIEWS = f"SELECT seq, {_FIELDS} FROM {_deduplicate_sql(COMPLETE_VIEWS)}"

NUMBERED_DELIVERIES = f"""
SELECT seq, url, row_number() OVER (PARTITION BY url ORDER BY {_ORDER}) AS views_counter
FROM (SELECT DISTINCT * FROM {COMPLETE_VIEWS})
"""

VIEWS_IN_ORDER = f"SELECT seq, {_FIELDS} FROM {_drop_out_of_order_sql('page_views', 'arrival_ts, seq')}"

SORTED_BATCHES = f"""
SELECT seq, {_BATCH} AS batch_ts, row_number() OVER (PARTITION BY {_BATCH} ORDER BY {_ORDER}) AS sort_position,
    page_view_id, event_time
FROM (SELECT DISTINCT * FROM page_views WHERE event_time IS NOT NULL)
"""

VIEWS_TEN_MINUTES_APART = """
WITH RECURSIVE kept AS (
    (SELECT DISTINCT ON (page_view_id) * FROM page_views WHERE page_view_id IS NOT NULL ORDER BY arrival_ts, seq)
    UNION ALL
    (
        SELECT DISTINCT ON (later.page_view_id) later.* FROM kept JOIN page_views later
            ON later.page_view_id = kept.page_view_id AND later.arrival_ts >= kept.arrival_ts + INTERVAL 10 MINUTE
        ORDER BY later.arrival_ts, later.seq
    )
)
SELECT * FROM kept
"""

URL_COUNTS_BY_EVENT_TIME = f"""
SELECT {interval_start("event_time", 300)} AS window_start, url, count(DISTINCT page_view_id) AS view_count
FROM {COMPLETE_VIEWS}
WHERE NOT contains(url, 'bot') AND arrival_ts BETWEEN event_time - INTERVAL 1 MINUTE AND event_time + INTERVAL 10 MINUTE
GROUP BY ALL
"""

URL_COUNTERS = f"""
SELECT url, count(*) AS view_count, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM {_CLEAN_VIEWS} GROUP BY url
"""

DELIVERIES_BY_OUTCOME = f"""
WITH judged AS (
    SELECT arrival_ts, CASE
        WHEN NOT ({_IS_COMPLETE}) THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY page_view_id, {_IS_COMPLETE} ORDER BY {_ORDER}) > 1 THEN 'duplicate'
        WHEN contains(url, 'bot') THEN 'bot' ELSE 'kept' END AS outcome
    FROM page_views
)
SELECT date_trunc('hour', arrival_ts) AS hour_start, count(*) AS received_count,
    count(*) FILTER (outcome = 'invalid') AS invalid_count, count(*) FILTER (outcome = 'duplicate') AS duplicate_count,
    count(*) FILTER (outcome = 'bot') AS bot_count, count(*) FILTER (outcome = 'kept') AS kept_count
FROM judged GROUP BY ALL
"""

DUPLICATE_IDS = """
SELECT page_view_id, count(*) AS deliveries, count(DISTINCT (user_id, url, event_time)) AS variants,
    min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
    count(DISTINCT contains(url, 'bot')) = 2 AS bot_conflict
FROM page_views WHERE page_view_id IS NOT NULL GROUP BY page_view_id HAVING count(*) > 1
"""

OUT_OF_ORDER_STATS_PER_USER = f"""
WITH compared AS (
    SELECT user_id, epoch_us(max(event_time) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq {_PRECEDING_ROWS_FRAME}))
        - epoch_us(event_time) AS behind
    FROM (SELECT DISTINCT * FROM page_views WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
)
SELECT user_id, count(*) AS view_count, count(*) FILTER (behind IS NULL OR behind < 0) AS in_order_count,
    count(*) FILTER (behind = 0) AS tied_count, count(*) FILTER (behind > 0) AS behind_count,
    coalesce(max(behind) FILTER (behind > 0), 0) AS max_behind_us
FROM compared GROUP BY user_id
"""

BOT_SHARE_BY_HOST = """
WITH lowered AS (
    SELECT *, translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_url
    FROM page_views WHERE url IS NOT NULL
)
SELECT arrival_ts::DATE AS arrival_day,
    trim(regexp_split_to_array(regexp_replace(lower_url, '^[a-z]+://', ''), '[/?#:]')[1], ' ') AS host,
    count(*) AS view_count, count(*) FILTER (contains(url, 'bot')) AS bot_count,
    count(*) FILTER (contains(lower_url, 'bot')) - bot_count AS other_case_count, bot_count / view_count AS bot_share
FROM lowered GROUP BY arrival_day, host
"""

TOP_URLS_PER_HOUR = f"""
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY view_count DESC, url))::INT AS url_rank,
    url, view_count, visitor_count
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, url, count(*) AS view_count,
        count(DISTINCT user_id) AS visitor_count
    FROM {_CLEAN_VIEWS} GROUP BY ALL
)
QUALIFY url_rank <= 10
"""

TRENDING_URLS = f"""
WITH counts AS (SELECT date_trunc('hour', arrival_ts) AS hour_start, url, count(*) AS views FROM {_CLEAN_VIEWS} GROUP BY ALL)
SELECT today.hour_start, today.url, today.views AS view_count, coalesce(earlier.views, 0) AS previous_count,
    (view_count + 1) / (previous_count + 1) AS growth
FROM counts today
LEFT JOIN counts earlier ON earlier.url = today.url AND earlier.hour_start = today.hour_start - INTERVAL 24 HOUR
WHERE today.hour_start >= (SELECT min(hour_start) FROM counts) + INTERVAL 24 HOUR
    AND view_count >= 5 AND view_count >= 3 * previous_count
"""

HIGH_RATE_VISITORS = f"""
WITH rates AS (
    SELECT user_id, event_time, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
    FROM {_CLEAN_VIEWS}
)
SELECT user_id, max(rate) AS peak_views, first(event_time ORDER BY rate DESC, event_time) AS peak_time,
    count(*) AS view_count
FROM rates GROUP BY user_id HAVING peak_views >= 20
"""

VISITOR_RETENTION = """
WITH active AS (
    SELECT DISTINCT user_id, arrival_ts::DATE AS active_day FROM page_views
    WHERE user_id IS NOT NULL AND NOT contains(url, 'bot')
),
cohorts AS (SELECT user_id, min(active_day) AS cohort_day FROM active GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, (active_day - cohort_day)::INT AS days_later, count(*) AS active_users, cohort_size,
    active_users / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY cohort_day, days_later, cohort_size
"""

PAGE_VISITS = f"""
SELECT user_id, visit_no, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS view_count,
    first(url ORDER BY event_time, page_view_id) AS entry_url, last(url ORDER BY event_time, page_view_id) AS exit_url
FROM (
    SELECT *, count(*) FILTER (from_url IS NULL)
        OVER (PARTITION BY user_id ORDER BY event_time, page_view_id) AS visit_no
    FROM {_VIEWS_WITH_PREVIOUS_URL}
)
GROUP BY user_id, visit_no
"""

PAGE_TRANSITIONS = f"""
SELECT from_url, url AS to_url, count(*) AS move_count, count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS probability
FROM {_VIEWS_WITH_PREVIOUS_URL} WHERE from_url IS NOT NULL GROUP BY from_url, url
"""

ATTRIBUTED_PURCHASES = f"""
SELECT DISTINCT ON (sale.seq) sale.seq, sale.user_id, item_id, amount, page_view_id, url, event_time AS view_time
FROM item_transactions sale LEFT JOIN {_CLEAN_VIEWS} seen
    ON seen.user_id = sale.user_id AND event_time BETWEEN sale.arrival_ts - INTERVAL 30 MINUTE AND sale.arrival_ts
WHERE amount > 0 ORDER BY event_time DESC, page_view_id DESC
"""
