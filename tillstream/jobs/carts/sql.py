"""DuckDB reference queries for the cart jobs. They assume the time zone is set to UTC."""

from tillstream.sources.sql import DECODED_CART_EVENTS, interval_start

_CHANGES = "(SELECT * FROM cart_events WHERE user_id IS NOT NULL AND kind IN ('add', 'remove'))"
_PURCHASES = "(SELECT user_id AS buyer, arrival_ts AS bought_at FROM item_transactions WHERE amount > 0)"


def _notifications_sql(changes: str) -> str:
    return f"""(
        SELECT *, {interval_start("arrival_ts", 2)} AS batch_ts, user_id AS id FROM {changes}
        QUALIFY bool_and(kind = 'add') OVER (PARTITION BY user_id, batch_ts)
    )"""


PUBLISHED_NOTIFICATIONS = f"""
SELECT partition_id, msg_offset, batch_ts, id
FROM {_notifications_sql(f"(SELECT * FROM {DECODED_CART_EVENTS} WHERE reason IS NULL)")}
"""

NOTIFICATIONS = f"SELECT seq, batch_ts, id FROM {_notifications_sql(_CHANGES)}"

BATCHES_WITH_ONLY_ADDS = f"SELECT batch_ts, id, count(*) AS add_count FROM {_notifications_sql(_CHANGES)} GROUP BY ALL"

NOTIFICATION_OUTCOMES = f"""
SELECT seq, batch_ts, id, coalesce(bought_at <= arrival_ts + INTERVAL 24 HOUR, false) AS bought,
    CASE WHEN bought THEN bought_at END AS purchase_ts
FROM {_notifications_sql(_CHANGES)} ASOF LEFT JOIN {_PURCHASES} ON buyer = id AND bought_at >= arrival_ts
"""

REMINDERS = f"""
WITH changes AS (
    SELECT *, arrival_ts + INTERVAL 30 MINUTE AS due_ts,
        lead(arrival_ts) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq) AS changed_at
    FROM {_CHANGES}
)
SELECT seq, user_id, due_ts FROM changes ASOF LEFT JOIN {_PURCHASES} ON buyer = user_id AND bought_at >= arrival_ts
WHERE kind = 'add' AND coalesce(least(changed_at, bought_at) > due_ts, true)
    AND due_ts < greatest((SELECT max(arrival_ts) FROM cart_events), (SELECT max(arrival_ts) FROM item_transactions))
"""

CART_SIZES = f"""
WITH walked AS (
    SELECT user_id, max(arrival_ts) AS last_event_ts, list_reduce(
        list([if(kind = 'add', 1, -1)::BIGINT] ORDER BY arrival_ts, seq),
        lambda cart, step: [
            greatest(cart[1] + step[1], 0), greatest(cart[2], cart[1] + step[1]), cart[3] + (cart[1] + step[1] < 0)::INT
        ],
        [0, 0, 0]::BIGINT[]) AS cart
    FROM {_CHANGES} GROUP BY user_id
)
SELECT user_id, cart[1] AS cart_size, cart[2] AS peak_size, cart[3] AS ignored_removes, last_event_ts FROM walked
"""
