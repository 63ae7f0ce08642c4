"""DuckDB reference SQL for the user reports. Assumes the time zone is set to UTC."""

from tillstream.jobs.payments.sql import is_blocked

USER_PROFILES = f"""
WITH seen AS (
    SELECT user_id, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen
    FROM (
        SELECT user_id, arrival_ts FROM page_views UNION ALL SELECT user_id, arrival_ts FROM cart_events
        UNION ALL SELECT user_id, arrival_ts FROM item_transactions UNION ALL SELECT user_id, arrival_ts FROM payments
    )
    WHERE user_id IS NOT NULL GROUP BY user_id
),
viewed AS (SELECT user_id, count(DISTINCT page_view_id) AS n FROM page_views WHERE NOT contains(url, 'bot') GROUP BY 1),
added AS (SELECT user_id, count(*) AS n FROM cart_events WHERE kind = 'add' GROUP BY 1),
bought AS (SELECT user_id, count(*) AS n, sum(amount) AS total FROM item_transactions GROUP BY 1),
paid AS (SELECT user_id, count(*) AS n, sum(amount) AS total FROM payments WHERE amount > 0 GROUP BY 1)
SELECT user_id, coalesce(viewed.n, 0) AS view_count, coalesce(added.n, 0) AS add_count,
    coalesce(bought.n, 0) AS txn_count, coalesce(bought.total, 0) AS txn_amount,
    coalesce(paid.n, 0) AS payment_count, coalesce(paid.total, 0) AS payment_amount,
    first_seen, last_seen, {is_blocked("seen.user_id")} AS blocked
FROM seen LEFT JOIN viewed USING (user_id) LEFT JOIN added USING (user_id)
LEFT JOIN bought USING (user_id) LEFT JOIN paid USING (user_id)
"""

CONVERSION_FUNNEL = """
WITH viewed AS (
    SELECT user_id, arrival_ts::DATE AS arrival_day, min(arrival_ts) AS reached FROM page_views
    WHERE user_id IS NOT NULL AND NOT contains(url, 'bot') GROUP BY ALL
),
added AS (
    SELECT user_id, arrival_day, min(arrival_ts) AS reached FROM viewed JOIN cart_events USING (user_id)
    WHERE kind = 'add' AND arrival_ts::DATE = arrival_day AND arrival_ts >= viewed.reached GROUP BY ALL
),
bought AS (
    SELECT user_id, arrival_day, min(arrival_ts) AS reached FROM added JOIN item_transactions USING (user_id)
    WHERE amount > 0 AND arrival_ts::DATE = arrival_day AND arrival_ts >= added.reached GROUP BY ALL
)
SELECT arrival_day, count(*) AS viewed_users, count(added.reached) AS added_users, count(bought.reached) AS bought_users
FROM viewed LEFT JOIN added USING (user_id, arrival_day) LEFT JOIN bought USING (user_id, arrival_day) GROUP BY ALL
"""
