"""DuckDB SQL equivalents of the payment queries. Assumes the session time zone is UTC."""

from tillstream.sources.sql import DECODED_PAYMENTS, sliding_windows

_BLOCKLIST_ENTRIES = """(
    SELECT user_id, listed_at FROM blocked_users WHERE user_id IS NOT NULL
    UNION ALL SELECT unnest(['666', '123', '234']), NULL
)"""


def is_blocked(column: str) -> str:
    """Return a SQL predicate that checks the column against the blocklist and never evaluates to null."""
    return f"coalesce({column} IN (SELECT user_id FROM {_BLOCKLIST_ENTRIES}), false)"


_IS_ACCEPTED = (
    f"amount > 0 AND NOT {is_blocked('user_id')} AND NOT {is_blocked('to_user_id')}"
)
_ACCEPTED = f"(SELECT * FROM payments WHERE {_IS_ACCEPTED})"
_TRANSFERS = "(SELECT DISTINCT user_id, to_user_id FROM payments WHERE amount > 0 AND user_id <> to_user_id)"

_ENTRIES = f"""(
    SELECT seq, 'debit' AS side, user_id, arrival_ts, -amount AS delta FROM {_ACCEPTED} WHERE user_id IS NOT NULL
    UNION ALL SELECT seq, 'credit', to_user_id, arrival_ts, amount FROM {_ACCEPTED} WHERE to_user_id IS NOT NULL
)"""

# Spark formats decimals below 1e-6 in scientific notation.
_AMOUNT_TEXT = """if(amount >= 0.000001, amount::VARCHAR,
    rtrim(digits[1] || '.' || digits[2:], '.') || 'E-' || (19 - len(digits)))"""

VALIDATED_MESSAGES = f"""
SELECT partition_id, msg_offset, user_id AS id, to_user_id, amount, user_id AS msg_key,
    left(json_object('id', user_id, 'to', to_user_id), -1) || ',"amount":' || {_AMOUNT_TEXT} || '}}' AS msg_value
FROM (SELECT *, ltrim(amount::VARCHAR, '0.') AS digits FROM {DECODED_PAYMENTS}) WHERE reason IS NULL AND {_IS_ACCEPTED}
"""

POSITIVE_PAYMENTS = "SELECT * FROM payments WHERE amount > 0"

PAYMENTS_FROM_UNBLOCKED = f"SELECT * FROM payments WHERE NOT {is_blocked('user_id')}"

PAYMENTS_TO_UNBLOCKED = f"SELECT * FROM payments WHERE NOT {is_blocked('to_user_id')}"

VALIDATED_PAYMENTS = f"SELECT seq, user_id AS id, to_user_id, amount FROM {_ACCEPTED}"

SCREENED_PAYMENTS = f"""
SELECT seq, user_id, to_user_id, amount,
    {is_blocked("user_id")} AS sender_blocked, {is_blocked("to_user_id")} AS recipient_blocked,
    CASE WHEN {is_blocked("user_id")} THEN 'blocked_sender' WHEN {is_blocked("to_user_id")} THEN 'blocked_recipient'
        WHEN amount IS NULL THEN 'missing_amount' WHEN amount <= 0 THEN 'not_positive' ELSE 'accepted' END AS verdict
FROM payments
"""

PAYMENTS_BLOCKED_LATER = f"""
WITH listed AS (SELECT user_id, min(coalesce(listed_at, '-infinity')) AS since FROM {_BLOCKLIST_ENTRIES} GROUP BY user_id)
SELECT seq, paid.user_id, to_user_id, amount,
    CASE WHEN sender.since IS NULL THEN 'recipient' WHEN recipient.since IS NULL THEN 'sender' ELSE 'both' END
        AS listed_party,
    least(sender.since, recipient.since) AS blocked_from
FROM payments paid
LEFT JOIN listed sender ON sender.user_id = paid.user_id LEFT JOIN listed recipient ON recipient.user_id = to_user_id
WHERE amount > 0 AND blocked_from > arrival_ts
"""

BALANCES = f"""
SELECT user_id,
    count(*) FILTER (side = 'debit') AS sent_count, coalesce(sum(-delta) FILTER (side = 'debit'), 0) AS sent_amount,
    count(*) FILTER (side = 'credit') AS received_count,
    coalesce(sum(delta) FILTER (side = 'credit'), 0) AS received_amount, sum(delta) AS balance
FROM {_ENTRIES} GROUP BY user_id
"""

ACCOUNT_STATEMENTS = f"""
SELECT *, sum(delta) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq, side DESC) AS balance FROM {_ENTRIES}
"""

VELOCITY_ALERTS = f"""
SELECT window_start, window_end, user_id, count(*) AS payment_count, sum(amount) AS total_amount,
    count(DISTINCT to_user_id) AS recipient_count
FROM {sliding_windows(_ACCEPTED, 60, 10)} WHERE user_id IS NOT NULL
GROUP BY ALL HAVING payment_count >= 5 OR total_amount >= 1000
"""

DUPLICATE_PAYMENTS = """
SELECT seq, lag(seq) OVER alike AS previous_seq, user_id, to_user_id, amount,
    epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER alike) AS gap_us
FROM payments WHERE amount > 0 AND user_id IS NOT NULL AND to_user_id IS NOT NULL
WINDOW alike AS (PARTITION BY user_id, to_user_id, amount ORDER BY arrival_ts, seq)
QUALIFY gap_us <= 10000000
"""

AMOUNT_OUTLIERS = """
SELECT seq, user_id, amount, count(*) OVER earlier AS prior_count, avg(amount) OVER earlier AS prior_mean
FROM payments WHERE amount > 0 AND user_id IS NOT NULL
WINDOW earlier AS (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY prior_count >= 5 AND amount::DECIMAL(38, 4) * prior_count > 5 * sum(amount) OVER earlier
"""

PAYMENT_RINGS = f"""
WITH legs AS (
    SELECT arrival_ts::DATE AS arrival_day, user_id, to_user_id, count(*) AS payments, sum(amount) AS amount
    FROM {_ACCEPTED} WHERE user_id <> to_user_id GROUP BY ALL
)
SELECT a.arrival_day, a.user_id AS user_a, b.user_id AS user_b, c.user_id AS user_c,
    a.payments + b.payments + c.payments AS payment_count, least(a.amount, b.amount, c.amount) AS ring_amount
FROM legs a
JOIN legs b ON b.arrival_day = a.arrival_day AND b.user_id = a.to_user_id
JOIN legs c ON c.arrival_day = a.arrival_day AND c.user_id = b.to_user_id AND c.to_user_id = a.user_id
WHERE a.user_id < b.user_id AND a.user_id < c.user_id
"""

PAYMENT_GROUPS = f"""
WITH RECURSIVE links AS (SELECT * FROM {_TRANSFERS} INTERSECT SELECT to_user_id, user_id FROM {_TRANSFERS}),
reached AS (
    SELECT user_id, user_id AS origin FROM links GROUP BY user_id HAVING user_id < min(to_user_id)
    UNION SELECT to_user_id, origin FROM reached JOIN links USING (user_id) WHERE origin < to_user_id
),
members AS (SELECT user_id, min(origin) AS group_id, {is_blocked("user_id")} AS blocked FROM reached GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER peers AS group_size, count(*) FILTER (blocked) OVER peers AS blocked_members
FROM members WINDOW peers AS (PARTITION BY group_id)
"""

DISTANCE_FROM_BLOCKED = f"""
WITH RECURSIVE reached (user_id, hops, nearest_blocked) USING KEY (user_id) AS (
    SELECT DISTINCT party, 0, party FROM (SELECT unnest([user_id, to_user_id]) AS party FROM {_TRANSFERS})
    WHERE {is_blocked("party")}
    UNION ALL
    SELECT to_user_id, hops + 1, min(nearest_blocked) FROM reached JOIN {_TRANSFERS} USING (user_id)
    WHERE to_user_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY ALL
)
SELECT * FROM reached
"""

DAILY_VOLUME = """
SELECT row_number() OVER (ORDER BY arrival_day) AS batch_no, *,
    (sum(row_count) OVER (ORDER BY arrival_day))::BIGINT AS rows_so_far
FROM (
    SELECT arrival_ts::DATE AS arrival_day, count(*) AS row_count, coalesce(sum(amount), 0) AS total_amount
    FROM payments GROUP BY ALL
)
"""
