"""DuckDB SQL equivalents of the sales queries. Assumes the session time zone is UTC."""

from tillstream.jobs.payments.sql import is_blocked
from tillstream.sources.sql import DECODED_SALES, sliding_windows

_VALID_SALES = """(
    SELECT *, arrival_ts::DATE AS arrival_day FROM item_transactions WHERE item_id IS NOT NULL AND amount IS NOT NULL
)"""
_TOTALS = "count(*) AS txn_count, sum(amount) AS total_amount"
_IS_TOP_SELLER = "txn_count >= 3 OR total_amount >= 100"
_DETAILS = "coalesce(description, 'some_description') AS description, coalesce(discount, 10.00) AS discount"


def _window_totals_sql(sales_relation: str) -> str:
    return f"SELECT window_start, window_end, item_id, {_TOTALS} FROM {sliding_windows(sales_relation, 5, 1)} GROUP BY ALL"


PUBLISHED_TOP_SELLERS = f"""
SELECT window_start, window_end, item_id AS id, txn_count, total_amount, {_DETAILS}
FROM ({_window_totals_sql(f"(SELECT * FROM {DECODED_SALES} WHERE reason IS NULL)")}) LEFT JOIN item_catalog USING (item_id)
WHERE {_IS_TOP_SELLER}
"""

ITEM_TOTALS = f"SELECT item_id, {_TOTALS} FROM {_VALID_SALES} GROUP BY item_id"

WINDOW_TOTALS = _window_totals_sql(_VALID_SALES)

TOP_SELLER_WINDOWS = f"SELECT * FROM ({WINDOW_TOTALS}) WHERE {_IS_TOP_SELLER}"

SALES_WITH_DETAILS = f"SELECT sale.*, {_DETAILS} FROM item_transactions sale LEFT JOIN item_catalog USING (item_id)"

TOP_SELLER_STREAKS = f"""
WITH marked AS (
    SELECT *, lag(window_start) OVER (PARTITION BY item_id ORDER BY window_start)
        IS DISTINCT FROM window_start - INTERVAL 1 SECOND AS opens
    FROM ({TOP_SELLER_WINDOWS})
),
spells AS (
    SELECT item_id, min(window_start) AS spell_start, max(window_end) AS spell_end, count(*) AS window_count,
        max(txn_count) AS peak_count, max(total_amount) AS peak_amount
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY item_id ORDER BY window_start) AS spell FROM marked)
    GROUP BY item_id, spell
)
SELECT spells.*, {_DETAILS} FROM spells LEFT JOIN item_catalog USING (item_id)
"""

SALES_TOTALS = f"""
SELECT CASE WHEN item_id IS NULL AND arrival_day IS NULL THEN 'all' WHEN item_id IS NULL THEN 'day'
        WHEN arrival_day IS NULL THEN 'item' ELSE 'item_day' END AS grain,
    item_id, arrival_day, {_TOTALS}, count(DISTINCT user_id) AS buyer_count
FROM {_VALID_SALES} GROUP BY CUBE (item_id, arrival_day) HAVING count(*) > 0
"""

TOP_ITEMS_PER_DAY = f"""
SELECT arrival_day,
    (row_number() OVER (PARTITION BY arrival_day ORDER BY total_amount DESC, txn_count DESC, item_id))::INT
        AS item_rank,
    item_id, txn_count, total_amount, {_DETAILS}
FROM (SELECT arrival_day, item_id, {_TOTALS} FROM {_VALID_SALES} WHERE NOT {is_blocked("user_id")} GROUP BY ALL)
LEFT JOIN item_catalog USING (item_id)
QUALIFY item_rank <= 10
"""

ITEMS_BOUGHT_TOGETHER = f"""
WITH members AS (
    SELECT DISTINCT user_id, date_trunc('hour', arrival_ts) AS hour_start, item_id
    FROM {_VALID_SALES} WHERE amount > 0 AND user_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets FROM members)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_count, a.baskets AS count_a, b.baskets AS count_b,
    count(*) * (SELECT count(DISTINCT (user_id, hour_start)) FROM members) / (count_a * count_b) AS lift
FROM counted a JOIN counted b USING (user_id, hour_start) WHERE a.item_id < b.item_id
GROUP BY item_a, item_b, count_a, count_b HAVING pair_count >= 3
"""

ADDRESS_SALES_BATCH_JOIN = """
SELECT address.seq AS address_seq, sale.seq AS txn_seq, date_trunc('second', sale.arrival_ts) AS batch_ts,
    sale.user_id, street, amount
FROM address_updates address JOIN item_transactions sale ON address.user_id = sale.user_id
    AND date_trunc('second', address.arrival_ts) = date_trunc('second', sale.arrival_ts)
"""

ADDRESSES_AT_SALE = """
SELECT sale.seq, sale.user_id, amount, address.seq AS address_seq, address.arrival_ts AS address_ts, street
FROM item_transactions sale
ASOF LEFT JOIN (SELECT DISTINCT ON (user_id, arrival_ts) * FROM address_updates ORDER BY seq DESC) address
    ON address.user_id = sale.user_id AND address.arrival_ts <= sale.arrival_ts
"""

ADDRESS_HISTORY = """
WITH changes AS (
    SELECT * FROM address_updates WHERE user_id IS NOT NULL
    WINDOW stated AS (PARTITION BY user_id ORDER BY arrival_ts, seq)
    QUALIFY row_number() OVER stated = 1 OR street IS DISTINCT FROM lag(street) OVER stated
)
SELECT user_id, row_number() OVER stated AS version_no, street, arrival_ts AS valid_from,
    lead(arrival_ts) OVER stated AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW stated AS (PARTITION BY user_id ORDER BY arrival_ts, seq)
"""
