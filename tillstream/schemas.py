"""Schemas of the input tables.

Stream history tables start with ``seq`` and ``arrival_ts``. Arrival order is (``arrival_ts``, ``seq``) for records
and (``arrival_ts``, ``partition_id``, ``msg_offset``) for raw messages.
"""

ARRIVAL_ORDER = ("arrival_ts", "seq")

TOPIC_MESSAGES = "topic string, partition_id bigint, msg_offset bigint, arrival_ts timestamp, msg_key string, msg_value string"

_ARRIVAL = "seq bigint, arrival_ts timestamp"
PAGE_VIEWS = (
    f"{_ARRIVAL}, page_view_id bigint, user_id string, url string, event_time timestamp"
)
PAYMENTS = f"{_ARRIVAL}, user_id string, to_user_id string, amount decimal(18,4)"
ITEM_TRANSACTIONS = f"{_ARRIVAL}, user_id string, item_id string, amount decimal(18,4)"
CART_EVENTS = f"{_ARRIVAL}, user_id string, kind string"
USER_EVENTS = f"{_ARRIVAL}, id bigint, data string, is_last boolean"
TEXT_LINES = f"{_ARRIVAL}, line string"
ADDRESS_UPDATES = f"{_ARRIVAL}, user_id string, street string"

USER_EVENT_STORE = "id bigint, data string, is_last boolean"
BLOCKED_USERS = "user_id string, listed_at timestamp"
ITEM_CATALOG = "item_id string, description string, discount decimal(5,2)"
USER_LABELS = "user_id string, is_bot boolean, is_fraud boolean, held_out boolean"
DOCUMENTS = "doc_id bigint, text string"

TABLES = {
    "topic_messages": TOPIC_MESSAGES,
    "page_views": PAGE_VIEWS,
    "payments": PAYMENTS,
    "item_transactions": ITEM_TRANSACTIONS,
    "cart_events": CART_EVENTS,
    "user_events": USER_EVENTS,
    "text_lines": TEXT_LINES,
    "address_updates": ADDRESS_UPDATES,
    "user_event_store": USER_EVENT_STORE,
    "blocked_users": BLOCKED_USERS,
    "item_catalog": ITEM_CATALOG,
    "user_labels": USER_LABELS,
    "documents": DOCUMENTS,
}

MONEY_TOTAL_TYPE = "decimal(38,4)"
