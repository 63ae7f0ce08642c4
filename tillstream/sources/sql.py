"""DuckDB SQL fragments for message decoding and time arithmetic, shared by each domain's ``sql`` module."""


def interval_start(column: str, interval_seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned interval containing a timestamp."""
    return f"time_bucket(INTERVAL {interval_seconds} SECOND, {column}, TIMESTAMPTZ '1970-01-01 00:00:00+00')"


def sliding_windows(table: str, window_seconds: int, slide_seconds: int) -> str:
    """Return SQL that emits each row once per sliding window containing its arrival time, with the window bounds."""
    return f"""(
        SELECT *, window_start + INTERVAL {window_seconds} SECOND AS window_end
        FROM (
            SELECT *, {interval_start("arrival_ts", slide_seconds)} - to_seconds(back) AS window_start
            FROM (SELECT *, unnest(range(0, {window_seconds}, {slide_seconds})) AS back FROM {table})
        )
    )"""


def _typed_field_sql(name: str, json_types: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(body, '$.{name}') IN ({json_types}) THEN TRY_CAST(body ->> '{name}' AS {sql_type}) END"


def _string_field(name: str) -> tuple[str, str]:
    return name, _typed_field_sql(name, "'VARCHAR'", "VARCHAR")


def _integer_field(name: str) -> tuple[str, str]:
    return name, _typed_field_sql(name, "'BIGINT', 'UBIGINT'", "BIGINT")


_AMOUNT = "amount", _typed_field_sql(
    "amount", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DECIMAL(38, 18)"
)
_KIND = (
    "kind",
    "CASE WHEN (body ->> 'kind') IN ('add', 'remove') THEN body ->> 'kind' END",
)
_IS_LAST = (
    "isLast",
    f"""if((body ->> 'isLast') IS NULL, false, {_typed_field_sql("isLast", "'BOOLEAN'", "BOOLEAN")})""",
)
_EVENT_TIME = (
    "eventTime",
    r"""TRY_CAST(regexp_extract(body ->> 'eventTime',
        '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))(\[.*\])?$', 1) AS TIMESTAMPTZ)""",
)

JSON_OBJECTS = """(
    SELECT *, CASE WHEN json_valid(msg_value) THEN
        CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS body
    FROM topic_messages
)"""


def _build_decode_sql(
    topic: str, required_fields: str, **columns: tuple[str, str]
) -> str:
    select_list = ", ".join(
        f"{expr} AS {column}" for column, (_, expr) in columns.items()
    )
    has_missing_field = " OR ".join(
        f"(body ->> '{name}') IS NULL" for name in required_fields.split()
    )
    has_bad_value = " OR ".join(
        f"((body ->> '{name}') IS NOT NULL AND {column} IS NULL)"
        for column, (name, _) in columns.items()
    )
    return f"""(
        SELECT *, CASE WHEN coalesce(msg_value, '') = '' THEN 'empty' WHEN body IS NULL THEN 'not_object'
            WHEN {has_missing_field} THEN 'missing_field' WHEN {has_bad_value} THEN 'bad_value' END AS reason
        FROM (SELECT *, [partition_id, msg_offset] AS seq, {select_list} FROM {JSON_OBJECTS} WHERE topic = '{topic}')
    )"""


DECODED_PAGE_VIEWS = _build_decode_sql(
    "page_views",
    "pageViewId userId url eventTime",
    page_view_id=_integer_field("pageViewId"),
    user_id=_string_field("userId"),
    url=_string_field("url"),
    event_time=_EVENT_TIME,
)
DECODED_PAYMENTS = _build_decode_sql(
    "payment",
    "amount",
    user_id=_string_field("userId"),
    to_user_id=_string_field("to"),
    amount=_AMOUNT,
)
DECODED_SALES = _build_decode_sql(
    "transactions",
    "itemId amount",
    user_id=_string_field("userId"),
    item_id=_string_field("itemId"),
    amount=_AMOUNT,
)
DECODED_CART_EVENTS = _build_decode_sql(
    "cart_event", "userId kind", user_id=_string_field("userId"), kind=_KIND
)
DECODED_USER_EVENTS = _build_decode_sql(
    "user_event",
    "id",
    id=_integer_field("id"),
    data=_string_field("data"),
    is_last=_IS_LAST,
)
