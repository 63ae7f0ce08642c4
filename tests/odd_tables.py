"""Small input tables covering edge cases: nulls, duplicates, ties, hot keys and boundary timestamps.

All users, addresses and messages, including the malformed ones, are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from tests.support import timestamp_at, write_tables

_USERS = (
    ["hot"] * 8
    + [f"u{n}" for n in range(10)]
    + ["666", " 666", "late", "", "é", "￥", "😀", None]
)
_URLS = ["https://shop.example/"] * 5 + [
    "https://shop.example/bottle",
    "HTTP://Shop.Example:80/BOT",
    " shop.example?q=Ä",
    "https://Ä.example/a#b",
    "/cart",
    "",
    None,
]
_ITEMS = ["hot"] * 4 + ["a", "b", "c", "A", " a", "", None]
_AMOUNTS = ["20"] * 6 + [
    "7.25",
    "0",
    "-5",
    "0.0001",
    "99.9999",
    "100",
    "1000",
    "99999999999999.9999",
    None,
]
_KINDS = ["add"] * 5 + ["remove"] * 3 + ["ADD", None]
_ACTIONS = ["browse", "browse", "pay", "", 'a "b"\n', None]
_FLAGS = [False] * 4 + [True, None]
_IDS = [1] * 5 + [2, 3, 4, 5, 6, -7, 2**40, None]
_LINES = ["a a b", "a  b  ", " a", "", "   ", None, "A\tb\nc", "é é 😀 x"]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "7",
    '{"userId": "u1", "am',
    "timed out",
    '[{"id": 1}]',
    '{"id": 1} x',
]
_SENSOR_LINES = [
    "1742169600000,t1,speed,12",
    "1,t 2,position,-1.5,20",
    "1,t1,speed,1.",
    "1,,speed,1",
    "1,t1,speed,1,2",
    "1,t1,Speed,1",
    "1,t1,speed,1\n",
    "17421696000000,t1,speed,1",
    "",
    None,
]

# Gaps between rows, in seconds. Many fall exactly on a job's threshold or miss it by a millisecond.
_ARRIVAL_GAPS = [0] * 4 + [
    0.001,
    0.5,
    0.999,
    1,
    1,
    2,
    10,
    10.001,
    60,
    599.999,
    600,
    1800,
    1800.001,
]
_DELAYS = [0] * 4 + [0.0004, 0.0009, 1, 60, 600, 600.000001, -60, -60.000001, 1800]
_MESSAGE_GAPS = [0] * 12 + [0.001, 0.5, 0.5, 1, 1, 2, 10, 60]


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write the edge-case tables to a directory and return its path. Deterministic for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice
    timestamps = _generate_timestamps(
        rng, 250, _ARRIVAL_GAPS * 4 + [86_400, 100_000], timestamp_at(3 * 86_400)
    )

    def generate_history(num_rows: int, *column_values: list) -> list[tuple]:
        return [
            (seq, choice(timestamps), *map(choice, column_values))
            for seq in rng.sample(range(-num_rows, 9 * num_rows), num_rows)
        ]

    amounts = [amount and Decimal(amount) for amount in _AMOUNTS]
    return write_tables(
        data_dir,
        page_views=_generate_page_views(
            rng,
            generate_history(
                900, [7] * 200 + list(range(400)) + [None] * 9, _USERS, _URLS
            ),
        ),
        payments=generate_history(700, _USERS, _USERS, amounts),
        item_transactions=generate_history(500, _USERS, _ITEMS, amounts),
        cart_events=generate_history(400, _USERS, _KINDS),
        user_events=generate_history(400, _IDS, _ACTIONS, _FLAGS),
        text_lines=generate_history(150, _LINES),
        address_updates=generate_history(
            200, _USERS, ["1 Elm Way", "1 Elm Way", "1 elm way", "", None]
        ),
        user_event_store=[
            (1, "kept", False),
            (2, None, None),
            (3, "flagged", True),
            (99, "idle", None),
        ],
        blocked_users=[
            ("u1", None),
            ("u1", timestamps[9]),
            ("u2", timestamps[99]),
            ("late", timestamps[-1]),
            (None, None),
        ]
        * 2,
        item_catalog=[
            ("a", "thing", Decimal("2.50")),
            ("b", None, Decimal(0)),
            ("", "", None),
        ],
        user_labels=[
            (f"u{n}", n % 2 == 0, n % 3 == 0 or None, n > 7) for n in range(10)
        ],
        documents=list(
            enumerate(
                [
                    "To be, or not\r\nto BE: or  not to be",
                    "Été—été 42 x́ ÉTÉ été",
                    "",
                    "one",
                    None,
                ]
            )
        ),
        topic_messages=_generate_topic_messages(rng),
    )


def _generate_timestamps(
    rng: random.Random, count: int, gaps: list[float], start: datetime
) -> list[datetime]:
    timestamps = [start]
    for _ in range(count - 1):
        timestamps.append(timestamps[-1] + timedelta(seconds=rng.choice(gaps)))
    return timestamps


def _generate_page_views(rng: random.Random, base_rows: list[tuple]) -> list[tuple]:
    views = [
        (*row, row[1] - timedelta(seconds=rng.choice(_DELAYS))) for row in base_rows
    ]
    invalid_event_times = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC),
        datetime(2035, 1, 1, tzinfo=UTC),
    ]
    views[:6] = [
        (*view[:3], "u9", view[4], event_time)
        for view, event_time in zip(views, invalid_event_times * 2)
    ]
    burst_times = [
        max(view[1] for view in views) + timedelta(seconds=3 * n) for n in range(25)
    ]
    views += [
        (10**6 + n, ts, 10**12 + n, "crawler", "/cart", ts)
        for n, ts in enumerate(burst_times)
    ]
    return views + views[:40] + [views[50]] * 60


def _generate_topic_messages(rng: random.Random) -> list[tuple]:
    offsets: dict[tuple, int] = {}
    rows = []
    for arrival_time in _generate_timestamps(
        rng, 1200, _MESSAGE_GAPS, datetime(2025, 3, 17, tzinfo=UTC)
    ):
        topic, value = _generate_message(rng, arrival_time)
        topic_partition = topic, rng.choice([0, 0, 0, 1, 5])
        offsets[topic_partition] = offsets.get(topic_partition, 2**33) + rng.choice(
            [1] * 9 + [4]
        )
        rows.append(
            (
                *topic_partition,
                offsets[topic_partition],
                arrival_time,
                rng.choice(_USERS),
                value,
            )
        )
    return rows


def _generate_message(
    rng: random.Random, arrival_time: datetime
) -> tuple[str, str | None]:
    choice = rng.choice
    event_time = (arrival_time - timedelta(seconds=choice(_DELAYS))).astimezone(
        timezone(timedelta(hours=choice([0, 5.5, -5])))
    )
    event_times = [event_time.isoformat(), event_time.isoformat() + "[Some/Region]"] * 8
    event_times += ["2025-02-30T00:00:00Z", "2025-03-17T00:00:00", "just now", None]
    amount = choice([20, 20, 7.25, 0, -5, 0.001, 99.99, 100, 1.5e-7, 1e25, "n/a", None])
    payloads = {
        "page_views": {
            "pageViewId": choice(
                [7] * 30 + list(range(350, 450)) + ["pending", 2**63, None]
            ),
            "userId": choice(_USERS),
            "url": choice([*_URLS, {"nested": 1}]),
            "eventTime": choice(event_times),
        },
        "payment": {"userId": choice(_USERS), "to": choice(_USERS), "amount": amount},
        "transactions": {
            "amount": amount,
            "itemId": choice(_ITEMS),
            "client": {"amount": 1},
        },
        "cart_event": {"userId": choice(_USERS), "kind": choice(_KINDS), "tags": []},
        "user_event": {
            "id": choice(_IDS),
            "data": choice(_ACTIONS),
            "isLast": choice([*_FLAGS, "maybe"]),
        },
    }
    topic = choice([*payloads, "gateway-europe-raw-sensors", "depot-yard-raw-sensors"])
    if topic not in payloads:
        return topic, choice(_SENSOR_LINES)
    return topic, (
        choice(_MALFORMED_PAYLOADS)
        if rng.random() < 0.08
        else json.dumps(payloads[topic], ensure_ascii=choice([True, False]))
    )
