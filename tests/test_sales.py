"""Tests for the sales and address business rules using handcrafted rows."""

import json
from decimal import Decimal

import pytest

from tests.support import (
    timestamp_at,
    deliver,
    create_df,
    messages,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs.sales import addresses, top_sellers
from tillstream.streaming.run import await_termination
from tillstream.streaming.sinks import Quarantine, read_parquet_sink


def create_sales_df(spark, *rows):
    numbered_rows = [
        (seq, timestamp_at(second), "ann", item, Decimal(amount))
        for seq, (second, item, amount) in enumerate(rows)
    ]
    return create_df(spark, schemas.ITEM_TRANSACTIONS, numbered_rows)


@pytest.mark.parametrize(
    "amounts",
    [["10", "0", "-10"], ["10", "100.5"], ["100"]],
    ids=["count", "sum", "lone sale"],
)
def test_item_reaching_either_threshold_is_top_seller_in_five_windows(spark, amounts):
    sales_df = create_sales_df(
        spark,
        *[(0.5, "top", amount) for amount in amounts],
        (0, "near", "99.98"),
        (0, "near", "0.01"),
    )
    windows_df = top_sellers.aggregate_window_totals(sales_df).where(
        top_sellers.is_top_seller()
    )
    assert collect_sorted_tuples(windows_df, "item_id", "window_start") == [
        ("top", timestamp_at(second)) for second in range(-4, 1)
    ]


def test_consecutive_windows_merge_into_one_streak(spark):
    sales_df = create_sales_df(
        spark, (0, "a", "100"), (5, "a", "200"), (11, "a", "100")
    )
    streaks_df = top_sellers.top_seller_spells(
        sales_df, create_df(spark, schemas.ITEM_CATALOG, [])
    )
    assert collect_sorted_tuples(streaks_df) == [
        ("a", timestamp_at(-4), timestamp_at(10), 10, 1, 200, "some_description", 10),
        ("a", timestamp_at(7), timestamp_at(16), 5, 1, 100, "some_description", 10),
    ]


def test_top_sellers_are_published_with_catalog_details(spark, source, output, drain):
    payloads = [
        {"itemId": "a", "amount": 7, "userId": []},
        {"itemId": "b", "amount": 6.99},
        {"amount": 7},
    ]
    deliver(source, schemas.TOPIC_MESSAGES, messages("sold", payloads))
    catalog_df = create_df(spark, schemas.ITEM_CATALOG, [("a", "lamp", None)])
    options = {"topic": "sold", "window_seconds": 2, "min_amount": Decimal(7)}
    await_termination(
        top_sellers.start_top_sellers(
            spark, str(source), catalog_df, output, drain, **options
        )
    )
    published = collect_sorted_tuples(
        top_sellers.top_seller_outbox(spark, output).sent.read(), "msg_key", "msg_value"
    )
    details = {"id": "a", "description": "lamp", "discount": 10}
    assert [(key, json.loads(value)) for key, value in published] == [
        ("a", details)
    ] * 2
    assert collect_sorted_tuples(
        Quarantine(spark, output).table.read(), "msg_offset", "reason"
    ) == [(2, "missing_field")]


def test_sums_stay_exact_on_decimal_overflow(spark, source, output, drain):
    min_decimal = "-99999999999999999999.999999999999999999"
    amounts = {
        "huge": ["9e19"] * 2,
        "fits": ["9e19", "9e19", "-9e19", "1e-18"],
        "debt": ["-9e19"] * 2,
    }
    amounts |= {"least": [min_decimal, "0", "0"], "refund": ["-0.25", "0.1", "-0.1"]}
    payloads = [
        f'{{"itemId": "{item}", "amount": {amount}}}'
        for item in amounts
        for amount in amounts[item]
    ]
    source_dir = deliver(source, schemas.TOPIC_MESSAGES, messages("s", payloads))
    catalog_df = create_df(spark, schemas.ITEM_CATALOG, [])
    await_termination(
        top_sellers.start_top_sellers(
            spark, source_dir, catalog_df, output, drain, topic="s", window_seconds=1
        )
    )
    assert dict(
        collect_sorted_tuples(
            top_sellers.top_seller_outbox(spark, output).records(), "id", "total_amount"
        )
    ) == {
        "huge": None,
        "fits": Decimal("90000000000000000000.000000000000000001"),
        "least": Decimal(min_decimal),
        "refund": Decimal("-0.25"),
    }
    ((item, total),) = collect_sorted_tuples(
        read_parquet_sink(spark, f"{output}/oversized_totals"),
        "item_id",
        "oversized_total",
    )
    assert (item, Decimal(total)) == ("huge", Decimal("1.8e20"))


def test_addresses_join_only_sales_in_same_second(spark):
    address_updates = [
        (0, timestamp_at(1), "ann", "1 Elm Way"),
        (1, timestamp_at(1.999), "ann", None),
        (2, timestamp_at(1), "bob", "2 Elm Way"),
    ]
    sales_df = create_sales_df(spark, (0.999, "a", "1"), (1.5, "a", "2"), (2, "a", "3"))
    joined_df = addresses.join_within_batches(
        create_df(spark, schemas.ADDRESS_UPDATES, address_updates), sales_df
    )
    assert collect_sorted_tuples(joined_df) == [
        (0, 1, timestamp_at(1), "ann", "1 Elm Way", 2),
        (1, 1, timestamp_at(1), "ann", None, 2),
    ]


def test_address_history_resumes_from_first_unmerged_day(spark, output):
    streets = ["1 Elm Way", "1 Elm Way", None, None, "1 Elm Way"]
    updates = [
        (day, timestamp_at(86_400 * day), "ann", street)
        for day, street in enumerate(streets)
    ]
    for num_days in (3, 5, 5):
        history_df = addresses.merge_address_history(
            create_df(spark, schemas.ADDRESS_UPDATES, updates[:num_days]), output
        )
    assert collect_sorted_tuples(history_df) == [
        ("ann", 1, "1 Elm Way", timestamp_at(0), timestamp_at(2 * 86_400), False),
        ("ann", 2, None, timestamp_at(2 * 86_400), timestamp_at(4 * 86_400), False),
        ("ann", 3, "1 Elm Way", timestamp_at(4 * 86_400), None, True),
    ]


def test_late_updates_are_rejected_for_merged_day_but_accepted_for_deferred_day(
    spark, output
):
    updates_df = create_df(
        spark,
        schemas.ADDRESS_UPDATES,
        [(n, timestamp_at(43_200 * n), "ann", str(n)) for n in range(4)],
    )
    addresses.merge_address_history(updates_df.where("seq < 3"), f"{output}/hasty")
    with pytest.raises(ValueError, match="2025-03-04 was merged with other rows"):
        addresses.merge_address_history(updates_df, f"{output}/hasty")
    addresses.merge_address_history(
        updates_df.where("seq < 3"), output, complete_before=timestamp_at(86_400).date()
    )
    assert collect_sorted_tuples(
        addresses.merge_address_history(updates_df, output), "street"
    ) == [("0",), ("1",), ("2",), ("3",)]
