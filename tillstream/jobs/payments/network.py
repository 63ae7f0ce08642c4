"""Payment graph analysis: cycles, connected components, and distance from blocked users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
)

from tillstream.functions.time import arrival_day
from tillstream.jobs.payments.screening import (
    filter_accepted_payments,
    build_blocklist,
    flag_blocked,
    is_positive,
)
from tillstream.operators import graph
from tillstream.operators.lookup import join_skewed
from tillstream.schemas import MONEY_TOTAL_TYPE


def payment_rings(payments: DataFrame, blocked_users: DataFrame) -> DataFrame:
    """Find three-user cycles in each day's accepted payments.

    ``ring_amount`` is the flow through the full cycle: the minimum of the three edge totals.
    """
    edges = (
        _build_transfer_edges(filter_accepted_payments(payments, blocked_users))
        .groupBy(arrival_day(), "src", "dst")
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    first, second, third = (col("legs")[index] for index in range(3))
    return graph.find_three_cycles(edges, within="arrival_day").select(
        "arrival_day",
        first["src"].alias("user_a"),
        second["src"].alias("user_b"),
        third["src"].alias("user_c"),
        (first["payments"] + second["payments"] + third["payments"]).alias(
            "payment_count"
        ),
        least(first["amount"], second["amount"], third["amount"])
        .cast(MONEY_TOTAL_TYPE)
        .alias("ring_amount"),
    )


def payment_groups(payments: DataFrame, blocked_users: DataFrame) -> DataFrame:
    """Group users into connected components of reciprocal payments, and count each group's blocked members."""
    is_low_to_high = col("src") < col("dst")
    reciprocal_edges = (
        _build_transfer_edges(payments)
        .groupBy(least("src", "dst").alias("low"), greatest("src", "dst").alias("high"))
        .agg((bool_or(is_low_to_high) & bool_or(~is_low_to_high)).alias("both_ways"))
        .where("both_ways")
        .select(col("low").alias("src"), col("high").alias("dst"))
    )
    members = graph.connected_components(reciprocal_edges).toDF("user_id", "group_id")
    group_stats = (
        flag_blocked(members, blocked_users, "user_id", "blocked")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"), count_if("blocked").alias("blocked_members")
        )
    )
    return join_skewed(members, group_stats, ["group_id"]).select(
        "user_id", "group_id", "group_size", "blocked_members"
    )


def distance_from_blocked(payments: DataFrame, blocked_users: DataFrame) -> DataFrame:
    """Return the hop count and nearest blocked user for each user reachable by payments from a blocked user."""
    edges = _build_transfer_edges(payments)
    parties = edges.select(explode(array("src", "dst")).alias("user_id")).distinct()
    sources = parties.join(build_blocklist(blocked_users), "user_id", "left_semi").toDF(
        "node"
    )
    return graph.find_nearest_sources(edges, sources).toDF(
        "user_id", "hops", "nearest_blocked"
    )


def _build_transfer_edges(payments: DataFrame) -> DataFrame:
    """Convert positive payments to directed edges, excluding self-payments and null users."""
    transfers = payments.where(is_positive() & (col("user_id") != col("to_user_id")))
    return transfers.withColumnsRenamed({"user_id": "src", "to_user_id": "dst"})
