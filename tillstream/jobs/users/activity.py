"""User activity reports across page views, carts, sales and payments."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from tillstream.functions.sketches import hll_sketch
from tillstream.functions.time import arrival_day
from tillstream.jobs.carts.abandoned import is_add
from tillstream.jobs.pageviews.cleaning import drop_bots, is_bot
from tillstream.jobs.payments.screening import flag_blocked, is_positive
from tillstream.jobs.sales.reports import filter_purchases
from tillstream.operators.lookup import join_skewed
from tillstream.schemas import MONEY_TOTAL_TYPE
from tillstream.sources.stored import KeyedTable

_DAILY_SKETCHES_SCHEMA = "arrival_day date, users binary"


def union_activity(*tables: DataFrame) -> DataFrame:
    """Union the rows with a non-null ``user_id`` from all tables, so one aggregation can replace several joins."""
    activity = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return activity.where(col("user_id").isNotNull())


def user_profiles(
    views: DataFrame,
    carts: DataFrame,
    sales: DataFrame,
    payments: DataFrame,
    blocked_users: DataFrame,
) -> DataFrame:
    """Build one profile per active user, with view, cart, sale and payment totals and first and last seen times."""
    common_cols = ["user_id", "arrival_ts"]
    activity = union_activity(
        views.select(
            *common_cols, when(~is_bot(), col("page_view_id")).alias("viewed")
        ),
        carts.select(*common_cols, is_add().alias("is_add")),
        sales.select(
            *common_cols, lit(True).alias("is_sale"), col("amount").alias("spent")
        ),
        payments.select(*common_cols, when(is_positive(), col("amount")).alias("paid")),
    )
    profiles = activity.groupBy("user_id").agg(
        count_distinct("viewed").alias("view_count"),
        count_if("is_add").alias("add_count"),
        count("is_sale").alias("txn_count"),
        _sum_amount("spent").alias("txn_amount"),
        count("paid").alias("payment_count"),
        _sum_amount("paid").alias("payment_amount"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
    )
    return flag_blocked(profiles, blocked_users, "user_id", "blocked")


def conversion_funnel(
    views: DataFrame, carts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Count the users per day who viewed a page, then added to their cart, and then made a purchase."""
    join_keys = ["user_id", "arrival_day"]
    user_views = drop_bots(views).where(col("user_id").isNotNull())
    first_views = user_views.groupBy("user_id", arrival_day()).agg(
        F.min("arrival_ts").alias("first_view")
    )
    first_adds = (
        join_skewed(
            carts.where(is_add()).select("user_id", "arrival_ts", arrival_day()),
            first_views,
            join_keys,
        )
        .where(col("arrival_ts") >= col("first_view"))
        .groupBy(*join_keys)
        .agg(F.min("arrival_ts").alias("first_add"))
    )
    last_purchases = (
        filter_purchases(sales)
        .groupBy("user_id", arrival_day())
        .agg(F.max("arrival_ts").alias("last_sale"))
    )
    return (
        first_views.join(first_adds, join_keys, "left")
        .join(last_purchases, join_keys, "left")
        .groupBy("arrival_day")
        .agg(
            count("first_view").alias("viewed_users"),
            count("first_add").alias("added_users"),
            count_if(col("last_sale") >= col("first_add")).alias("bought_users"),
        )
    )


def rolling_active_users(
    views: DataFrame,
    carts: DataFrame,
    sales: DataFrame,
    payments: DataFrame,
    output: str,
    days: int = 7,
) -> DataFrame:
    """Upsert an HLL sketch of each input day's users, and estimate active users for all stored days.

    Inputs must cover complete days: a new sketch overwrites that day's row in ``daily_sketches``. Other days are kept.
    """
    sketches = KeyedTable(
        views.sparkSession,
        f"{output}/daily_sketches",
        _DAILY_SKETCHES_SCHEMA,
        ["arrival_day"],
    )
    activity = union_activity(
        *[
            table.select("user_id", arrival_day())
            for table in (views, carts, sales, payments)
        ]
    )
    sketches.upsert(
        activity.groupBy("arrival_day").agg(hll_sketch("user_id").alias("users"))
    )
    return estimate_active_users(sketches.read(), days)


def estimate_active_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate active users from daily sketches, per day and over a trailing window of ``days`` ending on that day."""
    window_end_day = explode(sequence("day", date_add("day", days - 1))).alias(
        "arrival_day"
    )
    daily_estimate = when(
        col("day") == col("arrival_day"), hll_sketch_estimate("users")
    )
    return (
        sketches.withColumnRenamed("arrival_day", "day")
        .select("*", window_end_day)
        .groupBy("arrival_day")
        .agg(
            F.max(daily_estimate).alias("daily_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .where(col("daily_users").isNotNull())
    )


def _sum_amount(amount_col: str) -> Column:
    return coalesce(F.sum(amount_col), lit(0)).cast(MONEY_TOTAL_TYPE)
