"""Batch reports over historical sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    struct,
)

from tillstream.functions.time import HOUR, arrival_day, interval_start
from tillstream.jobs.payments.screening import drop_blocked
from tillstream.jobs.sales.catalog import with_item_details
from tillstream.jobs.sales.top_sellers import filter_valid_sales, aggregate_item_totals
from tillstream.operators.lookup import join_skewed
from tillstream.operators.pairs import frequent_pairs
from tillstream.operators.ranking import top_k_per_group
from tillstream.plans.lineage import materialize
from tillstream.schemas import MONEY_TOTAL_TYPE

# Indexed by grouping_id() over (item_id, arrival_day).
_GRAINS = ["item_day", "item", "day", "all"]


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Keep sales with a positive amount and a non-null ``user_id``."""
    return sales.where((col("amount") > 0) & col("user_id").isNotNull())


def sales_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales count, exact revenue and distinct buyers by item and day, by item, by day and overall."""
    return (
        filter_valid_sales(sales)
        .select("*", arrival_day())
        .cube("item_id", "arrival_day")
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            count("*").alias("txn_count"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            count_distinct("user_id").alias("buyer_count"),
        )
        .select(
            "grain",
            "item_id",
            "arrival_day",
            "txn_count",
            "total_amount",
            "buyer_count",
        )
    )


def top_items_per_day(
    sales: DataFrame, blocked_users: DataFrame, catalog: DataFrame, top: int = 10
) -> DataFrame:
    """Return each day's top items by revenue with their catalog details, excluding sales to blocked buyers."""
    totals = aggregate_item_totals(
        drop_blocked(sales, blocked_users, ["user_id"]), arrival_day()
    )
    order_by = [desc("total_amount"), desc("txn_count"), "item_id"]
    ranked = top_k_per_group(
        totals, ["arrival_day"], order_by, top, "item_rank"
    ).select(
        "arrival_day",
        "item_rank",
        "item_id",
        "txn_count",
        col("total_amount").cast(MONEY_TOTAL_TYPE),
    )
    return with_item_details(ranked, catalog)


def items_bought_together(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find item pairs that co-occur in baskets, where a basket is one user's purchases in one hour.

    ``lift`` is the ratio of observed co-occurrences to those expected if the items were independent.
    """
    basket_key = struct(
        "user_id", interval_start("arrival_ts", HOUR).alias("hour")
    ).alias("basket")
    purchases = filter_purchases(sales).where(col("item_id").isNotNull())
    basket_items = materialize(
        purchases.select(basket_key, col("item_id").alias("item")).distinct()
    )
    baskets_per_item = basket_items.groupBy("item").count()
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    lift = col("pair_count") / col("count_a") * total_baskets / col("count_b")
    pairs = frequent_pairs(basket_items, min_baskets)
    pairs = join_skewed(pairs, baskets_per_item.toDF("item_a", "count_a"), ["item_a"])
    pairs = join_skewed(pairs, baskets_per_item.toDF("item_b", "count_b"), ["item_b"])
    return pairs.select(
        "item_a", "item_b", "pair_count", "count_a", "count_b", lift.alias("lift")
    )
