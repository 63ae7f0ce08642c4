"""Exact co-occurrence counts for frequent item pairs in baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillstream.operators.lookup import join_skewed
from tillstream.operators.ranking import top_k_per_group
from tillstream.plans.lineage import materialize

ITEMS_PER_BLOCK = 128


def frequent_pairs(
    basket_items: DataFrame, min_count: int, block_items: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` found in at least ``min_count`` baskets, with their ``pair_count``.

    ``basket_items`` has one row per ``basket`` and ``item``. Pruning avoids a full self-join of very large baskets
    without truncating them. Infrequent items are dropped first. Each item is then excluded from up to
    ``min_count`` - 1 of its largest baskets, if those exceed ``block_items``. A frequent pair still co-occurs in its
    smallest shared basket (prefix filtering; Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007), and the
    excluded baskets are probed only for the resulting candidate pairs.
    """
    frequent_items = (
        basket_items.groupBy("item").count().where(col("count") >= min_count)
    )
    basket_items = join_skewed(basket_items, frequent_items, ["item"], "left_semi")
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > 1)
    )
    basket_items = materialize(join_skewed(basket_items, basket_sizes, ["basket"]))

    large_basket_items = basket_items.where(col("size") > block_items)
    if large_basket_items.isEmpty():
        return _count_pairs(basket_items, block_items).where(
            col("pair_count") >= min_count
        )
    largest_baskets = top_k_per_group(
        large_basket_items, ["item"], [desc("size"), "basket"], min_count - 1, "rank"
    )
    exclusions = largest_baskets.groupBy("item").agg(
        sort_array(collect_list("basket")).alias("aside")
    )
    with_exclusions = join_skewed(
        basket_items, exclusions, ["item"], "left"
    ).withColumn("aside", coalesce("aside", array()))
    candidates = _count_pairs(
        with_exclusions.where(~array_contains("aside", col("basket"))),
        block_items,
        "aside",
    )

    # Probe each item's excluded baskets for the other item, skipping pairs that cannot reach min_count.
    excluded_baskets = array_union("aside_a", "aside_b")
    probe_item = when(
        array_contains("aside_a", col("basket")), col("item_b")
    ).otherwise(col("item_a"))
    return (
        candidates.where(col("pair_count") + size(excluded_baskets) >= min_count)
        .withColumn("basket", explode_outer(excluded_baskets))
        .withColumn("item", probe_item)
        .join(large_basket_items, ["basket", "item"], "left")
        .groupBy("item_a", "item_b")
        .agg((F.max("pair_count") + count("size")).alias("pair_count"))
        .where(col("pair_count") >= min_count)
    )


def _count_pairs(
    basket_items: DataFrame, block_items: int, *extra_cols: str
) -> DataFrame:
    """Count co-occurrences, keeping both items' ``extra_cols``. Large baskets are split into blocks across tasks."""

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        item_cols = [
            col(name).alias(f"{name}_{suffix}") for name in ("item", *extra_cols)
        ]
        return basket_items.select("basket", block.alias("block"), *item_cols)

    num_blocks = ceil(col("size") / block_items)
    left = build_join_side("a", explode(sequence(lit(0), num_blocks - 1)))
    right = build_join_side("b", pmod(xxhash64("item"), num_blocks))
    pairs = (
        left.join(right, ["basket", "block"])
        .where(col("item_a") < col("item_b"))
        .drop("basket", "block")
    )
    return pairs.groupBy(*pairs.columns).agg(count("*").alias("pair_count"))
