"""Entry points that run the sales jobs and their individual steps on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.sales import addresses, heavy_items, reports, top_sellers
from tillstream.jobs.sales.catalog import with_item_details
from tillstream.runtime import work_folder
from tillstream.sources.messages import SALE_TOPIC
from tillstream.sources.tables import read_table, table_path
from tillstream.streaming.replay import replay_tables, replay_topics, stream_in_place
from tillstream.streaming.sinks import parquet_sink, read_parquet_sink


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_transactions")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_catalog")


def _read_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "address_updates")


def top_seller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sales topic through the top-seller job and return the published records."""
    replay = replay_topics(spark, data_dir, SALE_TOPIC)
    catalog_path = table_path(data_dir, "item_catalog")
    source = replay.source("topic_messages")
    replay.play(
        lambda run: top_sellers.start_top_sellers(
            spark, source, catalog_path, replay.output, run
        )
    )
    return top_sellers.top_seller_outbox(spark, replay.output).records()


def count_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and revenue per item over all historical sales."""
    return top_sellers.aggregate_item_totals(_read_sales(spark, data_dir))


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical sales per item over five-second sliding windows."""
    return top_sellers.aggregate_window_totals(_read_sales(spark, data_dir)).drop(
        "oversized_total"
    )


def threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical windows in which an item met a top-seller threshold."""
    totals = top_sellers.aggregate_window_totals(_read_sales(spark, data_dir))
    return totals.where(top_sellers.is_top_seller()).drop("oversized_total")


def item_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each historical sale with its item's description and discount."""
    return with_item_details(
        _read_sales(spark, data_dir), _read_catalog(spark, data_dir)
    )


def top_seller_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks of consecutive top-seller windows in historical sales."""
    return top_sellers.top_seller_spells(
        _read_sales(spark, data_dir), _read_catalog(spark, data_dir)
    )


def approx_heavy_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream historical sales through the heavy-hitters job to find items with at least 1% of a day's sales."""
    output = stream_in_place(
        spark, data_dir, "item_transactions", heavy_items.start_heavy_items
    )
    return heavy_items.read_heavy_items(spark, output)


def item_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals by item and day, by item, by day and overall."""
    return reports.sales_totals(_read_sales(spark, data_dir))


def top_items_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by revenue for each day."""
    blocked_users = read_table(spark, data_dir, "blocked_users")
    return reports.top_items_per_day(
        _read_sales(spark, data_dir), blocked_users, _read_catalog(spark, data_dir)
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in at least three baskets."""
    return reports.items_bought_together(_read_sales(spark, data_dir))


def address_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay address updates and sales as two streams through the join."""
    replay = replay_tables(spark, data_dir, "address_updates", "item_transactions")
    sources = replay.source("address_updates"), replay.source("item_transactions")
    replay.play(
        lambda run: addresses.start_address_join(
            spark, *sources, parquet_sink(replay.output), run
        )
    )
    return read_parquet_sink(spark, replay.output)


def stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batch equivalent of the streaming address join from the stored tables."""
    return addresses.join_within_batches(
        _read_addresses(spark, data_dir), _read_sales(spark, data_dir)
    )


def transaction_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical sale to the buyer's address as of the sale time."""
    return addresses.addresses_at_sale(
        _read_sales(spark, data_dir), _read_addresses(spark, data_dir)
    )


def address_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty address history table from all stored updates in weekly increments."""
    output = work_folder(spark, "addresses")
    return addresses.merge_address_history(
        _read_addresses(spark, data_dir), output, days_per_increment=7
    )
