"""Run the cart jobs and their individual steps on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillstream.jobs.carts import abandoned, streams
from tillstream.operators.intervals import with_batch_ts
from tillstream.sources.messages import CART_TOPIC
from tillstream.sources.tables import read_table
from tillstream.streaming.replay import replay_tables, replay_topics
from tillstream.streaming.run import BATCH_SECONDS


def abandoned_cart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the cart topic through the abandoned-cart job and return the published records."""
    replay = replay_topics(spark, data_dir, CART_TOPIC)
    replay.play(
        lambda run: abandoned.start_abandoned_carts(
            spark, replay.source("topic_messages"), replay.output, run
        )
    )
    return abandoned.notification_outbox(spark, replay.output).records()


def expand_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute notifications from historical cart events, one per qualifying add."""
    events = with_batch_ts(read_table(spark, data_dir, "cart_events"), BATCH_SECONDS)
    return abandoned.build_notifications(events).select("seq", "batch_ts", "id")


def all_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each historical (user, batch) group that contains only adds."""
    return (
        expand_groups(spark, data_dir)
        .groupBy("batch_ts", "id")
        .agg(count("*").alias("add_count"))
    )


def abandoned_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical notifications and flag those followed by a purchase within a day."""
    events = read_table(spark, data_dir, "cart_events")
    sales = read_table(spark, data_dir, "item_transactions")
    return abandoned.notification_outcomes(events, sales)


def cart_timeout_reminders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay cart events and sales through the reminder job and return the published records."""
    replay = replay_tables(spark, data_dir, "cart_events", "item_transactions")
    sources = replay.source("cart_events"), replay.source("item_transactions")
    replay.play(
        lambda run: streams.start_cart_reminders(spark, *sources, replay.output, run)
    )
    return streams.reminder_outbox(spark, replay.output).records()


def open_cart_sizes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay cart events through the cart size job and return the resulting table."""
    replay = replay_tables(spark, data_dir, "cart_events")
    replay.play(
        lambda run: streams.start_cart_sizes(
            spark, replay.source("cart_events"), replay.output, run
        )
    )
    return streams.cart_sizes_table(spark, replay.output).read()
