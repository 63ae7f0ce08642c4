"""Entry points that run the page-view jobs and their individual steps on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.time import utc_midnight
from tillstream.jobs.pageviews import (
    archive,
    audits,
    cleaning,
    journeys,
    ledger,
    streams,
    traffic,
)
from tillstream.jobs.pageviews.cleaning import VIEW_FIELDS
from tillstream.jobs.pageviews.cleaning_stream import (
    read_cleaned_views,
    start_page_view_cleaning,
)
from tillstream.runtime import work_folder
from tillstream.sources.avro import read_avro, write_avro
from tillstream.sources.messages import PAGE_VIEW, PAGE_VIEW_TOPIC, with_parsed_fields
from tillstream.sources.tables import read_table
from tillstream.streaming.replay import replay_tables, replay_topics
from tillstream.streaming.sinks import parquet_sink, read_parquet_sink

SUMMARY_CUTOFF = date(2025, 3, 10)

_SORTED_VIEW_COLUMNS = (
    "seq",
    "batch_ts",
    "sort_position",
    "page_view_id",
    "event_time",
)


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def page_view_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the page-view topic through the cleaning job and read back its Avro output."""
    replay = replay_topics(spark, data_dir, PAGE_VIEW_TOPIC)
    replay.play(
        lambda run: start_page_view_cleaning(
            spark, replay.source("topic_messages"), replay.output, run
        )
    )
    return read_cleaned_views(spark, replay.output)


def page_view_cleaning_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the page-view topic through the cleaning job, bootstrapping its seen ids and counters from history."""
    replay = replay_topics(spark, data_dir, PAGE_VIEW_TOPIC)
    source = replay.source("topic_messages")
    history = _read_views(spark, data_dir)
    sink_path = f"{replay.output}/counted"
    replay.play(
        lambda run: start_page_view_cleaning(
            spark,
            source,
            replay.output,
            run,
            history=history,
            sink=parquet_sink(sink_path),
        )
    )
    return read_parquet_sink(spark, sink_path)


def page_view_cleaning_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and count all stored views, and return the backfilled table."""
    return cleaning.backfill_page_views(
        _read_views(spark, data_dir), work_folder(spark, "backfill")
    )


def strict_order_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and count all stored views with the per-user order check enabled."""
    return cleaning.clean_and_count(
        _read_views(spark, data_dir), strict_order=True
    ).select(*VIEW_FIELDS, "views_counter")


def bot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw views that pass the bot filter."""
    return cleaning.drop_bots(_read_views(spark, data_dir))


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete view of each id, including bot views."""
    return cleaning.first_views(
        cleaning.get_complete_views(_read_views(spark, data_dir))
    ).select("seq", *VIEW_FIELDS)


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of complete views per URL, without deduplicating by id or dropping bots."""
    views = cleaning.get_complete_views(_read_views(spark, data_dir))
    return cleaning.with_views_counter(views.distinct(), guide=views).select(
        "seq", "url", "views_counter"
    )


def drop_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored views that pass the per-user order check, applied in arrival order."""
    return cleaning.drop_out_of_order(_read_views(spark, data_dir)).select(
        "seq", *VIEW_FIELDS
    )


def drop_out_of_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored views through the streaming order check."""
    replay = replay_tables(spark, data_dir, "page_views")
    replay.play(
        lambda run: streams.start_order_check(
            spark, replay.source("page_views"), replay.output, run
        )
    )
    return (
        streams.filtered_views_table(spark, replay.output)
        .read()
        .select("seq", *VIEW_FIELDS)
    )


def event_time_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort stored views by event time within each batch."""
    return cleaning.sort_by_event_time(
        _read_views(spark, data_dir).drop("user_id", "url")
    ).select(*_SORTED_VIEW_COLUMNS)


def per_batch_sort_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored views through the job that sorts each batch by event time."""
    replay = replay_tables(spark, data_dir, "page_views")
    sink = parquet_sink(replay.output)
    replay.play(
        lambda run: streams.start_event_time_sort(
            spark, replay.source("page_views"), sink, run
        )
    )
    return read_parquet_sink(spark, replay.output).select(*_SORTED_VIEW_COLUMNS)


def expiring_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored views through streaming deduplication with a ten-minute state TTL."""
    replay = replay_tables(spark, data_dir, "page_views")
    replay.play(
        lambda run: streams.start_expiring_dedup(
            spark, replay.source("page_views"), replay.output, run
        )
    )
    return streams.filtered_views_table(spark, replay.output).read()


def event_time_url_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored views through the job that counts them per URL in five-minute event-time windows."""
    replay = replay_tables(spark, data_dir, "page_views")
    replay.play(
        lambda run: streams.start_event_time_url_counts(
            spark, replay.source("page_views"), replay.output, run
        )
    )
    return streams.url_counts_table(spark, replay.output).read()


def url_counter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored views into an empty URL counter table in weekly increments."""
    return ledger.merge_url_counters(
        _read_views(spark, data_dir),
        work_folder(spark, "counters"),
        days_per_increment=7,
    )


def approx_seen_id_filter(
    spark: SparkSession, data_dir: str, cutoff: date = SUMMARY_CUTOFF
) -> DataFrame:
    """Build a Bloom filter of the ids that arrived before the cutoff, and check later arrivals against it."""
    views = _read_views(spark, data_dir)
    filter_path = work_folder(spark, "seen-ids")
    ledger.summarize_seen_ids(
        views.where(col("arrival_ts") < utc_midnight(cutoff)), filter_path
    )
    return ledger.check_seen_ids(
        views.where(col("arrival_ts") >= utc_midnight(cutoff)), filter_path
    )


def avro_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean, counted views as Avro records and read them back."""
    folder = work_folder(spark, "avro")
    records = archive.as_avro_records(
        cleaning.clean_and_count(_read_views(spark, data_dir))
    )
    write_avro(records, folder, archive.COUNTED_VIEW_AVRO_SCHEMA)
    return read_avro(spark, [folder], archive.COUNTED_VIEW_AVRO_SCHEMA)


def page_view_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish stored views and decode the published messages as a consumer would."""
    messages = archive.republish_page_views(
        _read_views(spark, data_dir), work_folder(spark, "republish")
    )
    return with_parsed_fields(messages, {PAGE_VIEW_TOPIC: PAGE_VIEW}).drop("reason")


def page_view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hour's deliveries by cleaning outcome."""
    return audits.reconcile_deliveries(_read_views(spark, data_dir))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids and whether their records conflict."""
    return audits.repeated_ids(_read_views(spark, data_dir))


def out_of_order_view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's in-order, tied and out-of-order views."""
    return audits.disorder_per_user(_read_views(spark, data_dir))


def bot_share_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of bot traffic per day and host."""
    return audits.bot_share_by_host(_read_views(spark, data_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per hour."""
    return audits.arrival_delay_quantiles(_read_views(spark, data_dir))


def top_urls_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per hour."""
    return traffic.top_urls_per_hour(_read_views(spark, data_dir))


def trending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with at least three times as many views as in the same hour of the previous day."""
    return traffic.trending_urls(_read_views(spark, data_dir))


def high_rate_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with twenty or more clean views within a minute."""
    return traffic.high_rate_visitors(_read_views(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for daily visitor cohorts."""
    return traffic.visitor_retention(_read_views(spark, data_dir))


def approx_url_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per day and page."""
    return traffic.estimate_url_visitors(_read_views(spark, data_dir))


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with its entry and exit page."""
    return journeys.page_visits(_read_views(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities."""
    return journeys.page_transitions(_read_views(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over the page transition graph."""
    return journeys.page_importance(_read_views(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to the last page its buyer viewed in the preceding 30 minutes."""
    return journeys.attribute_purchases(
        _read_views(spark, data_dir), read_table(spark, data_dir, "item_transactions")
    )
