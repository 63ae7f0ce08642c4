"""Streaming jobs over typed page views: out-of-order filtering, deduplication with a TTL, and event-time counts."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    timestamp_micros,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.time import MINUTE, interval_start, plus_seconds
from tillstream.jobs.pageviews import cleaning
from tillstream.operators.spacing import throttle_per_key
from tillstream.plans.lineage import Iterations
from tillstream.sources.stored import AppendTable, KeyedTable
from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.per_batch import start_per_batch
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, Sink, StreamRun

_LAST_EVENT_TIME_SCHEMA = "user_id string, event_time timestamp"
_DEDUP_STATE_SCHEMA = "page_view_id bigint, arrival_ts timestamp"
# Offset in seconds, large enough to shift timestamps from year 1 past the initial watermark (1970).
_EPOCH_OFFSET = 10**11


def filtered_views_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the output table of a page-view filtering job."""
    return AppendTable(spark, f"{output}/views", schemas.PAGE_VIEWS)


def url_counts_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of view counts per URL and event-time window."""
    return AppendTable(
        spark,
        f"{output}/url_counts",
        "window_start timestamp, url string, view_count bigint",
    )


def off_time_views_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of views excluded from the counts, with ``timing`` set to 'late', 'early' or 'delayed'."""
    return AppendTable(
        spark, f"{output}/off_time_views", f"{schemas.PAGE_VIEWS}, timing string"
    )


def start_event_time_sort(
    spark: SparkSession,
    source: str,
    sink: Sink,
    run: StreamRun,
    *,
    batch_seconds: int = BATCH_SECONDS,
) -> StreamingQuery:
    """Sort each batch of page views by event time and write it to the sink."""
    views = run.read_records(spark, source, schemas.PAGE_VIEWS)
    return start_per_batch(views, cleaning.sort_by_event_time, sink, run, batch_seconds)


def start_order_check(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    batch_seconds: int = BATCH_SECONDS,
) -> StreamingQuery:
    """Drop out-of-order page views so that each user's event times are strictly increasing.

    State holds one timestamp per user and never expires. A watermark can't do this because it is global, not per user.
    """
    state_table = KeyedTable(
        spark, run.state_path("last_kept"), _LAST_EVENT_TIME_SCHEMA, ["user_id"]
    )
    batch_buffer = BatchBuffer(run, batch_seconds, keep_late=True)
    output_table = filtered_views_table(spark, output)

    def filter_batch(batch: MicroBatch) -> None:
        views = batch_buffer.release(batch, batch.rows).rows
        in_order = batch.cache(
            cleaning.drop_out_of_order(
                views, last_kept=state_table.lookup(views, before=batch.label)
            )
        )
        batch.write_meanwhile(output_table.append, in_order)
        state_table.upsert(
            in_order.groupBy("user_id").agg(F.max("event_time").alias("event_time")),
            batch.label,
        )

    return batch_buffer.start(
        run.read_records(spark, source, schemas.PAGE_VIEWS), filter_batch
    )


def start_expiring_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    memory_seconds: int = 10 * MINUTE,
    batch_seconds: int = BATCH_SECONDS,
) -> StreamingQuery:
    """Deduplicate page views by ID, expiring each ID ``memory_seconds`` after its last emitted view arrived.

    ``dropDuplicatesWithinWatermark`` evicts an ID some time after it expires, depending on trigger timing.
    Here the TTL is exact, so reruns produce the same output.
    """
    state_table = KeyedTable(
        spark, run.state_path("kept_ids"), _DEDUP_STATE_SCHEMA, ["page_view_id"]
    )
    batch_buffer = BatchBuffer(run, batch_seconds)
    output_table = filtered_views_table(spark, output)

    def deduplicate_batch(batch: MicroBatch) -> None:
        views, previous_cutoff, cutoff, _ = batch_buffer.release(batch, batch.rows)
        # All state rows predate the previous cutoff, so only views arriving within one TTL of it need a lookup.
        within_ttl = views.where(
            col("arrival_ts") < plus_seconds(previous_cutoff, memory_seconds)
        )
        state = batch.cache(state_table.lookup(within_ttl, before=batch.label))
        # A state row sorts first for its ID, so it survives throttling and is then filtered out by its null seq.
        with_state = views.unionByName(state, allowMissingColumns=True)
        with Iterations() as iterations:
            deduped = throttle_per_key(
                with_state, "page_view_id", memory_seconds, iterations
            ).where(col("seq").isNotNull())
            output_table.append(deduped, batch.label)
            # Emitted views with the same ID are at least one TTL apart, so at most one per ID is unexpired.
            is_unexpired = col("arrival_ts") > plus_seconds(cutoff, -memory_seconds)
            state_table.upsert(
                deduped.where(is_unexpired), batch.label, keep=is_unexpired
            )

    views = run.read_records(spark, source, schemas.PAGE_VIEWS).where(
        col("page_view_id").isNotNull()
    )
    return batch_buffer.start(views, deduplicate_batch)


def start_event_time_url_counts(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    window_seconds: int = 5 * MINUTE,
    max_late_seconds: int = 10 * MINUTE,
    max_early_seconds: int = MINUTE,
) -> StreamingQuery:
    """Count distinct views per URL and event-time window, routing late and early arrivals to a separate table.

    Each view's event time is validated against its arrival time before watermarking, so a client with a skewed clock
    can't advance the watermark. An on-time view only falls behind the watermark if its delivery lags by more than
    the run's allowed lateness. If its window has closed by then, it goes to the off-time table as 'delayed'.
    """
    timing = when(
        col("arrival_ts") > plus_seconds("event_time", max_late_seconds), "late"
    ).when(col("arrival_ts") < plus_seconds("event_time", -max_early_seconds), "early")
    views = run.read_records(spark, source, schemas.PAGE_VIEWS).where(
        cleaning.is_complete()
    )
    views = cleaning.drop_bots(views).withColumn("timing", timing)
    shift = -(-_EPOCH_OFFSET // window_seconds) * window_seconds
    # The run's signals are unioned in as rows with a null URL to advance the watermark.
    signals = (
        run.signals(spark)
        .stream()
        .select(timestamp_micros("micros").alias("event_time"))
    )
    on_time = views.where(isnull("timing")).unionByName(
        signals, allowMissingColumns=True
    )
    delay = run.lateness_seconds + max_late_seconds + max_early_seconds
    on_time = on_time.withColumn(
        "shifted", plus_seconds("event_time", shift)
    ).withWatermark("shifted", f"{delay} seconds")
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle and emits complete windows.
    distinct_views = on_time.groupBy(
        window("shifted", f"{window_seconds} seconds"), "url", "page_view_id"
    ).count()
    # Keep the count column, or Spark would prune it from the state schema and reject checkpoints that include it.
    closed_windows = distinct_views.select(
        plus_seconds("window.start", -shift).alias("window_start"), "url", "count"
    )
    counts_table = url_counts_table(spark, output)
    off_time_table = off_time_views_table(spark, output)

    def classify_timing(batch_id: int) -> Column:
        window_end_ms = unix_millis(
            plus_seconds(
                interval_start("event_time", window_seconds), window_seconds + shift
            )
        )
        return coalesce(
            "timing",
            when(window_end_ms <= run.watermark_before(spark, batch_id), "delayed"),
        )

    def should_write(batch_id: int) -> Column:
        return isnotnull("window_start") | isnotnull(classify_timing(batch_id))

    def first_open_window(batch_id: int) -> int:
        return run.watermark_before(spark, batch_id) // (1000 * window_seconds)

    def write_batch(batch: MicroBatch) -> None:
        # Only off-time views have an arrival time here; aggregated rows don't.
        if batch.oldest is not None:
            off_time = batch.rows.where(isnull("window_start")).withColumn(
                "timing", classify_timing(batch.number)
            )
            batch.write_meanwhile(off_time_table.append, off_time)
        if first_open_window(batch.number + 1) > first_open_window(batch.number):
            windows = batch.rows.where(
                isnotnull("window_start") & isnotnull("url")
            ).groupBy("window_start", "url")
            counts_table.append(
                windows.agg(count("*").alias("view_count")), batch.label
            )

    # The aggregation has no side output for the rows it drops, so union the input views with its result.
    stream = closed_windows.unionByName(views, allowMissingColumns=True)
    return run.start(stream, write_batch, when_idle=lambda: False, needed=should_write)
