"""Streaming job that cleans the raw page-view topic and writes Avro files with a running count per URL.

The set of seen ids is by far the larger state. It is kept in Spark's state store, where a micro-batch costs one
lookup per id regardless of state size. The URL counters are kept in a keyed table, so that the running count of a
hot URL can be computed by many tasks in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    current_timestamp,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.pageviews import cleaning
from tillstream.jobs.pageviews.archive import COUNTED_VIEW_AVRO_SCHEMA, as_avro_records
from tillstream.sources.avro import read_avro
from tillstream.sources.files import Location
from tillstream.sources.messages import (
    PAGE_VIEW,
    PAGE_VIEW_TOPIC,
    decode,
    get_valid_records,
)
from tillstream.sources.stored import KeyedTable
from tillstream.sources.tables import stream_files
from tillstream.streaming.batches import BatchBuffer
from tillstream.streaming.run import BATCH_SECONDS, MicroBatch, Sink, StreamRun
from tillstream.streaming.sinks import Quarantine, avro_sink

_COUNTERS_SCHEMA = "url string, views_counter bigint"
_HISTORY_SCHEMA = "page_view_id bigint, url string"


def start_page_view_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    *,
    topic: str = PAGE_VIEW_TOPIC,
    batch_seconds: int = BATCH_SECONDS,
    history: DataFrame | None = None,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Deduplicate the page-view topic, drop bots, and count each URL's views.

    Each batch is appended as Avro to ``views/<run start in epoch seconds>`` under ``output``, unless a custom
    ``sink`` is provided. Invalid messages go to ``quarantine``. ``history`` is an optional table of earlier views
    used to bootstrap a new run's seen ids and counters.
    """
    counters = KeyedTable(
        spark, run.state_path("url_counters"), _COUNTERS_SCHEMA, ["url"]
    )
    historical_ids = _load_history(spark, run, history, counters, batch_seconds)
    decoded = decode(run.read_topics(spark, source, topic), {topic: PAGE_VIEW})
    quarantine = Quarantine(spark, output)
    batch_buffer = BatchBuffer(run, batch_seconds, keep_late=True)
    write_avro = avro_sink(
        f"{output}/views/{run.started_at(spark)}", COUNTED_VIEW_AVRO_SCHEMA
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_rows = quarantine.sift(batch).select(
            "arrival_ts", "seq", *cleaning.VIEW_FIELDS, "is_new"
        )
        views = cleaning.drop_bots(
            batch_buffer.release(
                batch, valid_rows, merge=_select_first_views_of_new_ids
            ).rows
        )
        views = cleaning.with_cleaning_order(views)
        # Cache the keys because the lookup reads them once per table version.
        urls = batch.cache(views.select("url").distinct())
        numbered = cleaning.with_views_counter(
            views, counters.lookup(urls, before=batch.label), guide=views
        )
        counted_views = batch.cache(
            numbered.select(*cleaning.VIEW_FIELDS, "views_counter")
        )
        if sink is None:
            write_avro(as_avro_records(counted_views), batch.label)
        else:
            sink(counted_views, batch.label)
        # Write sequentially: concurrent writes would both miss the cache and compute the running counts twice.
        counters.upsert(
            counted_views.groupBy("url").agg(
                F.max("views_counter").alias("views_counter")
            ),
            batch.label,
        )

    stream = decoded.unionByName(
        _flag_new_ids(get_valid_records(decoded), historical_ids),
        allowMissingColumns=True,
    )
    return batch_buffer.start(stream, process_batch, output_mode="update")


def read_cleaned_views(spark: SparkSession, output: str) -> DataFrame:
    """Read the Avro records written to an output folder across all runs."""
    return read_avro(spark, [f"{output}/views"], COUNTED_VIEW_AVRO_SCHEMA)


def _load_history(
    spark: SparkSession,
    run: StreamRun,
    history: DataFrame | None,
    counters: KeyedTable,
    batch_seconds: int,
) -> DataFrame | None:
    """Seed the counters from history on the run's first start. Returns a stream of historical ids, if any."""
    folder = Location(spark, run.state_path("history"))
    if history is not None and not folder.exists():
        if run.has_started(spark):
            raise ValueError("history can be loaded only before a run's first batch")
        deduplicated = cleaning.first_views(
            cleaning.get_complete_views(history, batch_seconds).drop("event_time")
        )
        folder.create_once(deduplicated.select("page_view_id", "url").write.parquet)
    if not folder.exists():
        return None
    cleaned_history = cleaning.drop_bots(
        spark.read.schema(_HISTORY_SCHEMA).parquet(folder.path)
    )
    counters.create(
        cleaned_history.groupBy("url").agg(count("*").alias("views_counter"))
    )
    return stream_files(spark, folder.path, "page_view_id bigint")


def _flag_new_ids(views: DataFrame, historical_ids: DataFrame | None) -> DataFrame:
    """Emit an ``is_new`` row in the micro-batch where an id first appears, unless it is in ``historical_ids``.

    An aggregation combines a hot id's duplicates before the shuffle, which streaming ``dropDuplicates`` doesn't. The
    state holds the timestamps of the first and latest micro-batch containing the id, which are stable across retries.
    """
    occurrences = views.select(
        "page_view_id", unix_micros(current_timestamp()).alias("seen")
    )
    if historical_ids is not None:
        occurrences = occurrences.union(historical_ids.withColumn("seen", lit(0)))
    is_new = ((F.min("seen") == F.max("seen")) & (F.min("seen") > 0)).alias("is_new")
    return occurrences.groupBy("page_view_id").agg(is_new).where("is_new")


def _select_first_views_of_new_ids(rows: DataFrame) -> DataFrame:
    """Merge views and ``is_new`` flag rows into the first view of each new id. Buffered views retain their flag."""
    view = when(
        col("arrival_ts").isNotNull(),
        struct(*cleaning.CLEANING_ORDER, "user_id", "url", "event_time"),
    )
    per_id = (
        cleaning.with_cleaning_order(rows)
        .groupBy("page_view_id")
        .agg(F.min(view).alias("view"), bool_and("is_new").alias("is_new"))
    )
    return (
        per_id.where("is_new")
        .select("page_view_id", "is_new", "view.*")
        .select(*rows.columns)
    )
