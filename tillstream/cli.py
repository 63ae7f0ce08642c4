"""Command-line interface with one subcommand per job and options generated from the job's signature.

Tables are passed as Parquet paths, and sinks as a directory or ``console``.
"""

import argparse
import inspect
import json
import logging
import signal
import threading
import types
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.carts import abandoned
from tillstream.jobs.carts import streams as cart_streams
from tillstream.jobs.learning import (
    classifiers,
    forecast,
    payment_risk,
    recommendations,
    segments,
)
from tillstream.jobs.pageviews import (
    archive,
    audits,
    cleaning,
    cleaning_stream,
    journeys,
    ledger,
    traffic,
)
from tillstream.jobs.pageviews import streams as view_streams
from tillstream.jobs.payments import accounts, alerts, network, screening, volume
from tillstream.jobs.sales import addresses, catalog, heavy_items, reports, top_sellers
from tillstream.jobs.sessions import history, latest
from tillstream.jobs.sessions import streams as session_streams
from tillstream.jobs.text import phrases, words
from tillstream.jobs.topics import consumers, fleet, health, landing, monitor, sensors
from tillstream.jobs.users import activity
from tillstream.plans.lineage import removing_intermediates
from tillstream.runtime import configure, session_builder
from tillstream.sources.files import Location
from tillstream.sources.topics import is_kafka
from tillstream.streaming.replay import Replay
from tillstream.streaming.run import (
    Mode,
    Sink,
    StartPosition,
    StreamRun,
    await_termination,
)
from tillstream.streaming.sinks import console_sink, parquet_sink

JOBS: dict[str, Callable] = {
    "clean-page-views": cleaning_stream.start_page_view_cleaning,
    "sort-page-views": view_streams.start_event_time_sort,
    "check-view-order": view_streams.start_order_check,
    "dedup-page-views": view_streams.start_expiring_dedup,
    "count-views-by-event-time": view_streams.start_event_time_url_counts,
    "backfill-page-views": cleaning.backfill_page_views,
    "count-page-views": cleaning.clean_and_count,
    "merge-url-counters": ledger.merge_url_counters,
    "summarize-seen-ids": ledger.summarize_seen_ids,
    "check-seen-ids": ledger.check_seen_ids,
    "compact-avro-runs": archive.compact_runs,
    "republish-page-views": archive.republish_page_views,
    "reconcile-page-views": audits.reconcile_deliveries,
    "repeated-view-ids": audits.repeated_ids,
    "view-disorder": audits.disorder_per_user,
    "bot-share": audits.bot_share_by_host,
    "arrival-delays": audits.arrival_delay_quantiles,
    "top-urls": traffic.top_urls_per_hour,
    "trending-urls": traffic.trending_urls,
    "high-rate-visitors": traffic.high_rate_visitors,
    "visitor-retention": traffic.visitor_retention,
    "url-visitors": traffic.estimate_url_visitors,
    "page-visits": journeys.page_visits,
    "page-transitions": journeys.page_transitions,
    "page-importance": journeys.page_importance,
    "attribute-purchases": journeys.attribute_purchases,
    "validate-payments": screening.start_payment_validation,
    "track-balances": accounts.start_payment_balances,
    "alert-on-velocity": alerts.start_velocity_alerts,
    "track-payment-volume": volume.start_payment_volume,
    "audit-payments": screening.audit_payments,
    "payments-blocked-later": screening.payments_blocked_later,
    "account-statements": accounts.account_statements,
    "repeated-payments": alerts.repeated_payments,
    "payment-outliers": alerts.amount_outliers,
    "payment-rings": network.payment_rings,
    "payment-groups": network.payment_groups,
    "distance-from-blocked": network.distance_from_blocked,
    "publish-top-sellers": top_sellers.start_top_sellers,
    "publish-catalog": catalog.publish_edition,
    "track-heavy-items": heavy_items.start_heavy_items,
    "join-addresses": addresses.start_address_join,
    "top-seller-spells": top_sellers.top_seller_spells,
    "sales-totals": reports.sales_totals,
    "top-items": reports.top_items_per_day,
    "items-bought-together": reports.items_bought_together,
    "addresses-at-sale": addresses.addresses_at_sale,
    "merge-address-history": addresses.merge_address_history,
    "notify-abandoned-carts": abandoned.start_abandoned_carts,
    "remind-of-carts": cart_streams.start_cart_reminders,
    "track-cart-sizes": cart_streams.start_cart_sizes,
    "notification-outcomes": abandoned.notification_outcomes,
    "gather-sessions": session_streams.start_user_sessions,
    "time-out-sessions": session_streams.start_session_timeouts,
    "track-latest-events": latest.start_latest_events,
    "backfill-sessions": history.backfill_sessions,
    "open-sessions-per-day": history.open_session_snapshots,
    "session-endings": history.common_endings,
    "land-topics": landing.start_topic_landing,
    "split-sensor-readings": sensors.start_sensor_split,
    "alert-on-speeding": fleet.start_speeding_alerts,
    "fleet-mileage": fleet.fleet_mileage,
    "monitor-topics": monitor.start_topic_monitor,
    "run-batch-sql": monitor.start_batch_sql,
    "tail-topics": consumers.start_topic_tail,
    "alert-on-silence": health.start_silence_alerts,
    "consume-from-offsets": consumers.consume_from_offsets,
    "quarantine-messages": landing.quarantine_messages,
    "field-census": landing.field_census,
    "offset-gaps": health.offset_gaps,
    "partition-load": health.partition_load,
    "rate-anomalies": health.rate_anomalies,
    "count-words": words.start_word_count,
    "count-words-in-windows": words.start_windowed_word_count,
    "track-word-totals": words.start_word_totals,
    "top-phrases": phrases.top_phrases_of_files,
    "user-profiles": activity.user_profiles,
    "conversion-funnel": activity.conversion_funnel,
    "active-users": activity.rolling_active_users,
    "score-payments": payment_risk.start_payment_risk,
    "score-bots": classifiers.score_bots,
    "score-fraud": classifiers.score_fraud,
    "score-carts": classifiers.score_carts,
    "recommend-items": recommendations.recommend_items,
    "forecast-demand": forecast.forecast_demand,
    "segment-users": segments.segment_users,
}

# Help text for parameters shared by multiple jobs.
_OPTION_HELP = {
    "source": "Parquet files to stream or, for topics, kafka://HOST:PORT",
    "output": "the folder for the job's tables",
    "sink": "where each batch's result goes",
    "brokers": "also send the messages to Kafka at HOST:PORT",
    "topics": "topic names, separated by commas",
    "batch_seconds": "the length of a batch in arrival time",
    "model": "the folder for the trained model",
    "cutoff": "the first day that isn't used for training",
    "complete_before": "the first day that may still get rows",
    "partitions": 'the number of partitions of each Kafka topic, as in {"payment": 4}',
}
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping[str, int]: json.loads,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Event analytics for a web shop."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in signature.parameters.values():
            _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--result",
                metavar="FOLDER",
                help="a new folder for the result; else it is previewed",
            )
    return parser


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command to completion and clean up its intermediate tables."""
    job = JOBS[options.command]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: _resolve_argument(configure(spark), parameter, options)
        for name, parameter in parameters.items()
    }
    sources = {
        name: path for name, path in job_kwargs.items() if name.endswith("source")
    }
    with removing_intermediates():
        if "run" in job_kwargs and _should_replay_history(
            spark, job_kwargs["run"], sources
        ):
            _replay(spark, job, job_kwargs, sources)
        elif isinstance(result := job(**job_kwargs), StreamingQuery):
            with _stop_on_signals(result):
                await_termination(result)
        elif result is not None and options.result:
            result.write.parquet(options.result)
        elif result is not None:
            result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session. Ctrl-C or SIGTERM stops a streaming job, which can be resumed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    with session_builder(f"tillstream {options.command}").getOrCreate() as spark:
        run_command(spark, options)


def _should_replay_history(
    spark: SparkSession, run: StreamRun, sources: Mapping[str, str]
) -> bool:
    """Return whether the run drains file sources from the beginning, rather than resuming an earlier run."""
    if run.mode != Mode.DRAIN and Location(spark, run.state_path("replay")).exists():
        raise ValueError(
            f"the run in {run.checkpoint} drains stored files; further input needs a new checkpoint"
        )
    is_full_replay = (
        run.mode == Mode.DRAIN
        and run.start_at == StartPosition.EARLIEST
        and not run.has_started(spark)
    )
    return is_full_replay and not any(map(is_kafka, sources.values()))


def _replay(
    spark: SparkSession, job: Callable, job_kwargs: dict, sources: Mapping[str, str]
) -> None:
    """Replay files through a job in moderately sized micro-batches, in arrival order regardless of write order."""
    inputs = {
        name: spark.read.option("recursiveFileLookup", True).parquet(path)
        for name, path in sources.items()
    }
    for name, df in inputs.items():
        if "listed_at" in df.columns:
            inputs[name] = df.withColumn("arrival_ts", col("listed_at"))
    replay = Replay.temporary(
        spark, job_kwargs["run"].state_path("replay")
    ).prepare_in_arrival_order(inputs)
    replay.play(
        lambda run: job(
            **job_kwargs
            | {name: replay.source(name) for name in sources}
            | {"run": run}
        )
    )


@contextmanager
def _stop_on_signals(query: StreamingQuery) -> Iterator[None]:
    def stop_query(signum: int, frame: object) -> None:
        # The interrupted thread is blocked in a JVM call, so the query must be stopped from another thread.
        threading.Thread(target=query.stop).start()

    previous_handlers = {
        signum: signal.signal(signum, stop_query)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _get_parameter_type(parameter: inspect.Parameter) -> object:
    """Return the parameter's annotated type, or its first member if it is a union."""
    annotation = parameter.annotation
    is_union = typing.get_origin(annotation) in (typing.Union, types.UnionType)
    return typing.get_args(annotation)[0] if is_union else annotation


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _get_parameter_type(parameter)
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _OPTION_HELP.get(parameter.name, "")
    option_kwargs = {"required": True, "help": help_text}
    if parameter.default is not parameter.empty:
        option_kwargs = {
            "default": parameter.default,
            "help": f"{help_text} (default: %(default)s)",
        }
    if param_type is StreamRun:
        _add_run_options(parser)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type is DataFrame:
        parser.add_argument(flag, metavar="TABLE", **option_kwargs)
    elif param_type == Sink:
        parser.add_argument(flag, metavar="FOLDER|console", **option_kwargs)
    elif param_type == list[str]:
        parser.add_argument(flag, nargs="+", **option_kwargs)
    elif param_type is not SparkSession:
        parser.add_argument(
            flag, type=_PARSERS.get(param_type, param_type), **option_kwargs
        )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("run")
    group.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="the same folder resumes the run",
    )
    group.add_argument(
        "--mode",
        type=Mode,
        choices=list(Mode),
        help="when to stop (default: %(default)s)",
    )
    group.add_argument(
        "--start-at",
        type=StartPosition,
        choices=list(StartPosition),
        help="for topics (default: %(default)s)",
    )
    group.add_argument(
        "--lateness-seconds",
        type=int,
        help="how long to wait for lagging rows (default: %(default)s)",
    )
    group.add_argument(
        "--trigger-seconds",
        type=int,
        help="how often to look for input (default: once per batch)",
    )
    group.add_argument(
        "--no-wall-clock",
        action="store_true",
        help="close batches only when later rows arrive",
    )
    group.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        metavar=("KEY", "VALUE"),
        help="for Spark's reader",
    )
    parser.set_defaults(
        mode=StreamRun.mode,
        start_at=StreamRun.start_at,
        lateness_seconds=StreamRun.lateness_seconds,
        source_option=[],
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    param_type = _get_parameter_type(parameter)
    if param_type is SparkSession:
        return spark
    if param_type is StreamRun:
        return StreamRun(
            options.checkpoint,
            mode=options.mode,
            start_at=options.start_at,
            lateness_seconds=options.lateness_seconds,
            source_options=dict(options.source_option),
            trigger_seconds=options.trigger_seconds,
            wall_clock=not options.no_wall_clock,
        )
    value = getattr(options, parameter.name)
    if value is not None and param_type is DataFrame:
        return spark.read.parquet(value)
    if value is not None and param_type == Sink:
        return console_sink if value == "console" else parquet_sink(value)
    return value
