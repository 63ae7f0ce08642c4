"""Tests that streaming jobs produce the expected result when every write fails once and the job is restarted."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import write_edge_case_tables
from tests.stated_results import EXPECTED_SQL
from tests.support import assert_matches_sql
from tillstream.jobs.carts import queries as carts
from tillstream.jobs.pageviews import queries as pageviews
from tillstream.jobs.payments import queries as payments
from tillstream.jobs.sales import queries as sales
from tillstream.jobs.sessions import queries as sessions
from tillstream.jobs.text import queries as text
from tillstream.jobs.topics import queries as topics
from tillstream.sources.files import Location
from tillstream.streaming.replay import Replay, replay_tables

STREAMING_QUERIES = [
    pageviews.page_view_cleaning_job,
    pageviews.page_view_cleaning_warm_start,
    sessions.user_session_job,
    sessions.session_store_upsert_job,
    pageviews.expiring_dedup_stream,
    topics.topic_landing_stream,
    pageviews.drop_out_of_order_stream,
    pageviews.per_batch_sort_stream,
    pageviews.event_time_url_counts_stream,
    payments.payment_validation_job,
    payments.payment_balances_stream,
    payments.payment_velocity_alerts_stream,
    payments.daily_replay_stream,
    sales.top_seller_job,
    sales.address_join_job,
    carts.abandoned_cart_job,
    carts.cart_timeout_reminders_stream,
    carts.open_cart_sizes_stream,
    sessions.session_timeout_stream,
    sessions.latest_event_merge_stream,
    topics.sensor_reading_split_stream,
    topics.speeding_alert_job,
    topics.topic_monitor_job,
    topics.per_batch_sql_stream,
    topics.topic_silence_alerts_stream,
    text.word_count_job,
    text.windowed_word_count_job,
    text.word_totals_stream,
]

FAILURE_MESSAGE = "the disk was full for a moment"
BATCH_LABEL_PATTERN = re.compile(r"-[0-9a-f]{8}-\d{10}$")


@pytest.fixture(scope="module")
def recoveries(request, spark, tmp_path_factory):
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)
    failed_paths = set()
    original_move_to = Location.move_to
    original_play = Replay.play

    def fail_first_commit(staged, target):
        if BATCH_LABEL_PATTERN.search(target.path) and target.path not in failed_paths:
            failed_paths.add(target.path)
            raise OSError(FAILURE_MESSAGE)
        original_move_to(staged, target)

    def play_with_restarts(replay, start):
        restarts = 0
        while True:
            try:
                original_play(replay, start)
                assert restarts > 0
                return
            except StreamingQueryException as error:
                if FAILURE_MESSAGE not in str(error):
                    raise
                restarts += 1

    def stream_via_replay(spark, data_dir, name, start, **kwargs):
        replay = replay_tables(spark, data_dir, name)
        replay.play(
            lambda run: start(
                spark,
                source=replay.source(name),
                output=replay.output,
                run=run,
                **kwargs
            )
        )
        return replay.output

    def assert_expected_result(query):
        assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED_SQL[query])

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "recoveries" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", fail_first_commit)
        patch.setattr(Replay, "play", play_with_restarts)
        for query_module in (payments, sessions, topics, text):
            patch.setattr(query_module, "stream_in_place", stream_via_replay)
        pool = ThreadPoolExecutor(max_workers=6)
        yield {
            query: pool.submit(assert_expected_result, query)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_output_is_exactly_once_across_restarts(recoveries, query):
    recoveries[query].result()
