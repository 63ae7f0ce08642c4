"""Jobs give the stated result although all cached rows and shuffle files vanish after each of their writes."""

import pytest

from tests.stated_results import EXPECTED_SQL
from tests.support import assert_matches_sql, get_data_dir, settings
from tillstream.jobs.pageviews.queries import page_view_cleaning_job
from tillstream.jobs.payments.queries import payment_groups
from tillstream.jobs.sessions.queries import session_timeout_stream
from tillstream.operators.ordered import MIN_BUCKET_ROWS_CONF
from tillstream.sources.files import Location


@pytest.mark.parametrize(
    "query",
    [page_view_cleaning_job, session_timeout_stream, payment_groups],
    ids=lambda query: query.__name__,
)
def test_lost_data_is_computed_again_to_the_same_result(spark, monkeypatch, query):
    environment = spark._jsc.sc().env()
    move_to = Location.move_to

    def commit_and_lose_the_executors_data(staged, target):
        move_to(staged, target)
        for cached in list(spark._jsc.getPersistentRDDs()):
            environment.blockManager().master().removeRdd(cached, True)
        environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())

    monkeypatch.setattr(Location, "move_to", commit_and_lose_the_executors_data)
    with settings(spark, {MIN_BUCKET_ROWS_CONF: 50}):
        assert_matches_sql(
            query(spark, get_data_dir("sf0.01")),
            get_data_dir("sf0.01"),
            EXPECTED_SQL[query],
        )
