"""Tests for the fleet jobs using synthetic truck sensor messages."""

import random

import pytest

from tests.support import (
    assert_matches_sql,
    create_df,
    messages,
    settings,
    collect_sorted_tuples,
    write_tables,
)
from tillstream import schemas
from tillstream.jobs.topics import fleet, queries, sql
from tillstream.operators.ordered import MIN_BUCKET_ROWS_CONF
from tillstream.streaming.replay import MICRO_BATCH_BYTES_CONF


def test_streak_and_position_state_persists_across_micro_batches_and_buckets(
    spark, tmp_path
):
    rng = random.Random(0)
    readings = [
        "speed,80",
        "speed,80.5",
        "speed,99",
        "speed,120",
        "speed,x",
        "position,1,2",
        "position,-3,400",
    ]
    lines = [f"{n},{rng.choice('aaab')},{rng.choice(readings)}" for n in range(300)]
    data_dir = write_tables(
        tmp_path, topic_messages=messages("yard-raw-sensors", lines, seconds_apart=3)
    )
    with settings(spark, {MIN_BUCKET_ROWS_CONF: 16, MICRO_BATCH_BYTES_CONF: 2_000}):
        alerts_df = queries.speeding_alert_job(spark, data_dir)
    assert alerts_df.count() > 10
    assert_matches_sql(alerts_df, data_dir, sql.SPEEDING_ALERTS)


def test_mileage_uses_event_time_and_handles_antimeridian_crossing(spark):
    lines = ["900000,a,position,0,-179.5", "0,a,position,0,179.5", "0,a,position,5,5"]
    lines += ["1,a,position,91,0", "2,a,speed,9"]
    mileage_df = fleet.fleet_mileage(
        create_df(spark, schemas.TOPIC_MESSAGES, messages("yard-raw-sensors", lines))
    )
    one_degree_km = pytest.approx(111.19493)
    assert collect_sorted_tuples(
        mileage_df, "distance_km", "position_count", "last_longitude"
    ) == [(0, 1, 179.5), (one_degree_km, 1, -179.5)]
