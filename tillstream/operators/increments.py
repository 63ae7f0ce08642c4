"""Split history into whole-day increments for jobs that incrementally merge them into a stored table."""

import itertools
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tillstream.functions.time import arrival_day, utc_midnight
from tillstream.sources.stored import SnapshotTable

_DAILY_STATS_SCHEMA = "arrival_day date, rows bigint, digest bigint"


def plan_daily_increments(
    df: DataFrame,
    stats_path: str,
    last_label: str | None,
    days_per_increment: int = 1,
    complete_before: date | None = None,
) -> dict[str, Column]:
    """Return the increments after ``last_label``, oldest first, as a mapping from label to filter condition.

    Increments cover whole UTC arrival days, limited to days before ``complete_before`` if given. A label is the
    increment's last day as an ISO date, so a job can resume from a table's last label regardless of how earlier
    days were grouped.

    The table at ``stats_path`` stores each day's row count and checksum. A day that was already merged must be either
    absent from ``df`` or unchanged. Otherwise ``ValueError`` is raised, because the changes would be lost.
    """
    arrival_ts = col("arrival_ts")
    complete_df = (
        df
        if complete_before is None
        else df.where(arrival_ts < utc_midnight(complete_before))
    )
    daily_stats = complete_df.groupBy(arrival_day()).agg(
        count("*"), bit_xor(xxhash64("arrival_ts", "seq"))
    )
    input_stats = {row[0]: tuple(row) for row in daily_stats.collect()}
    stats_table = SnapshotTable(df.sparkSession, stats_path, _DAILY_STATS_SCHEMA)
    last_merged_day = date.fromisoformat(last_label or "0001-01-01")
    merged_stats = {
        row[0]: tuple(row)
        for row in stats_table.read().collect()
        if row[0] <= last_merged_day
    }
    if changed_days := sorted(
        day
        for day in input_stats
        if day <= last_merged_day and input_stats[day] != merged_stats.get(day)
    ):
        raise ValueError(
            f"{changed_days[0]} was merged with other rows than it has now: merge into a new table, and pass "
            "complete_before to leave out days that are still filling"
        )

    new_days = sorted(day for day in input_stats if day > last_merged_day)
    if new_days:
        stats_table.replace(
            df.sparkSession.createDataFrame(
                list((merged_stats | input_stats).values()), _DAILY_STATS_SCHEMA
            ).coalesce(1)
        )
    return {
        batch[-1].isoformat(): (arrival_ts >= utc_midnight(batch[0]))
        & (arrival_ts < utc_midnight(batch[-1] + timedelta(days=1)))
        for batch in itertools.batched(new_days, days_per_increment)
    }
