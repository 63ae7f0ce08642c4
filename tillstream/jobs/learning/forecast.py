"""Daily demand forecasting per item."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillstream.functions.time import arrival_day, utc_midnight


def forecast_demand(
    sales: DataFrame, first_day: date, days: int = 4, history_days: int | None = None
) -> DataFrame:
    """Forecast daily sales counts from ``first_day`` for every item sold before it, alongside any ``actual`` sales.

    The forecast is the item's median daily count over the full history or the last ``history_days``, including days
    with no sales. Demand is sparse with spikes from flash sales; the median minimizes absolute error and is robust
    to those spikes.
    """
    day = col("arrival_day")
    last_day = first_day + timedelta(days=days - 1)
    valid_sales = sales.where((col("amount") > 0) & col("item_id").isNotNull())
    sales_in_range = valid_sales.where(
        col("arrival_ts") < utc_midnight(last_day + timedelta(days=1))
    )
    daily_counts = sales_in_range.groupBy("item_id", arrival_day()).count()
    in_lookback = day < first_day
    if history_days is not None:
        in_lookback &= day >= first_day - timedelta(days=history_days)
    # Both collected lists are bounded, with at most one entry per day in their date range.
    items = daily_counts.groupBy("item_id").agg(
        F.min(day).alias("first_sold"),
        sort_array(collect_list(when(in_lookback, col("count"))), asc=False).alias(
            "busiest_first"
        ),
        map_from_entries(
            collect_list(when(day >= first_day, struct(day, "count")))
        ).alias("actuals"),
    )
    recorded_days = daily_counts.agg(
        least(datediff(lit(first_day), F.min(day)), lit(history_days))
    ).scalar()
    median_index = (col("recorded_days") - 1) / 2
    middle_counts = [
        coalesce(get("busiest_first", round_fn(median_index).cast("int")), lit(0))
        for round_fn in (floor, ceil)
    ]
    return (
        items.where(col("first_sold") < first_day)
        .withColumn("recorded_days", recorded_days)
        .withColumn("forecast_day", explode(sequence(lit(first_day), lit(last_day))))
        .select(
            "item_id",
            "forecast_day",
            (sum(middle_counts) / 2).alias("forecast"),
            coalesce(try_element_at("actuals", col("forecast_day")), lit(0)).alias(
                "actual"
            ),
        )
    )
