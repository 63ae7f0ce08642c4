"""Classifiers for bot detection, fraud detection and cart conversion.

Each ``*_features`` function builds purely behavioural features, and each ``score_*`` function trains and
saves a model. Use ``logistic.with_scores`` to apply a saved model to features built from new data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    lower,
    stddev_pop,
    when,
)

from tillstream.functions.time import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    arrival_day,
    micros_between,
    utc_midnight,
    plus_seconds,
    utc_hour,
)
from tillstream.jobs.carts.abandoned import is_add, is_cart_change
from tillstream.jobs.learning.logistic import train_model, with_scores
from tillstream.jobs.pageviews.cleaning import BOT_URL_MARKER
from tillstream.jobs.pageviews.journeys import VISIT_GAP_SECONDS
from tillstream.jobs.sales.reports import filter_purchases
from tillstream.jobs.users.activity import union_activity
from tillstream.operators.asof import join_as_of
from tillstream.operators.ordered import OrderedRows, previous_row, running_sum
from tillstream.plans.lineage import materialize
from tillstream.schemas import ARRIVAL_ORDER

_QUICK_VIEW_SECONDS = 5
_NIGHT_ENDS_AT_HOUR = 6

_CASE_KEY_COLUMNS = ["user_id", "arrival_day", "first_add_ts"]
_CART_HISTORY_COLUMNS = (
    "earlier_adds",
    "earlier_removes",
    "earlier_purchases",
    "cases_converted",
    "cases_unconverted",
)


def build_browsing_features(views: DataFrame) -> DataFrame:
    """Compute each user's ``delivery_count`` and features for browsing volume, speed, regularity and time of day."""
    user_views = views.where(col("user_id").isNotNull()).select(
        "user_id", *ARRIVAL_ORDER, "url"
    )
    pause = col("pause")
    log_pause_in_visit = when(pause <= VISIT_GAP_SECONDS, log1p(pause))
    features = (
        _with_seconds_since_previous(user_views.distinct(), guide=user_views)
        .groupBy("user_id")
        .agg(
            count("*").alias("delivery_count"),
            log(count("*")).alias("log_views"),
            (count_distinct("url") / count("*")).alias("url_variety"),
            _fraction_where(lower("url").contains(BOT_URL_MARKER)).alias(
                "bot_url_share"
            ),
            _fraction_where(pause < _QUICK_VIEW_SECONDS).alias("quick_share"),
            _fraction_where(pause > VISIT_GAP_SECONDS).alias("new_visit_share"),
            _fraction_where(utc_hour("arrival_ts") < _NIGHT_ENDS_AT_HOUR).alias(
                "night_share"
            ),
            avg(log_pause_in_visit).alias("mean_log_pause"),
            stddev_pop(log_pause_in_visit).alias("log_pause_spread"),
        )
    )
    return features.fillna(0.0)


def score_bots(views: DataFrame, labels: DataFrame, model: str) -> DataFrame:
    """Train a bot classifier on labelled users' browsing features, save it, and score every user."""
    return _score_users(
        build_browsing_features(views),
        "delivery_count",
        labels,
        "is_bot",
        model,
        "bot_score",
    )


def build_payment_features(payments: DataFrame) -> DataFrame:
    """Compute each sender's ``payment_count`` and features for amounts sent and received, timing and recipients."""
    amount, pause = col("amount"), col("pause")
    log_amount = log1p(greatest(amount, lit(0)))
    sent = (
        _with_seconds_since_previous(payments.where(col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(
            count("*").alias("payment_count"),
            log(count("*")).alias("log_payments"),
            (count_distinct("to_user_id") / count("*")).alias("recipient_variety"),
            avg(log_amount).alias("mean_log_amount"),
            F.max(log_amount).alias("max_log_amount"),
            _fraction_where((amount > 0) & (amount % 1 == 0)).alias(
                "whole_amount_share"
            ),
            _fraction_where(pause < MINUTE).alias("within_minute_share"),
            _fraction_where(pause < HOUR).alias("within_hour_share"),
            _fraction_where(utc_hour("arrival_ts") < _NIGHT_ENDS_AT_HOUR).alias(
                "night_share"
            ),
        )
    )
    received = payments.groupBy(col("to_user_id").alias("user_id")).agg(
        log1p(count("*")).alias("log_received"),
        avg(log_amount).alias("mean_log_received_amount"),
    )
    return sent.join(received, "user_id", "left").fillna(0.0)


def score_fraud(payments: DataFrame, labels: DataFrame, model: str) -> DataFrame:
    """Train a fraud classifier on labelled users' payment features, save it, and score every sender."""
    return _score_users(
        build_payment_features(payments),
        "payment_count",
        labels,
        "is_fraud",
        model,
        "fraud_score",
    )


def build_cart_features(
    carts: DataFrame, sales: DataFrame, within_seconds: int = HOUR
) -> DataFrame:
    """Build one example from each user's first add of a day. ``label`` flags a purchase in ``within_seconds``.

    Features are point-in-time correct: they only count the user's activity before that add.
    """
    purchases = filter_purchases(sales).select("user_id", *ARRIVAL_ORDER)
    changes = carts.where(is_cart_change())
    first_adds = (
        changes.where(is_add())
        .groupBy("user_id", arrival_day())
        .agg(*[F.min(name).alias(name) for name in ARRIVAL_ORDER])
    )
    next_purchase_ts = col("match.arrival_ts")
    converted_at = when(
        next_purchase_ts <= plus_seconds("arrival_ts", within_seconds), next_purchase_ts
    )
    matched = join_as_of(
        first_adds, purchases, "user_id", "arrival_ts", "seq", forward=True
    )
    examples = materialize(
        matched.select(
            "user_id", "arrival_day", "arrival_ts", converted_at.alias("converted_at")
        )
    )

    def build_deltas(df: DataFrame, ts_col: str, **deltas: int) -> DataFrame:
        columns = [lit(delta).alias(name) for name, delta in deltas.items()]
        return df.select(
            "user_id",
            col(ts_col).alias("first_add_ts"),
            lit(True).alias("is_step"),
            *columns
        )

    # An example counts as unconverted until its purchase. On equal timestamps, examples sort before deltas.
    timeline = union_activity(
        examples.withColumnRenamed("arrival_ts", "first_add_ts").withColumn(
            "is_step", lit(False)
        ),
        build_deltas(examples, "arrival_ts", cases_unconverted=1),
        build_deltas(
            examples.dropna(), "converted_at", cases_converted=1, cases_unconverted=-1
        ),
        build_deltas(changes.where(is_add()), "arrival_ts", earlier_adds=1),
        build_deltas(changes.where(~is_add()), "arrival_ts", earlier_removes=1),
        build_deltas(purchases, "arrival_ts", earlier_purchases=1),
    )
    running_totals = OrderedRows.of(
        timeline, ["user_id"], ["first_add_ts", "is_step"]
    ).with_columns(**{name: running_sum(col(name)) for name in _CART_HISTORY_COLUMNS})
    return running_totals.rows.where("NOT is_step").select(
        *_CASE_KEY_COLUMNS,
        col("converted_at").isNotNull().alias("label"),
        *[log1p(name).alias(name) for name in _CART_HISTORY_COLUMNS]
    )


def score_carts(
    carts: DataFrame,
    sales: DataFrame,
    cutoff: date,
    model: str,
    within_seconds: int = HOUR,
) -> DataFrame:
    """Train a cart conversion model on the days before ``cutoff``, save it, and score the remaining days.

    Examples whose conversion window is still open at the cutoff are excluded from training.
    """
    examples = materialize(build_cart_features(carts, sales, within_seconds))
    train_model(
        examples.where(
            plus_seconds("first_add_ts", within_seconds) < utc_midnight(cutoff)
        ),
        _CART_HISTORY_COLUMNS,
        model,
    )
    return with_scores(
        examples.where(col("arrival_day") >= cutoff), model, "buy_score"
    ).select(*_CASE_KEY_COLUMNS, "buy_score")


def _score_users(
    features: DataFrame,
    count_col: str,
    labels: DataFrame,
    label_col: str,
    model: str,
    score_col: str,
) -> DataFrame:
    """Train on labelled users outside the holdout set, then score all users.

    Every column except ``user_id`` and ``count_col`` is used as a feature.
    """
    users = materialize(features)
    train_labels = (
        labels.where(~col("held_out"))
        .select("user_id", col(label_col).alias("label"))
        .dropna()
    )
    train_model(
        users.join(train_labels, "user_id"),
        users.drop("user_id", count_col).columns,
        model,
    )
    return with_scores(users, model, score_col).select("user_id", count_col, score_col)


def _with_seconds_since_previous(
    df: DataFrame, guide: DataFrame | None = None
) -> DataFrame:
    """Add a ``pause`` column with the seconds since the user's previous row."""
    ordered = OrderedRows.of(df, ["user_id"], ARRIVAL_ORDER, guide).with_columns(
        previous=previous_row("arrival_ts")
    )
    return ordered.rows.withColumn(
        "pause", micros_between("previous.arrival_ts", "arrival_ts") / MICROS_PER_SECOND
    )


def _fraction_where(condition: Column) -> Column:
    return count_if(condition) / count("*")
