"""Run the machine learning jobs on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.time import utc_midnight
from tillstream.jobs.learning import (
    classifiers,
    forecast,
    payment_risk,
    recommendations,
    segments,
)
from tillstream.jobs.users.queries import ACTIVITY_TABLES
from tillstream.runtime import work_folder
from tillstream.sources.tables import read_table
from tillstream.streaming.replay import Replay

# Time-based split: models that predict future activity train on the days before this date and are evaluated on the rest.
TRAINING_CUTOFF = date(2025, 3, 13)


def bot_user_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the bot probability for each user with page views."""
    views = read_table(spark, data_dir, "page_views")
    labels = read_table(spark, data_dir, "user_labels")
    return classifiers.score_bots(views, labels, work_folder(spark, "bot-model"))


def fraud_user_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraud probability for each sender."""
    payments = read_table(spark, data_dir, "payments")
    labels = read_table(spark, data_dir, "user_labels")
    return classifiers.score_fraud(payments, labels, work_folder(spark, "fraud-model"))


def cart_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a purchase within an hour of each user's first add of the day, from the cutoff on."""
    carts = read_table(spark, data_dir, "cart_events")
    sales = read_table(spark, data_dir, "item_transactions")
    return classifiers.score_carts(
        carts, sales, cutoff, work_folder(spark, "cart-model")
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten items per buyer, using a model trained on sales before the cutoff."""
    sales = read_table(spark, data_dir, "item_transactions")
    return recommendations.recommend_items(
        sales.where(col("arrival_ts") < utc_midnight(cutoff))
    )


def item_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each item's forecast and actual sales for the four days starting at the cutoff."""
    return forecast.forecast_demand(
        read_table(spark, data_dir, "item_transactions"), cutoff
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity counts per user and assign each user to one of six segments."""
    return segments.segment_users(
        *[read_table(spark, data_dir, name) for name in ACTIVITY_TABLES]
    )


def online_payment_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay payments and blocklist entries (at their ``listed_at`` times) through the online risk scoring job."""
    inputs = {
        "payments": read_table(spark, data_dir, "payments"),
        "listings": read_table(spark, data_dir, "blocked_users").withColumn(
            "arrival_ts", col("listed_at")
        ),
    }
    replay = Replay.temporary(spark).prepare_in_arrival_order(inputs)
    sources = [replay.source(name) for name in inputs]
    replay.play(
        lambda run: payment_risk.start_payment_risk(spark, *sources, replay.output, run)
    )
    return payment_risk.risk_table(spark, replay.output).read()
