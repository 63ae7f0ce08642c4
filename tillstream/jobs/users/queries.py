"""Queries that run the user reports on the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.users import activity
from tillstream.runtime import work_folder
from tillstream.sources.tables import read_table

ACTIVITY_TABLES = ("page_views", "cart_events", "item_transactions", "payments")


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per active user."""
    return activity.user_profiles(
        *[
            read_table(spark, data_dir, name)
            for name in (*ACTIVITY_TABLES, "blocked_users")
        ]
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per day at each funnel stage: view, add to cart and purchase."""
    table_names = ("page_views", "cart_events", "item_transactions")
    return activity.conversion_funnel(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day active users."""
    tables = [read_table(spark, data_dir, name) for name in ACTIVITY_TABLES]
    return activity.rolling_active_users(*tables, work_folder(spark, "active-users"))
