"""Queries that run the payment jobs and their individual steps against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from tillstream.functions.time import utc_day
from tillstream.jobs.payments import accounts, alerts, network, screening, volume
from tillstream.runtime import work_folder
from tillstream.sources.tables import read_table
from tillstream.streaming.replay import Replay, replay_tables, stream_in_place


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def _read_blocked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "blocked_users")


def payment_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment topic through the validation job and return the published messages."""
    output = stream_in_place(
        spark,
        data_dir,
        "topic_messages",
        screening.start_payment_validation,
        blocked_users=_read_blocked_users(spark, data_dir),
    )
    return screening.validation_outbox(spark, output).sent.read().drop("topic")


def positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments with a positive amount."""
    return _read_payments(spark, data_dir).where(screening.is_positive())


def sender_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments whose sender isn't blocked."""
    return screening.drop_blocked(
        _read_payments(spark, data_dir),
        _read_blocked_users(spark, data_dir),
        ["user_id"],
    )


def recipient_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments whose recipient isn't blocked."""
    return screening.drop_blocked(
        _read_payments(spark, data_dir),
        _read_blocked_users(spark, data_dir),
        ["to_user_id"],
    )


def payment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments that pass all checks, projected to the output schema."""
    return screening.build_validated_payments(
        _read_payments(spark, data_dir), _read_blocked_users(spark, data_dir)
    ).drop("arrival_ts")


def payment_screening_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored payment with its verdict, read back from the ``accepted`` and ``refused`` tables."""
    return screening.audit_payments(
        _read_payments(spark, data_dir),
        _read_blocked_users(spark, data_dir),
        work_folder(spark, "audit"),
    )


def payments_blocked_later(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments whose sender or recipient was blocked only after the payment arrived."""
    return screening.payments_blocked_later(
        _read_payments(spark, data_dir), _read_blocked_users(spark, data_dir)
    )


def payment_balances_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stored payments into the balances table and return its contents."""
    blocked = _read_blocked_users(spark, data_dir)
    output = stream_in_place(
        spark,
        data_dir,
        "payments",
        accounts.start_payment_balances,
        blocked_users=blocked,
    )
    return accounts.balances_table(spark, output).read()


def payment_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's account statement with a running balance."""
    return accounts.account_statements(
        _read_payments(spark, data_dir), _read_blocked_users(spark, data_dir)
    )


def payment_velocity_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored payments through the velocity job and return its alerts."""
    replay = replay_tables(spark, data_dir, "payments")
    blocked = _read_blocked_users(spark, data_dir)
    replay.play(
        lambda run: alerts.start_velocity_alerts(
            spark, replay.source("payments"), blocked, replay.output, run
        )
    )
    return alerts.velocity_outbox(spark, replay.output).records()


def daily_replay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored payments one day per micro-batch and return the per-batch volume recorded by the consumer."""
    replay = Replay.temporary(spark)
    replay.prepare(
        "payments", _read_payments(spark, data_dir), unix_date(utc_day("arrival_ts"))
    )
    replay.play(
        lambda run: volume.start_payment_volume(
            spark, replay.source("payments"), replay.output, run
        )
    )
    return volume.volume_table(spark, replay.output).read()


def repeated_payment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that duplicate an earlier payment within ten seconds."""
    return alerts.repeated_payments(_read_payments(spark, data_dir))


def payment_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments above five times the mean of the sender's prior payments."""
    return alerts.amount_outliers(_read_payments(spark, data_dir))


def payment_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's three-user payment cycles."""
    return network.payment_rings(
        _read_payments(spark, data_dir), _read_blocked_users(spark, data_dir)
    )


def payment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of users connected by reciprocal payments."""
    return network.payment_groups(
        _read_payments(spark, data_dir), _read_blocked_users(spark, data_dir)
    )


def blocked_money_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable user's hop count from the nearest blocked user in the payment graph."""
    return network.distance_from_blocked(
        _read_payments(spark, data_dir), _read_blocked_users(spark, data_dir)
    )
