"""Payment volume metrics: row count and total amount per micro-batch, plus a cumulative row count."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.time import utc_day
from tillstream.sources.stored import AppendTable
from tillstream.streaming.run import MicroBatch, StreamRun

_VOLUME_SCHEMA = f"batch_no bigint, arrival_day date, row_count bigint, total_amount {schemas.MONEY_TOTAL_TYPE}, rows_so_far bigint"


def volume_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the volume table: one row per non-empty micro-batch, with ``arrival_day`` from its earliest payment."""
    return AppendTable(spark, f"{output}/volume", _VOLUME_SCHEMA)


def start_payment_volume(
    spark: SparkSession, source: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Record volume metrics for each incoming micro-batch, to reconcile a feed or replay against its source."""
    metrics_table = volume_table(spark, output)
    previous_label = max(metrics_table.labels(), default=None)

    def write_batch_metrics(batch: MicroBatch) -> None:
        nonlocal previous_label
        if batch.is_last and batch.rows.isEmpty():
            return
        df = batch.rows.withColumns({"batch_no": lit(0), "rows_so_far": lit(1)})
        if previous_label is not None:
            previous_counts = metrics_table.read(previous_label).select(
                "batch_no", "rows_so_far"
            )
            df = df.unionByName(previous_counts, allowMissingColumns=True)
        summary = df.agg(
            (F.max("batch_no") + 1).alias("batch_no"),
            utc_day(F.min("arrival_ts")).alias("arrival_day"),
            count("arrival_ts").alias("row_count"),
            coalesce(F.sum("amount"), lit(0)).alias("total_amount"),
            F.sum("rows_so_far").alias("rows_so_far"),
        )
        metrics_table.append(summary, batch.label)
        previous_label = batch.label

    return run.start(
        run.read_records(spark, source, schemas.PAYMENTS).select(
            "arrival_ts", "amount"
        ),
        write_batch_metrics,
    )
