"""Live dashboard metrics aggregated from the stream of served transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    size,
    struct,
    window,
)

from tillwatch.functions import activity, clock, money
from tillwatch.sources.daily import DailyTable
from tillwatch.sources.inputs import stream_input
from tillwatch.sources.scratch import resolve_output_folder
from tillwatch.streaming.runner import maintain_table


def hourly_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the output table of ``stream_hourly_alerts``."""
    path = f"{output_dir}/hourly_alerts"
    return DailyTable(spark, path, clock.utc_date("hour_start"), key="hour_start")


def profile_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the output table of ``stream_customer_profiles``, partitioned by last payment date."""
    path = f"{output_dir}/live_profiles"
    return DailyTable(spark, path, clock.utc_date("last_time"), key="customer_id")


def stream_hourly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert hourly transaction volume and alert metrics into ``hourly_alerts``.

    The streaming state is one row per hour, small enough to retain indefinitely, so there is no
    watermark and late rows always count towards their event-time window. Spark fixes the number of
    state partitions on the first run, so configure few shuffle partitions for this job.
    """
    hourly_metrics = (
        stream_input(spark, data_dir, "served_txns", files_per_batch)
        .groupBy(window("timestamp", "1 hour"))
        .agg(*activity.activity_aggregates())
        .select(col("window.start").alias("hour_start"), *activity.kpi_columns())
    )
    table = hourly_table(spark, resolve_output_folder(spark, output_dir))
    return maintain_table(
        table,
        hourly_metrics,
        partial(table.upsert, keys_move=False),
        output_mode="update",
    )


def stream_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each customer's totals and latest payment into ``live_profiles``.

    Spark's state store holds each customer's totals and set of cities, so earlier payments are
    never reread. Each batch upserts profiles only for the customers it contains.
    """
    served_txns = stream_input(spark, data_dir, "served_txns", files_per_batch)
    return maintain_profiles(served_txns, resolve_output_folder(spark, output_dir))


def maintain_profiles(served_txns: DataFrame, output_dir: str) -> DataFrame:
    """Run the ``stream_customer_profiles`` job on any stream of served transactions."""
    latest_txn = F.max(struct("timestamp", "transaction_id", "transaction_city"))
    profiles = served_txns.groupBy("customer_id").agg(
        count("*").alias("transactions"),
        money.total("amount").alias("total_amount"),
        count_if(activity.is_alert()).alias("alerts"),
        F.max("fraud_probability").alias("max_probability"),
        size(collect_set("transaction_city")).cast("bigint").alias("cities"),
        latest_txn["transaction_id"].alias("last_transaction_id"),
        latest_txn["timestamp"].alias("last_time"),
        latest_txn["transaction_city"].alias("last_city"),
    )
    table = profile_table(served_txns.sparkSession, output_dir)
    return maintain_table(table, profiles, table.upsert, output_mode="update")
