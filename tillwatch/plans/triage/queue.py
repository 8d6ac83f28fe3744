"""Alert prioritization for analyst review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions import activity
from tillwatch.operators import triage
from tillwatch.operators.ordered import top_n_per_group, with_running
from tillwatch.sources.inputs import read_input


def read_served_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the served transactions that reached their alert threshold."""
    return read_input(spark, data_dir, "served_txns").filter(activity.is_alert())


def read_alerts_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read alerts with their current ``triage_status`` and its ``updated_at`` timestamp."""
    states = triage.get_current_states(read_input(spark, data_dir, "triage_actions"))
    return triage.with_triage_state(read_served_alerts(spark, data_dir), states)


def ranked_alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analyst work queue by ranking unresolved alerts, most severe first."""
    return alert_queue(read_alerts_with_state(spark, data_dir))


def alert_queue(alerts: DataFrame) -> DataFrame:
    """Build the ``ranked_alert_queue`` from any DataFrame of alerts with a ``triage_status``."""
    output_columns = [
        "transaction_id",
        "customer_id",
        "timestamp",
        "amount",
        "transaction_city",
        "fraud_probability",
        "triage_status",
    ]
    unresolved = alerts.select(*output_columns).filter(
        col("triage_status") != triage.RESOLVED
    )
    queue = with_running(
        unresolved, [], activity.severity_order(), {"queue_position": lit(1)}
    )
    return queue.select("queue_position", *output_columns)


def top_alerts_per_city(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` most severe alerts per city, with the city's total alert count."""
    alerts = read_served_alerts(spark, data_dir)
    city_counts = alerts.groupBy(col("transaction_city").alias("city")).agg(
        F.count("*").alias("city_alerts")
    )
    top_alerts = top_n_per_group(
        alerts, ["transaction_city"], activity.severity_order(), count, "position"
    )
    return top_alerts.join(
        city_counts, col("transaction_city").eqNullSafe(col("city"))
    ).select(
        "transaction_city",
        "position",
        "transaction_id",
        "customer_id",
        "amount",
        "fraud_probability",
        "city_alerts",
    )
