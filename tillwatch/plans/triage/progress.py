"""Triage progress reports: alert counts by state and the daily backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    stack,
    struct,
    when,
)

from tillwatch.functions import clock, money
from tillwatch.functions.basic import zero_if_null
from tillwatch.operators import periods, triage
from tillwatch.operators.ordered import with_running
from tillwatch.plans.triage.queue import read_alerts_with_state, read_served_alerts
from tillwatch.sources.inputs import create_literal_df, read_input


def triage_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each triage state's alert count, total amount and exact median time to reach it."""
    seconds_to_state = clock.whole_seconds_between("timestamp", "updated_at")
    wait_histogram = (
        read_alerts_with_state(spark, data_dir)
        .groupBy("triage_status", seconds_to_state.alias("wait"))
        .agg(
            count("*").alias("alerts"),
            count("updated_at").alias("decided"),
            money.total("amount").alias("amount"),
            F.min("timestamp").alias("oldest"),
        )
    )
    # The median averages the one or two wait times whose rank range includes the midpoint.
    last_position = col("last_position")
    midpoint = col("last_position_overall") / 2
    contains_midpoint = midpoint.between(last_position - col("decided"), last_position)
    all_states = [(state,) for state in triage.TRIAGE_STATES]
    return (
        with_running(
            wait_histogram, ["triage_status"], ["wait"], {"last_position": "decided"}
        )
        .unionByName(
            create_literal_df(spark, all_states, {"triage_status": "string"}),
            allowMissingColumns=True,
        )
        .groupBy("triage_status")
        .agg(
            zero_if_null(F.sum("alerts")).alias("alerts"),
            money.total("amount").alias("alert_amount"),
            F.min("oldest").alias("oldest_alert_time"),
            avg(when(contains_midpoint, col("wait"))).alias("median_seconds_to_state"),
        )
    )


def daily_triage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the end-of-day alert count for each triage state.

    An alert contributes +1 when it enters a state and -1 when it leaves. The backlog is the
    running sum of these deltas, which avoids a cross join of alerts and days.
    """
    served_txns = read_input(spark, data_dir, "served_txns")
    date_spine = periods.build_date_spine(
        served_txns.select(clock.utc_date("timestamp").alias("backlog_date")),
        "backlog_date",
    )
    date_state_grid = date_spine.select(
        "backlog_date",
        explode(lit(list(triage.TRIAGE_STATES))).alias("triage_status"),
        lit(True).alias("is_reported"),
    )
    deltas = _state_transitions(
        read_served_alerts(spark, data_dir),
        read_input(spark, data_dir, "triage_actions"),
    )
    cumulative_window = Window.partitionBy("triage_status").orderBy("backlog_date")
    return (
        deltas.unionByName(date_state_grid, allowMissingColumns=True)
        .groupBy("backlog_date", "triage_status")
        .agg(
            F.sum("change").alias("change"), bool_or("is_reported").alias("is_reported")
        )
        .withColumn("alerts", zero_if_null(F.sum("change").over(cumulative_window)))
        .filter("is_reported")
        .select("backlog_date", "triage_status", "alerts")
    )


def _state_transitions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per ``backlog_date`` on which an alert enters (+1) or leaves (-1) a state."""
    alert_dates = alerts.select(
        "transaction_id", clock.utc_date("timestamp").alias("raised_on")
    )
    # Keeping only each transaction's end-of-day state limits the window below to one row per day.
    end_of_day_status = F.max(struct("acted_at", "action_id", "triage_status"))[
        "triage_status"
    ]
    txn_window = Window.partitionBy("transaction_id").orderBy("acted_on")
    entry_exit_deltas = stack(lit(2), "entered", lit(1), "left", lit(-1))
    deltas = (
        actions.filter(triage.is_valid_action())
        .groupBy("transaction_id", clock.utc_date("acted_at").alias("acted_on"))
        .agg(end_of_day_status.alias("entered"))
        .withColumn("left", lag("entered", 1, triage.NEW).over(txn_window))
        .join(alert_dates, "transaction_id")
        .select(
            greatest("raised_on", "acted_on").alias("backlog_date"),
            entry_exit_deltas.alias("triage_status", "change"),
        )
    )
    return deltas.union(alert_dates.select("raised_on", lit(triage.NEW), lit(1)))
