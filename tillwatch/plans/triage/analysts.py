"""Reports on triage state transitions and analyst workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, try_divide

from tillwatch.functions import clock
from tillwatch.operators import triage
from tillwatch.sources.inputs import read_input


def triage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of triage states, with the mean and max time in state.

    A null ``to_status`` marks cases that are still in ``from_status``.
    """
    seconds_in_state = clock.whole_seconds_between("acted_at", "next.acted_at")
    return (
        triage.with_next_action(read_input(spark, data_dir, "triage_actions"))
        .groupBy(
            col("triage_status").alias("from_status"),
            col("next.triage_status").alias("to_status"),
        )
        .agg(
            count("*").alias("actions"),
            avg(seconds_in_state).alias("mean_seconds_in_state"),
            F.max(seconds_in_state).alias("max_seconds_in_state"),
        )
    )


def analyst_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each analyst's actions per week, and how many of their resolutions were reopened.

    A resolution is ``reopened`` if the next action on the case sets another state, however much
    later it occurs. Actions with a null ``analyst_id`` are grouped together.
    """
    status = col("triage_status")
    is_resolved = status == triage.RESOLVED
    resolved_count = count_if(is_resolved)
    reopened_count = count_if(
        is_resolved & (col("next.triage_status") != triage.RESOLVED)
    )
    return (
        triage.with_next_action(read_input(spark, data_dir, "triage_actions"))
        .groupBy("analyst_id", clock.week_start("acted_at").alias("week_start"))
        .agg(
            count("*").alias("actions"),
            count_distinct("transaction_id").alias("cases"),
            count_if(status == triage.ESCALATED).alias("escalated"),
            resolved_count.alias("resolved"),
            reopened_count.alias("reopened"),
            try_divide(reopened_count, resolved_count).alias("reopen_rate"),
        )
    )
