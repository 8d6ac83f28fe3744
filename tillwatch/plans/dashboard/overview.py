"""Transaction volume and alerts over time and by segment.

Every report pre-aggregates the served transactions before shuffling, so skew towards one day,
category or account adds no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from tillwatch.functions import activity, clock, money
from tillwatch.functions.basic import zero_if_null
from tillwatch.operators import periods
from tillwatch.operators.evaluation import (
    CANDIDATE_THRESHOLDS,
    highest_threshold_reached,
)
from tillwatch.sources.inputs import create_literal_df, read_input

TREND_DAYS = 7

# Cube level names, indexed by Spark's grouping ID for (category, device).
CUBE_LEVELS = ("both", "category", "device", "total")


def kpis_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for today, the last 7 days, the last 30 days and all time."""
    return headline_figures(read_input(spark, data_dir, "served_txns"))


def headline_figures(served: DataFrame) -> DataFrame:
    """Compute ``kpis_by_date_range`` for any stored table of scored transactions."""
    reference_time = periods.latest_time(served)
    # The ranges are nested, so aggregate each row once, under the narrowest range containing it.
    narrowest_range_index = coalesce(
        *(
            when(periods.in_date_range(name, reference_time), index)
            for index, name in enumerate(periods.DATE_RANGES, start=1)
        )
    )
    enclosing_ranges = F.slice(
        lit(list(periods.DATE_RANGES)), "narrowest", len(periods.DATE_RANGES)
    )
    return (
        served.groupBy("customer_id", narrowest_range_index.alias("narrowest"))
        .agg(*activity.activity_aggregates())
        .withColumn("date_range", explode(enclosing_ranges))
        .groupBy("date_range")
        .agg(
            *activity.rollup_aggregates(),
            count_distinct("customer_id").alias("customers")
        )
        .select("date_range", *activity.kpi_columns(), "customers")
    )


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, alerts and a rolling 7-day alert rate, including empty days."""
    daily_activity = (
        read_input(spark, data_dir, "served_txns")
        .groupBy(clock.utc_date("timestamp").alias("txn_date"))
        .agg(*activity.activity_aggregates())
    )
    window = Window.orderBy("txn_date").rowsBetween(1 - TREND_DAYS, Window.currentRow)
    rolling_alert_rate = try_divide(
        F.sum("alerts").over(window), F.sum("transactions").over(window)
    )
    return periods.fill_missing_dates(daily_activity, "txn_date").select(
        "txn_date", *activity.kpi_columns(), rolling_alert_rate.alias("alert_rate_7d")
    )


def weekday_hour_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions and alerts for each of the week's 168 hours; Sunday is day 1."""
    hourly_activity = (
        read_input(spark, data_dir, "served_txns")
        .groupBy(
            clock.weekday_from_sunday("timestamp").alias("weekday"),
            clock.utc_hour("timestamp").alias("hour"),
        )
        .agg(*activity.activity_aggregates())
    )
    weekday_hours = [(weekday, hour) for weekday in range(1, 8) for hour in range(24)]
    spine = create_literal_df(spark, weekday_hours, {"weekday": "int", "hour": "int"})
    return spine.join(hourly_activity, spine.columns, "left").select(
        *spine.columns, *activity.kpi_columns()
    )


def category_device_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and alerts by merchant category and device, with all subtotals.

    ``level`` distinguishes a subtotal from a group whose category or device is null.
    """
    dimensions = ["merchant_category", "device_type"]
    level = get(lit(list(CUBE_LEVELS)), grouping_id().cast("int"))
    return (
        read_input(spark, data_dir, "served_txns")
        .groupBy(*dimensions)
        .agg(*activity.activity_aggregates())
        .cube(*dimensions)
        .agg(*activity.rollup_aggregates(), level.alias("level"))
        .select("level", *dimensions, *activity.kpi_columns())
    )


def threshold_change_impact(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute how analyst workload would change at each threshold, without rescoring."""
    highest_threshold = col("reached")
    candidate_alerts = (
        read_input(spark, data_dir, "served_txns")
        .filter((col("fraud_probability") >= min(thresholds)) | activity.is_alert())
        .withColumn("reached", highest_threshold_reached(thresholds))
    )
    exploded_thresholds = explode(lit(list(thresholds))).alias("threshold")
    is_flagged = highest_threshold >= col("threshold")
    daily_impact = (
        candidate_alerts.groupBy(
            clock.utc_date("timestamp").alias("txn_date"), "reached"
        )
        .agg(*activity.activity_aggregates())
        .select("*", exploded_thresholds)
        .groupBy("threshold", "txn_date")
        .agg(
            F.sum(when(is_flagged, col("transactions")).otherwise(0)).alias("flagged"),
            money.total(when(is_flagged, col("total_amount"))).alias("flagged_amount"),
            F.sum(when(is_flagged, col("alerts")).otherwise(0)).alias("kept"),
            F.sum("alerts").alias("alerts"),
        )
    )
    customer_flags = (
        candidate_alerts.groupBy("customer_id")
        .agg(F.max("reached").alias("reached"))
        .select("*", exploded_thresholds)
        .select("threshold", when(is_flagged, 1).alias("customers"))
    )
    metrics = {
        "flagged": F.sum("flagged"),
        "flagged_amount": money.total("flagged_amount"),
        "flagged_customers": F.sum("customers"),
        "gained": F.sum("flagged") - F.sum("kept"),
        "lost": F.sum("alerts") - F.sum("kept"),
        "peak_daily_flagged": F.max("flagged"),
    }
    return (
        create_literal_df(
            spark, [(threshold,) for threshold in thresholds], {"threshold": "double"}
        )
        .unionByName(daily_impact, allowMissingColumns=True)
        .unionByName(customer_flags, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(*(zero_if_null(metric).alias(name) for name, metric in metrics.items()))
    )
