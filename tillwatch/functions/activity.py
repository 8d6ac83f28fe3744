"""The alert predicate, and the volume and alert KPIs shared by all dashboard pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, try_divide, when

from tillwatch.functions import money
from tillwatch.functions.basic import zero_if_null


def is_alert() -> Column:
    """Return whether a served transaction's score meets its threshold, or false if unscored."""
    probability = col("fraud_probability")
    threshold = col("threshold_used")
    return probability.isNotNull() & threshold.isNotNull() & (probability >= threshold)


def severity_order() -> list[Column]:
    """Return the sort order for alert review: descending fraud probability, then descending amount."""
    return [desc("fraud_probability"), desc("amount"), asc("transaction_id")]


def activity_aggregates() -> list[Column]:
    """Return the aggregates over served transactions that ``kpi_columns`` uses as input."""
    return [
        count("*").alias("transactions"),
        money.total("amount").alias("total_amount"),
        count_if(is_alert()).alias("alerts"),
        money.total(when(is_alert(), col("amount"))).alias("alert_amount"),
        count("fraud_probability").alias("scored"),
        F.sum("fraud_probability").alias("probability_sum"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll ``activity_aggregates`` up to a coarser grain."""
    return [
        F.sum("transactions").alias("transactions"),
        money.total("total_amount").alias("total_amount"),
        F.sum("alerts").alias("alerts"),
        money.total("alert_amount").alias("alert_amount"),
        F.sum("scored").alias("scored"),
        F.sum("probability_sum").alias("probability_sum"),
    ]


def kpi_columns() -> list[Column]:
    """Return the six KPI columns derived from ``activity_aggregates``.

    Empty groups have null aggregates: their counts and amounts become 0 and their ratios stay null.
    """
    additive_columns = ("transactions", "total_amount", "alerts", "alert_amount")
    return [
        *(zero_if_null(name).alias(name) for name in additive_columns),
        try_divide("alerts", "transactions").alias("alert_rate"),
        try_divide("probability_sum", "scored").alias("mean_probability"),
    ]
