"""Customer spending profiles and risk rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tillwatch.functions import activity, money
from tillwatch.functions.money import ExactAmount
from tillwatch.operators import periods
from tillwatch.sources.inputs import read_input


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile spending, cities, alerts and limit usage for every cardholder or paying customer.

    ``limit_use`` is the spending in the table's last 30 days divided by the monthly limit.
    """
    served = read_input(spark, data_dir, "served_txns")
    return profiles_of(served, read_input(spark, data_dir, "cardholders"))


def profiles_of(served: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Build ``customer_profiles`` from any materialized table of scored transactions."""
    is_recent = periods.in_date_range("30d", periods.latest_time(served))
    spending_df = served.groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        money.total("amount").alias("total_amount"),
        money.total(when(is_recent, col("amount"))).alias("recent"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        count_distinct("transaction_city").alias("cities"),
        count_if(activity.is_alert()).alias("alerts"),
        avg("fraud_probability").alias("mean_probability"),
        F.max("fraud_probability").alias("max_probability"),
    )
    most_frequent = F.min(struct(-col("count"), "merchant_category"))
    top_categories_df = (
        served.filter(col("merchant_category").isNotNull())
        .groupBy("customer_id", "merchant_category")
        .count()
        .groupBy("customer_id")
        .agg(most_frequent["merchant_category"].alias("top_category"))
    )
    cardholder_records_df = cardholders.withColumn("has_record", lit(1))
    return (
        spending_df.join(top_categories_df, "customer_id", "left")
        .join(cardholder_records_df, "customer_id", "full")
        .fillna(
            0,
            [
                "has_record",
                "transactions",
                "total_amount",
                "recent",
                "cities",
                "alerts",
            ],
        )
        .select(
            "customer_id",
            "has_record",
            "risk_score",
            "transactions",
            "total_amount",
            try_divide("total_amount", "transactions").alias("mean_amount"),
            "first_time",
            "last_time",
            "cities",
            "top_category",
            "alerts",
            "mean_probability",
            "max_probability",
            try_divide("recent", "customer_monthly_limit").alias("limit_use"),
        )
    )


def top_risk_customers(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` customers by total amount of alerted transactions."""
    alert_amount = ExactAmount.named("flagged")
    sort_order = [
        *map(desc, alert_amount.sort_keys()),
        desc("alerts"),
        asc("customer_id"),
    ]
    top_df = (
        read_input(spark, data_dir, "served_txns")
        .filter(activity.is_alert())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("alerts"),
            *ExactAmount.of("amount").total().alias("flagged"),
            F.max("fraud_probability").alias("max_probability"),
            F.max("timestamp").alias("last_alert_time"),
        )
        .join(read_input(spark, data_dir, "cardholders"), "customer_id", "left")
        .orderBy(*sort_order)
        .limit(count)
    )
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"),
        "customer_id",
        "alerts",
        alert_amount.as_double().alias("alert_amount"),
        "max_probability",
        "last_alert_time",
        "risk_score",
        "customer_home_city",
    )
