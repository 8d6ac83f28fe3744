"""Approximate metrics from mergeable sketches: one scan, with shuffle size independent of row count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from tillwatch.functions import activity, clock
from tillwatch.functions.basic import flag
from tillwatch.operators.features import HIGH_AMOUNT, VERY_HIGH_AMOUNT
from tillwatch.sources.inputs import read_input

ACTIVE_DAYS = (1, 7, 30)
# 2^13 HyperLogLog registers: a standard error of 1.2% in at most 8 KB.
HLL_BITS = 13

AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000

# This many counters keeps the count error below 0.2% of a city's rows. A 1.5% threshold therefore
# includes every account with a 2% share and none below 1%; fewer than 100 accounts can qualify.
HEAVY_HITTER_COUNTERS = 2_000
HEAVY_HITTER_SHARE = 0.015
HEAVY_HITTER_CANDIDATES = 100


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per city over rolling 1-, 7- and 30-day windows."""
    # Hash the ID because the sketch ignores empty strings.
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), HLL_BITS)
    city_window = Window.partitionBy("transaction_city").orderBy("day_number")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("customers").over(
                city_window.rangeBetween(1 - days, Window.currentRow)
            )
        ).alias(f"customers_{days}d")
        for days in ACTIVE_DAYS
    ]
    return (
        read_input(spark, data_dir, "served_txns")
        .groupBy("transaction_city", clock.utc_date("timestamp").alias("txn_date"))
        .agg(count("*").alias("transactions"), customer_sketch.alias("customers"))
        .withColumn("day_number", unix_date("txn_date"))
        .select("transaction_city", "txn_date", "transactions", *estimates)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles by category and alert status to assess the high-amount thresholds."""
    quantiles = percentile_approx(
        "amount", list(AMOUNT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_input(spark, data_dir, "served_txns")
        .groupBy("merchant_category", flag(activity.is_alert()).alias("is_alert"))
        .agg(
            count("*").alias("transactions"),
            *(
                count_if(col("amount") > threshold).alias(f"over_{threshold}")
                for threshold in (HIGH_AMOUNT, VERY_HIGH_AMOUNT)
            ),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(AMOUNT_QUANTILES)
            ),
        )
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 2% of a city's transactions using a frequent-items sketch."""
    candidates = call_function(
        "approx_top_k",
        col("customer_id"),
        lit(HEAVY_HITTER_CANDIDATES),
        lit(HEAVY_HITTER_COUNTERS),
    )
    return (
        read_input(spark, data_dir, "served_txns")
        .groupBy("transaction_city")
        .agg(count("*").alias("city_transactions"), candidates.alias("candidates"))
        .select(
            "*", inline("candidates").alias("customer_id", "estimated_transactions")
        )
        .filter(
            col("estimated_transactions")
            >= HEAVY_HITTER_SHARE * col("city_transactions")
        )
        .select(
            "transaction_city",
            "customer_id",
            "city_transactions",
            "estimated_transactions",
        )
    )
