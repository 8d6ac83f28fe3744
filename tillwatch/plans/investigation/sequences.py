"""Sequence analysis of each customer's payment history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
)

from tillwatch.functions import activity, clock, geo
from tillwatch.functions.basic import flag
from tillwatch.functions.money import ExactAmount
from tillwatch.operators.features import RAPID_GAP_SECONDS
from tillwatch.operators.histories import PAYMENT_ORDER, Histories
from tillwatch.operators.ordered import top_n_per_group
from tillwatch.operators.trailing import with_trailing_aggregates
from tillwatch.sources.inputs import read_input

# Travel is flagged as impossible if it exceeds both this distance and the speed of an airliner.
MIN_TRAVEL_KM = 100
MAX_SPEED_KMH = 900


def alert_drilldown_context(
    spark: SparkSession, data_dir: str, reach: int = 3
) -> DataFrame:
    """Return each alert with the customer's ``reach`` preceding and following payments.

    ``is_new_city`` flags the customer's first ever payment in a city.
    """
    payments = read_input(spark, data_dir, "served_txns").select(
        "customer_id",
        *PAYMENT_ORDER,
        "amount",
        "transaction_city",
        flag(activity.is_alert()).alias("is_alert"),
    )
    visit_keys = ["customer_id", "transaction_city"]
    is_new_city = flag(col("transaction_city").isNotNull() & (col("visit_no") == 1))

    def add_visit_number(df: DataFrame) -> DataFrame:
        visit_no = row_number().over(
            Window.partitionBy(*visit_keys).orderBy(*PAYMENT_ORDER)
        )
        return df.repartition("customer_id").withColumn("visit_no", visit_no)

    def mark_first_visits(df: DataFrame) -> DataFrame:
        first_visits = top_n_per_group(
            df, visit_keys, PAYMENT_ORDER, position="visit_no"
        )
        return df.join(
            first_visits.select("transaction_id", "visit_no"), "transaction_id", "left"
        )

    detail_cols = ["amount", "transaction_city", "is_alert"]
    offsets = {f"at_{index}": index - reach for index in range(2 * reach + 1)}
    payment = struct(*PAYMENT_ORDER, *detail_cols, is_new_city.alias("is_new_city"))
    return (
        Histories.of(payments)
        .map(add_visit_number, mark_first_visits)
        .map(lambda df: df.withColumn("payment", payment))
        .with_neighbours("payment", offsets)
        .rows()
        .filter(col("is_alert") == 1)
        .select(*PAYMENT_ORDER, posexplode(array(*offsets)).alias("place", "other"))
        .filter(col("other").isNotNull())
        .select(
            col("transaction_id").alias("alert_id"),
            (col("place") - reach).alias("position"),
            "other.transaction_id",
            clock.whole_seconds_between("timestamp", "other.timestamp").alias(
                "seconds_from_alert"
            ),
            *(f"other.{name}" for name in (*detail_cols, "is_new_city")),
        )
    )


def rapid_transaction_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's payments into bursts of two or more, at most five minutes apart.

    Bursts indicate card testing and cash-out. Payments in the same five-minute time bucket always
    belong to the same burst, so they are pre-aggregated and only the buckets are sessionized. This
    limits even the busiest account to 288 rows per day.
    """
    buckets = (
        read_input(spark, data_dir, "served_txns")
        .groupBy(
            "customer_id",
            clock.epoch_period("timestamp", RAPID_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min(struct(*PAYMENT_ORDER)).alias("first"),
            F.max("timestamp").alias("end_time"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *activity.activity_aggregates(),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("slot")
    gap = clock.whole_seconds_between(lag("end_time").over(window), "first.timestamp")
    return (
        buckets.withColumn("after_pause", gap > RAPID_GAP_SECONDS)
        .withColumn("run", count_if("after_pause").over(window))
        .groupBy("customer_id", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("end_time").alias("end_time"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            *activity.rollup_aggregates(),
        )
        .filter(col("transactions") > 1)
        .select(
            col("first.transaction_id").alias("first_transaction_id"),
            "customer_id",
            col("first.timestamp").alias("start_time"),
            "end_time",
            "transactions",
            "total_amount",
            "min_amount",
            "max_amount",
            "alerts",
        )
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive geolocated payments that imply an impossible travel speed."""
    geolocated = (
        read_input(spark, data_dir, "served_txns")
        .filter(geo.has_valid_coordinates(geo.TRANSACTION_COORDS))
        .select("customer_id", *PAYMENT_ORDER, *geo.TRANSACTION_COORDS)
    )
    payment = struct(*PAYMENT_ORDER, *geo.TRANSACTION_COORDS)
    origin = geo.CoordinateColumns("previous.latitude", "previous.longitude")
    distance = col("distance_km")
    gap = col("gap_seconds")
    return (
        Histories.of(geolocated)
        .with_neighbours(payment, {"previous": -1})
        .rows()
        .select(
            "transaction_id",
            "customer_id",
            col("previous.transaction_id").alias("previous_transaction_id"),
            geo.distance_km(origin, geo.TRANSACTION_COORDS).alias("distance_km"),
            clock.whole_seconds_between("previous.timestamp", "timestamp").alias(
                "gap_seconds"
            ),
        )
        .filter(
            distance > greatest(lit(MIN_TRAVEL_KM), gap * MAX_SPEED_KMH / clock.HOUR)
        )
        .withColumn("speed_kmh", try_divide(clock.HOUR * distance, gap))
    )


def limit_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive payments where trailing 30-day spend exceeds the monthly limit.

    Only a payment within the limit ends an episode, so their running count is the episode ID.
    """
    payments = read_input(spark, data_dir, "served_txns").select(
        "customer_id", *PAYMENT_ORDER, "amount"
    )

    def add_breach_flag(df: DataFrame) -> DataFrame:
        monthly_spend = ExactAmount.named("spent_month")
        return df.select(
            "customer_id",
            *PAYMENT_ORDER,
            "customer_monthly_limit",
            monthly_spend.as_double().alias("running_total"),
            flag(monthly_spend.exceeds("customer_monthly_limit")).alias("in_breach"),
        )

    first_payment = F.min(struct(*PAYMENT_ORDER))
    return (
        with_trailing_aggregates(Histories.of(payments), {"month": clock.MONTH})
        .with_cardholders(read_input(spark, data_dir, "cardholders"))
        .map(add_breach_flag)
        .with_running({"episode": 1 - col("in_breach")})
        .rows()
        .filter(col("in_breach") == 1)
        .groupBy("customer_id", "customer_monthly_limit", "episode")
        .agg(
            first_payment["transaction_id"].alias("first_transaction_id"),
            first_payment["timestamp"].alias("start_time"),
            F.max("timestamp").alias("end_time"),
            count("*").alias("transactions"),
            F.max("running_total").alias("peak_total"),
        )
        .select(
            "first_transaction_id",
            "customer_id",
            "customer_monthly_limit",
            "start_time",
            "end_time",
            "transactions",
            "peak_total",
        )
    )
