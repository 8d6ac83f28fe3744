"""Reports on the outcomes of served alerts and on label maturity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillwatch.functions import activity, clock, money
from tillwatch.functions.basic import ratio_or_zero
from tillwatch.operators.outcomes import latest_finding, with_outcome
from tillwatch.operators.skew import salted_join
from tillwatch.sources.inputs import read_input

LABEL_AGES = (1, 7, 14, 30, 60)


def alert_outcome_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert outcomes, missed fraud, precision and recall per week and threshold.

    ``precision`` excludes pending alerts from its denominator; ``confirmed_share`` includes them.
    """
    served = read_input(spark, data_dir, "served_txns")
    scored = served.dropna(subset=["fraud_probability", "threshold_used"])
    is_alert = activity.is_alert()
    label = col("is_fraud")
    true_positives = col("confirmed_fraud")
    metrics = {
        "confirmed_share": ratio_or_zero(true_positives, "alerts"),
        "precision": ratio_or_zero(
            true_positives, true_positives + col("confirmed_genuine")
        ),
        "recall": ratio_or_zero(true_positives, true_positives + col("missed_frauds")),
    }
    return (
        with_outcome(scored, read_input(spark, data_dir, "fraud_outcomes"))
        .groupBy(clock.week_start("timestamp").alias("week_start"), "threshold_used")
        .agg(
            count_if(is_alert).alias("alerts"),
            count_if(is_alert & (label == 1)).alias("confirmed_fraud"),
            count_if(is_alert & (label == 0)).alias("confirmed_genuine"),
            count_if(is_alert & label.isNull()).alias("pending"),
            count_if(~is_alert & (label == 1)).alias("missed_frauds"),
        )
        .withColumns(metrics)
    )


def outcome_maturity_by_week(
    spark: SparkSession, data_dir: str, ages: Sequence[int] = LABEL_AGES
) -> DataFrame:
    """Compare each week's fraud labels as of ``ages`` days after payment with the final labels.

    Shows how long labels take to become reliable enough for training.
    """
    payments = read_input(spark, data_dir, "served_txns")[
        "transaction_id", "timestamp", "amount"
    ]
    outcomes = read_input(spark, data_dir, "fraud_outcomes")
    matched_outcomes = salted_join(
        outcomes, payments, ["transaction_id"], "outcome_id"
    ).dropna()

    def get_label_at_age(days: int) -> Column:
        outcome = latest_finding(clock.seconds_before("timestamp", -days * clock.DAY))
        return struct(lit(days).alias("age_days"), outcome["is_fraud"].alias("then"))

    label_at_age = col("then")
    final_label = col("final")
    return (
        payments.unionByName(matched_outcomes, allowMissingColumns=True)
        .groupBy(*payments.columns)
        .agg(
            latest_finding()["is_fraud"].alias("final"),
            array(*map(get_label_at_age, ages)).alias("ages"),
        )
        .select("*", inline("ages"))
        .groupBy(clock.week_start("timestamp").alias("week_start"), "age_days")
        .agg(
            count("*").alias("transactions"),
            count_if(final_label == 1).alias("final_frauds"),
            count(label_at_age).alias("decided"),
            count_if(label_at_age == 1).alias("frauds"),
            money.total(when(label_at_age == 1, col("amount"))).alias("fraud_amount"),
            count_if(label_at_age != final_label).alias("overturned"),
        )
    )
