"""Heuristic rules for scoring customer risk and flagging suspicious transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, least, lit, when

from tillwatch.functions.basic import deterministic_uniforms, flag
from tillwatch.operators.skew import salted_join

# An issuer adds an uplift to a share of scores and a small adjustment to any, up to a maximum.
UPLIFT_POINTS = 2
UPLIFT_PROBABILITY = 0.3
MAX_ADJUSTMENT = 2
MAX_RISK_SCORE = 10

# The probability that a transaction is fraudulent when a rule fires, and when none does.
RULE_PROBABILITIES = {"over_limit": 0.5, "risky_away": 0.25, "on_tablet": 0.05}
BACKGROUND_PROBABILITY = 0.02

# Trigger conditions for the fraud rules.
OVER_LIMIT_PERCENT = 130
RISKY_SCORE = 8
RISKY_DEVICE = "Tablet"


def with_risk_points(cardholders: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the points for age, limit and home city, their sum ``base_score``, and ``max_score``."""
    age = col("customer_age")
    limit = col("customer_monthly_limit")
    city_risk_df = cities.select(
        col("city").alias("customer_home_city"), "is_high_risk"
    )
    points = {
        "age_points": when(age < 25, 2).when(age > 60, 1).otherwise(0),
        "limit_points": when(limit >= 5000, 3).when(limit >= 2500, 2).otherwise(1),
        "city_points": when(col("is_high_risk") == 1, 2).otherwise(1),
    }
    base_score = sum(points.values())
    max_score = least(base_score + UPLIFT_POINTS + MAX_ADJUSTMENT, lit(MAX_RISK_SCORE))
    return (
        cardholders.join(city_risk_df, "customer_home_city", "left")
        .withColumns(points | {"base_score": base_score, "max_score": max_score})
        .drop("is_high_risk")
    )


def impute_missing_scores(
    cardholders: DataFrame, cities: DataFrame, seed: int
) -> DataFrame:
    """Fill null risk scores with the rule-based score plus a seeded random uplift and adjustment."""
    uplift_draw, adjustment_draw, *_ = deterministic_uniforms("customer_id", seed)
    sampled_score = (
        col("base_score")
        + UPLIFT_POINTS * flag(uplift_draw < UPLIFT_PROBABILITY)
        + floor(adjustment_draw * (MAX_ADJUSTMENT + 1)).cast("int")
    )
    score = coalesce("risk_score", least(sampled_score, lit(MAX_RISK_SCORE)))
    imputed_df = with_risk_points(cardholders, cities).withColumn("risk_score", score)
    return imputed_df.select(*cardholders.columns)


def with_rule_hits(transactions: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Add one 0/1 column per fraud rule. A rule with a null input does not fire."""
    # A single division gives the double nearest the true threshold, so the comparison is exact.
    amount_threshold = (
        col("customer_monthly_limit").cast("bigint") * OVER_LIMIT_PERCENT / 100
    )
    is_outside_home_city = col("transaction_city") != col("customer_home_city")
    return salted_join(transactions, cardholders, ["customer_id"]).select(
        *transactions.columns,
        flag(col("amount") > amount_threshold).alias("over_limit"),
        flag((col("risk_score") >= RISKY_SCORE) & is_outside_home_city).alias(
            "risky_away"
        ),
        flag(col("device_type") == RISKY_DEVICE).alias("on_tablet"),
    )


def rule_probability() -> Column:
    """Return the fraud probability implied by the rule hits, treating causes as independent."""
    non_fraud_prob = lit(1 - BACKGROUND_PROBABILITY)
    for rule, prob in RULE_PROBABILITIES.items():
        non_fraud_prob *= 1 - prob * col(rule)
    return 1 - non_fraud_prob


def sample_fraud_cause(
    seed: int, background_prob: float = BACKGROUND_PROBABILITY
) -> Column:
    """Sample each rule hit, then ``background``, and return the first success; null for no fraud."""
    cause_probs = {rule: prob * col(rule) for rule, prob in RULE_PROBABILITIES.items()}
    cause_probs["background"] = lit(background_prob)
    draws = dict(
        zip(cause_probs, deterministic_uniforms("transaction_id", seed), strict=True)
    )
    return coalesce(
        *(when(draws[cause] < prob, cause) for cause, prob in cause_probs.items())
    )
