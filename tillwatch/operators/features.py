"""Feature definitions shared by the batch, incremental, streaming and training jobs.

Building the expressions takes thousands of JVM calls, so they are cached to avoid repeating that
cost in every micro-batch.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from tillwatch import layouts
from tillwatch.functions import clock
from tillwatch.functions.basic import flag, zero_if_null
from tillwatch.functions.money import ExactAmount
from tillwatch.operators.histories import Histories
from tillwatch.operators.trailing import with_trailing_aggregates

# Thresholds for the risk flags.
NIGHT_HOURS = (0, 1, 2, 3, 4, 5, 22, 23)
BUSINESS_HOURS = (9, 17)
RAPID_GAP_SECONDS = 300
HIGH_AMOUNT = 500
VERY_HIGH_AMOUNT = 1000
UNUSUAL_SPENDING_FACTOR = 3
YOUNG_UNDER_AGE = 25
SENIOR_OVER_AGE = 65

# Identifier, context and label columns of the training table, which are not model inputs.
NON_FEATURE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "timestamp",
    "is_fraud",
    "merchant_category",
    "device_type",
    "transaction_city",
    "customer_home_city",
    "txn_lat",
    "txn_lon",
    "home_lat",
    "home_lon",
)


def point_in_time_features(
    transactions: DataFrame, cardholders: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add cardholder attributes and features derived as of each transaction's second.

    ``transactions`` needs a unique ``transaction_id``, a ``customer_id``, a ``timestamp`` and an
    ``amount``, and should be materialized. Gaps and trailing windows are computed separately for
    each value of the ``within`` columns.
    """
    histories = Histories.of(transactions, within)
    enriched = with_trailing_aggregates(
        histories, {"day": clock.DAY, "month": clock.MONTH}
    )
    df = enriched.with_cardholders(cardholders).rows()
    return df.select(
        *transactions.columns,
        *layouts.CARDHOLDER_DETAILS_SCHEMA,
        *_trailing_window_features(),
    )


def whole_history_features(
    transactions: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Add cardholder attributes and derived features as the training table defines them.

    Despite their names, the 24-hour and one-month aggregates cover the customer's whole history,
    including later rows. Weekdays start at 0 for Monday, and the first transaction has a gap of 0.
    """
    enriched = (
        Histories.of(transactions)
        .with_neighbours("timestamp", {"previous_time": -1})
        .with_lifetime_totals()
    )
    return (
        enriched.with_cardholders(cardholders)
        .rows()
        .select(
            *transactions.columns,
            *layouts.CARDHOLDER_DETAILS_SCHEMA,
            *_lifetime_features(),
        )
        .fillna({"time_diff_from_last_txn": 0.0})
    )


def feature_columns(training_df: DataFrame) -> list[str]:
    """Return the names of the model input columns in a training table."""
    return [name for name in training_df.columns if name not in NON_FEATURE_COLUMNS]


@cache
def scoring_inputs() -> tuple[Column, ...]:
    """Return the features in the order and types that models expect, replacing nulls with 0."""
    return tuple(
        zero_if_null(name).cast(dtype).alias(name)
        for name, dtype in layouts.SCORING_INPUT_SCHEMA.items()
    )


@cache
def _trailing_window_features() -> tuple[Column, ...]:
    return _derived_features(
        weekday=clock.weekday_from_sunday("timestamp"),
        gap=col("gap_seconds"),
        payments=col("count_day"),
        amounts=col("count_day"),
        day_spent=ExactAmount.named("spent_day"),
        month_spent=ExactAmount.named("spent_month"),
    )


@cache
def _lifetime_features() -> tuple[Column, ...]:
    return _derived_features(
        weekday=clock.weekday_from_monday("timestamp"),
        gap=clock.seconds_between("previous_time", "timestamp"),
        payments=col("lifetime_count"),
        amounts=col("lifetime_amounts"),
        day_spent=ExactAmount.named("lifetime_spent"),
        month_spent=ExactAmount.named("lifetime_spent"),
    )


def _derived_features(
    *,
    weekday: Column,
    gap: Column,
    payments: Column,
    amounts: Column,
    day_spent: ExactAmount,
    month_spent: ExactAmount,
) -> tuple[Column, ...]:
    """Build the features. ``payments`` counts recent rows and ``amounts`` their non-null amounts."""
    amount = col("amount")
    age = col("customer_age")
    hour = clock.utc_hour("timestamp")
    day_total = day_spent.as_double()
    avg_amount = try_divide(day_total, amounts)
    is_unusual = ExactAmount.of(amount).exceeds_padded_mean(
        day_spent, amounts, UNUSUAL_SPENDING_FACTOR
    )
    features = {
        "hour": hour,
        "weekday": weekday,
        "is_weekend": flag(clock.weekday_from_monday("timestamp") >= 5),
        "is_night_txn": flag(hour.isin(*NIGHT_HOURS)),
        "is_business_hours": flag(hour.between(*BUSINESS_HOURS)),
        "time_diff_from_last_txn": gap,
        "is_rapid_txn": flag(gap <= RAPID_GAP_SECONDS),
        "customer_txn_count_24h": payments,
        "customer_total_amount_24h": day_total,
        "customer_avg_amount_24h": avg_amount,
        "is_high_amount": flag(amount > HIGH_AMOUNT),
        "is_very_high_amount": flag(amount > VERY_HIGH_AMOUNT),
        "customer_total_amount_1month": month_spent.as_double(),
        "exceeds_monthly_limit": flag(month_spent.exceeds("customer_monthly_limit")),
        "amount_over_avg24h": try_divide(amount, avg_amount + 1),
        "is_unusual_spending": flag(is_unusual),
        "risk_amount_interaction": col("risk_score") * amount / 1000,
        "is_young_customer": flag(age < YOUNG_UNDER_AGE),
        "is_senior_customer": flag(age > SENIOR_OVER_AGE),
    }
    return tuple(value.alias(name) for name, value in features.items())
