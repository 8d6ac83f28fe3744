"""Streaming features and predictions that match the batch results after every micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions import clock
from tillwatch.models.registry import ModelCatalog
from tillwatch.models.trees import TreeModel
from tillwatch.operators import cleaning
from tillwatch.sources.daily import DailyTable
from tillwatch.sources.inputs import read_input, stream_input
from tillwatch.sources.scratch import resolve_output_folder
from tillwatch.streaming.ledger import PAYMENT_COLUMNS, PaymentLedger
from tillwatch.streaming.runner import maintain_table

_PAYMENT_COLUMNS = ("transaction_id", "customer_id", "timestamp", "amount")

VELOCITY_FEATURES = (
    "time_diff_from_last_txn",
    "is_rapid_txn",
    "customer_txn_count_24h",
    "customer_total_amount_24h",
    "customer_avg_amount_24h",
    "customer_total_amount_1month",
    "exceeds_monthly_limit",
    "amount_over_avg24h",
    "is_unusual_spending",
)


def stream_velocity_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain time between payments, 24-hour aggregates and 30-day totals in ``live_velocity``.

    A late message or correction also updates other payments whose lookback windows it affects.
    """
    messages = stream_input(spark, data_dir, "txn_messages", files_per_batch)
    cardholders = read_input(spark, data_dir, "cardholders")
    return maintain_velocity(
        messages, resolve_output_folder(spark, output_dir), cardholders
    )


def maintain_velocity(
    messages: DataFrame, output_dir: str, cardholders: DataFrame
) -> DataFrame:
    """Run the ``stream_velocity_features`` job on any message stream with a ``value`` column."""
    table = velocity_table(messages.sparkSession, output_dir)
    return _maintain_from_features(
        table,
        messages,
        cardholders,
        lambda df: df.select(*_PAYMENT_COLUMNS, *VELOCITY_FEATURES),
    )


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score transactions as they arrive and keep ``live_predictions`` up to date.

    A payment is rescored when its features change, so an alert can be raised or withdrawn
    later. The current model is loaded and validated before the stream starts.
    """
    model = ModelCatalog.open(spark, data_dir, registry_dir).current()
    messages = stream_input(spark, data_dir, "txn_messages", files_per_batch)
    cardholders = read_input(spark, data_dir, "cardholders")
    return maintain_predictions(
        messages, resolve_output_folder(spark, output_dir), cardholders, model
    )


def maintain_predictions(
    messages: DataFrame, output_dir: str, cardholders: DataFrame, model: TreeModel
) -> DataFrame:
    """Run the ``stream_score_transactions`` job with any model on any stream with a ``value``."""
    table = prediction_table(messages.sparkSession, output_dir)
    return _maintain_from_features(
        table, messages, cardholders, lambda df: model.score(df, keep=_PAYMENT_COLUMNS)
    )


def read_current_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read predicted fraud as of the last committed batch. Safe to call while the stream runs."""
    return (
        prediction_table(spark, output_dir)
        .read()
        .filter(col("is_fraud_predicted") == 1)
    )


def velocity_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the output table of ``stream_velocity_features``."""
    return DailyTable(spark, f"{output_dir}/live_velocity", clock.utc_date("timestamp"))


def prediction_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the output table of ``stream_score_transactions``."""
    return DailyTable(
        spark, f"{output_dir}/live_predictions", clock.utc_date("timestamp")
    )


def _maintain_from_features(
    table: DailyTable,
    messages: DataFrame,
    cardholders: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    payments = cleaning.accepted_messages(messages.select("value")).select(
        *PAYMENT_COLUMNS
    )
    return maintain_table(
        table, payments, PaymentLedger(table, cardholders, to_rows).record
    )
