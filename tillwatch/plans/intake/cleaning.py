"""Jobs that parse the message log into transactions and quarantine rejected messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch import layouts
from tillwatch.functions.payload import decode_utf8
from tillwatch.operators import cleaning
from tillwatch.sources import scratch
from tillwatch.sources.inputs import read_messages
from tillwatch.sources.tables import Table


class ReconciliationError(RuntimeError):
    """Raised when a job's output row counts do not reconcile with its input."""


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest valid version of each transaction to the typed ``transactions`` table."""
    transactions = cleaning.extract_transactions(read_messages(spark, data_dir))
    output_dir = scratch.resolve_output_folder(spark, output_dir)
    return Table(spark, f"{output_dir}/transactions").replace(transactions)


def quarantine_rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the log into ``accepted_messages`` and a ``message_quarantine``.

    The quarantine keeps the original bytes, so that messages can be repaired and sent again.
    Returns it in readable form, with the first rule that each message breaks.
    """
    output_dir = scratch.resolve_output_folder(spark, output_dir)
    messages = read_messages(spark, data_dir)
    is_rejected = col("reject_reason").isNotNull()
    # Keep raw bytes only for the few rejected messages to reduce the shuffle size.
    raw_cols = {name: when(is_rejected, col(name)) for name in ("key", "value")}
    with scratch.scope():
        validated = (
            cleaning.parse_and_validate_messages(messages)
            .withColumns(raw_cols)
            .distinct()
        )
        validated = scratch.materialize(validated)
        accepted = validated.filter(~is_rejected)
        rejected = validated.filter(is_rejected)
        actual = accepted.union(rejected).count()
        expected = messages.select("message_id").distinct().count()
        if actual != expected:
            raise ReconciliationError(
                f"{actual} accepted and rejected of {expected} messages"
            )
        Table(spark, f"{output_dir}/accepted_messages").replace(
            accepted.select("message_id", "received_at", *layouts.TRANSACTION_SCHEMA)
        )
        quarantine = Table(spark, f"{output_dir}/message_quarantine").replace(
            rejected.select(*layouts.MESSAGE_SCHEMA, "reject_reason")
        )
    return quarantine.select(
        "message_id",
        "received_at",
        "reject_reason",
        decode_utf8("value").alias("value_text"),
    )
