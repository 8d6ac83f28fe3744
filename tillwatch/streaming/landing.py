"""Incremental ingestion of the message log."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch import layouts
from tillwatch.functions import clock
from tillwatch.operators import cleaning
from tillwatch.sources.daily import DailyTable
from tillwatch.sources.inputs import read_input, stream_input
from tillwatch.sources.scratch import resolve_output_folder
from tillwatch.streaming.runner import append_new_rows, maintain_table


def ingest_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the key and value of new messages, decoded as strings, to ``landed_messages``."""
    messages = stream_input(spark, data_dir, "txn_messages", files_per_batch)
    return land_messages(messages, resolve_output_folder(spark, output_dir))


def land_messages(messages: DataFrame, output_dir: str) -> DataFrame:
    """Run the ``ingest_messages`` job on any binary ``key``/``value`` stream, such as Kafka."""
    return append_new_rows(
        cleaning.decode_messages(messages), f"{output_dir}/landed_messages"
    )


def stream_clean_and_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse valid messages, join cardholder details and append them to ``enriched_messages``.

    Messages are not deduplicated, so the stream is stateless.
    """
    messages = stream_input(spark, data_dir, "txn_messages", files_per_batch)
    enriched = (
        cleaning.accepted_messages(messages)
        .join(read_input(spark, data_dir, "cardholders"), "customer_id", "left")
        .select(
            "message_id",
            *layouts.TRANSACTION_SCHEMA,
            *layouts.CARDHOLDER_DETAILS_SCHEMA,
        )
    )
    return append_new_rows(
        enriched, f"{resolve_output_folder(spark, output_dir)}/enriched_messages"
    )


def stream_dedup_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest version of each transaction into ``current_transactions``.

    Arrival order does not matter. ``message_id`` identifies the first message with that version.
    """
    messages = stream_input(spark, data_dir, "txn_messages", files_per_batch)
    return maintain_transactions(messages, resolve_output_folder(spark, output_dir))


def maintain_transactions(messages: DataFrame, output_dir: str) -> DataFrame:
    """Run the ``stream_dedup_upsert`` job on any stream with ``message_id`` and ``value``."""
    table = transaction_table(messages.sparkSession, output_dir)
    versions = cleaning.accepted_messages(messages.select("message_id", "value"))
    versions = versions.select(*layouts.TRANSACTION_SCHEMA, "message_id")

    def apply_batch(batch_df: DataFrame, token: str) -> None:
        table.upsert(
            _deduplicate_versions(batch_df), token, combine=_deduplicate_versions
        )

    return maintain_table(table, versions, apply_batch)


def transaction_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the output table of ``stream_dedup_upsert``."""
    return DailyTable(
        spark, f"{output_dir}/current_transactions", clock.utc_date("timestamp")
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return cleaning.get_latest_versions(versions, then_by=["message_id"])
