"""Data quality reports for the message log.

A redelivery is an exact duplicate row. The reports deduplicate only after projecting each message
to the few columns they need, so payloads are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline_outer,
    lit,
    trim,
    when,
)

from tillwatch import layouts
from tillwatch.functions import clock, money, payload
from tillwatch.functions.basic import flag
from tillwatch.operators import cleaning
from tillwatch.operators.histories import Histories
from tillwatch.sources.inputs import read_input, read_messages
from tillwatch.sources.scratch import materialize

# Inclusive upper bound of each delay band, in seconds. Longer delays fall into "older".
DELAY_BANDS = {
    "early": -1,
    "minute": clock.MINUTE,
    "hour": clock.HOUR,
    "day": clock.DAY,
    "month": clock.MONTH,
}


def daily_intake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's received rows into redelivered, rejected (by rule) and accepted counts.

    Also counts the accepted messages with a blank ID or sub-cent precision, and the
    transactions that were first seen on that day.
    """
    is_accepted = col("reject_reason").isNull()
    validated = materialize(
        cleaning.parse_and_validate_messages(read_messages(spark, data_dir))
        .groupBy(
            "message_id",
            clock.utc_date("received_at").alias("received_date"),
            "reject_reason",
            "transaction_id",
            (F.round("amount", 2) != col("amount")).alias("is_sub_cent"),
        )
        .agg(count("*").alias("copies"))
    )
    daily_counts = validated.groupBy("received_date").agg(
        F.sum("copies").alias("rows_received"),
        F.sum(col("copies") - 1).alias("redelivered"),
        *(
            count_if(col("reject_reason") == reason).alias(reason)
            for reason in cleaning.REJECT_REASONS
        ),
        count_if(is_accepted).alias("accepted"),
        count_if(is_accepted & (col("transaction_id") == "")).alias("blank_id"),
        count_if(is_accepted & col("is_sub_cent")).alias("sub_cent"),
    )
    first_seen = (
        validated.filter(is_accepted)
        .groupBy("transaction_id")
        .agg(F.min("received_date").alias("received_date"))
        .groupBy("received_date")
        .agg(count("*").alias("new_transactions"))
    )
    return daily_counts.join(first_seen, "received_date", "left").fillna(
        {"new_transactions": 0}
    )


def conflicting_transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions with conflicting versions before deduplication, and which fields differ."""
    fields = sorted(cleaning.VERSION_PRECEDENCE)

    def has_conflict(field: str) -> Column:
        is_partly_null = count(field).between(1, count("*") - 1)
        return is_partly_null | (F.min(field) != F.max(field))

    versions = (
        cleaning.accepted_messages(read_messages(spark, data_dir))
        .groupBy("transaction_id", *fields)
        .agg(count_distinct("message_id").alias("messages"))
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("versions"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            concat_ws(",", *(when(has_conflict(f), f) for f in fields)).alias(
                "changed_fields"
            ),
        )
        .filter(col("versions") > 1)
    )


def unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with transactions but no cardholder record.

    These customers are scored without age, limit or risk. ``matches_when_trimmed`` flags IDs that
    fail to match only because of leading or trailing spaces.
    """
    cardholder_ids = read_input(spark, data_dir, "cardholders").select("customer_id")
    customers = (
        cleaning.extract_transactions(read_messages(spark, data_dir))
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            money.total("amount").alias("total_amount"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    return (
        customers.join(cardholder_ids, "customer_id", "left_anti")
        .join(
            cardholder_ids.toDF("known_id"),
            trim("customer_id") == col("known_id"),
            "left",
        )
        .select(
            *customers.columns,
            flag(col("known_id").isNotNull()).alias("matches_when_trimmed"),
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed fields and types with the declared schema, and report when each was seen."""
    tags = payload.parse_field_tags(payload.decode_utf8("value"))
    observed_schemas = (
        read_messages(spark, data_dir)
        .withColumn("tags", tags)
        .groupBy(payload.shape("tags").alias("shape"))
        .agg(
            count_distinct("message_id").alias("messages"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    field_name = col("field_name")
    numeric_fields = [
        field for field, dtype in layouts.PAYLOAD_SCHEMA.items() if dtype == "double"
    ]
    declared_type = when(field_name.isin(numeric_fields), "number").otherwise("string")
    status = (
        when(~field_name.isin(*layouts.PAYLOAD_SCHEMA), "undeclared")
        .when(col("json_type").isin(declared_type, "null"), "declared")
        .otherwise("wrong_type")
    )
    return (
        observed_schemas.select("*", inline_outer(payload.extract_field_types("shape")))
        .filter(field_name.isNotNull())
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        .withColumn("status", status)
    )


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order messages by received date and delay band.

    A message is out of order if a later transaction for the same customer was received before it.
    The results indicate the lookback window that an incremental run needs.
    """
    arrivals = materialize(
        cleaning.accepted_messages(read_messages(spark, data_dir))
        .select("message_id", "customer_id", "received_at", "timestamp")
        .distinct()
    )
    # Break ties by event time so that simultaneous arrivals never make each other out of order.
    arrival_order = ("received_at", "timestamp", "message_id")
    histories = Histories.of(arrivals).with_running(
        {"latest_seen": "timestamp"}, F.max, arrival_order
    )
    delay = clock.whole_seconds_between("timestamp", "received_at")
    band_cases = (
        when(delay <= max_delay, band) for band, max_delay in DELAY_BANDS.items()
    )
    return (
        histories.rows()
        .groupBy(
            clock.utc_date("received_at").alias("received_date"),
            coalesce(*band_cases, lit("older")).alias("delay_band"),
        )
        .agg(
            count("*").alias("messages"),
            F.max(delay).alias("max_delay_seconds"),
            count_if(col("timestamp") < col("latest_seen")).alias("out_of_order"),
        )
    )
