"""Parse raw messages into typed transactions. All steps except deduplication support streaming."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, inline, struct, trim, when

from tillwatch import layouts
from tillwatch.functions import payload
from tillwatch.functions.clock import parse_instant
from tillwatch.operators.ordered import top_n_per_group

# Listed in validation order.
REJECT_REASONS = (
    "not_json",
    "missing_id",
    "bad_time",
    "bad_amount",
    "missing_customer",
)

# Deduplication sorts a transaction's versions by these fields, descending, and keeps the first.
VERSION_PRECEDENCE = (
    "timestamp",
    "amount",
    "customer_id",
    "merchant_category",
    "device_type",
    "transaction_city",
    "latitude",
    "longitude",
)

# Customer ids are matched exactly as sent, so they are not trimmed.
_TRIMMED_FIELDS = (
    "transaction_id",
    "merchant_category",
    "device_type",
    "transaction_city",
)
_TEXT_FIELDS = ("customer_id", *_TRIMMED_FIELDS)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Select ``key`` and ``value``, decoded as UTF-8 and otherwise unchanged."""
    return messages.select(
        *(payload.decode_utf8(name).alias(name) for name in ("key", "value"))
    )


def parse_and_validate_messages(messages: DataFrame) -> DataFrame:
    """Add the typed, trimmed transaction fields parsed from ``value``, and a ``reject_reason``.

    The reason is the first validation rule that fails, or null if the message is valid.
    """
    return (
        messages.withColumn("_parsed", _parse_value())
        .withColumn("_body", payload.extract_single_object("_parsed"))
        .withColumn("_written", _raw_text_fields())
        .select(*messages.columns, _typed_fields())
        .withColumn("reject_reason", _reject_reason())
        .drop("_is_object")
    )


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Return valid messages with their transaction fields, keeping duplicates and old versions."""
    return (
        parse_and_validate_messages(messages)
        .filter(col("reject_reason").isNull())
        .drop("reject_reason")
    )


def get_latest_versions(
    df: DataFrame, extra_keys: Sequence[str] = (), then_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest row per ``transaction_id`` and ``extra_keys``, regardless of arrival order.

    Ties are broken by ``then_by`` in ascending order.
    """
    return top_n_per_group(
        df, ["transaction_id", *extra_keys], [*latest_first_order(df), *then_by]
    )


def latest_first_order(df: DataFrame) -> list[Column]:
    """Return descending sort keys for the ``VERSION_PRECEDENCE`` columns present in ``df``."""
    return [desc(name) for name in VERSION_PRECEDENCE if name in df.columns]


def extract_transactions(messages: DataFrame) -> DataFrame:
    """Parse the ``value`` column and return the latest valid version of each transaction."""
    valid_df = accepted_messages(messages.select("value"))
    return get_latest_versions(valid_df.select(*layouts.TRANSACTION_SCHEMA))


def _parse_value() -> Column:
    schema_ddl = f"struct<{layouts.to_ddl(layouts.PAYLOAD_SCHEMA)}>"
    return payload.parse_body(payload.decode_utf8("value"), schema_ddl)


def _raw_text_fields() -> Column:
    return payload.preserve_number_literals(
        col("_body"), payload.decode_utf8("value"), _TEXT_FIELDS
    )


@cache
def _typed_fields() -> Column:
    body = col("_body")
    fields = {name: body[name] for name in layouts.PAYLOAD_SCHEMA}
    for name in _TEXT_FIELDS:
        text = coalesce(payload.unwrap_field(col("_written")[name]), body[name])
        fields[name] = trim(text) if name in _TRIMMED_FIELDS else text
    fields |= {
        "timestamp": parse_instant(body["timestamp"]),
        "_is_object": body.isNotNull(),
    }
    # The generator blocks predicate pushdown, which would re-parse the JSON for every filter.
    return inline(array(struct(*(value.alias(name) for name, value in fields.items()))))


@cache
def _reject_reason() -> Column:
    amount = col("amount")
    reject_conditions = (
        ~col("_is_object"),
        col("transaction_id").isNull(),
        col("timestamp").isNull(),
        amount.isNull() | (amount <= 0) | (amount == float("inf")),
        col("customer_id").isNull(),
    )
    return coalesce(*map(when, reject_conditions, REJECT_REASONS))
