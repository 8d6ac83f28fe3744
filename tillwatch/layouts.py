"""Schemas for all records that cross a job boundary, and helpers to validate them."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]

MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "key": "binary",
    "value": "binary",
    "received_at": "timestamp",
}

LANDED_MESSAGE_SCHEMA = {"key": "string", "value": "string"}

# Fields of the JSON payload in a message's value column.
PAYLOAD_SCHEMA = {
    "transaction_id": "string",
    "timestamp": "string",
    "customer_id": "string",
    "amount": "double",
    "merchant_category": "string",
    "device_type": "string",
    "transaction_city": "string",
    "latitude": "double",
    "longitude": "double",
}

TRANSACTION_SCHEMA = PAYLOAD_SCHEMA | {"timestamp": "timestamp"}

CARDHOLDER_DETAILS_SCHEMA = {
    "customer_age": "int",
    "customer_home_city": "string",
    "home_lat": "double",
    "home_lon": "double",
    "customer_monthly_limit": "int",
    "risk_score": "int",
}

CARDHOLDER_SCHEMA = {"customer_id": "string"} | CARDHOLDER_DETAILS_SCHEMA

DERIVED_FEATURES_SCHEMA = {
    "hour": "int",
    "weekday": "int",
    "is_weekend": "int",
    "is_night_txn": "int",
    "is_business_hours": "int",
    "time_diff_from_last_txn": "bigint",
    "is_rapid_txn": "int",
    "customer_txn_count_24h": "bigint",
    "customer_total_amount_24h": "double",
    "customer_avg_amount_24h": "double",
    "is_high_amount": "int",
    "is_very_high_amount": "int",
    "customer_total_amount_1month": "double",
    "exceeds_monthly_limit": "int",
    "amount_over_avg24h": "double",
    "is_unusual_spending": "int",
    "risk_amount_interaction": "double",
    "is_young_customer": "int",
    "is_senior_customer": "int",
}

FEATURE_RECORD_SCHEMA = (
    TRANSACTION_SCHEMA | CARDHOLDER_DETAILS_SCHEMA | DERIVED_FEATURES_SCHEMA
)

LABELLED_TRANSACTION_SCHEMA = {
    "transaction_id": "string",
    "customer_id": "string",
    "timestamp": "string",
    "amount": "double",
    "merchant_category": "string",
    "device_type": "string",
    "transaction_city": "string",
    "txn_lat": "double",
    "txn_lon": "double",
    "is_fraud": "int",
}

TRAINING_RECORD_SCHEMA = (
    LABELLED_TRANSACTION_SCHEMA
    | CARDHOLDER_DETAILS_SCHEMA
    | DERIVED_FEATURES_SCHEMA
    | {"timestamp": "timestamp", "time_diff_from_last_txn": "double"}
)

# Features passed to a model during live scoring.
SCORING_INPUT_SCHEMA = {
    "hour": "int",
    "weekday": "int",
    "is_weekend": "int",
    "is_night_txn": "int",
    "is_business_hours": "int",
    "time_diff_from_last_txn": "double",
    "is_rapid_txn": "int",
    "customer_txn_count_24h": "bigint",
    "customer_total_amount_24h": "double",
    "customer_avg_amount_24h": "double",
    "amount": "double",
    "amount_over_avg24h": "double",
    "is_high_amount": "int",
    "is_very_high_amount": "int",
    "exceeds_monthly_limit": "int",
    "is_unusual_spending": "int",
    "risk_amount_interaction": "double",
    "is_young_customer": "int",
    "is_senior_customer": "int",
    "customer_age": "int",
    "customer_monthly_limit": "double",
    "risk_score": "double",
}

TRAINING_INPUT_SCHEMA = (
    {"transaction_id": "string"} | SCORING_INPUT_SCHEMA | {"is_fraud": "int"}
)

PREDICTION_SCHEMA = {
    "transaction_id": "string",
    "fraud_probability": "double",
    "is_fraud_predicted": "int",
    "threshold_used": "double",
}

SERVING_RECORD_SCHEMA = (
    FEATURE_RECORD_SCHEMA
    | PREDICTION_SCHEMA
    | {"distance_from_home": "double", "triage_status": "string"}
)

SERVED_TRANSACTION_SCHEMA = TRANSACTION_SCHEMA | {
    "fraud_probability": "double",
    "threshold_used": "double",
}

BACKTEST_SCORE_SCHEMA = {
    "transaction_id": "string",
    "model_name": "string",
    "fraud_probability": "double",
}

TRIAGE_ACTION_SCHEMA = {
    "action_id": "bigint",
    "transaction_id": "string",
    "triage_status": "string",
    "acted_at": "timestamp",
    "analyst_id": "bigint",
    "note": "string",
}

FRAUD_OUTCOME_SCHEMA = {
    "outcome_id": "bigint",
    "transaction_id": "string",
    "is_fraud": "int",
    "known_at": "timestamp",
}

CITY_SCHEMA = {
    "city": "string",
    "city_lat": "double",
    "city_lon": "double",
    "is_high_risk": "int",
}

MODEL_VERSION_SCHEMA = {
    "model_id": "bigint",
    "model_kind": "string",
    "published_at": "timestamp",
    "optimal_threshold": "double",
    "feature_names": "array<string>",
}

MODEL_TREE_SCHEMA = {
    "model_id": "bigint",
    "tree_no": "bigint",
    "nodes": "array<struct<feature:string,cut:double,low:int,high:int,leaf:double>>",
}


class SchemaError(ValueError):
    """Raised when column names, types or order do not match the expected schema."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def validate_schema(df: DataFrame, schema: Schema, context: str) -> DataFrame:
    """Return ``df`` if its column names, order and types match exactly, or raise SchemaError."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in schema.items()
        if actual_types.get(name) != expected_type
    ]
    errors += [f"{name} is not declared" for name in actual_types if name not in schema]
    if not errors and df.columns != list(schema):
        errors.append(f"columns must be in the order {', '.join(schema)}")
    if errors:
        raise SchemaError(f"{context}: {'; '.join(errors)}")
    return df


def find_missing_numeric_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are missing or non-numeric in ``df``, matched case-sensitively."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return sorted(set(names) - numeric_cols)


def require_numeric_columns(df: DataFrame, names: Iterable[str], context: str) -> None:
    """Raise SchemaError unless all ``names`` are numeric columns of ``df``."""
    if missing := find_missing_numeric_columns(df, names):
        raise SchemaError(f"{context} needs the numeric columns {', '.join(missing)}")
