"""Builders for small input tables. All customers and transactions in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch import layouts
from tillwatch.sources.inputs import INPUT_SCHEMAS, input_path, create_literal_df

MONDAY = datetime(2024, 3, 4)


def timestamp_at(seconds: float = 0) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after the start of ``MONDAY``."""
    return MONDAY + timedelta(seconds=seconds)


def make_transaction(
    transaction_id: str, seconds: float = 0, amount: float | None = 10.0, **others
) -> dict:
    """Build a transaction row, for customer ``1`` by default."""
    fields = {"timestamp": timestamp_at(seconds), "customer_id": "1", "amount": amount}
    return {"transaction_id": transaction_id} | fields | others


def alert(
    transaction_id: str, seconds: float = 0, amount: float = 10.0, **others
) -> dict:
    """Build a served transaction whose fraud probability meets the alert threshold."""
    scores = {"fraud_probability": 0.9, "threshold_used": 0.5}
    return make_transaction(transaction_id, seconds, amount, **scores | others)


def make_labelled_transaction(transaction: Mapping, is_fraud: int | None) -> dict:
    """Convert a transaction to a ``labelled_txns`` row."""
    formatted_timestamp = f"{transaction['timestamp']:%Y-%m-%d %H:%M:%S}"
    return {**transaction, "timestamp": formatted_timestamp, "is_fraud": is_fraud}


def make_cardholder(customer_id: str = "1", **others) -> dict:
    """Build a cardholder row with typical default values."""
    defaults = {"customer_age": 40, "customer_monthly_limit": 1000, "risk_score": 5}
    return {"customer_id": customer_id} | defaults | others


def make_message(
    message_id: int, payload: Mapping | bytes | None, received: float = 0
) -> dict:
    """Build a message log row. Mapping payloads are serialized as JSON."""
    value = (
        json.dumps(payload, default=str).encode()
        if isinstance(payload, Mapping)
        else payload
    )
    return {
        "message_id": message_id,
        "key": b"1",
        "value": value,
        "received_at": timestamp_at(received),
    }


def make_messages(
    payloads: Iterable, first_id: int = 1, received: float = 0
) -> list[dict]:
    """Build one message per payload, with consecutive IDs starting at ``first_id``."""
    return [
        make_message(message_id, payload, received)
        for message_id, payload in enumerate(payloads, first_id)
    ]


def make_triage_action(
    action_id: int, transaction_id: str, status: str | None, seconds: float = 0
) -> dict:
    """Build a row recording an analyst's triage decision."""
    ids = {"action_id": action_id, "transaction_id": transaction_id, "analyst_id": 7}
    return ids | {"triage_status": status, "acted_at": timestamp_at(seconds)}


def make_fraud_outcome(
    outcome_id: int, transaction_id: str, is_fraud: int | None, seconds: float = 0
) -> dict:
    """Build a fraud outcome row for a served transaction."""
    ids = {"outcome_id": outcome_id, "transaction_id": transaction_id}
    return ids | {"is_fraud": is_fraud, "known_at": timestamp_at(seconds)}


def make_model_version(
    model_id: int, model_kind: str, features: Iterable[str], published: float = 0
) -> dict:
    """Build a published model version row with a threshold of 0.5."""
    metadata = {
        "model_id": model_id,
        "model_kind": model_kind,
        "published_at": timestamp_at(published),
    }
    return metadata | {"optimal_threshold": 0.5, "feature_names": list(features)}


def make_decision_stump(
    model_id: int,
    tree_no: int,
    feature: str,
    threshold: float,
    low_leaf: float,
    high_leaf: float,
) -> dict:
    """Build a ``model_trees`` row with one split and the two given leaf values."""
    nodes = [
        {"feature": feature, "cut": threshold, "low": 1, "high": 2},
        {"leaf": low_leaf},
        {"leaf": high_leaf},
    ]
    return {"model_id": model_id, "tree_no": tree_no, "nodes": nodes}


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: layouts.Schema
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    return create_literal_df(
        spark, ([row.get(name) for name in schema] for row in rows), schema
    )


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema and timezone-naive timestamps."""
    ddl = layouts.to_ddl(INPUT_SCHEMAS[name]).replace(" timestamp", " timestamp_ntz")
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


class InputTables:
    """A directory of input tables that initially contain no files."""

    def __init__(self, base_dir: Path):
        self.path = str(base_dir)
        for name in INPUT_SCHEMAS:
            Path(input_path(self.path, name)).mkdir(parents=True)

    def add(self, **tables: Iterable[Mapping]) -> str:
        """Append one Parquet file to each named table and return the base directory."""
        for name, rows in tables.items():
            table_dir = Path(input_path(self.path, name))
            part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            pq.write_table(
                make_input_table(name, rows), part_file, row_group_size=1_000
            )
        return self.path
