"""Message ingestion into a typed table, with schema evolution for new payload fields."""

import re
from collections.abc import Collection, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    desc,
    get,
    inline,
    map_from_arrays,
    map_values,
    to_json,
    transform,
    when,
)

from tillwatch import layouts
from tillwatch.functions import payload
from tillwatch.operators import cleaning
from tillwatch.sources.inputs import ensure_parallelism, stream_input
from tillwatch.sources.scratch import materialize, resolve_output_folder
from tillwatch.sources.tables import Table
from tillwatch.streaming.runner import maintain_table

# Objects and arrays are stored as JSON strings.
COLUMN_TYPES = {
    "string": "string",
    "number": "double",
    "boolean": "boolean",
    "object": "string",
    "array": "string",
}

# Only fields whose names match this pattern are promoted to columns.
_COLUMN_NAME_PATTERN = r"\A[A-Za-z][A-Za-z0-9_]*\z"

_FIXED_COLUMNS = ("message_id", "received_at", *layouts.TRANSACTION_SCHEMA)
_RESERVED_COLUMNS = (*_FIXED_COLUMNS, "other_fields", "write_id")


class AddedColumn(NamedTuple):
    """A column added by schema evolution for one (field name, JSON type) pair."""

    name: str
    field_name: str
    json_type: str


def ingest_with_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    max_added_columns: int | None = None,
) -> DataFrame:
    """Append valid messages to ``typed_messages``, adding a column for each new field.

    Existing rows are not rewritten and read as null in new columns. Column types never change: a
    field that arrives with a different type gets a separate column, such as ``version_string``.
    Fields whose names are not simple identifiers go to ``other_fields`` as a JSON object of
    strings, so no value is lost. If ``max_added_columns`` is set, a batch that exceeds it fails.
    """
    messages = stream_input(spark, data_dir, "txn_messages", files_per_batch)
    return maintain_typed_messages(
        messages, resolve_output_folder(spark, output_dir), max_added_columns
    )


def maintain_typed_messages(
    messages: DataFrame, output_dir: str, max_added_columns: int | None = None
) -> DataFrame:
    """Run the ``ingest_with_schema_evolution`` job on any stream with the message log schema."""
    table = Table(messages.sparkSession, f"{output_dir}/typed_messages")

    def apply_batch(batch_df: DataFrame, token: str) -> None:
        parsed = materialize(_with_extra_fields(ensure_parallelism(batch_df)))
        added_columns = [
            AddedColumn(*column)
            for column in table.current().properties.get("added", [])
        ]
        added_columns = _evolve_schema(added_columns, parsed, max_added_columns)
        table.append(
            _promote_extra_fields(parsed, added_columns),
            token,
            {"added": added_columns},
        )

    return maintain_table(table, messages, apply_batch)


def _with_extra_fields(messages: DataFrame) -> DataFrame:
    """Return valid messages with their undeclared, non-null fields in an ``extras`` array."""
    json_text = payload.decode_utf8("value")
    undeclared_fields = F.filter(
        payload.extract_field_types("shape"),
        lambda field: ~field["field_name"].isin(*layouts.PAYLOAD_SCHEMA)
        & (field["json_type"] != "null"),
    )
    field_values = payload.extract_single_object("texts")
    extras = transform(
        undeclared_fields,
        lambda field: field.withField(
            "text", get(map_values(field_values), field["position"])
        ),
    )
    # Most messages contain only declared fields and do not need to be parsed again.
    json_to_reparse = when(
        payload.may_have_extra_fields(json_text, layouts.PAYLOAD_SCHEMA), json_text
    )
    return (
        cleaning.accepted_messages(messages)
        .withColumn("text", json_to_reparse)
        .withColumn("texts", payload.parse_field_texts(col("text")))
        .withColumn("tags", payload.parse_field_tags(col("text")))
        .withColumn("shape", payload.shape("tags"))
        .select(*_FIXED_COLUMNS, extras.alias("extras"))
    )


def _evolve_schema(
    added_columns: Sequence[AddedColumn], df: DataFrame, limit: int | None
) -> list[AddedColumn]:
    """Return ``added_columns`` plus a column per new (field, type) pair, most frequent first."""
    field_counts = (
        df.select(inline("extras"))
        .filter(col("field_name").rlike(_COLUMN_NAME_PATTERN))
        .groupBy("field_name", "json_type")
        .count()
        .orderBy(desc("count"), "field_name", "json_type")
    )
    columns = list(added_columns)
    known_fields = {(column.field_name, column.json_type) for column in added_columns}
    for field_name, json_type, _ in (
        field_counts.collect() if limit is None else field_counts.take(limit + 1)
    ):
        if (field_name, json_type) not in known_fields:
            used_names = {*_RESERVED_COLUMNS, *(column.name for column in columns)}
            name = _unique_column_name(field_name, json_type, used_names)
            columns.append(AddedColumn(name, field_name, json_type))
    if limit is not None and len(columns) > limit:
        raise layouts.SchemaError(f"the messages need more than {limit} added columns")
    return columns


def _unique_column_name(
    field_name: str, json_type: str, used_names: Collection[str]
) -> str:
    # Spark column names are case-insensitive, so normalize them to snake case.
    base_name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", field_name).lower()
    typed_name = f"{base_name}_{json_type}"
    candidates = chain(
        [base_name, typed_name], (f"{typed_name}_{suffix}" for suffix in count(2))
    )
    return next(name for name in candidates if name not in used_names)


def _promote_extra_fields(
    df: DataFrame, added_columns: Sequence[AddedColumn]
) -> DataFrame:
    def build_field_key(field: Column) -> Column:
        return concat_ws(":", field["json_type"], field["field_name"])

    promoted_keys = [
        f"{column.json_type}:{column.field_name}" for column in added_columns
    ]
    values_by_key = map_from_arrays(
        transform("extras", build_field_key), col("extras.text")
    )
    unpromoted = F.filter(
        "extras", lambda field: ~build_field_key(field).isin(promoted_keys)
    )
    other_fields = to_json(map_from_arrays("others.field_name", "others.text"))
    return df.withColumns({"by_label": values_by_key, "others": unpromoted}).select(
        *_FIXED_COLUMNS,
        when(array_size("others") > 0, other_fields).alias("other_fields"),
        *(
            col("by_label")[key].cast(COLUMN_TYPES[column.json_type]).alias(column.name)
            for key, column in zip(promoted_keys, added_columns)
        ),
    )
