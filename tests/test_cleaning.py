"""Tests for message parsing, validation and deduplication. The malformed payloads are synthetic."""

import json

import pytest

from tests.builders import (
    timestamp_at,
    make_dataframe,
    make_message,
    make_messages,
    make_transaction,
)
from tests.comparison import collect_by_key, collect_records, values
from tillwatch import layouts
from tillwatch.functions.payload import may_have_extra_fields, decode_utf8
from tillwatch.operators import cleaning
from tillwatch.plans.intake.audits import payload_schema_drift
from tillwatch.plans.intake.cleaning import (
    ReconciliationError,
    quarantine_rejected_messages,
)
from tillwatch.sources.tables import Table

VALID_TRANSACTION = make_transaction("a")
VALID_PAYLOAD_BYTES = json.dumps(VALID_TRANSACTION, default=str).encode()


def make_message_log(spark, payloads):
    return make_dataframe(spark, make_messages(payloads), layouts.MESSAGE_SCHEMA)


def test_reject_reason_is_first_failed_validation_rule(spark):
    cases = [
        (None, "not_json"),
        (b"", "not_json"),
        (b"null", "not_json"),
        (VALID_PAYLOAD_BYTES[:-1], "not_json"),
        (VALID_PAYLOAD_BYTES + b" and more", "not_json"),
        (VALID_PAYLOAD_BYTES + b"]", "not_json"),
        (VALID_PAYLOAD_BYTES + b"," + VALID_PAYLOAD_BYTES, "not_json"),
        (
            VALID_PAYLOAD_BYTES + b',{"transaction_id":"end of message"}] junk',
            "not_json",
        ),
        (b"[" + VALID_PAYLOAD_BYTES + b"]", "not_json"),
        (VALID_PAYLOAD_BYTES.replace(b'"', b"'"), "not_json"),
        (VALID_PAYLOAD_BYTES.replace(b"10.0", b"NaN"), "not_json"),
        ({}, "missing_id"),
        (
            VALID_PAYLOAD_BYTES.replace(b"transaction_id", b"Transaction_Id"),
            "missing_id",
        ),
        (VALID_TRANSACTION | {"timestamp": "soon", "amount": -1}, "bad_time"),
        (VALID_TRANSACTION | {"timestamp": 1709510400}, "bad_time"),
        (VALID_TRANSACTION | {"amount": 0, "customer_id": None}, "bad_amount"),
        (VALID_TRANSACTION | {"amount": "10.0"}, "bad_amount"),
        (VALID_TRANSACTION | {"amount": "NaN"}, "bad_amount"),
        (VALID_TRANSACTION | {"amount": {"value": 10}}, "bad_amount"),
        (VALID_PAYLOAD_BYTES.replace(b"10.0", b"1e999"), "bad_amount"),
        (VALID_TRANSACTION | {"customer_id": None}, "missing_customer"),
        (b" \n" + VALID_PAYLOAD_BYTES + b"\n", None),
        (VALID_TRANSACTION | {"transaction_id": "  ", "customer_id": ""}, None),
        (
            {"latitude": [1, {"amount": -1}]}
            | VALID_TRANSACTION
            | {"memo": "x" * 30_000},
            None,
        ),
    ]
    validated_df = cleaning.parse_and_validate_messages(
        make_message_log(spark, [payload for payload, _ in cases])
    )
    reasons = values(validated_df, "message_id", "reject_reason")
    assert reasons == {
        message_id: reason for message_id, (_, reason) in enumerate(cases, 1)
    }


def test_casts_fields_and_trims_only_spaces(spark):
    text_fields = {
        "merchant_category": " Fuel\t",
        "device_type": True,
        "transaction_city": " Al?er\xa0",
    }
    payload = make_transaction(
        " a ", amount=7, customer_id=" 1", latitude="10.5", longitude=-3, **text_fields
    )
    corrupted = json.dumps(payload, default=str).encode().replace(b"?", b"\xc3")
    assert collect_records(
        cleaning.extract_transactions(make_message_log(spark, [corrupted]))
    ) == [
        {
            "transaction_id": "a",
            "timestamp": timestamp_at(0),
            "customer_id": " 1",
            "amount": 7.0,
            "merchant_category": "Fuel\t",
            "device_type": "true",
            "transaction_city": "Al�er\xa0",
            "latitude": None,
            "longitude": -3.0,
        }
    ]


def test_deduplication_keeps_latest_version_and_breaks_ties_by_field(spark):
    version_pairs = [
        (make_transaction("time", 1, 1.0), make_transaction(" time", 0, 99.0)),
        (
            make_transaction("amount", 0, 2.0),
            make_transaction("amount", 0, 1.0, customer_id="9"),
        ),
        (
            make_transaction("text", customer_id="9"),
            make_transaction("text", customer_id="10"),
        ),
        (
            make_transaction("null", transaction_city=""),
            make_transaction("null", latitude=5.0),
        ),
        (make_transaction("valid", 0), make_transaction("valid", 1, -5.0)),
    ]
    payloads = [version for pair in version_pairs for version in pair]
    null_record = dict.fromkeys(layouts.TRANSACTION_SCHEMA)
    expected = {
        preferred["transaction_id"]: null_record | preferred
        for preferred, _ in version_pairs
    }
    for batch in (payloads, payloads[::-1] * 2):
        assert (
            collect_by_key(
                cleaning.extract_transactions(make_message_log(spark, batch)),
                "transaction_id",
            )
            == expected
        )


def test_quarantine_preserves_raw_bytes_and_is_idempotent(spark, inputs, output_dir):
    inputs.add(txn_messages=make_messages([VALID_TRANSACTION, b"\xff cut"]) * 2)
    for _ in range(2):
        rejected_df = quarantine_rejected_messages(spark, inputs.path, output_dir)
    assert values(rejected_df, "message_id", "value_text") == {2: "� cut"}
    quarantine_df = Table(spark, f"{output_dir}/message_quarantine").read()
    assert values(quarantine_df, "key", "value") == {b"1": b"\xff cut"}
    accepted_df = Table(spark, f"{output_dir}/accepted_messages").read()
    assert values(accepted_df, "message_id", "transaction_id") == {1: "a"}


def test_writes_nothing_when_reconciliation_fails(spark, inputs, output_dir):
    inputs.add(
        txn_messages=[
            make_message(1, VALID_TRANSACTION),
            make_message(1, b"another body under the same id"),
        ]
    )
    with pytest.raises(ReconciliationError):
        quarantine_rejected_messages(spark, inputs.path, output_dir)
    assert not Table(spark, f"{output_dir}/accepted_messages").exists()


def test_extra_field_precheck_has_no_false_negatives(spark):
    expected = {
        VALID_PAYLOAD_BYTES: False,
        rb'{"amount":-1.5e3,"device_type":"says \"memo\": 1","latitude":null}': False,
        b'{"amount":1,"memo":"x"}': True,
        b'{"amounts":1}': True,
        rb'{"device_type":"ends in \\","memo":1}': True,
        b'{"amount":1 ,\n "memo" : 2}': True,
    }
    predicate = may_have_extra_fields(decode_utf8("value"), layouts.PAYLOAD_SCHEMA)
    assert (
        values(
            make_message_log(spark, expected).withColumn("found", predicate),
            "value",
            "found",
        )
        == expected
    )


def test_schema_drift_distinguishes_json_types(spark, inputs):
    payloads = [
        {"amount": "2", "note": 'a "quoted" {brace}', "nested": {"amount": 1}},
        {"amount": -2.5, "note": "null", "nested": [], "": False},
        b'{"amount": 1, "amount": null}',
        b'{"amount": 1} trailing text',
    ]
    report_df = payload_schema_drift(
        spark, inputs.add(txn_messages=make_messages(payloads) * 2)
    )
    actual = collect_by_key(report_df, "field_name", "json_type")
    assert {key: (row["messages"], row["status"]) for key, row in actual.items()} == {
        ("amount", "string"): (1, "wrong_type"),
        ("amount", "number"): (1, "declared"),
        ("amount", "null"): (1, "declared"),
        ("note", "string"): (2, "undeclared"),
        ("nested", "object"): (1, "undeclared"),
        ("nested", "array"): (1, "undeclared"),
        ("", "boolean"): (1, "undeclared"),
    }


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    literals = [
        "12345678.5",
        "12345678901234567890.5",
        "12345678901234567891.5",
        "1.50",
        "1e3",
    ]
    literals += ["-0", "-1E+999", "7", "true", '[1.10,"2.0\\"3",{"e1":-2e-2}]']
    payloads = [
        VALID_PAYLOAD_BYTES.replace(b'"a"', literal.encode()) for literal in literals
    ]
    payloads.append(
        VALID_TRANSACTION | {"transaction_id": " v1.0 ", "transaction_city": "0 \u00e9"}
    )
    rows = collect_by_key(
        cleaning.extract_transactions(make_message_log(spark, payloads)),
        "transaction_id",
    )
    assert (
        set(rows) == {*literals, "v1.0"}
        and rows["v1.0"]["transaction_city"] == "0 \u00e9"
    )
    assert {(row["amount"], row["customer_id"]) for row in rows.values()} == {
        (10.0, "1")
    }
