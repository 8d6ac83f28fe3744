"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import json
import random
from pathlib import Path

import pytest

from tests import awkward
from tests.builders import (
    make_triage_action,
    alert,
    timestamp_at,
    make_cardholder,
    make_messages,
    make_model_version,
    make_transaction,
    make_decision_stump,
)
from tests.comparison import assert_matches_spec, collect_by_key, values
from tillwatch.functions.clock import DAY, MONTH
from tillwatch.jobs import JOBS
from tillwatch.sources.daily import DailyTable
from tillwatch.streaming import landing, scoring, triage
from tillwatch.streaming.evolution import ingest_with_schema_evolution
from tillwatch.streaming.runner import MissingCheckpointError

STREAMING_TABLES = ("txn_messages", "served_txns", "triage_actions")

# The first table each job writes per batch. A crash after that write leaves a partial batch.
FIRST_OUTPUT_TABLES = {
    "stream_dedup_upsert": "current_transactions",
    "stream_velocity_features": "live_velocity_active_days",
    "stream_score_transactions": "live_predictions_active_days",
    "stream_hourly_alerts": "hourly_alerts",
    "stream_customer_profiles": "live_profiles",
    "upsert_triage_state": "action_quarantine",
    "stream_alert_first_response": "first_responses_actions",
}


def prepare_micro_batches(inputs):
    """Write the static tables and randomly split the streaming tables into micro-batches."""
    tables = awkward.generate_input_tables(seed=2)
    rng = random.Random(7)
    streaming_tables = {name: tables.pop(name) for name in STREAMING_TABLES}
    inputs.add(**tables)
    for rows in streaming_tables.values():
        rng.shuffle(rows)
    # Keep the last batch small so that it leaves most existing rows unaffected.
    batch_slices = (slice(0, 150), slice(150, -6), slice(-6, None))
    return [
        {name: rows[batch_slice] for name, rows in streaming_tables.items()}
        for batch_slice in batch_slices
    ]


@pytest.mark.parametrize("name", ["ingest_messages", "stream_clean_and_enrich"])
def test_append_job_processes_each_file_exactly_once(spark, inputs, output_dir, name):
    first_batch, second_batch, third_batch = prepare_micro_batches(inputs)
    assert JOBS[name](spark, inputs.path, output_dir).count() == 0
    JOBS[name](spark, inputs.add(**first_batch), output_dir)
    inputs.add(**second_batch)
    files = JOBS[name](
        spark, inputs.add(**third_batch), output_dir, files_per_batch=1
    ).inputFiles()
    rerun_df = JOBS[name](spark, inputs.path, output_dir)
    assert sorted(rerun_df.inputFiles()) == sorted(files)
    assert_matches_spec(rerun_df, name, inputs.path)


def test_late_messages_and_corrections_update_only_affected_rows(
    spark, inputs, output_dir
):
    days = (0, 1, 31, 32, 100, 200, 300)
    batches = [
        [],
        [make_transaction(f"day {day}", day * DAY, 400.0) for day in days],
        [make_transaction("late", DAY - 1, 300.0)],
        [
            make_transaction("day 1", DAY, 400.0),
            make_transaction("day 31", 30 * DAY, 999.0),
            b"not JSON",
        ],
        [make_transaction("day 100", 100 * DAY + 1, customer_id="2")],
    ]
    inputs.add(cardholders=[make_cardholder()])
    table = scoring.velocity_table(spark, output_dir)
    for batch_index, payloads in enumerate(batches):
        folders_before = set(table.folders())
        if payloads:
            inputs.add(txn_messages=make_messages(payloads, first_id=100 * batch_index))
        features_df = scoring.stream_velocity_features(spark, inputs.path, output_dir)
        assert_matches_spec(features_df, "stream_velocity_features", inputs.path)
    rewritten_df = spark.read.parquet(*set(table.folders()) - folders_before)
    assert set(collect_by_key(rewritten_df, "transaction_id")) == {"day 100", "day 200"}


def test_small_batch_does_not_read_or_rewrite_unrelated_partitions(
    spark, inputs, output_dir, monkeypatch
):
    history = [make_transaction(f"day {day}", day * DAY) for day in range(0, 200, 10)]
    scoring.stream_velocity_features(
        spark, inputs.add(txn_messages=make_messages(history)), output_dir
    )
    table = scoring.velocity_table(spark, output_dir)
    writes_before = set(table.current().writes)
    dates_read = set()
    original_read_dates = DailyTable.read_dates

    def spy_read_dates(self, dates):
        dates_read.update(dates)
        return original_read_dates(self, dates)

    monkeypatch.setattr(DailyTable, "read_dates", spy_read_dates)
    inputs.add(
        txn_messages=make_messages([make_transaction("next", 195 * DAY)], first_id=100)
    )
    features_df = scoring.stream_velocity_features(spark, inputs.path, output_dir)
    assert_matches_spec(features_df, "stream_velocity_features", inputs.path)
    assert dates_read == {
        f"{timestamp_at(day * DAY):%F}" for day in (170, 180, 190, 195)
    }
    assert [write.day for write in writes_before ^ set(table.current().writes)] == [
        max(dates_read)
    ]


def test_features_match_spec_after_many_correction_batches(spark, inputs, output_dir):
    rng, batch_count = random.Random(11), 11
    inputs.add(cardholders=awkward.generate_cardholders())
    for batch_index in range(batch_count):
        versions = rng.sample(awkward.generate_transactions(rng, "t", 40), 12)
        inputs.add(txn_messages=make_messages(versions, first_id=100 * batch_index))
    features_df = scoring.stream_velocity_features(
        spark, inputs.path, output_dir, files_per_batch=1
    )
    assert_matches_spec(features_df, "stream_velocity_features", inputs.path)


def test_late_message_raises_alert_and_correction_retracts_it(
    spark, inputs, output_dir
):
    def ingest_and_get_alert_ids(message_id, payload):
        inputs.add(txn_messages=make_messages([payload], first_id=message_id))
        scoring.stream_score_transactions(spark, inputs.path, output_dir)
        return set(
            collect_by_key(
                scoring.read_current_alerts(spark, output_dir), "transaction_id"
            )
        )

    inputs.add(
        model_versions=[make_model_version(1, "forest", ["customer_txn_count_24h"])],
        model_trees=[make_decision_stump(1, 1, "customer_txn_count_24h", 1, 0, 1)],
    )
    assert ingest_and_get_alert_ids(1, make_transaction("a", DAY)) == set()
    assert ingest_and_get_alert_ids(2, make_transaction("b", 0)) == {"a"}
    assert ingest_and_get_alert_ids(3, make_transaction("b", MONTH)) == set()


def test_joins_responses_within_one_day_regardless_of_arrival_order(
    spark, inputs, output_dir
):
    def ingest_and_get_responses(**batch):
        matched_df = triage.stream_alert_first_response(
            spark, inputs.add(**batch), output_dir
        )
        return values(matched_df, "transaction_id", "action_id")

    actions = [
        make_triage_action(5, "a", "resolved", DAY),
        make_triage_action(6, "b", "resolved", DAY + 0.001),
    ]
    actions += [
        make_triage_action(7, "b", "escalated", -1),
        make_triage_action(8, "b", "new", 10),
    ]
    assert ingest_and_get_responses(triage_actions=actions) == {}
    assert ingest_and_get_responses(served_txns=[alert("a"), alert("b")]) == {
        "a": 5,
        "b": None,
    }
    assert ingest_and_get_responses(
        triage_actions=[make_triage_action(9, "a", "escalated", 0)]
    ) == {"a": 9, "b": None}


def test_invalid_actions_are_quarantined_once_without_changing_state(
    spark, inputs, output_dir
):
    invalid_actions = [
        make_triage_action(2, "a", "Escalated", 20),
        make_triage_action(3, "a", None, 30),
    ]
    inputs.add(
        triage_actions=[make_triage_action(1, "a", "resolved", 10), *invalid_actions]
    )
    inputs.add(
        triage_actions=[
            make_triage_action(4, "a", "under_review", 5),
            *invalid_actions,
            *invalid_actions,
        ]
    )
    states_df = triage.upsert_triage_state(
        spark, inputs.path, output_dir, files_per_batch=1
    )
    assert values(states_df, "transaction_id", "triage_status") == {"a": "resolved"}
    quarantine_df = triage.action_quarantine(spark, output_dir).read()
    assert values(quarantine_df, "action_id", "triage_status") == {
        2: "Escalated",
        3: None,
    }


def test_schema_evolution_adds_columns_without_data_loss(spark, inputs, output_dir):
    extra_fields = [
        {},
        {
            "version": 2,
            "cardPresent": True,
            "terminal": {"kind": "chip"},
            "unused": None,
        },
        {"version": "2.1", "Amount": 5, "odd name!": "kept"},
        {"version": 3, "tags": [1]},
    ]
    assert ingest_with_schema_evolution(spark, inputs.path, output_dir).count() == 0
    for batch_index, fields in enumerate(extra_fields):
        inputs.add(
            txn_messages=make_messages(
                [make_transaction("a") | fields, b"cut"], first_id=10 * batch_index
            )
        )
        df = ingest_with_schema_evolution(spark, inputs.path, output_dir)
    added_columns = df.columns[df.columns.index("other_fields") :]
    rows = collect_by_key(df, "message_id")
    actual = [
        {name: rows[n][name] for name in added_columns if rows[n][name]}
        for n in sorted(rows)
    ]
    rescued_fields = [json.loads(row.pop("other_fields", "{}")) for row in actual]
    assert actual == [
        {},
        {"version": 2.0, "card_present": True, "terminal": '{"kind":"chip"}'},
        {"version_string": "2.1", "amount_number": 5.0},
        {"version": 3.0, "tags": "[1]"},
    ]
    assert rescued_fields == [{}, {}, {"odd name!": "kept"}, {}]
    assert {row["amount"] for row in rows.values()} == {10.0}


def test_added_columns_are_unlimited_by_default_and_exceeding_limit_fails_batch(
    spark, inputs, output_dir
):
    extra_fields = {f"junk{i}": "x" for i in range(200)}
    long_name = "n" * 80
    inputs.add(txn_messages=make_messages([make_transaction("a") | extra_fields]))
    ingest_with_schema_evolution(spark, inputs.path, output_dir, max_added_columns=200)
    inputs.add(
        txn_messages=make_messages(
            [make_transaction("b") | {"fee": 1.5, long_name: 2}], first_id=2
        )
    )
    with pytest.raises(Exception, match="more than 200 added columns"):
        ingest_with_schema_evolution(
            spark, inputs.path, output_dir, max_added_columns=200
        )
    df = ingest_with_schema_evolution(spark, inputs.path, output_dir)
    assert set(collect_by_key(df, "message_id", "fee", long_name)) == {
        (1, None, None),
        (2, 1.5, 2.0),
    }


@pytest.mark.parametrize("job", [landing.ingest_messages, landing.stream_dedup_upsert])
def test_job_requires_checkpoint_to_resume(spark, inputs, output_dir, job):
    job(
        spark,
        inputs.add(txn_messages=make_messages([make_transaction("a")])),
        output_dir,
    )
    (checkpoint,) = Path(output_dir).glob("*_checkpoint")
    moved_checkpoint = checkpoint.rename(checkpoint.with_name("mislaid"))
    with pytest.raises(MissingCheckpointError):
        job(
            spark,
            inputs.add(txn_messages=make_messages([make_transaction("b")], first_id=2)),
            output_dir,
        )
    moved_checkpoint.rename(checkpoint)
    assert job(spark, inputs.path, output_dir).count() == 2
