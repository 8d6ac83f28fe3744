"""Idempotency and crash recovery tests for batch jobs that maintain tables."""

import os
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests import awkward
from tests.builders import (
    InputTables,
    make_triage_action,
    alert,
    timestamp_at,
    make_cardholder,
    make_labelled_transaction,
    make_messages,
    make_transaction,
)
from tests.comparison import assert_matches_spec, collect_by_key, values
from tillwatch.functions.clock import DAY, WEEK
from tillwatch.operators import cleaning
from tillwatch.plans.dashboard.exports import export_recent_transactions
from tillwatch.plans.evaluation.backtests import log_model_metrics
from tillwatch.plans.features import increments
from tillwatch.plans.scoring import serving
from tillwatch.sources import scratch
from tillwatch.sources.arrivals import Arrivals
from tillwatch.sources.tables import Table

AUDIT_COLUMNS = ("logic_version", "changed_in_run")


@pytest.fixture
def three_days(inputs):
    messages = make_messages(
        [make_transaction("a", 0), make_transaction("b", 100, 600.0)], received=200
    )
    messages += make_messages(
        [make_transaction("c", 150), make_transaction("a", 120, 700.0)],
        first_id=10,
        received=DAY,
    )
    messages += make_messages([b"not JSON"], first_id=20, received=2 * DAY)
    return inputs.add(
        txn_messages=messages,
        cardholders=[make_cardholder()],
        **awkward.generate_model_tables(),
    )


@pytest.fixture
def four_odd_weeks(inputs):
    # The empty, malformed and incomplete payloads are synthetic test cases.
    weekly_payloads = [
        [
            make_transaction("a"),
            make_transaction("a"),
            make_transaction("b", 5, transaction_city="Alder"),
            None,
        ],
        [
            make_transaction("a", transaction_city="Birch"),
            make_transaction("b", 5),
            make_transaction(None),
        ],
        [b"", b"not JSON", make_transaction("nobody's", customer_id=None)],
        [
            make_transaction("c", 9),
            make_transaction("c", 9, 20.0),
            make_transaction("b", 1),
        ],
    ]
    for week, payloads in enumerate(weekly_payloads):
        inputs.add(
            txn_messages=make_messages(
                payloads, first_id=10 * week, received=week * WEEK
            )
            * 2
        )
    return inputs.add(cardholders=[make_cardholder()])


def test_rerun_builds_only_missing_increments(
    spark, inputs, three_days, output_dir, crash_at
):
    table = Table(spark, f"{output_dir}/feature_increments")
    first_run_df = increments.append_feature_increments(
        spark, three_days, output_dir, timestamp_at(0).date()
    )
    assert set(collect_by_key(first_run_df, "transaction_id")) == {"a", "b"}
    folders_before = table.folders()
    with crash_at("feature_increments"):
        increments.append_feature_increments(spark, three_days, output_dir)
    inputs.add(
        txn_messages=make_messages(
            [make_transaction("backfilled", -WEEK)], first_id=30, received=-WEEK
        )
    )
    for _ in range(2):
        result_df = increments.append_feature_increments(spark, three_days, output_dir)
    assert_matches_spec(result_df, "append_feature_increments", three_days)
    assert table.folders()[:1] == folders_before and table.current().number == 2


def test_rerun_picks_up_late_messages_for_partially_processed_day(
    spark, inputs, three_days, output_dir
):
    table = Table(spark, f"{output_dir}/feature_increments")
    increments.append_feature_increments(spark, three_days, output_dir)
    writes_before = set(table.current().writes)
    inputs.add(
        txn_messages=make_messages(
            [make_transaction("straggler")], first_id=30, received=DAY + 5
        )
    )
    result_df = increments.append_feature_increments(spark, three_days, output_dir)
    assert_matches_spec(result_df, "append_feature_increments", three_days)
    assert {write.day for write in writes_before ^ set(table.current().writes)} == {
        "2024-03-05"
    }


def test_arrivals_counts_only_new_files_unless_existing_files_change(
    spark, inputs, three_days
):
    arrivals = Arrivals().updated(spark, three_days)
    inputs.add(txn_messages=make_messages([make_transaction("d")], first_id=30))
    # Inject a fake count to verify that previously counted files are not read again.
    fake_arrivals = replace(arrivals, sizes={"2024-03-04": 100})
    assert fake_arrivals.updated(spark, three_days).sizes == {"2024-03-04": 101}
    os.utime(max(Path(three_days, "txn_messages.parquet").iterdir()), (1, 1))
    recomputed_counts = fake_arrivals.updated(spark, three_days).sizes
    assert recomputed_counts == {"2024-03-04": 3, "2024-03-05": 2, "2024-03-06": 1}


def test_backfill_and_rebuild_parse_messages_once(spark, three_days, monkeypatch):
    parse_spy = Mock(wraps=cleaning.accepted_messages)
    monkeypatch.setattr(cleaning, "accepted_messages", parse_spy)
    report_df = increments.rebuild_features_on_version_change(spark, three_days)
    assert_matches_spec(report_df, "rebuild_features_on_version_change", three_days)
    assert parse_spy.call_count == 1


def test_backfill_and_rebuild_materialize_latest_versions_once(
    spark, four_odd_weeks, monkeypatch
):
    row_counts = []
    original_materialize = scratch.materialize

    def materialize_and_count(*args):
        materialized_df = original_materialize(*args)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(scratch, "materialize", materialize_and_count)
    report_df = increments.rebuild_features_on_version_change(spark, four_odd_weeks)
    assert_matches_spec(report_df, "rebuild_features_on_version_change", four_odd_weeks)
    assert values(report_df, "transaction_id", "old_rows") == {"a": 2, "b": 3, "c": 1}
    assert row_counts == [6]


def test_version_change_without_messages_produces_empty_table(
    spark, inputs, output_dir
):
    inputs.add(txn_messages=[])
    for _ in range(2):
        assert increments.continue_features_after_rebuild(
            spark, inputs.path, output_dir
        ).isEmpty()
    assert Table(spark, f"{output_dir}/feature_increments").current().number == 2


def test_transaction_corrected_between_crash_and_restart_leaves_no_stale_state(
    spark, inputs, output_dir, crash_at
):
    def ingest_and_update(message_id, payload):
        inputs.add(txn_messages=make_messages([payload], first_id=message_id))
        return increments.FeatureTable(spark, inputs.path, output_dir).update(
            logic_version=2
        )

    ingest_and_update(1, make_transaction("first"))
    with crash_at("feature_increments"):
        ingest_and_update(2, make_transaction("moved", 50 * DAY))
    features_df = ingest_and_update(3, make_transaction("moved", 100 * DAY))
    gaps = values(features_df, "transaction_id", "time_diff_from_last_txn")
    assert gaps == {"first": None, "moved": 100 * DAY}


def test_dashboard_pipeline_resumes_at_first_incomplete_stage(
    spark, inputs, three_days, output_dir, crash_at
):
    def get_commit_numbers():
        return [
            Table(spark, f"{output_dir}/{stage}").current().number for stage in stages
        ]

    def run_and_check():
        summary_df = serving.run_messages_to_dashboard(spark, three_days, output_dir)
        assert_matches_spec(summary_df, "run_messages_to_dashboard", three_days)

    stages = ["features", "predictions", "serving_records", "daily_city_summary"]
    inputs.add(triage_actions=[make_triage_action(1, "a", "resolved")])
    for num_completed, stage in enumerate(stages):
        with crash_at(stage):
            run_and_check()
        assert get_commit_numbers() == [1] * num_completed + [0] * (
            len(stages) - num_completed
        )
    run_and_check()
    assert get_commit_numbers() == [1, 1, 1, 1]

    inputs.add(
        txn_messages=make_messages(
            [make_transaction("d", 160)], first_id=30, received=3 * DAY
        )
    )
    run_and_check()
    assert get_commit_numbers() == [2, 2, 2, 2]
    inputs.add(triage_actions=[make_triage_action(2, "d", "resolved")])
    run_and_check()
    assert get_commit_numbers() == [2, 2, 3, 3]
    serving_df = serving.serving_table(spark, output_dir).read()
    assert_matches_spec(serving_df, "publish_serving_records", three_days)


def test_republish_adds_no_duplicates_and_preserves_triage_status_when_action_is_missing(
    spark, three_days, output_dir, tmp_path
):
    earlier_data_dir = InputTables(tmp_path / "earlier").add(
        txn_messages=make_messages([make_transaction("a")]),
        triage_actions=[make_triage_action(1, "a", "escalated")],
        **awkward.generate_model_tables(),
    )
    serving.publish_serving_records(spark, earlier_data_dir, output_dir)
    published_df = serving.publish_serving_records(spark, three_days, output_dir)
    assert set(
        collect_by_key(published_df, "transaction_id", "amount", "triage_status")
    ) == {
        ("a", 700.0, "escalated"),
        ("b", 600.0, "new"),
        ("c", 10.0, "new"),
    }


def test_narrower_export_removes_stale_partitions_and_customers(
    spark, inputs, output_dir
):
    served_txns = [
        alert("old", -0.5, customer_id="2"),
        alert("edge", 0, 1.005),
        alert("new", WEEK),
    ]
    inputs.add(
        served_txns=served_txns,
        cardholders=[make_cardholder("1"), make_cardholder("2")],
    )
    assert (
        export_recent_transactions(spark, inputs.path, output_dir, "all").count() == 3
    )
    exported_df = export_recent_transactions(spark, inputs.path, output_dir, "7d")
    assert values(exported_df, "transaction_id", "amount") == {
        "edge": 1.01,
        "new": 10.0,
    }
    (folder,) = Table(spark, f"{output_dir}/exported_transactions").folders()
    partitions = {path.name for path in Path(folder).iterdir() if path.is_dir()}
    assert partitions == {"txn_date=2024-03-04", "txn_date=2024-03-11"}
    cardholders_df = Table(spark, f"{output_dir}/exported_cardholders").read()
    assert set(collect_by_key(cardholders_df, "customer_id")) == {"1"}
    with pytest.raises(ValueError, match="today, 7d, 30d, all"):
        export_recent_transactions(spark, inputs.path, output_dir, "90d")
