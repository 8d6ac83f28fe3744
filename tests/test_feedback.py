"""Tests for fraud outcome reports on served transactions, with hand-computed expected values."""

from datetime import date

from tests.builders import (
    alert,
    timestamp_at,
    make_fraud_outcome,
    make_labelled_transaction,
    make_transaction,
)
from tillwatch.functions.clock import DAY, WEEK
from tillwatch.plans.features.history import build_training_features
from tillwatch.plans.feedback import reports


def test_alert_precision_uses_latest_conclusive_outcome(spark, inputs):
    low_score = {"fraud_probability": 0.1}
    served_txns = [
        *map(alert, "abcd"),
        alert("e", **low_score),
        alert("f", WEEK, **low_score),
        make_transaction("g"),
    ]
    outcomes = [
        make_fraud_outcome(1, "a", 0, 5),
        make_fraud_outcome(2, "a", 1, 5),
        make_fraud_outcome(3, "a", None, 9),
    ]
    outcomes += [
        make_fraud_outcome(5, "b", 1, 1),
        make_fraud_outcome(4, "b", 0, 2),
        make_fraud_outcome(6, "c", 0, -DAY),
    ]
    outcomes += [
        make_fraud_outcome(7, "e", 1),
        make_fraud_outcome(8, "g", 1),
        make_fraud_outcome(9, "unknown", 1),
    ]
    inputs.add(served_txns=served_txns, fraud_outcomes=outcomes * 2)
    assert sorted(
        map(tuple, reports.alert_outcome_precision(spark, inputs.path).collect())
    ) == [
        (date(2024, 3, 4), 0.5, 4, 1, 2, 1, 1, 1 / 4, 1 / 3, 1 / 2),
        (date(2024, 3, 11), 0.5, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_weekly_outcome_maturity_reflects_late_and_revised_outcomes(spark, inputs):
    served_txns = [
        make_transaction("a", 0, 5.0),
        make_transaction("b", DAY, 7.0),
        make_transaction("c"),
    ]
    outcomes = [
        make_fraud_outcome(1, "a", 1, DAY),
        make_fraud_outcome(2, "a", 0, 14 * DAY + 1),
    ]
    outcomes += [
        make_fraud_outcome(3, "b", 1, 8 * DAY),
        make_fraud_outcome(4, "c", 1, 61 * DAY),
    ]
    inputs.add(served_txns=served_txns, fraud_outcomes=outcomes * 2)
    rows = sorted(reports.outcome_maturity_by_week(spark, inputs.path).collect())
    assert [row[1:] for row in rows] == [
        (1, 3, 2, 1, 1, 5.0, 1),
        (7, 3, 2, 2, 2, 12.0, 1),
        (14, 3, 2, 2, 2, 12.0, 1),
        (30, 3, 2, 2, 1, 7.0, 0),
        (60, 3, 2, 2, 1, 7.0, 0),
    ]
