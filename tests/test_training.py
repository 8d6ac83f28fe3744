"""Tests for training jobs, using small models and synthetic history with a known fraud pattern."""

import random
from datetime import timedelta

import numpy as np
import pytest
from tests.builders import (
    MONDAY,
    InputTables,
    make_cardholder,
    make_fraud_outcome,
    make_labelled_transaction,
    make_messages,
    make_transaction,
)
from tests.comparison import collect_records, values
from tillwatch.functions.clock import DAY
from tillwatch.operators.evaluation import CANDIDATE_THRESHOLDS, QUALITY_METRICS
from tillwatch.operators.features import feature_columns
from tillwatch.plans.training import labels
from tillwatch.sources.tables import Table

HISTORY_DAYS = 42


def generate_labelled_history():
    """Generate history where large night-time payments are fraud. Some labels or amounts are null."""
    rng = random.Random(4)
    rows = [
        make_labelled_transaction(make_transaction("last", HISTORY_DAYS * DAY - 1), 0)
    ]
    for i in range(1500):
        row = make_transaction(
            f"h{i}", rng.randrange(HISTORY_DAYS * DAY), rng.randrange(1, 900)
        )
        is_fraud = int(row["amount"] > 500 and row["timestamp"].hour < 6)
        overrides = rng.choice(
            ({},) * 30 + ({"is_fraud": None}, {"amount": None, "is_fraud": 0})
        )
        rows.append(
            make_labelled_transaction(row, is_fraud)
            | {"customer_id": str(rng.randrange(40))}
            | overrides
        )
    return rows


HISTORY = generate_labelled_history()
CONFIRMED_ROWS = [row for row in HISTORY if row["is_fraud"] is not None]
VALID_ROWS = [row for row in CONFIRMED_ROWS if row["amount"]]
CARDHOLDERS = [make_cardholder(str(i)) for i in range(35)]


def is_on_or_after_day(row, day):
    return row["timestamp"] >= f"{MONDAY + timedelta(days=day):%Y-%m-%d}"


def get_labels_by_id(rows):
    return {row["transaction_id"]: row["is_fraud"] for row in rows}


def roc_area(rows, score_col):
    positive_scores, negative_scores = (
        np.array([r[score_col] for r in rows if r["is_fraud"] == y]) for y in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def best_single_feature_auc(df, feature_names):
    rows = collect_records(df.fillna(0, list(feature_names)))
    return max(
        max(auc, 1 - auc) for auc in (roc_area(rows, name) for name in feature_names)
    )


def best_threshold(rows):
    def get_ranking_key(threshold):
        flagged_labels = [
            row["is_fraud"] for row in rows if row["fraud_probability"] >= threshold
        ]
        true_positives = sum(flagged_labels)
        fraud_count = sum(get_labels_by_id(rows).values())
        meets_recall_and_precision = (
            true_positives >= 0.8 * fraud_count
            and true_positives >= 0.6 * len(flagged_labels)
        )
        return (
            meets_recall_and_precision,
            2 * true_positives / (len(flagged_labels) + fraud_count),
            -threshold,
        )

    return max(CANDIDATE_THRESHOLDS, key=get_ranking_key)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    live_txns = [
        make_transaction("by night", 3_600, 800.0),
        make_transaction("by day", 50_000, 20.0, customer_id="new"),
    ]
    return InputTables(tmp_path_factory.mktemp("history")).add(
        labelled_txns=HISTORY,
        cardholders=CARDHOLDERS,
        txn_messages=make_messages(live_txns),
    )


def test_bootstrap_label_rates_match_rule_probabilities(spark, inputs, output_dir):
    overrides_by_category = {
        "plain": {},
        "over": {"amount": 1300.01},
        "tablet": {"device_type": "Tablet"},
    }
    served_txns = [
        make_transaction(f"{category}{i}", merchant_category=category) | overrides
        for category, overrides in overrides_by_category.items()
        for i in range(3000)
    ]
    unscored_cardholders = [
        make_cardholder(f"u{i}", risk_score=None) for i in range(300)
    ]
    inputs.add(
        served_txns=served_txns,
        cardholders=[make_cardholder(risk_score=1), *unscored_cardholders],
    )
    labelled_df = labels.bootstrap_rule_labels(spark, inputs.path, output_dir)
    fraud_rates = dict(
        labelled_df.groupBy("merchant_category").avg("is_fraud").collect()
    )
    assert fraud_rates == pytest.approx(
        {"plain": 0.02, "over": 0.51, "tablet": 0.069}, rel=0.3
    )
    cardholders_df = Table(spark, f"{output_dir}/bootstrap_cardholders").read()
    risk_scores = values(cardholders_df, "customer_id", "risk_score")
    assert risk_scores.pop("1") == 1 and set(risk_scores.values()) == {2, 3, 4, 5, 6}
