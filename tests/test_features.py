"""Edge-case tests for feature definitions, covering the regular and hot-key code paths."""

import random
from decimal import Decimal, localcontext

import pytest

from tests import awkward
from tests.builders import make_cardholder, make_dataframe, make_transaction
from tests.comparison import collect_by_key
from tillwatch import layouts
from tillwatch.functions.clock import DAY, HOUR, MONTH
from tillwatch.functions.money import ExactAmount
from tillwatch.operators import features
from tillwatch.operators.histories import Histories
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.operators.trailing import with_trailing_aggregates


@pytest.fixture(params=["quiet", "busy"])
def either_path(request, configure):
    if request.param == "busy":
        configure({HOT_KEY_ROWS_SETTING: 0})


def compute_features(
    spark, transactions, cardholders=(), definition=features.point_in_time_features
):
    features_df = definition(
        make_dataframe(spark, transactions, layouts.TRANSACTION_SCHEMA),
        make_dataframe(spark, cardholders, layouts.CARDHOLDER_SCHEMA),
    )
    rows_by_id = collect_by_key(features_df, "transaction_id")
    return {
        name: [rows_by_id[txn["transaction_id"]][name] for txn in transactions]
        for name in layouts.DERIVED_FEATURES_SCHEMA
    }


def test_time_gaps_and_windows_use_whole_seconds_and_inclusive_bounds(
    spark, either_path
):
    seconds = [0.9, 300.1, 601, 601.5, DAY + 0.99, DAY + 1, MONTH, MONTH + 1, 9 * MONTH]
    actual = compute_features(
        spark, [make_transaction(f"t{9 - n}", s, 2.0**n) for n, s in enumerate(seconds)]
    )
    expected_gaps = [None, 300, 301, 0, DAY - 601, 1, MONTH - DAY - 1, 1, 8 * MONTH - 1]
    assert actual["time_diff_from_last_txn"] == expected_gaps
    assert actual["is_rapid_txn"] == [0, 1, 0, 1, 0, 1, 0, 1, 0]
    assert actual["customer_txn_count_24h"] == [1, 2, 4, 4, 5, 5, 1, 2, 1]
    assert actual["customer_total_amount_24h"] == [1, 3, 15, 15, 31, 62, 64, 192, 256]
    assert actual["customer_total_amount_1month"] == [
        1,
        3,
        15,
        15,
        31,
        63,
        127,
        254,
        256,
    ]


def test_totals_and_flags_match_decimal_arithmetic_at_any_magnitude(spark, either_path):
    rng = random.Random(3)
    parts = [796.008124141312, *(round(rng.uniform(1, 999), 12) for _ in range(20))]
    amount_groups = [[part, float(1000 - Decimal(str(part)))] for part in parts]
    amount_groups += [
        [1e30],
        [2e11],
        [1e308, 1e308],
        [10.0],
        [1.0] * 5 + [1e308],
        [1000.0, 1e-40],
    ]
    amount_groups += [
        [999.9999999999999, 1e-13],
        [123456789012.345, 0.1],
        [1e21, 1e21, 1e21, 9e21],
    ]
    timed_amounts = [
        (40 * DAY * n + offset, x)
        for n, group in enumerate(amount_groups)
        for offset, x in enumerate(group)
    ]
    transactions = [
        make_transaction(f"t{time}", time, amount) for time, amount in timed_amounts
    ]
    actual = compute_features(spark, transactions, [make_cardholder()])
    decimal_groups = [
        [Decimal(str(amount)) for amount in group] for group in amount_groups
    ]
    prefixes = [group[: n + 1] for group in decimal_groups for n in range(len(group))]
    with localcontext(prec=400):
        for name in ("customer_total_amount_24h", "customer_total_amount_1month"):
            assert actual[name] == pytest.approx(
                [float(sum(xs)) for xs in prefixes], rel=1e-15
            )
        assert actual["exceeds_monthly_limit"] == [sum(xs) > 1000 for xs in prefixes]
        expected_unusual = [
            xs[-1] * len(xs) > 3 * (sum(xs) + len(xs)) for xs in prefixes
        ]
        assert actual["is_unusual_spending"] == expected_unusual


def test_spending_flags_are_not_triggered_by_floating_point_error(spark, either_path):
    limit_txns = [make_transaction(f"a{n:02d}", n, 0.1) for n in range(31)]
    # A final amount of 4.9 gives a ratio of 4.9 / (7.6 / 12 + 1), which is exactly 3.
    amounts = [0.2] * 10 + [0.7]
    ratio_txns = [
        make_transaction(f"{name}{n}", n, amount, customer_id=name)
        for name, last_amount in (("exactly", 4.9), ("above", 4.9001))
        for n, amount in enumerate([*amounts, last_amount])
    ]
    actual = compute_features(
        spark, limit_txns + ratio_txns, [make_cardholder(customer_monthly_limit=3)]
    )
    assert actual["exceeds_monthly_limit"] == [0] * 30 + [1] + [0] * 24
    assert actual["is_unusual_spending"] == [0] * 54 + [1]


def test_extreme_amount_does_not_affect_totals_after_leaving_window(spark, either_path):
    transactions = [
        make_transaction("a", 0, 1e300),
        make_transaction("b", DAY, 0.005),
        make_transaction("c", DAY + 1, 10.17),
    ]
    assert compute_features(spark, transactions)["customer_total_amount_24h"] == [
        1e300,
        1e300,
        10.175,
    ]


def test_calendar_flags(spark):
    hours = [5, 6, 8, 9, 17, 18, 21, 22, 5 * 24 - 1, 5 * 24, 7 * 24 - 1]
    actual = compute_features(
        spark, [make_transaction(f"t{hour}", hour * HOUR) for hour in hours]
    )
    assert actual["is_night_txn"] == [1, 0, 0, 0, 0, 0, 0, 1, 1, 1, 1]
    assert actual["is_business_hours"] == [0, 0, 0, 1, 1, 0, 0, 0, 0, 0, 0]
    assert actual["weekday"] == [2] * 8 + [6, 7, 1]
    assert actual["is_weekend"] == [0] * 9 + [1, 1]


def test_amount_and_customer_flags(spark):
    amounts = {
        "24": 500.0,
        "25": 500.01,
        "65": 1000.0,
        "66": 1000.01,
        "no record": 5000.0,
    }
    transactions = [
        make_transaction(name, 0, amount, customer_id=name)
        for name, amount in amounts.items()
    ]
    cardholders = [
        make_cardholder(str(age), customer_age=age) for age in (24, 25, 65, 66)
    ]
    actual = compute_features(spark, transactions, cardholders)
    assert actual["is_high_amount"] == [0, 1, 1, 1, 1]
    assert actual["is_very_high_amount"] == [0, 0, 0, 1, 1]
    assert actual["is_young_customer"] == [1, 0, 0, 0, 0]
    assert actual["is_senior_customer"] == [0, 0, 0, 1, 0]
    assert actual["exceeds_monthly_limit"] == [0, 0, 0, 1, 0]
    assert actual["risk_amount_interaction"][::2] == [2.5, 5.0, None]


def test_training_features_aggregate_over_full_history(spark, either_path):
    transactions = [
        make_transaction("a", 0, 10.0),
        make_transaction("b", 9 * MONTH, 30.0),
        make_transaction("c", 9 * MONTH, None),
        make_transaction("mean of minus one", 0, -1.0, customer_id="2"),
        make_transaction("no amounts", 0, None, customer_id="3"),
    ]
    actual = compute_features(
        spark, transactions, definition=features.whole_history_features
    )
    assert actual["customer_txn_count_24h"] == [3, 3, 3, 1, 1]
    assert actual["customer_avg_amount_24h"] == [20, 20, 20, -1, None]
    assert actual["amount_over_avg24h"] == [10 / 21, 30 / 21, None, None, None]
    assert actual["time_diff_from_last_txn"] == [0, 9 * MONTH, 0, 0, 0]
    assert actual["is_rapid_txn"] == [0, 0, 1, 0, 0]


def test_trailing_aggregates_match_brute_force(spark, either_path):
    transactions = awkward.generate_transactions(random.Random(5), "t", 400)
    windows = {"second": 1, "hour": HOUR, "uneven": DAY + 9 * HOUR, "month": MONTH}
    histories = Histories.of(
        make_dataframe(spark, transactions, layouts.TRANSACTION_SCHEMA)
    )
    aggregates_df = with_trailing_aggregates(
        histories, windows, day_profile=True
    ).rows()
    totals = {
        f"total_{name}": ExactAmount.named(f"spent_{name}").as_double()
        for name in windows
    }
    actual = collect_by_key(aggregates_df.withColumns(totals), "transaction_id")

    def get_window_transactions(row, window_seconds):
        window_end = row["timestamp"].replace(microsecond=0)
        return [
            txn
            for txn in transactions
            if txn["customer_id"] == row["customer_id"]
            and 0
            <= (window_end - txn["timestamp"].replace(microsecond=0)).total_seconds()
            <= window_seconds
        ]

    assert len(actual) == len(transactions)
    for row in actual.values():
        for name, window_seconds in windows.items():
            amounts = [
                Decimal(str(txn["amount"]))
                for txn in get_window_transactions(row, window_seconds)
            ]
            assert row[f"count_{name}"] == len(amounts)
            assert row[f"total_{name}"] == float(sum(amounts))
        txns_24h = get_window_transactions(row, DAY)
        assert row["max_amount_24h"] == max(txn["amount"] for txn in txns_24h)
        assert row["cities_24h"] == len(
            {txn["transaction_city"] for txn in txns_24h} - {None}
        )


def test_training_features_are_scoring_inputs_plus_monthly_total(spark):
    feature_names = features.feature_columns(
        make_dataframe(spark, [], layouts.TRAINING_RECORD_SCHEMA)
    )
    assert sorted(feature_names) == sorted(
        [*layouts.SCORING_INPUT_SCHEMA, "customer_total_amount_1month"]
    )
