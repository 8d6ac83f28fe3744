"""Tests for reports on served transactions and the message log, against hand-computed results."""

import math
from datetime import date

import pytest
from pytest import approx

from tests.builders import (
    InputTables,
    make_triage_action,
    alert,
    timestamp_at,
    make_cardholder,
    make_message,
    make_transaction,
)
from tests.comparison import collect_sorted_tuples
from tillwatch.functions.clock import DAY, HOUR
from tillwatch.jobs import JOBS

KM_PER_DEGREE = 6371 * math.pi / 180
ALDER = {"transaction_city": "Alder", "latitude": 10.0, "longitude": 20.0}
BIRCH = {"transaction_city": "Birch", "latitude": 12.0, "longitude": 20.0}
FUEL = {"merchant_category": "Fuel", "device_type": "Web"}
LAST_TXN_SECONDS = 8 * DAY + HOUR

# Customer 1 has two transactions within five minutes (one far from home) and another a day later.
# Customer 2 has no cardholder record, and customer 3 has no transactions. The alerts are a, b and d.
SERVED_TRANSACTIONS = [
    alert("a", 0, 600.0, fraud_probability=0.75, **ALDER, **FUEL),
    alert("b", 300, 500.0, fraud_probability=0.5, **BIRCH, **FUEL),
    alert("c", DAY + 1, 50.0, fraud_probability=0.25, transaction_city="Alder"),
    alert("d", 60, 1100.0, fraud_probability=1.0, customer_id="2", **ALDER),
    make_transaction("e", LAST_TXN_SECONDS, 10.0, customer_id="2"),
]
HOME = {"customer_home_city": "Alder", "home_lat": 10.0, "home_lon": 20.0}
TRIAGE_ACTIONS = [
    make_triage_action(1, "a", "resolved", 100),
    make_triage_action(2, "a", "escalated", 2 * DAY),
    make_triage_action(3, "d", "resolved", DAY),
    make_triage_action(4, "b", "Resolved", 400),
]

# A transaction and its correction, a late arrival, an unknown customer, and a malformed message
# delivered twice.
MESSAGE_LOG = [
    make_message(1, make_transaction("p", 100), received=110),
    make_message(
        2,
        make_transaction("p", 100, 12.0, transaction_city="Alder"),
        received=DAY + 101,
    ),
    make_message(3, make_transaction("q", 50, 0.005), received=200),
    make_message(4, make_transaction(" ", 300, customer_id=" 1"), received=299),
    *[make_message(5, b"junk", received=5)] * 2,
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = InputTables(tmp_path_factory.mktemp("worked")).add(
        served_txns=SERVED_TRANSACTIONS,
        cardholders=[make_cardholder("1", **HOME), make_cardholder("3")],
        triage_actions=TRIAGE_ACTIONS * 2,
        cities=[
            {"city": "Alder", "city_lat": 9.0, "city_lon": 21.0, "is_high_risk": 0}
        ],
        txn_messages=MESSAGE_LOG,
    )
    return lambda name, columns="*", where="true": collect_sorted_tuples(
        JOBS[name](spark, data_dir).filter(where), columns
    )


def test_kpi_date_ranges_are_relative_to_latest_transaction(report):
    assert report("kpis_by_date_range") == [
        ("30d", 5, 2260, 3, 2200, 0.6, 0.625, 2),
        ("7d", 1, 10, 0, 0, 0, None, 1),
        ("all", 5, 2260, 3, 2200, 0.6, 0.625, 2),
        ("today", 1, 10, 0, 0, 0, None, 1),
    ]


def test_daily_trend_includes_empty_days_and_rolling_7d_rate(report):
    trend = report(
        "daily_fraud_trend", "txn_date transactions alert_rate alert_rate_7d"
    )
    empty_days = [(0, None, 0.75)] * 5 + [(0, None, 0)]
    assert [row[1:] for row in trend] == [
        (3, 1, 1),
        (1, 0, 0.75),
        *empty_days,
        (1, 0, 0),
    ]


def test_weekday_hour_pattern_includes_every_hour_of_week(report):
    cells = report("weekday_hour_pattern", "weekday hour transactions alerts")
    assert len(cells) == 168
    assert [cell for cell in cells if cell[2]] == [
        (2, 0, 3, 3),
        (3, 0, 1, 0),
        (3, 1, 1, 0),
    ]


def test_cube_distinguishes_null_values_from_subtotals(report):
    assert report(
        "category_device_cube", "level merchant_category device_type total_amount"
    ) == [
        ("both", "Fuel", "Web", 1100),
        ("both", None, None, 1160),
        ("category", "Fuel", None, 1100),
        ("category", None, None, 1160),
        ("device", None, "Web", 1100),
        ("device", None, None, 1160),
        ("total", None, None, 2260),
    ]


def test_threshold_change_counts_added_and_removed_alerts(report):
    assert report(
        "threshold_change_impact", where="threshold IN (0.25, 0.5, 0.55)"
    ) == [
        (0.25, 4, 2250, 2, 1, 0, 3),
        (0.5, 3, 2200, 2, 0, 0, 3),
        (0.55, 2, 1700, 2, 0, 1, 2),
    ]


def test_city_rollup_counts_distinct_customers_and_visitor_alerts(report):
    columns = "is_total transaction_city transactions customers visitor_alerts"
    assert report("city_rollup", columns) == [
        (0, "Alder", 3, 2, 0),
        (0, "Birch", 1, 1, 1),
        (0, None, 1, 1, 0),
        (1, None, 5, 2, 1),
    ]


def test_groups_alerts_by_risk_score_and_distance_band(report):
    columns = "risk_score distance_band alerts mean_distance_km"
    assert report("alerts_by_risk_and_distance", columns) == [
        (5, "local", 1, 0),
        (5, "regional", 1, approx(2 * KM_PER_DEGREE)),
        (5, "unknown", 0, None),
        (None, "unknown", 1, None),
    ]


def test_grid_clusters_and_hotspots_aggregate_geolocated_transactions(report):
    assert report("map_grid_clusters", where="cells_per_degree = 8") == [
        (8, 80, 160, 2, 2, 1700, 10, 20),
        (8, 96, 160, 1, 1, 500, 12, 20),
    ]
    assert report("alert_hotspots") == [
        (640, 1280, 1, 2, 2, 1700),
        (768, 1280, 1, 1, 1, 500),
    ]


def test_geocoding_falls_back_to_city_coordinates(report):
    assert report(
        "geocode_transactions", where="transaction_id IN ('a', 'c', 'e')"
    ) == [
        ("a", 10, 20, "reported", 10, 20, "reported"),
        ("c", 9, 21, "city", 10, 20, "reported"),
        ("e", None, None, "unknown", None, None, "unknown"),
    ]


def test_profiles_include_unmatched_customers_and_inactive_cardholders(report):
    assert report("customer_profiles") == [
        (
            "1",
            1,
            5,
            3,
            1150,
            1150 / 3,
            timestamp_at(0),
            timestamp_at(DAY + 1),
            2,
            "Fuel",
            2,
            0.5,
            0.75,
            1.15,
        ),
        (
            "2",
            0,
            None,
            2,
            1110,
            555,
            timestamp_at(60),
            timestamp_at(LAST_TXN_SECONDS),
            1,
            None,
            1,
            1,
            1,
            None,
        ),
        ("3", 1, 5, 0, 0, None, None, None, 0, None, 0, None, None, 0),
    ]


def test_top_risk_customers_breaks_amount_ties_by_alert_count(report):
    assert report("top_risk_customers") == [
        (1, "1", 2, 1100, 0.75, timestamp_at(300), 5, "Alder"),
        (2, "2", 1, 1100, 1, timestamp_at(60), None, None),
    ]


def test_resolved_alerts_are_excluded_from_queue_but_kept_in_city_ranking(report):
    queue = report("ranked_alert_queue", "queue_position transaction_id triage_status")
    assert queue == [(1, "a", "escalated"), (2, "b", "new")]
    top_alerts = report(
        "top_alerts_per_city", "transaction_city position transaction_id city_alerts"
    )
    assert top_alerts == [
        ("Alder", 1, "d", 2),
        ("Alder", 2, "a", 2),
        ("Birch", 1, "b", 1),
    ]


def test_counts_current_and_end_of_day_triage_states(report):
    assert report("triage_state_counts") == [
        ("escalated", 1, 600, timestamp_at(0), 2 * DAY),
        ("new", 1, 500, timestamp_at(300), None),
        ("resolved", 1, 1100, timestamp_at(60), DAY - 60),
        ("under_review", 0, 0, None, None),
    ]
    counts = [alerts for _, _, alerts in report("daily_triage_backlog")]
    assert counts == [0, 2, 1, 0] + [0, 1, 2, 0] + [1, 1, 1, 0] * 7


def test_reopened_case_appears_in_transition_and_workload_reports(report):
    assert report("triage_transitions") == [
        ("escalated", None, 1, None, None),
        ("resolved", "escalated", 1, 2 * DAY - 100, 2 * DAY - 100),
        ("resolved", None, 1, None, None),
    ]
    assert report("analyst_workload") == [(7, date(2024, 3, 4), 3, 2, 1, 2, 1, 0.5)]


def test_alert_drilldown_includes_surrounding_transactions(report):
    assert report("alert_drilldown_context", where="alert_id = 'b'") == [
        ("b", -1, "a", -300, 600, "Alder", 1, 1),
        ("b", 0, "b", 0, 500, "Birch", 1, 1),
        ("b", 1, "c", DAY - 299, 50, "Alder", 0, 0),
    ]


def test_rapid_transactions_trigger_burst_impossible_travel_and_limit_breach(report):
    assert report("rapid_transaction_bursts") == [
        ("a", "1", timestamp_at(0), timestamp_at(300), 2, 1100, 500, 600, 2)
    ]
    expected_travel = (
        "b",
        "1",
        "a",
        approx(2 * KM_PER_DEGREE),
        300,
        approx(24 * KM_PER_DEGREE),
    )
    assert report("impossible_travel") == [expected_travel]
    assert report("limit_breach_episodes") == [
        ("b", "1", 1000, timestamp_at(300), timestamp_at(DAY + 1), 2, 1150)
    ]


def test_links_customers_with_alerts_at_same_location_and_date(report):
    assert report("linked_customer_groups") == [("1", "1", 2, 3), ("2", "1", 2, 3)]


def test_reconciliation_accounts_for_every_received_row(report):
    assert report("daily_intake_reconciliation") == [
        (date(2024, 3, 4), 5, 1, 1, 0, 0, 0, 0, 3, 1, 1, 3),
        (date(2024, 3, 5), 1, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0),
    ]


def test_reports_conflicting_versions_unmatched_customers_and_late_arrivals(report):
    expected_conflict = (
        "p",
        2,
        2,
        timestamp_at(100),
        timestamp_at(100),
        10,
        12,
        "amount,transaction_city",
    )
    assert report("conflicting_transaction_versions") == [expected_conflict]
    assert report("unmatched_customers") == [
        (" 1", 1, 10, timestamp_at(300), timestamp_at(300), 1)
    ]
    assert [row[1:] for row in report("arrival_lateness_profile")] == [
        ("early", 1, -1, 0),
        ("hour", 1, 150, 1),
        ("minute", 1, 10, 0),
        ("month", 1, DAY + 1, 0),
    ]


def test_batch_and_streaming_deduplication_keep_latest_version(report):
    latest_records = [("", 10, 4), ("p", 12, 2), ("q", 0.005, 3)]
    assert (
        report("stream_dedup_upsert", "transaction_id amount message_id")
        == latest_records
    )
    assert report("clean_transactions", "transaction_id amount") == [
        row[:2] for row in latest_records
    ]
    ages = report("stream_clean_and_enrich", "message_id customer_age")
    assert ages == [(1, 40), (2, 40), (3, 40), (4, None)]


def test_streaming_jobs_compute_hourly_aggregates_and_customer_profiles(report):
    hourly_aggregates = report(
        "stream_hourly_alerts", "hour_start transactions alert_amount"
    )
    assert hourly_aggregates == [
        (timestamp_at(0), 3, 2200),
        (timestamp_at(DAY), 1, 0),
        (timestamp_at(LAST_TXN_SECONDS), 1, 0),
    ]
    assert report("stream_customer_profiles") == [
        ("1", 3, 1150, 2, 0.75, 2, "c", timestamp_at(DAY + 1), "Alder"),
        ("2", 2, 1110, 1, 1, 1, "e", timestamp_at(LAST_TXN_SECONDS), None),
    ]
