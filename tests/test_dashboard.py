"""Tests for the error bounds of approximate aggregates and for gap-free transaction pagination."""

import random

import pytest

from tests import awkward
from tests.builders import (
    InputTables,
    alert,
    make_labelled_transaction,
    make_transaction,
)
from tests.comparison import collect_by_key, collect_records, run_sql
from tillwatch.functions.clock import DAY, WEEK
from tillwatch.jobs import JOBS
from tillwatch.plans.dashboard import estimates
from tillwatch.plans.dashboard.listing import browse_transactions
from tillwatch.plans.evaluation.backtests import approx_weekly_roc_area


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write the edge-case tables plus enough rows to force every sketch to approximate."""
    inputs = InputTables(tmp_path_factory.mktemp("estimates"))
    rng = random.Random(9)
    for file_index in range(3):
        rows = [
            make_transaction(
                f"{file_index}-{row_index}",
                rng.randrange(40 * DAY),
                round(rng.lognormvariate(4, 1.5) + 0.01, 2),
                customer_id=str(int(30_000 ** rng.random())),
                transaction_city="Alder",
                merchant_category="Fuel",
            )
            for row_index in range(20_000)
        ]
        labelled_rows = [
            make_labelled_transaction(row, int(rng.random() < 0.05)) for row in rows
        ]
        # Skew the scores towards zero, where equal-width bins could not distinguish them.
        skewed_scores = (
            rng.random() ** (40 - 25 * row["is_fraud"]) for row in labelled_rows
        )
        scores = [
            row | {"model_name": "m", "fraud_probability": next(skewed_scores)}
            for row in labelled_rows
        ]
        inputs.add(
            served_txns=rows, labelled_txns=labelled_rows, backtest_scores=scores
        )
    return inputs.add(**awkward.generate_input_tables())


def test_active_customer_estimates_are_within_ten_percent(spark, data_dir):
    key_columns = ("transaction_city", "txn_date")
    exact_sql = """
        WITH visits AS (SELECT *, timestamp::DATE AS day FROM served_txns)
        SELECT d.transaction_city, d.day AS txn_date,
            count(*) FILTER (v.day = d.day) AS transactions,
            count(DISTINCT customer_id) FILTER (v.day = d.day) AS customers_1d,
            count(DISTINCT customer_id) FILTER (v.day > d.day - 7) AS customers_7d,
            count(DISTINCT customer_id) AS customers_30d
        FROM (SELECT DISTINCT transaction_city, day FROM visits) d
        JOIN visits v ON v.transaction_city IS NOT DISTINCT FROM d.transaction_city
            AND v.day BETWEEN d.day - 29 AND d.day
        GROUP BY ALL"""
    expected = collect_by_key(run_sql(data_dir, exact_sql), *key_columns)
    actual = collect_by_key(
        estimates.approx_active_customers(spark, data_dir), *key_columns
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row["transactions"] == expected[key]["transactions"]
        for name in ("customers_1d", "customers_7d", "customers_30d"):
            assert row[name] == pytest.approx(expected[key][name], rel=0.1)


def test_amount_quantiles_are_within_rank_error_bound(spark, data_dir):
    key_columns = ("merchant_category", "is_alert")
    exact_sql = """
        SELECT merchant_category, if(fraud_probability >= threshold_used, 1, 0) AS is_alert,
            list(amount ORDER BY amount) AS amounts
        FROM served_txns GROUP BY ALL"""
    expected = collect_by_key(run_sql(data_dir, exact_sql), *key_columns)
    actual = collect_by_key(
        estimates.approx_amount_quantiles(spark, data_dir), *key_columns
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        amounts = expected[key]["amounts"]
        assert row["transactions"] == len(amounts)
        for threshold in (500, 1000):
            assert row[f"over_{threshold}"] == sum(
                amount > threshold for amount in amounts
            )
        for name, quantile in estimates.AMOUNT_QUANTILES.items():
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == row[name]
            ]
            rank_error = min(abs(rank - quantile * len(amounts)) for rank in ranks)
            assert rank_error <= len(amounts) / 1000 + 1


def test_heavy_hitters_include_all_frequent_and_no_infrequent_customers(
    spark, data_dir
):
    key_columns = ("transaction_city", "customer_id")
    exact_sql = """
        SELECT transaction_city, customer_id, count(*) AS own,
            (sum(count(*)) OVER (PARTITION BY transaction_city))::BIGINT AS in_city
        FROM served_txns GROUP BY transaction_city, customer_id"""
    expected = collect_by_key(run_sql(data_dir, exact_sql), *key_columns)
    shares = {key: row["own"] / row["in_city"] for key, row in expected.items()}
    actual = collect_by_key(
        estimates.approx_heavy_customers(spark, data_dir), *key_columns
    )
    assert {key for key, share in shares.items() if share >= 0.02} <= actual.keys()
    for key, row in actual.items():
        assert shares[key] >= 0.01
        assert row["city_transactions"] == expected[key]["in_city"]
        estimated_share = row["estimated_transactions"] / row["city_transactions"]
        assert estimated_share == pytest.approx(shares[key], abs=0.002)


def test_weekly_roc_auc_is_close_to_exact_pairwise_auc(spark, data_dir):
    key_columns = ("model_name", "week_start")
    exact_sql = """
        WITH scored AS (
            SELECT model_name, date_trunc('week', timestamp::TIMESTAMP)::DATE AS week_start,
                fraud_probability AS p, is_fraud
            FROM backtest_scores JOIN labelled_txns USING (transaction_id)
            WHERE fraud_probability IS NOT NULL AND is_fraud IS NOT NULL
        ), sizes AS (
            SELECT model_name, week_start, count(*) FILTER (is_fraud = 1) AS frauds,
                count(*) FILTER (is_fraud = 0) AS non_frauds
            FROM scored GROUP BY ALL
        ), areas AS (
            SELECT model_name, week_start, (avg(sign(fraud.p - other.p)) + 1) / 2 AS roc_area
            FROM scored fraud JOIN scored other USING (model_name, week_start)
            WHERE fraud.is_fraud = 1 AND other.is_fraud = 0 GROUP BY ALL
        )
        SELECT * FROM sizes LEFT JOIN areas USING (model_name, week_start)"""
    expected = collect_by_key(run_sql(data_dir, exact_sql), *key_columns)
    actual = collect_by_key(approx_weekly_roc_area(spark, data_dir), *key_columns)
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        expected_auc = pytest.approx(expected[key]["roc_area"], abs=0.005)
        assert row == expected[key] | {"roc_area": expected_auc}


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("approx_")])
def test_empty_tables_return_no_estimates(spark, inputs, name):
    assert JOBS[name](spark, inputs.path).collect() == []


def test_pagination_has_no_gaps_with_tied_timestamps(spark, inputs):
    def fetch_page(**filters):
        page_df = browse_transactions(spark, inputs.path, page_size=2, **filters)
        return [row["transaction_id"] for row in collect_records(page_df)]

    tied_alerts = [
        alert(txn_id, WEEK + 1, transaction_city="Alder") for txn_id in "abc"
    ]
    inputs.add(
        served_txns=[
            *tied_alerts,
            make_transaction("d", 1, customer_id="2"),
            alert("e", 0),
        ]
    )
    assert [fetch_page(), fetch_page(after="b"), fetch_page(after="d")] == [
        ["c", "b"],
        ["a", "d"],
        ["e"],
    ]
    assert (
        fetch_page(after="a", date_range="7d") == fetch_page(customer_id="2") == ["d"]
    )
    assert fetch_page(after="b", min_probability=0.9) == ["a", "e"]
    assert fetch_page(after="b", city="Alder") == ["a"]
