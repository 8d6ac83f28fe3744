"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql.streaming import StreamingQuery

from tests import awkward
from tests.builders import InputTables, alert, make_labelled_transaction, make_messages
from tillwatch.jobs import JOBS
from tillwatch.operators import cleaning
from tillwatch.operators.features import point_in_time_features
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.sources.inputs import read_input

SERVED_ROWS = 9_000

LOOKUP_JOBS = (
    "fraud_rule_hits",
    "rules_versus_model",
    "alerts_by_risk_and_distance",
    "geocode_transactions",
)


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode=mode)
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write skewed input tables in which one customer has two thirds of all transactions."""
    served_txns = [
        alert(
            f"h{n}",
            600 * n,
            customer_id="fleet" if n % 3 else str(n),
            transaction_city=str(n),
        )
        for n in range(SERVED_ROWS)
    ]
    labelled_txns = [make_labelled_transaction(row, 0) for row in served_txns]
    skewed_tables = {
        "served_txns": served_txns,
        "labelled_txns": labelled_txns,
        "txn_messages": make_messages(served_txns),
    }
    return InputTables(tmp_path_factory.mktemp("skewed")).add(
        **awkward.generate_input_tables() | skewed_tables
    )


def test_cleaning_parses_once_and_deduplicates_before_single_shuffle(
    spark, data_dir, capsys
):
    plan = get_query_plan(
        cleaning.extract_transactions(read_input(spark, data_dir, "txn_messages")),
        capsys,
    )
    assert (
        plan.count("from_json") - plan.count("THEN from_json")
        == plan.count("Exchange")
        == 1
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "ReadSchema: struct<value:binary>" in plan


def test_all_features_share_one_shuffle_and_one_sort(
    spark, data_dir, capsys, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    tables = (
        read_input(spark, data_dir, name) for name in ("served_txns", "cardholders")
    )
    plan = get_query_plan(point_in_time_features(*tables), capsys)
    transactions_plan, _, cardholders_plan = plan.partition("FileScan")
    for subplan in (transactions_plan, cardholders_plan):
        assert subplan.count("Exchange") == subplan.count("Sort [") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["triage_transitions", "analyst_workload"])
def test_analyst_report_orders_actions_in_single_window(spark, data_dir, capsys, name):
    plan = get_query_plan(JOBS[name](spark, data_dir), capsys)
    assert plan.count("Window [lead") == plan.count("FileScan") == 1
    assert plan.partition("Window [lead")[2].count("Exchange") == 1


@pytest.mark.parametrize("name", LOOKUP_JOBS)
def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, data_dir, capsys, configure, name
):
    configure({HOT_KEY_ROWS_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_query_plan(JOBS[name](spark, data_dir), capsys)
    assert re.search(r"SortMergeJoin \[customer_id#\d+, _salt", plan)
    assert not re.search(
        r"hashpartitioning\((customer_id|transaction_city)#\d+, \d", plan
    )


def test_enrichment_stream_uses_aqe_skew_join_for_hot_key(
    spark, data_dir, capsys, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
            "spark.sql.files.maxPartitionBytes": 50_000,
        }
    )
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery, "stop", lambda query: query.explain() or original_stop(query)
    )
    assert JOBS["stream_clean_and_enrich"](spark, data_dir).count() == SERVED_ROWS
    assert "SortMergeJoin(skew=true) [customer_id" in capsys.readouterr().out


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    page_df = JOBS["browse_transactions"](
        spark, data_dir, date_range="7d", customer_id="fleet"
    )
    plan = get_query_plan(page_df, capsys, "formatted")
    assert (
        "GreaterThanOrEqual(timestamp," in plan and "EqualTo(customer_id,fleet)" in plan
    )
    assert "TakeOrderedAndProject" in plan
    plan = get_query_plan(JOBS["threshold_sweep"](spark, data_dir), capsys, "formatted")
    assert "ReadSchema: struct<transaction_id:string,is_fraud:int>" in plan
    assert "In(is_fraud, [0,1])" in plan
