"""Tests that ledger upserts shuffle few unaffected rows and are correct on every code path."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tests.builders import make_cardholder, make_dataframe, make_transaction
from tests.comparison import collect_by_key
from tillwatch import layouts
from tillwatch.functions.clock import DAY, utc_date
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.sources.daily import DailyTable
from tillwatch.streaming import ledger

PAYMENT_SCHEMA = {
    name: layouts.TRANSACTION_SCHEMA[name] for name in ledger.PAYMENT_COLUMNS
}
FEATURE_COLUMNS = ("time_diff_from_last_txn", "customer_total_amount_1month")


@pytest.fixture
def table(spark, output_dir):
    return DailyTable(spark, output_dir, utc_date("timestamp"))


def record(table, run_id, transactions):
    cardholders_df = make_dataframe(
        table.spark, [make_cardholder()], layouts.CARDHOLDER_SCHEMA
    )
    payment_ledger = ledger.PaymentLedger(
        table, cardholders_df, lambda df: df.select(*PAYMENT_SCHEMA, *FEATURE_COLUMNS)
    )
    payment_ledger.record(
        make_dataframe(table.spark, transactions, PAYMENT_SCHEMA),
        stamps={"run": lit(run_id)},
    )


def test_late_transaction_copies_unaffected_partition_rows_without_shuffle(table):
    record(
        table, 1, [make_transaction(f"p{i}", 60, customer_id=str(i)) for i in range(20)]
    )
    with patch.object(
        table, "replace_dates", wraps=table.replace_dates
    ) as replace_dates_spy:
        record(table, 2, [make_transaction("late", 0)])
    assert set(
        collect_by_key(replace_dates_spy.call_args.args[1], "transaction_id")
    ) == {"late", "p1"}
    assert set(
        collect_by_key(replace_dates_spy.call_args.args[4], "transaction_id")
    ) == {f"p{i}" for i in range(20) if i != 1}
    assert set(collect_by_key(table.read().filter("run = 2"), "transaction_id")) == {
        "late",
        "p1",
    }
    assert table.read().count() == 21


def test_upsert_handles_hot_key_and_dates_exceeding_broadcast_limit(
    table, monkeypatch, configure
):
    history = [make_transaction(f"day {day}", day * DAY) for day in range(4)]
    history += [
        make_transaction(f"other {day}", day * DAY, customer_id="3")
        for day in (1, 2, 3)
    ]
    record(table, 1, history)
    monkeypatch.setattr(ledger, "MAX_BROADCAST_DAYS", 1)
    configure({HOT_KEY_ROWS_SETTING: 2})
    reassigned_txn = make_transaction("day 2", 2 * DAY + 1, customer_id="2")
    stale_txn = make_transaction("day 3", 5)
    record(
        table,
        2,
        [make_transaction("late", DAY + 7, 5.0), reassigned_txn, stale_txn, history[0]],
    )
    assert table.read().count() == 8
    assert set(
        collect_by_key(table.read(), "transaction_id", *FEATURE_COLUMNS, "run")
    ) == {
        ("day 0", None, 10.0, 1),
        ("day 1", DAY, 20.0, 1),
        ("late", 7, 25.0, 2),
        ("day 2", None, 10.0, 2),
        ("day 3", 2 * DAY - 7, 35.0, 2),
        ("other 1", None, 10.0, 1),
        ("other 2", DAY, 20.0, 1),
        ("other 3", DAY, 30.0, 1),
    }


@pytest.mark.parametrize(
    "broadcast_days", [0, 2, 100], ids=["dense", "mixed", "sparse"]
)
def test_batch_collects_affected_dates_in_one_pass(table, monkeypatch, broadcast_days):
    simultaneous_txns = [make_transaction(txn_id, DAY) for txn_id in ("twin", "")]
    other_customer_txns = [
        make_transaction(f"day {day}", day * DAY, customer_id="") for day in (0, 1)
    ]
    early_txn = make_transaction("early", -DAY)
    null_customer_txn = make_transaction("nobody's", DAY, customer_id=None)
    record(
        table,
        1,
        [early_txn, *simultaneous_txns, *other_customer_txns, null_customer_txn],
    )
    monkeypatch.setattr(ledger, "MAX_BROADCAST_DAYS", broadcast_days)
    corrected_txn = make_transaction("day 0", 0, 25.0, customer_id="")
    new_txns = [
        make_transaction("next", 2 * DAY),
        make_transaction("nobody's either", 5 * DAY, customer_id=None),
    ]
    dataframe_cls = type(table.read())
    with patch.object(
        dataframe_cls, "collect", autospec=True, side_effect=dataframe_cls.collect
    ) as collect_spy:
        record(table, 2, [*new_txns, corrected_txn, corrected_txn, early_txn])
    assert table.read().count() == 8
    assert set(
        collect_by_key(table.read(), "transaction_id", *FEATURE_COLUMNS, "run")
    ) == {
        ("early", None, 10.0, 1),
        ("", 2 * DAY, 30.0, 1),
        ("twin", 0, 30.0, 1),
        ("next", DAY, 40.0, 2),
        ("day 0", None, 25.0, 2),
        ("day 1", DAY, 35.0, 2),
        ("nobody's", None, 10.0, 1),
        ("nobody's either", None, 10.0, 2),
    }
    # One collect each for the dates of existing IDs, the affected dates and hot-key detection.
    assert collect_spy.call_count == 3


def test_failed_batch_without_retry_keeps_active_days_consistent(table, crash_at):
    record(table, 1, [make_transaction("first"), make_transaction("stays", 40 * DAY)])
    with crash_at("output"):
        record(table, 2, [make_transaction("stays", 80 * DAY)])
    record(table, 2, [make_transaction("last", 120 * DAY)])
    gaps = set(
        collect_by_key(table.read(), "transaction_id", "time_diff_from_last_txn")
    )
    assert gaps == {("first", None), ("stays", 40 * DAY), ("last", 80 * DAY)}


def test_batch_shuffles_by_transaction_id_only_to_find_latest_versions(
    table, configure, capsys
):
    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        write_parquet(writer, *args, **kwargs)

    cardholders_df = make_dataframe(table.spark, [], layouts.CARDHOLDER_SCHEMA)
    write_parquet = DataFrameWriter.parquet
    payment_ledger = ledger.PaymentLedger(
        table, cardholders_df, lambda df: df.select(*PAYMENT_SCHEMA)
    )
    payment_ledger.record(
        make_dataframe(
            table.spark, [make_transaction("a"), make_transaction("b")], PAYMENT_SCHEMA
        )
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        payment_ledger.record(
            make_dataframe(
                table.spark,
                [make_transaction("b", DAY, 20.0), make_transaction("c")],
                PAYMENT_SCHEMA,
            )
        )
    assert capsys.readouterr().out.count("hashpartitioning(transaction_id") == 2
    amounts = set(collect_by_key(table.read(), "transaction_id", "amount"))
    assert amounts == {("a", 10), ("b", 20), ("c", 10)}
