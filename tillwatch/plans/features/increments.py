"""Incremental builds of a feature table, with rebuilds when the feature logic changes.

An increment is all messages received on one UTC date. The table stores its logic version and the
message count processed for each date, so a run only processes dates that are new or have new
messages. Each run ends in a single commit, so an interrupted run leaves the table unchanged.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillwatch import layouts
from tillwatch.functions import clock
from tillwatch.functions.basic import zero_if_null
from tillwatch.operators import cleaning
from tillwatch.operators.features import point_in_time_features
from tillwatch.sources import scratch
from tillwatch.sources.arrivals import Arrivals
from tillwatch.sources.daily import DailyTable
from tillwatch.sources.inputs import ensure_parallelism, read_input
from tillwatch.sources.tables import Table
from tillwatch.streaming.ledger import PaymentLedger

# Version 1 computes features within each increment; version 2 uses the full history.
INCREMENT_LOGIC = 1
FULL_HISTORY_LOGIC = 2

# Runs replayed for a logic migration, as (logic version, days before the log's last date).
MIGRATION_RUNS = (
    (INCREMENT_LOGIC, 21),
    (FULL_HISTORY_LOGIC, 14),
    (FULL_HISTORY_LOGIC, 7),
    (FULL_HISTORY_LOGIC, 0),
)

# Features compared in the rebuild report, keyed by their name in the report.
_COMPARED_FEATURES = {
    "count_24h": "customer_txn_count_24h",
    "total_1month": "customer_total_amount_1month",
    "exceeds_limit": "exceeds_monthly_limit",
}


class FeatureRun(NamedTuple):
    """A numbered run that applies a logic version to messages received ``through`` a date."""

    number: int
    logic_version: int
    through: date


class _LatestVersions(NamedTuple):
    """A set of ``increments`` and the materialized latest transaction ``versions`` in each."""

    increments: set[str]
    versions: DataFrame


def append_feature_increments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Append the features of each day's messages, seen alone, to ``feature_increments``.

    A date that has gained messages since its build is built again; no other rows are touched. Once
    the table has been rebuilt under another logic, new messages are taken in by that logic.
    """
    return FeatureTable(spark, data_dir, output_dir).update(through=through)


def rebuild_features_on_version_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logic_version: int = FULL_HISTORY_LOGIC,
) -> DataFrame:
    """Rebuild ``feature_increments`` from all messages if its logic is outdated; show what moved.

    The table first catches up under the logic that it has, so both sides of the report have seen
    the same messages. With an unchanged version that is all, and the report is the last rebuild's.
    """
    table = FeatureTable(spark, data_dir, output_dir)
    table.change_logic(logic_version)
    return table.last_rebuild()


def continue_features_after_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Carry ``feature_increments`` through a change of logic over the log's last three weeks.

    It is appended to, rebuilt once, and then continued twice under the new logic. Runs that are
    done are not repeated, and any further call takes in what has arrived since.
    """
    table = FeatureTable(spark, data_dir, output_dir)
    last_date = max(map(date.fromisoformat, table.arrivals.sizes), default=date.max)
    runs = [
        FeatureRun(run_number, logic_version, last_date - timedelta(days_before))
        for run_number, (logic_version, days_before) in enumerate(
            MIGRATION_RUNS, start=1
        )
    ]
    table.replay(runs)
    return table.update(FULL_HISTORY_LOGIC)


class FeatureTable:
    """The table ``feature_increments``, with the message log as it stands now."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None):
        self._spark, self._data_dir = spark, data_dir
        self._table = Table(
            spark,
            f"{scratch.resolve_output_folder(spark, output_dir)}/feature_increments",
        )
        self.arrivals = Arrivals(**self._state.get("arrivals", {})).updated(
            spark, data_dir
        )
        self._parsed: DataFrame | None = None
        self._caught_up: _LatestVersions | None = None

    @property
    def last_run(self) -> int:
        """The number of the last run that was not a no-op."""
        return self._state.get("run", 0)

    def update(
        self,
        logic_version: int | None = None,
        through: date | None = None,
        run: int | None = None,
    ) -> DataFrame:
        """Process pending increments up to ``through``; a version change makes all of them pending.

        With the full-history logic, late messages and corrections also update earlier rows, and
        each row has the audit columns ``logic_version`` and ``changed_in_run``.
        """
        stored_version = self._state.get("logic_version")
        version = (
            (stored_version or INCREMENT_LOGIC)
            if logic_version is None
            else logic_version
        )
        if version not in (INCREMENT_LOGIC, FULL_HISTORY_LOGIC):
            raise ValueError(f"there is no feature logic of version {version}")
        rebuild = version != stored_version
        processed = {} if rebuild else self._state["increments"]
        pending = self._waiting(version, through)
        state = self._state | {
            "logic_version": version,
            "increments": processed | pending,
            "arrivals": asdict(self.arrivals),
            "run": run or self.last_run + 1,
        }
        if rebuild:
            state["rebuilt_in"] = self._table.current().number + 1
        if rebuild or pending:
            build = (
                self._by_increment
                if version == INCREMENT_LOGIC
                else self._over_full_history
            )
            with scratch.scope():
                build(pending, state, rebuild)
        return self._table.read()

    def replay(self, runs: Sequence[FeatureRun]) -> None:
        """Execute the ``runs`` that have not completed yet. They must be sorted by date.

        The log is read and parsed once, then partitioned by the first run to include each message.
        """
        runs = [run for run in runs if run.number > self.last_run]
        if not runs:
            return
        pending = {
            day for run in runs for day in self._waiting(run.logic_version, run.through)
        }
        run_cases = (
            when(col("increment_date") <= run.through, run.number) for run in runs
        )
        versions = self._versions(pending).withColumn("first_run", coalesce(*run_cases))
        with scratch.partitioned(versions, "first_run") as parsed:
            try:
                for run in runs:
                    rebuild = run.logic_version != self._state.get("logic_version")
                    is_in_run = col("first_run").between(
                        0 if rebuild else run.number, run.number
                    )
                    self._parsed = parsed.filter(is_in_run).drop("first_run")
                    self.update(run.logic_version, run.through, run.number)
            finally:
                self._parsed = None

    def change_logic(self, logic_version: int) -> None:
        """Process pending increments with the stored logic, then rebuild if the version differs.

        A transaction's latest version is also the latest within its increment, so both steps reuse
        the deduplicated pending increments and the rebuild only parses the remaining dates.
        """
        stored_version = self._state.get("logic_version", INCREMENT_LOGIC)
        pending = set(self._waiting(stored_version))
        with scratch.scope():
            if pending and logic_version != stored_version:
                self._caught_up = _LatestVersions(
                    pending, self._newest_per_increment(pending)
                )
            try:
                self.update()
                self.update(logic_version)
            finally:
                self._caught_up = None

    def last_rebuild(self) -> DataFrame:
        """Return selected features of each transaction before and after the last rebuild."""
        version = self._state["rebuilt_in"]
        report = Table(self._spark, f"{self._table.path}_rebuild_report")
        if not report.has(str(version)):
            before, after = map(self._table.read_as_of, (max(version - 1, 1), version))
            report.replace(_diff_features(before, after), str(version))
        return report.read()

    @property
    def _state(self) -> dict:
        return self._table.current().properties

    def _waiting(self, version: int, through: date | None = None) -> dict[str, int]:
        """Return the message count of each increment that is pending for this logic version."""
        processed = (
            self._state["increments"]
            if version == self._state.get("logic_version")
            else {}
        )
        return {
            day: size
            for day, size in self.arrivals.sizes.items()
            if size > processed.get(day, 0)
            and date.fromisoformat(day) <= (through or date.max)
        }

    def _by_increment(
        self, increments: Collection[str], state: dict, rebuild: bool
    ) -> None:
        table = DailyTable(self._spark, self._table.path, col("increment_date"))
        latest = self._newest_per_increment(increments)
        features = point_in_time_features(
            latest, self._input("cardholders"), ["increment_date"]
        )
        if rebuild:
            table.replace(features, properties=state)
        else:
            table.replace_dates(increments, features, properties=state)

    def _over_full_history(
        self, increments: Collection[str], state: dict, rebuild: bool
    ) -> None:
        ledger = PaymentLedger(
            DailyTable(self._spark, self._table.path, clock.utc_date("timestamp")),
            self._input("cardholders"),
            lambda features: features.select(*layouts.FEATURE_RECORD_SCHEMA),
        )
        audit_cols = {
            "logic_version": lit(FULL_HISTORY_LOGIC),
            "changed_in_run": lit(state["run"]),
        }
        write = ledger.rebuild if rebuild else ledger.record
        versions = self._candidates(increments).drop("increment_date")
        write(versions, properties=state, stamps=audit_cols)

    def _newest_per_increment(self, increments: Collection[str]) -> DataFrame:
        if self._caught_up and self._caught_up.increments == set(increments):
            return self._caught_up.versions
        latest = cleaning.get_latest_versions(
            self._candidates(increments), ["increment_date"]
        )
        return scratch.materialize(latest, scratch.COMPACT_CODEC)

    def _candidates(self, increments: Collection[str]) -> DataFrame:
        """Return the increments' transaction versions, minus any deduplicated during catch-up."""
        if not self._caught_up:
            return self._versions(increments)
        remaining = set(increments) - self._caught_up.increments
        latest = self._caught_up.versions
        return latest.unionByName(self._versions(remaining)) if remaining else latest

    def _versions(self, increments: Collection[str]) -> DataFrame:
        date_filter = col("increment_date").isin(*map(date.fromisoformat, increments))
        if self._parsed is not None:
            return self._parsed.filter(date_filter)
        # Filter on the raw column so that predicate pushdown can skip files from earlier days.
        start = clock.parse_instant(lit(min(increments, default=date.max.isoformat())))
        messages = (
            self._input("txn_messages")
            .filter(col("received_at") >= start)
            .withColumn("increment_date", clock.utc_date("received_at"))
            .filter(date_filter)
        )
        accepted = cleaning.accepted_messages(ensure_parallelism(messages))
        return accepted.select("increment_date", *layouts.TRANSACTION_SCHEMA)

    def _input(self, name: str) -> DataFrame:
        return read_input(self._spark, self._data_dir, name)


def _diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    def get_latest_features(df: DataFrame, side: str) -> DataFrame:
        feature_cols = _COMPARED_FEATURES.values()
        if "increment_date" not in df.columns:
            # The full-history logic already produces one row per transaction.
            row_count = lit(1).cast("bigint").alias(f"{side}_rows")
            return df.select(
                "transaction_id", row_count, struct(*feature_cols).alias(side)
            )
        # Few IDs repeat, and at most once per date, so an extra map-side sort would not help.
        by_id = df.repartition("transaction_id").groupBy("transaction_id")
        latest = F.max(struct("increment_date", *feature_cols)).alias(side)
        return by_id.agg(count("*").alias(f"{side}_rows"), latest)

    diff_cols = [
        col(side)[feature].alias(f"{side}_{name}")
        for name, feature in _COMPARED_FEATURES.items()
        for side in ("old", "new")
    ]
    joined = get_latest_features(new, "new").join(
        get_latest_features(old, "old"), "transaction_id", "left"
    )
    return joined.select(
        "transaction_id", zero_if_null("old_rows").alias("old_rows"), *diff_cols
    )
