"""Incremental updates of full-history features for late, duplicate and corrected payments.

The feature table doubles as the payment history, and an index table tracks the days on which each
customer made a payment. Each batch looks up its IDs once to detect actual changes, then uses the
index to find the affected customer-days. Features are recomputed only for those payments, with the
same definitions as the batch jobs, and only their date partitions are rewritten.
"""

from collections.abc import Callable, Mapping
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tillwatch.functions import clock
from tillwatch.operators.cleaning import latest_first_order, get_latest_versions
from tillwatch.operators.features import point_in_time_features
from tillwatch.sources.daily import DailyTable, collect_distinct_dates
from tillwatch.sources.scratch import COMPACT_CODEC, materialize

# All payment columns the features depend on. Those after the ID are in order of precedence.
PAYMENT_COLUMNS = ("transaction_id", "timestamp", "amount", "customer_id")

# Maximum number of affected customer-days to broadcast per batch.
MAX_BROADCAST_DAYS = 500_000

_CUSTOMER_DAY_KEYS = ["customer_id", "day"]
_LOOKBACK_DAYS = clock.MONTH // clock.DAY


class _AffectedPartitions(NamedTuple):
    """Partition ``dates`` and the affected customer ``days`` within them."""

    dates: set[str]
    days: DataFrame


class _BatchDates(NamedTuple):
    """The dates a batch reprocesses. ``affected`` maps dates to affected customer-day counts."""

    touched: set[str]
    affected: dict[str, int]
    looked_back_on: set[str]


class PaymentLedger:
    """Maintains a table partitioned by payment date, using ``to_rows`` to map features to rows.

    ``to_rows`` must preserve all columns of the input payment versions.
    """

    def __init__(
        self,
        table: DailyTable,
        cardholders: DataFrame,
        to_rows: Callable[[DataFrame], DataFrame],
    ):
        self._table = table
        self._active_days = DailyTable(
            table.spark, f"{table.path}_active_days", col("day")
        )
        self._cardholders = cardholders
        self._to_rows = to_rows

    def rebuild(
        self,
        versions: DataFrame,
        token: str | None = None,
        properties: Mapping[str, Any] | None = None,
        stamps: Mapping[str, Column] | None = None,
    ) -> None:
        """Rebuild the table from the latest ``versions``, adding ``stamps`` as audit columns."""
        payments = materialize(get_latest_versions(versions), COMPACT_CODEC)
        self._active_days.replace(self._customer_days(payments).distinct())
        rows = self._to_rows(point_in_time_features(payments, self._cardholders))
        self._table.replace(rows.withColumns(dict(stamps or {})), token, properties)

    def record(
        self,
        versions: DataFrame,
        token: str | None = None,
        properties: Mapping[str, Any] | None = None,
        stamps: Mapping[str, Column] | None = None,
    ) -> None:
        """Upsert payment versions, setting the audit columns in ``stamps`` on changed rows."""
        table = self._table
        if not table.current().writes:
            properties = table.current().properties | dict(properties or {})
            self.rebuild(versions, token, properties, stamps)
            return
        arrivals = materialize(get_latest_versions(versions), COMPACT_CODEC)
        changes = materialize(self._news(arrivals), COMPACT_CODEC)
        # A failed run may have indexed days for payments that were never committed to the table.
        last_attempt = self._active_days.current().properties
        if last_attempt.get("base") == table.current().number:
            self._update_active_days(set(last_attempt["dates"]), changes.limit(0))

        days_to_reprocess = materialize(
            _find_days_to_reprocess(self._days_of_customers(changes))
        )
        dates = _collect_batch_dates(days_to_reprocess)
        self._update_active_days(dates.touched, changes)

        affected_days = days_to_reprocess.filter("is_affected").select(
            *_CUSTOMER_DAY_KEYS
        )
        sparse, dense = _split_sparse_and_dense(affected_days, dates.affected)
        payments = changes.filter("sign > 0").drop("sign")
        for affected in (sparse, dense):
            if affected.dates:
                payments = payments.unionByName(
                    self._remaining_payments(affected, changes)
                )
        payments = payments.withColumn("is_affected", lit(True))
        lookback = self._looked_back_on(dates.looked_back_on, days_to_reprocess)
        feature_input = materialize(
            payments.unionByName(lookback, allowMissingColumns=True), COMPACT_CODEC
        )
        rows = self._to_rows(
            point_in_time_features(feature_input, self._cardholders).filter(
                "is_affected"
            )
        )
        if stamps:
            existing_rows = self._stored(sparse, "left_semi").union(
                self._stored(dense, "left_semi")
            )
            rows = _with_audit_columns(rows, existing_rows, table.key, stamps)
        rows = rows.unionByName(self._stored(dense, "left_anti"))
        copied_rows = self._stored(sparse, "left_anti")
        table.replace_dates(
            sparse.dates | dense.dates, rows, token, properties, copied_rows
        )

    def _news(self, arrivals: DataFrame) -> DataFrame:
        """Return new or updated payments (``sign`` 1) and the stored versions they replace (-1).

        Stored payments are looked up by ID hash. Hash collisions do not affect the result.
        """
        table = self._table
        key_hash = xxhash64(self._table.key)
        stored_hashes = table.read().select(
            key_hash.alias("digest"), table.date.alias("day")
        )
        incoming_hashes = arrivals.select(key_hash.alias("digest"))
        matches = materialize(
            stored_hashes.join(incoming_hashes, "digest", "left_semi")
        )
        stored = table.read_dates(collect_distinct_dates(matches, col("day"))).select(
            *arrivals.columns
        )
        existing_versions = stored.join(matches, key_hash == col("digest"), "left_semi")
        version_window = Window.partitionBy(table.key).orderBy(
            *latest_first_order(arrivals), "sign"
        )
        return (
            arrivals.withColumn("sign", lit(1))
            .union(existing_versions.withColumn("sign", lit(-1)))
            .withColumn("_wins", row_number().over(version_window) == 1)
            .filter(col("_wins") == (col("sign") > 0))
            .drop("_wins")
        )

    def _stored(self, affected: _AffectedPartitions, join_type: str) -> DataFrame:
        """Read the partitions' affected (``left_semi``) or unaffected (``left_anti``) rows."""
        rows = self._table.read_dates(affected.dates)
        rows_with_day = rows.withColumn("day", self._table.date)
        return rows_with_day.join(affected.days, _CUSTOMER_DAY_KEYS, join_type).select(
            *rows.columns
        )

    def _remaining_payments(
        self, affected: _AffectedPartitions, changes: DataFrame
    ) -> DataFrame:
        """Select the affected days' stored payments and drop superseded ones, in one shuffle."""
        columns = changes.drop("sign").columns
        return (
            self._beside_stored(affected.dates, changes.filter("sign < 0"))
            .join(affected.days, _CUSTOMER_DAY_KEYS)
            .transform(_net_positive_values, "day", *columns)
            .drop("day")
        )

    def _beside_stored(self, dates: set[str], changes: DataFrame) -> DataFrame:
        """Union ``changes`` with the payments stored for ``dates`` (``sign`` 1) and add ``day``."""
        stored = self._table.read_dates(dates).withColumn("sign", lit(1))
        return (
            stored.select(*changes.columns)
            .union(changes)
            .withColumn("day", self._table.date)
        )

    def _looked_back_on(
        self, dates: set[str], days_to_reprocess: DataFrame
    ) -> DataFrame:
        """Read lookback-only payments, pruned to the columns that later payments' features need."""
        lookback_days = days_to_reprocess.filter(~col("is_affected"))
        return (
            self._table.read_dates(dates)
            .select("customer_id", "timestamp", "amount", self._table.date.alias("day"))
            .join(lookback_days, _CUSTOMER_DAY_KEYS)
            .drop("day")
        )

    def _update_active_days(self, dates: set[str], changes: DataFrame) -> None:
        base_version = self._table.current().number
        active_days = _net_positive_values(
            self._beside_stored(dates, changes), *_CUSTOMER_DAY_KEYS
        )
        self._active_days.replace_dates(
            dates, active_days, None, {"base": base_version, "dates": sorted(dates)}
        )

    def _days_of_customers(self, changes: DataFrame) -> DataFrame:
        """Return every active or ``touched`` day for the customers in ``changes``.

        Changes only add or remove days they touch, so the index need not be updated first.
        """
        touched_days = self._customer_days(changes).withColumn("touched", lit(True))
        return (
            self._active_days.read()
            .join(changes.select("customer_id").distinct(), "customer_id", "left_semi")
            .withColumn("touched", lit(False))
            .unionByName(touched_days)
            .groupBy(*_CUSTOMER_DAY_KEYS)
            .agg(bool_or("touched").alias("touched"))
        )

    def _customer_days(self, payments: DataFrame) -> DataFrame:
        return payments.select("customer_id", self._table.date.alias("day"))


def _find_days_to_reprocess(days: DataFrame) -> DataFrame:
    """Filter active or touched customer-days to those affected or needed for lookback.

    A change affects the days up to one lookback period later, and always the next active day,
    whose first time gap depends on it. An affected day needs one lookback period of history, and
    always the previous active day.
    """
    day_window = Window.partitionBy("customer_id").orderBy(unix_date("day"))
    is_affected = bool_or("touched").over(day_window.rangeBetween(-_LOOKBACK_DAYS, 0))
    is_affected |= lag("touched", 1, False).over(day_window)
    is_needed = bool_or("is_affected").over(day_window.rangeBetween(0, _LOOKBACK_DAYS))
    is_needed |= lead("is_affected", 1, False).over(day_window)
    return (
        days.withColumn("is_affected", is_affected)
        .withColumn("is_needed", is_needed)
        .filter("is_needed")
        .select(*_CUSTOMER_DAY_KEYS, "touched", "is_affected")
    )


def _collect_batch_dates(days_to_reprocess: DataFrame) -> _BatchDates:
    """Collect all dates that the rest of the batch reads or writes, in a single pass."""
    date_stats = days_to_reprocess.groupBy(col("day").cast("string").alias("date")).agg(
        bool_or("touched").alias("touched"),
        count_if("is_affected").alias("affected"),
        bool_or(~col("is_affected")).alias("looked_back_on"),
    )
    rows = date_stats.collect()
    return _BatchDates(
        {row.date for row in rows if row.touched},
        {row.date: row.affected for row in rows if row.affected},
        {row.date for row in rows if row.looked_back_on},
    )


def _split_sparse_and_dense(
    days: DataFrame, sizes: Mapping[str, int]
) -> tuple[_AffectedPartitions, _AffectedPartitions]:
    """Split off the dates with the fewest affected customer-days, up to the broadcast limit.

    Late payments affect a few customers on many dates; broadcasting avoids shuffling the other
    rows in those partitions.
    """
    date = col("day").cast("string")
    dates_by_size = sorted(sizes, key=lambda day: (sizes[day], day))
    running_totals = accumulate(sizes[day] for day in dates_by_size)
    sparse_dates = {
        day
        for day, total in zip(dates_by_size, running_totals)
        if total <= MAX_BROADCAST_DAYS
    }
    is_sparse = date.isin(*sparse_dates)
    return (
        _AffectedPartitions(sparse_dates, broadcast(days.filter(is_sparse))),
        _AffectedPartitions(set(sizes) - sparse_dates, days.filter(~is_sparse)),
    )


def _net_positive_values(signed: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns`` whose summed ``sign`` is positive."""
    return (
        signed.groupBy(*columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign > 0")
        .drop("sign")
    )


def _with_audit_columns(
    rows: DataFrame, existing_rows: DataFrame, key: str, stamps: Mapping[str, Column]
) -> DataFrame:
    """Add the audit columns in ``stamps``, preserving their existing values on unchanged rows."""
    row_struct = struct(*rows.columns)
    is_unchanged = row_struct == col("_before")
    audit_columns = (
        when(is_unchanged, col(name)).otherwise(expr).alias(name)
        for name, expr in stamps.items()
    )
    previous = existing_rows.select(key, row_struct.alias("_before"), *stamps)
    return rows.join(previous, key, "left").select(*rows.columns, *audit_columns)
