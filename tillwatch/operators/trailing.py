"""Trailing window aggregates over each customer's transactions, computed in linear time.

A sliding window frame is re-aggregated for every row, which is quadratic for an active customer.
This module uses only expanding frames: a trailing sum is the cumulative sum minus the sum of the
rows that have expired from the window, and exact amounts make that subtraction safe.

The windows operate on *ticks*: rows that represent one or more transactions. Regular customers
have one tick per transaction. Hot keys are pre-aggregated to one tick per second and partitioned
by day, so task size is bounded by the time span rather than by transaction volume.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    struct,
    unix_seconds,
    when,
)

from tillwatch.functions.basic import zero_if_null
from tillwatch.functions.clock import DAY
from tillwatch.functions.money import ExactAmount
from tillwatch.operators.histories import PAYMENT_ORDER, Histories
from tillwatch.operators.skew import salted_join


def with_trailing_aggregates(
    histories: Histories, horizons: Mapping[str, int], day_profile: bool = False
) -> Histories:
    """Add trailing aggregates to rows with a ``transaction_id``, ``timestamp`` and ``amount``.

    Times are truncated to seconds. A horizon is a window from that many seconds earlier through
    the transaction's own second, both inclusive. Each adds ``count_<name>`` and the ``ExactAmount``
    ``spent_<name>``. ``gap_seconds`` is the time since the previous transaction, null for the first.
    ``day_profile`` adds ``max_amount_24h`` and ``cities_24h`` (distinct ``transaction_city`` count).
    """
    agg_columns = [f"count_{name}" for name in horizons]
    agg_columns += [
        part for name in horizons for part in ExactAmount.names(f"spent_{name}")
    ]
    window_lengths = list(horizons.values())
    if day_profile:
        agg_columns += ["max_amount_24h", "cities_24h"]
        window_lengths.append(DAY)

    def with_day_profile(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            _with_distinct_city_count(_with_trailing_max(ticks, keys), keys)
            if day_profile
            else ticks
        )

    def aggregate_regular_keys(df: DataFrame) -> DataFrame:
        keys = histories.keys
        return (
            _as_ticks(df.repartition(*keys))
            .transform(_with_gap, keys)
            .transform(_with_trailing_sums, keys, horizons)
            .transform(with_day_profile, keys)
            .select(*df.columns, *agg_columns, "gap_seconds")
        )

    def aggregate_hot_keys(df: DataFrame) -> DataFrame:
        keys, transactions = histories.keys, _as_ticks(df)
        partition_keys = ["_for_day", *keys]
        is_from_last_two_days = col("_day") >= col("_for_day") - 1
        is_first_in_second = ~col("gap_seconds").eqNullSafe(0)
        per_second_df = (
            _days_with_lookback(transactions, keys, window_lengths, by_city=day_profile)
            .repartition(*partition_keys)
            .transform(_with_gap, partition_keys)
            .transform(_with_trailing_sums, partition_keys, horizons)
            .filter(is_from_last_two_days)
            .transform(with_day_profile, partition_keys)
            .filter((col("_day") == col("_for_day")) & is_first_in_second)
            .withColumnRenamed("transaction_id", "_first_id")
            .select(*keys, "_second", "_first_id", *agg_columns, "gap_seconds")
        )
        is_first = col("transaction_id") == col("_first_id")
        gap = when(is_first, col("gap_seconds")).otherwise(0)
        joined_df = salted_join(transactions, per_second_df, ["_second", *keys])
        return joined_df.select(*df.columns, *agg_columns, gap.alias("gap_seconds"))

    return histories.map(aggregate_regular_keys, aggregate_hot_keys)


def _as_ticks(df: DataFrame) -> DataFrame:
    return df.select("*", *_tick_columns())


@cache
def _tick_columns() -> tuple[Column, ...]:
    second = unix_seconds("timestamp")
    return (
        second.alias("_second"),
        floor(second / DAY).alias("_day"),
        lit(1).cast("bigint").alias("_count"),
        *ExactAmount.of("amount").alias("_spent"),
    )


def _days_with_lookback(
    transactions: DataFrame,
    keys: Sequence[str],
    window_lengths: Sequence[int],
    by_city: bool,
) -> DataFrame:
    """Return the ticks of each ``_for_day`` along with the lookback rows that its windows need.

    A past day needs per-second granularity only if a window starts within it. Any other day is
    entirely inside or outside each window, so it is rolled up into a single tick.
    """
    detail_offsets = {0} | {
        round_fn(length / DAY)
        for length in window_lengths
        for round_fn in (math.floor, math.ceil)
    }
    rollup_offsets = [
        offset for offset in range(max(detail_offsets)) if offset not in detail_offsets
    ]
    totals = [
        F.sum("_count").alias("_count"),
        *ExactAmount.named("_spent").total().alias("_spent"),
    ]

    def replicate_to_days(ticks: DataFrame, day_offsets: Column) -> DataFrame:
        exploded_df = ticks.withColumn("_ahead", explode(day_offsets))
        return exploded_df.withColumn("_for_day", col("_day") + col("_ahead"))

    per_second_df = (
        transactions.groupBy(
            "_second", "_day", *keys, *(["transaction_city"] if by_city else [])
        )
        .agg(
            *totals,
            F.max("amount").alias("amount"),
            F.min(struct(*PAYMENT_ORDER)).alias("_first"),
        )
        .select("*", "_first.*")
    )
    # After inactivity longer than every window, the first gap still needs the last active day.
    days_to_next = lead("_day").over(Window.partitionBy(*keys).orderBy("_day")) - col(
        "_day"
    )
    daily_df = (
        transactions.groupBy(*keys, "_day")
        .agg(*totals, F.max("_second").alias("_second"))
        .withColumn(
            "_long_pause", when(days_to_next > max(detail_offsets), days_to_next)
        )
    )
    day_offsets = array_compact(array(*map(lit, rollup_offsets), "_long_pause"))
    return replicate_to_days(per_second_df, lit(sorted(detail_offsets))).unionByName(
        replicate_to_days(daily_df, day_offsets), allowMissingColumns=True
    )


def _expired_window(keys: Sequence[str], seconds: int) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy("_second")
    return window.rangeBetween(Window.unboundedPreceding, -seconds - 1)


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy("_second")
    return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def _with_gap(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    # This sort order starts with _second, so the downstream sums need no additional sort.
    window = Window.partitionBy(*keys).orderBy("_second", *PAYMENT_ORDER)
    return ticks.withColumn("gap_seconds", col("_second") - lag("_second").over(window))


def _with_trailing_sums(
    ticks: DataFrame, keys: Sequence[str], horizons: Mapping[str, int]
) -> DataFrame:
    horizon_columns = (
        _trailing_sum_columns(tuple(keys), name, length)
        for name, length in horizons.items()
    )
    return ticks.select("*", *chain.from_iterable(horizon_columns))


@cache
def _trailing_sum_columns(
    keys: tuple[str, ...], name: str, length: int
) -> tuple[Column, ...]:
    count = F.sum("_count")
    spent = ExactAmount.named("_spent")
    second = col("_second")
    cumulative = _cumulative_window(keys)
    expired = _expired_window(keys, length)
    return (
        (count.over(cumulative) - zero_if_null(count.over(expired))).alias(
            f"count_{name}"
        ),
        *spent.total_since(second - length, second, cumulative, expired).alias(
            f"spent_{name}"
        ),
    )


def _with_trailing_max(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``max_amount_24h`` from two running maxima: the current day and the previous day's tail."""
    descending_window = Window.partitionBy(*keys).orderBy(desc("_second"))
    lookback_window = descending_window.rangeBetween(Window.unboundedPreceding, DAY)
    current_day_max = F.max(struct("_day", "amount")).over(_cumulative_window(keys))
    earliest_day_max = F.max(struct((-col("_day")).alias("negated_day"), "amount"))
    previous_day_max = when(
        -col("_earliest.negated_day") < col("_day"), col("_earliest.amount")
    )
    return (
        ticks.withColumn("_today_peak", current_day_max["amount"])
        .withColumn("_earliest", earliest_day_max.over(lookback_window))
        .withColumn("max_amount_24h", greatest("_today_peak", previous_day_max))
    )


def _with_distinct_city_count(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``cities_24h`` by sessionizing per city with a one-day gap and counting open sessions."""
    city_window = Window.partitionBy(*keys, "transaction_city").orderBy("_second")

    def is_session_boundary(adjacent_second: Column) -> Column:
        gap = F.abs(adjacent_second.over(city_window) - col("_second"))
        return col("transaction_city").isNotNull() & (gap.isNull() | (gap > DAY))

    sessionized_df = ticks.withColumns(
        {
            "_arrives": is_session_boundary(lag("_second")),
            "_leaves": is_session_boundary(lead("_second")),
        }
    )
    started_sessions = count_if("_arrives").over(_cumulative_window(keys))
    expired_sessions = count_if("_leaves").over(_expired_window(keys, DAY))
    return sessionized_df.withColumn("cities_24h", started_sessions - expired_sessions)
