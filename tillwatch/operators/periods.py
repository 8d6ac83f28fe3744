"""Date ranges and date spines, anchored on the latest event time rather than wall-clock time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.functions import clock

# The date ranges that the dashboard offers, from narrowest to widest.
DATE_RANGES = ("today", "7d", "30d", "all")


def latest_time(df: DataFrame) -> Column:
    """Return the latest ``timestamp`` as a literal, so that filters on it can be pushed down."""
    micros = df.agg(unix_micros(F.max("timestamp"))).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))


def in_date_range(date_range: str, anchor: Column) -> Column:
    """Return whether ``timestamp`` is at or after the range's start, relative to ``anchor``."""
    if date_range not in DATE_RANGES:
        raise ValueError(
            f"date range {date_range!r} is not one of {', '.join(DATE_RANGES)}"
        )
    if date_range == "all":
        return lit(True)
    range_starts = {
        "today": clock.start_of_day(anchor),
        "7d": clock.seconds_before(anchor, clock.WEEK),
        "30d": clock.seconds_before(anchor, clock.MONTH),
    }
    return col("timestamp") >= range_starts[date_range]


def build_date_spine(df: DataFrame, date_column: str) -> DataFrame:
    """Return every date from the min to the max of ``date_column``, or no rows for empty input."""
    date_range_df = df.agg(
        sequence(F.min(date_column), F.max(date_column)).alias("dates")
    )
    return date_range_df.select(explode("dates").alias(date_column))


def fill_missing_dates(daily_df: DataFrame, date_column: str) -> DataFrame:
    """Add the missing dates to a table with one row per date, leaving their other columns null."""
    day = col(date_column)
    gap_end = lead(date_sub(day, 1)).over(Window.orderBy(day))
    value_columns = [name for name in daily_df.columns if name != date_column]
    return (
        daily_df.withColumn("_dates", sequence(day, coalesce(gap_end, day)))
        .withColumn("_date", explode("_dates"))
        .select(
            col("_date").alias(date_column),
            *(
                when(col("_date") == day, col(name)).alias(name)
                for name in value_columns
            ),
        )
    )
