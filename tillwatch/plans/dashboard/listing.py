"""Paginated transaction listing for the dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillwatch import layouts
from tillwatch.functions import activity
from tillwatch.functions.basic import flag
from tillwatch.operators import periods
from tillwatch.sources.inputs import read_input


def browse_transactions(
    spark: SparkSession,
    data_dir: str,
    date_range: str = "all",
    customer_id: str | None = None,
    city: str | None = None,
    min_probability: float | None = None,
    after: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Return one page of served transactions matching the filters, newest first.

    To fetch the next page, pass this page's last ``transaction_id`` as ``after``. Filters are
    pushed down to the file scan and each task retains only one page of rows, so later pages cost
    no more than the first.
    """
    served = read_input(spark, data_dir, "served_txns")
    filtered = served
    if date_range != "all":
        filtered = filtered.filter(
            periods.in_date_range(date_range, periods.latest_time(served))
        )
    if customer_id is not None:
        filtered = filtered.filter(col("customer_id") == customer_id)
    if city is not None:
        filtered = filtered.filter(col("transaction_city") == city)
    if min_probability is not None:
        filtered = filtered.filter(col("fraud_probability") >= min_probability)
    if after is not None:
        filtered = filtered.filter(_is_after_cursor(served, after))
    return (
        filtered.orderBy(desc("timestamp"), desc("transaction_id"))
        .limit(page_size)
        .select(
            *layouts.SERVED_TRANSACTION_SCHEMA,
            flag(activity.is_alert()).alias("is_alert")
        )
    )


def _is_after_cursor(served: DataFrame, cursor_id: str) -> Column:
    id_col = col("transaction_id")
    time_col = col("timestamp")
    cursor_time = periods.latest_time(served.filter(id_col == cursor_id))
    return (time_col < cursor_time) | ((time_col == cursor_time) & (id_col < cursor_id))
