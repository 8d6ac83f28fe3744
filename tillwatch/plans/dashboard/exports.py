"""Export served transactions for labelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions import clock
from tillwatch.functions.basic import zero_if_null
from tillwatch.operators import periods
from tillwatch.operators.skew import salted_join
from tillwatch.sources import scratch
from tillwatch.sources.inputs import read_input
from tillwatch.sources.tables import Table


def export_recent_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_range: str = "30d",
) -> DataFrame:
    """Export a date range of transactions in the labelled history format, with their cardholders.

    Writes ``exported_transactions``, partitioned by date, and ``exported_cardholders``. A rerun
    fully overwrites both tables. ``date_range`` is ``today``, ``7d``, ``30d`` or ``all``.
    """
    output_dir = scratch.resolve_output_folder(spark, output_dir)
    served = read_input(spark, data_dir, "served_txns")
    cardholders = read_input(spark, data_dir, "cardholders")
    recent = served.filter(
        periods.in_date_range(date_range, periods.latest_time(served))
    )
    known_customers = cardholders.select("customer_id", lit(1).alias("has_record"))
    transactions = salted_join(recent, known_customers, ["customer_id"]).select(
        "transaction_id",
        clock.utc_date("timestamp").alias("txn_date"),
        "customer_id",
        clock.format_utc("timestamp").alias("timestamp"),
        F.round("amount", 2).alias("amount"),
        "merchant_category",
        "device_type",
        "transaction_city",
        col("latitude").alias("txn_lat"),
        col("longitude").alias("txn_lon"),
        zero_if_null("has_record").alias("has_record"),
    )
    exported = Table(
        spark, f"{output_dir}/exported_transactions", ["txn_date"]
    ).replace(transactions)
    customer_ids = recent.select("customer_id").distinct()
    Table(spark, f"{output_dir}/exported_cardholders").replace(
        cardholders.join(customer_ids, "customer_id", "left_semi")
    )
    return exported
