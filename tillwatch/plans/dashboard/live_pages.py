"""Live dashboard pages built from the published serving records."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.concurrency import side_by_side
from tillwatch.functions import activity
from tillwatch.plans.dashboard.customers import profiles_of
from tillwatch.plans.dashboard.overview import headline_figures
from tillwatch.plans.dashboard.places import city_figures
from tillwatch.plans.scoring.serving import ServingPipeline
from tillwatch.plans.triage.queue import alert_queue
from tillwatch.sources.inputs import read_input

# Key column that identifies the rows of each page.
PAGE_ITEMS = {
    "headline": "date_range",
    "queue": "transaction_id",
    "city": "transaction_city",
    "customer": "customer_id",
}

_PAGE_METRICS = (
    "transactions",
    "total_amount",
    "alerts",
    "alert_amount",
    "mean_probability",
    "customers",
    "visitor_alerts",
    "top_category",
    "limit_use",
    "queue_position",
    "amount",
    "fraud_probability",
    "triage_status",
)


def refresh_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Refresh the serving records and the four derived tables under ``dashboard``.

    The pages are the headline KPIs, alert queue, city metrics and customer profiles. Only stages
    whose inputs have changed are run. Returns the main metrics of all pages in one DataFrame.
    """
    pipeline = ServingPipeline(spark, data_dir, output_dir, registry_dir)
    records, records_version = pipeline.serving_records()
    token = pipeline.token(records_version, "cardholders")
    cardholders = read_input(spark, data_dir, "cardholders")
    page_builders = {
        "headline": partial(headline_figures, records),
        "queue": partial(alert_queue, records.filter(activity.is_alert())),
        "city": partial(city_figures, records, cardholders),
        "customer": partial(profiles_of, records, cardholders),
    }

    def refresh_page(page: str) -> DataFrame:
        df = pipeline.run(f"dashboard/{page}", token, page_builders[page])
        return df.withColumns({"page": lit(page), "item": col(PAGE_ITEMS[page])})

    all_pages = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        side_by_side(spark, refresh_page, page_builders),
    )
    return all_pages.filter(~col("is_total").eqNullSafe(1)).select(
        "page", "item", *_PAGE_METRICS
    )
