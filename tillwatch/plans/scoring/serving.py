"""Serving records for the dashboard, and the pipeline that builds them from raw messages."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from tillwatch import layouts
from tillwatch.functions import activity, clock, geo
from tillwatch.models.registry import ModelCatalog
from tillwatch.operators import triage
from tillwatch.plans.features.live import features_of_messages, live_features
from tillwatch.sources import scratch
from tillwatch.sources.daily import DailyTable
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import input_path, ensure_parallelism, read_input
from tillwatch.sources.tables import Table
from tillwatch.streaming.landing import ingest_messages
from tillwatch.streaming.triage import triage_state_table


def serving_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the dashboard's serving table, which has one record per transaction."""
    return DailyTable(
        spark, f"{output_dir}/serving_records", clock.utc_date("timestamp")
    )


def publish_serving_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Upsert ``serving_records``: features, prediction, distance from home and triage state.

    Actions are first merged into the stored triage states, so republishing preserves a decision
    even if its action is no longer in the input. Only date partitions with a new or changed
    record are written.
    """
    output_dir = scratch.resolve_output_folder(spark, output_dir)
    model = ModelCatalog.open(spark, data_dir, registry_dir).current()
    table = serving_table(spark, output_dir)
    with scratch.scope():
        features = live_features(spark, data_dir, features_dir)
        scored = model.score(features, keep=tuple(layouts.FEATURE_RECORD_SCHEMA))
        table.upsert(
            _build_serving_records(
                scored, _update_triage_states(spark, data_dir, output_dir)
            )
        )
    return table.read()


def run_messages_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Run the ingestion, feature, scoring and serving stages, then aggregate by day and city.

    A restart resumes at the first unfinished stage, and new input reruns only its downstream
    stages. For example, an analyst action triggers no parsing, feature or scoring work.
    """
    pipeline = ServingPipeline(spark, data_dir, output_dir, registry_dir)
    records, version_token = pipeline.serving_records()
    return pipeline.run(
        "daily_city_summary", version_token, lambda: _build_daily_city_summary(records)
    )


class ServingPipeline:
    """Pipeline from raw messages to the dashboard. Each stage reads the previous stage's table.

    A stage commits its table with an idempotency token derived from its inputs, and is skipped
    as long as the table has that token.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        registry_dir: str | None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._registry_dir = registry_dir
        self._output_dir = scratch.resolve_output_folder(spark, output_dir)

    def token(self, upstream_token: str, *input_names: str) -> str:
        """Hash the upstream token and the input tables' fingerprints into an idempotency token."""
        locations = (
            Location(self._spark, input_path(self._data_dir, name))
            for name in input_names
        )
        parts = [upstream_token, *(location.fingerprint() for location in locations)]
        return hashlib.sha256("|".join(parts).encode()).hexdigest()

    def run(self, name: str, token: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, recomputing it unless it already has this token."""
        table = Table(self._spark, f"{self._output_dir}/{name}")
        if not table.has(token):
            with scratch.scope():
                table.replace(compute(), token)
        return table.read()

    def serving_records(self) -> tuple[DataFrame, str]:
        """Return up-to-date serving records and a version token for downstream stages."""
        spark = self._spark
        data_dir = self._data_dir
        output_dir = self._output_dir
        token = self.token("", "txn_messages", "cardholders")
        features = self.run("features", token, self._features)
        layouts.validate_schema(features, layouts.FEATURE_RECORD_SCHEMA, "features")

        catalog = ModelCatalog.open(spark, data_dir, self._registry_dir)
        model_tables = () if self._registry_dir else ("model_trees",)
        model_id = f"{self._registry_dir} {catalog.current_version()}"
        token = self.token(f"{token} {model_id}", *model_tables)
        predictions = self.run(
            "predictions", token, lambda: catalog.current().score(features)
        )
        layouts.validate_schema(predictions, layouts.PREDICTION_SCHEMA, "predictions")

        token = self.token(token, "triage_actions")
        table = serving_table(spark, output_dir)
        if not table.has(token):
            with scratch.scope():
                scored = features.join(predictions, "transaction_id")
                states = _update_triage_states(spark, data_dir, output_dir)
                table.upsert(_build_serving_records(scored, states), token)
        records = layouts.validate_schema(
            table.read(), layouts.SERVING_RECORD_SCHEMA, "serving records"
        )
        return records, f"edition {table.current().number}"

    def _features(self) -> DataFrame:
        messages = ingest_messages(self._spark, self._data_dir, self._output_dir)
        layouts.validate_schema(
            messages, layouts.LANDED_MESSAGE_SCHEMA, "landed messages"
        )
        cardholders = read_input(self._spark, self._data_dir, "cardholders")
        return features_of_messages(ensure_parallelism(messages), cardholders)


def _update_triage_states(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    state_table = triage_state_table(spark, output_dir)
    actions = read_input(spark, data_dir, "triage_actions")
    state_table.upsert(triage.get_current_states(actions), combine=triage.merge_states)
    return state_table.read()


def _build_serving_records(scored: DataFrame, states: DataFrame) -> DataFrame:
    with_distance = scored.withColumn(
        "distance_from_home", geo.distance_km(geo.TRANSACTION_COORDS, geo.HOME_COORDS)
    )
    records = triage.with_triage_state(with_distance, states).select(
        *layouts.SERVING_RECORD_SCHEMA
    )
    return layouts.validate_schema(
        records, layouts.SERVING_RECORD_SCHEMA, "serving records"
    )


def _build_daily_city_summary(records: DataFrame) -> DataFrame:
    is_open = activity.is_alert() & (col("triage_status") != triage.RESOLVED)
    return (
        records.groupBy(
            clock.utc_date("timestamp").alias("txn_date"), "transaction_city"
        )
        .agg(
            *activity.activity_aggregates(),
            count_if(is_open).alias("open_alerts"),
            avg("fraud_probability").alias("mean_probability"),
        )
        .drop("scored", "probability_sum")
    )
