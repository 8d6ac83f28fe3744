"""Streaming jobs that process analyst triage actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, struct, when

from tillwatch.functions import activity, clock
from tillwatch.functions.basic import flag
from tillwatch.operators import triage
from tillwatch.operators.skew import salted_join
from tillwatch.sources.daily import DailyTable, collect_distinct_dates
from tillwatch.sources.inputs import stream_input
from tillwatch.sources.scratch import materialize, resolve_output_folder
from tillwatch.streaming.runner import maintain_table

RESPONSE_WINDOW_SECONDS = clock.DAY

# Column order defines the sort key used to select the first response.
_RESPONSE_COLUMNS = ("acted_at", "action_id", "triage_status")


def triage_state_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the table of current triage states for transactions that have been acted on."""
    return DailyTable(
        spark, f"{output_dir}/triage_states", clock.utc_date("updated_at")
    )


def action_quarantine(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the quarantine table for actions with an invalid triage status."""
    return _action_table(spark, f"{output_dir}/action_quarantine")


def response_table(spark: SparkSession, output_dir: str) -> DailyTable:
    """Return the table of alerts and their first response within the response window, if any."""
    return DailyTable(
        spark, f"{output_dir}/first_responses", clock.utc_date("alert_time")
    )


def upsert_triage_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each batch of actions into ``triage_states`` and quarantine invalid actions.

    The latest action sets the state, so a late-arriving older action does not overwrite it.
    """
    actions = stream_input(spark, data_dir, "triage_actions", files_per_batch)
    return maintain_triage_states(actions, resolve_output_folder(spark, output_dir))


def maintain_triage_states(actions: DataFrame, output_dir: str) -> DataFrame:
    """Run the ``upsert_triage_state`` job on any stream of actions."""
    state_table = triage_state_table(actions.sparkSession, output_dir)
    quarantine_table = action_quarantine(actions.sparkSession, output_dir)

    def apply_batch(batch_df: DataFrame, token: str) -> None:
        quarantine_table.upsert(
            batch_df.filter(~triage.is_valid_action()).distinct(), keys_move=False
        )
        state_table.upsert(
            triage.get_current_states(batch_df), token, triage.merge_states
        )

    return maintain_table(state_table, actions, apply_batch)


def stream_alert_first_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each alert's first analyst response within one day, if any, in ``first_responses``.

    Alerts and actions can arrive in either order with unbounded delay. A stream-stream join would
    need unbounded state, so both are stored in date-partitioned tables instead. A response must
    fall within a day of its alert, so each batch reads only its own and adjacent date partitions.
    """
    alerts = (
        stream_input(spark, data_dir, "served_txns", files_per_batch)
        .filter(activity.is_alert())
        .select("transaction_id", col("timestamp").alias("alert_time"))
    )
    actions = (
        stream_input(spark, data_dir, "triage_actions", files_per_batch)
        .filter(triage.is_valid_action() & (col("triage_status") != triage.NEW))
        .select("transaction_id", *_RESPONSE_COLUMNS)
    )
    output_table = response_table(spark, resolve_output_folder(spark, output_dir))
    action_table = _action_table(spark, f"{output_table.path}_actions")

    def apply_batch(batch_df: DataFrame, token: str) -> None:
        batch_df = materialize(batch_df)
        alerts_to_match = batch_df.filter("alert_time IS NOT NULL").select(
            *alerts.columns
        )
        new_responses = (
            batch_df.filter("alert_time IS NULL").select(*actions.columns).distinct()
        )
        action_table.upsert(new_responses, keys_move=False)
        if output_table.exists():
            alert_dates = collect_distinct_dates(
                new_responses, action_table.date, date_sub(action_table.date, 1)
            )
            stored_alerts = output_table.read_dates(alert_dates).select(*alerts.columns)
            responded_ids = new_responses.select("transaction_id").distinct()
            alerts_to_match = alerts_to_match.union(
                stored_alerts.join(responded_ids, "transaction_id", "left_semi")
            )
        response_dates = collect_distinct_dates(
            alerts_to_match, output_table.date, date_add(output_table.date, 1)
        )
        first_responses = _get_first_responses(
            alerts_to_match, action_table.read_dates(response_dates)
        )
        output_table.upsert(first_responses, token, keys_move=False)

    return maintain_table(
        output_table, alerts.unionByName(actions, allowMissingColumns=True), apply_batch
    )


def _action_table(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(spark, path, clock.utc_date("acted_at"), key="action_id")


def _get_first_responses(alerts: DataFrame, responses: DataFrame) -> DataFrame:
    is_within_window = clock.seconds_between("alert_time", "acted_at").between(
        0, RESPONSE_WINDOW_SECONDS
    )
    matched_responses = salted_join(
        responses, alerts, ["transaction_id"], "action_id"
    ).filter(is_within_window)
    first_response = F.min(
        when(col("acted_at").isNotNull(), struct(*_RESPONSE_COLUMNS))
    )
    return (
        alerts.unionByName(matched_responses, allowMissingColumns=True)
        .groupBy("transaction_id", "alert_time")
        .agg(
            flag(first_response.isNotNull()).alias("answered"),
            first_response["action_id"].alias("action_id"),
            first_response["triage_status"].alias("response_status"),
            first_response["acted_at"].alias("responded_at"),
        )
    )
