"""Registry of all jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.plans.dashboard import (
    customers,
    estimates,
    exports,
    listing,
    live_pages,
    overview,
    places,
)
from tillwatch.plans.evaluation import backtests, boosting
from tillwatch.plans.features import history, increments, live, monitoring
from tillwatch.plans.feedback import reports, retraining
from tillwatch.plans.intake import audits, cleaning
from tillwatch.plans.investigation import links, sequences
from tillwatch.plans.scoring import predictions, serving
from tillwatch.plans.training import experiments, fitting, labels, publishing
from tillwatch.plans.triage import analysts, progress, queue
from tillwatch.streaming import dashboard, evolution, landing, scoring, triage

_ALL_JOBS = (
    cleaning.clean_transactions,
    cleaning.quarantine_rejected_messages,
    audits.daily_intake_reconciliation,
    audits.conflicting_transaction_versions,
    audits.unmatched_customers,
    audits.payload_schema_drift,
    audits.arrival_lateness_profile,
    live.build_transaction_features,
    increments.append_feature_increments,
    increments.rebuild_features_on_version_change,
    increments.continue_features_after_rebuild,
    live.velocity_by_horizon,
    history.build_training_features,
    history.point_in_time_training_features,
    monitoring.train_serve_skew_report,
    monitoring.feature_drift_report,
    monitoring.flag_pattern_fraud_rates,
    labels.class_balance_weights,
    labels.cardholder_rule_risk,
    labels.fraud_rule_hits,
    labels.bootstrap_rule_labels,
    fitting.train_random_forest,
    fitting.train_boosted_trees,
    publishing.train_and_publish_model,
    publishing.publish_saved_model,
    publishing.deploy_trained_models,
    experiments.holdout_ensemble_scores,
    experiments.feature_importance,
    experiments.tune_hyperparameters,
    experiments.walk_forward_retraining,
    retraining.extend_labelled_history,
    retraining.retrain_on_confirmed_outcomes,
    reports.alert_outcome_precision,
    reports.outcome_maturity_by_week,
    backtests.log_model_metrics,
    backtests.threshold_sweep,
    backtests.choose_operating_threshold,
    backtests.roc_and_pr_areas,
    backtests.precision_recall_curve,
    backtests.ensemble_scores,
    backtests.segment_model_quality,
    backtests.score_decile_lift,
    backtests.rules_versus_model,
    backtests.approx_weekly_roc_area,
    boosting.boosting_round_curve,
    predictions.score_transactions,
    predictions.score_with_ensemble,
    predictions.score_with_external_model,
    predictions.batch_inference,
    predictions.compare_model_versions,
    predictions.explain_alerts,
    serving.publish_serving_records,
    serving.run_messages_to_dashboard,
    live_pages.refresh_live_dashboard,
    overview.kpis_by_date_range,
    overview.daily_fraud_trend,
    overview.weekday_hour_pattern,
    overview.category_device_cube,
    overview.threshold_change_impact,
    places.city_rollup,
    places.alerts_by_risk_and_distance,
    places.map_grid_clusters,
    places.geocode_transactions,
    customers.customer_profiles,
    customers.top_risk_customers,
    estimates.approx_active_customers,
    estimates.approx_amount_quantiles,
    estimates.approx_heavy_customers,
    exports.export_recent_transactions,
    listing.browse_transactions,
    queue.ranked_alert_queue,
    queue.top_alerts_per_city,
    progress.triage_state_counts,
    progress.daily_triage_backlog,
    analysts.triage_transitions,
    analysts.analyst_workload,
    sequences.alert_drilldown_context,
    sequences.rapid_transaction_bursts,
    sequences.impossible_travel,
    sequences.limit_breach_episodes,
    links.alert_hotspots,
    links.linked_customer_groups,
    landing.ingest_messages,
    landing.stream_clean_and_enrich,
    landing.stream_dedup_upsert,
    evolution.ingest_with_schema_evolution,
    scoring.stream_velocity_features,
    scoring.stream_score_transactions,
    dashboard.stream_hourly_alerts,
    dashboard.stream_customer_profiles,
    triage.upsert_triage_state,
    triage.stream_alert_first_response,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
