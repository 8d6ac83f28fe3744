"""Experiments that train multiple models, most of them evaluated on holdout data.

Splits are time-based because fraud patterns drift and a random split would leak future data.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from tillwatch import layouts
from tillwatch.concurrency import side_by_side
from tillwatch.functions import clock
from tillwatch.functions.basic import flag
from tillwatch.models.run_log import RunLog, new_run_id
from tillwatch.models.training import (
    BoostingSettings,
    ClassSizes,
    ForestSettings,
    MissingClassError,
    Settings,
    training_set,
)
from tillwatch.operators.evaluation import decision_metrics
from tillwatch.operators.periods import latest_time
from tillwatch.plans.features.history import load_confirmed_inputs
from tillwatch.plans.training.fitting import (
    COMPACT_BOOSTING,
    COMPACT_FOREST,
    for_log,
    quality_metrics,
    saved_model_path,
)
from tillwatch.sources import scratch
from tillwatch.sources.inputs import create_literal_df

HOLDOUT_DAYS = 14

_METRIC_SCHEMA = {
    "model_name": "string",
    "scope": "string",
    "metric": "string",
    "metric_value": "double",
}

_TRIAL_SCHEMA = {
    "model_name": "string",
    "max_depth": "int",
    "learning_rate": "double",
    "training_rows": "bigint",
    "validation_rows": "bigint",
    "validation_frauds": "bigint",
}

_PERIOD_SCORE_SCHEMA = {
    "transaction_id": "string",
    "period_start": "date",
    "training_rows": "bigint",
    "is_fraud": "int",
    "fraud_probability": "double",
}


def holdout_ensemble_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = COMPACT_FOREST,
    boosting: BoostingSettings = COMPACT_BOOSTING,
    history_dir: str | None = None,
) -> DataFrame:
    """Train both model types, then score the held-out last two weeks with each and their ensemble.

    The ensemble averages the two. Training and holdout metrics are logged separately in ``run_log``.
    """
    df = scratch.materialize(load_confirmed_inputs(spark, data_dir, history_dir))
    split_time = _holdout_cutoff(df)
    is_holdout = col("timestamp") > split_time
    train_set = training_set(df.filter(~is_holdout), layouts.SCORING_INPUT_SCHEMA)
    models = side_by_side(spark, train_set.fit, [forest, boosting])

    kinds = [model.settings.kind for model in models]
    for kind, model in zip(kinds, models):
        df = model.with_probability(df, kind)
    scored = scratch.materialize(
        df.select(
            "transaction_id",
            "is_fraud",
            when(is_holdout, "held_out").otherwise("training").alias("scope"),
            *kinds,
            (sum(map(col, kinds)) / len(kinds)).alias("ensemble"),
        )
    )
    model_names = [*kinds, "ensemble"]
    parameters = {kind: model.parameters() for kind, model in zip(kinds, models)}
    parameters["ensemble"] = {"split_time": _format_timestamp(spark, split_time)}
    unpivoted = scored.unpivot(
        ["scope", "is_fraud"], model_names, "model_name", "fraud_probability"
    )
    _get_run_log(spark, output_dir).record(
        new_run_id(), parameters, quality_metrics(unpivoted)
    )
    return scored.filter(col("scope") == "held_out").select(
        "transaction_id",
        "is_fraud",
        *(col(name).alias(f"{name}_probability") for name in model_names),
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = COMPACT_FOREST,
    boosting: BoostingSettings = COMPACT_BOOSTING,
    history_dir: str | None = None,
) -> DataFrame:
    """Rank features by importance (share of total split gain) for each model type.

    Importances are stored in ``run_log`` under scope ``importance``, with the run's parameters.
    """
    run_log = _get_run_log(spark, output_dir)
    run_id = new_run_id()
    with scratch.scope():
        df = scratch.materialize(load_confirmed_inputs(spark, data_dir, history_dir))
        train_set = training_set(df, layouts.SCORING_INPUT_SCHEMA)
        models = side_by_side(spark, train_set.fit, [forest, boosting])
    importances = [
        (model.settings.kind, "importance", feature, importance)
        for model in models
        for feature, importance in model.importances().items()
    ]
    parameters = {model.settings.kind: model.parameters() for model in models}
    run_log.record(
        run_id, parameters, create_literal_df(spark, importances, _METRIC_SCHEMA)
    )
    importance_df = (
        run_log.metrics(run_id)
        .drop("scope")
        .toDF("model_kind", "feature", "importance")
    )
    rank_window = Window.partitionBy("model_kind").orderBy(
        desc("importance"), "feature"
    )
    return importance_df.withColumn("position", row_number().over(rank_window))


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depths: Sequence[int] = (4, 8),
    learning_rates: Sequence[float] = (0.05, 0.15),
    settings: BoostingSettings = COMPACT_BOOSTING,
    history_dir: str | None = None,
) -> DataFrame:
    """Grid search over max depth and learning rate, and select the model with the best PR AUC.

    The last two weeks are held out for validation. Every trial is recorded in ``run_log``, and
    the best model is saved under ``trained_models``. Ties go to the simpler model.
    """
    output_dir = scratch.resolve_output_folder(spark, output_dir)
    run_id = new_run_id()
    run_log = RunLog(spark, output_dir)
    grid = {
        f"depth {depth}, rate {rate}": replace(
            settings, max_depth=depth, learning_rate=rate
        )
        for depth, rate in product(max_depths, learning_rates)
    }
    with scratch.scope():
        df = scratch.materialize(load_confirmed_inputs(spark, data_dir, history_dir))
        is_holdout = col("timestamp") > _holdout_cutoff(df)
        validation_df = df.filter(is_holdout)
        validation_sizes = ClassSizes.of(validation_df)
        train_set = training_set(df.filter(~is_holdout), layouts.SCORING_INPUT_SCHEMA)
        models = dict(zip(grid, side_by_side(spark, train_set.fit, grid.values())))
        scores = (
            for_log(m.with_probability(validation_df), n, "validation")
            for n, m in models.items()
        )
        pr_auc_df = decision_metrics(
            reduce(DataFrame.union, scores), ["model_name", "scope"], ["pr_area"]
        )
        run_log.record(
            run_id,
            {name: model.parameters() for name, model in models.items()},
            pr_auc_df,
        )

    sizes = (train_set.sizes.rows, validation_sizes.rows, validation_sizes.frauds)
    trial_rows = [
        (name, trial.max_depth, trial.learning_rate, *sizes)
        for name, trial in grid.items()
    ]
    pr_auc_df = run_log.metrics(run_id).select(
        "model_name", col("metric_value").alias("pr_area")
    )
    trials = create_literal_df(spark, trial_rows, _TRIAL_SCHEMA).join(
        pr_auc_df, "model_name"
    )
    best_name = (
        trials.orderBy(desc("pr_area"), "max_depth", "learning_rate").first().model_name
    )
    models[best_name].save(saved_model_path(output_dir, run_id))
    return trials.withColumn("is_best", flag(col("model_name") == best_name)).drop(
        "model_name"
    )


def walk_forward_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks: int = 3,
    settings: Settings = COMPACT_FOREST,
    history_dir: str | None = None,
) -> DataFrame:
    """Backtest weekly retraining: score each recent week with a model trained on earlier data.

    Each week is a separate run in ``run_log``. Weeks whose training data lacks a class are skipped.
    """
    df = load_confirmed_inputs(spark, data_dir, history_dir)
    df = df.withColumn("txn_date", clock.utc_date("timestamp"))
    df = scratch.materialize(df)
    last_date = df.agg(F.max("txn_date")).first()[0]
    txn_date = col("txn_date")
    end_dates = (
        [last_date - timedelta(weeks=offset) for offset in range(weeks)]
        if last_date
        else []
    )

    def backtest_week(end: date) -> tuple[dict, DataFrame, DataFrame] | None:
        start = end - timedelta(days=6)
        try:
            model = training_set(
                df.filter(txn_date < start), layouts.SCORING_INPUT_SCHEMA
            ).fit(settings)
        except MissingClassError:
            return None
        metadata = {"period_start": lit(start), "training_rows": lit(model.sizes.rows)}
        scored = model.with_probability(
            df.filter(txn_date.between(start, end))
        ).withColumns(metadata)
        scored = scratch.materialize(
            scored.select(
                *(col(name).cast(dtype) for name, dtype in _PERIOD_SCORE_SCHEMA.items())
            )
        )
        metrics = quality_metrics(for_log(scored, settings.kind, "held_out"))
        return model.parameters() | {"period_start": start}, metrics, scored

    run_log = _get_run_log(spark, output_dir)
    results = create_literal_df(spark, [], _PERIOD_SCORE_SCHEMA)
    for parameters, metrics, scored in filter(
        None, side_by_side(spark, backtest_week, sorted(end_dates))
    ):
        run_log.record(new_run_id(), {settings.kind: parameters}, metrics)
        results = results.unionByName(scored)
    return results


def _holdout_cutoff(df: DataFrame) -> Column:
    return clock.seconds_before(latest_time(df), HOLDOUT_DAYS * clock.DAY)


def _format_timestamp(spark: SparkSession, timestamp: Column) -> str:
    return spark.range(1).select(clock.format_utc(timestamp)).first()[0]


def _get_run_log(spark: SparkSession, output_dir: str | None) -> RunLog:
    return RunLog(spark, scratch.resolve_output_folder(spark, output_dir))
