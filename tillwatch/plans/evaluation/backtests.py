"""Backtest reports on candidate models' scores for the labelled history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from tillwatch.functions import clock, money
from tillwatch.functions.basic import flag, zero_if_null
from tillwatch.functions.money import ExactAmount
from tillwatch.models.run_log import RunLog, new_run_id
from tillwatch.operators import evaluation, rules
from tillwatch.operators.ordered import with_running
from tillwatch.sources import scratch
from tillwatch.sources.inputs import input_path, read_input

SEGMENT_DIMENSIONS = ("merchant_category", "device_type", "transaction_city")
DECILES = 10

# Each class's scores are summarised by this many evenly spaced quantiles from a sketch of this
# accuracy. The AUC error is at most 1 / points + 2 / accuracy = 0.0045, even with tied scores.
ROC_SKETCH_POINTS = 250
ROC_SKETCH_ACCURACY = 4_000

_MODEL_KEYS = ["model_name"]


def read_labelled_scores(
    spark: SparkSession, data_dir: str, history: DataFrame | None = None
) -> DataFrame:
    """Join non-null scores to the transactions in ``history`` that have a confirmed label."""
    if history is None:
        history = read_input(spark, data_dir, "labelled_txns")
    confirmed = history.filter(evaluation.is_confirmed())
    return _read_scores(spark, data_dir).join(confirmed, "transaction_id")


def log_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Evaluate each model at the default threshold and record the metrics in the ``run_log``.

    Returns this run's metrics. Logging is idempotent for a given ``run_id``.
    """
    run_log = RunLog(spark, scratch.resolve_output_folder(spark, output_dir))
    run_id = run_id or new_run_id()
    metric_names = (*evaluation.CONFUSION_COUNTS, *evaluation.QUALITY_METRICS)
    parameters = {
        "decision_above": evaluation.DEFAULT_THRESHOLD,
        "scores": input_path(data_dir, "backtest_scores"),
    }
    with scratch.scope():
        metrics = evaluation.decision_metrics(
            read_labelled_scores(spark, data_dir), _MODEL_KEYS, metric_names
        )
        run_log.record(
            run_id,
            {"backtest": parameters},
            metrics.withColumn("scope", lit("backtest")),
        )
    return run_log.metrics(run_id).drop("scope")


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = evaluation.CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Report each model's precision, recall and false positives at every candidate threshold."""
    return evaluation.threshold_report(
        read_labelled_scores(spark, data_dir), _MODEL_KEYS, thresholds
    )


def choose_operating_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's threshold by highest F1, preferring those that meet the metric minimums."""
    return evaluation.best_threshold(
        threshold_sweep(spark, data_dir), _MODEL_KEYS
    ).select(
        "model_name", "threshold", "meets_floors", "precision", "recall", "f1_score"
    )


def roc_and_pr_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and precision-recall AUC."""
    points = evaluation.operating_points(
        read_labelled_scores(spark, data_dir), _MODEL_KEYS
    )
    return points.groupBy("model_name").agg(
        F.sum("frauds").alias("frauds"),
        F.sum("non_frauds").alias("non_frauds"),
        evaluation.roc_area().alias("roc_area"),
        evaluation.pr_area().alias("pr_area"),
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every operating point per model, with false positives and the detected fraud amount."""
    loss_cols = dict(zip(ExactAmount.names("caught"), ExactAmount.of(_fraud_loss())))
    points = evaluation.operating_points(
        read_labelled_scores(spark, data_dir), _MODEL_KEYS, running_sums=loss_cols
    )
    count_cols = ("true_positives", "false_positives")
    metrics = evaluation.ConfusionMatrix(
        *map(col, count_cols), *(col(f"{name}_overall") for name in count_cols)
    ).measures()
    return points.select(
        "model_name",
        col("fraud_probability").alias("threshold"),
        *count_cols,
        *(
            metrics[name].alias(name)
            for name in ("precision", "recall", "false_positive_rate")
        ),
        zero_if_null(ExactAmount.named("caught").as_double()).alias(
            "fraud_amount_caught"
        ),
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the models' scores per transaction and flag conflicting predictions."""
    model_count = count("*")
    fraud_votes = count_if(evaluation.is_predicted_by_default())
    return (
        _read_scores(spark, data_dir)
        .groupBy("transaction_id")
        .agg(
            model_count.alias("models"),
            avg("fraud_probability").alias("ensemble_probability"),
            F.min("fraud_probability").alias("min_probability"),
            F.max("fraud_probability").alias("max_probability"),
            fraud_votes.alias("fraud_votes"),
            flag(fraud_votes.between(1, model_count - 1)).alias("disputed"),
        )
    )


def segment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC and best-F1 threshold per category, device and city."""
    keys = ["model_name", "dimension", "segment"]
    segmented = read_labelled_scores(spark, data_dir).unpivot(
        ["model_name", "fraud_probability", "is_fraud"],
        SEGMENT_DIMENSIONS,
        "dimension",
        "segment",
    )
    candidates = []
    for threshold in evaluation.CANDIDATE_THRESHOLDS:
        confusion_matrix = evaluation.build_confusion_matrix(
            col("fraud_probability") >= threshold
        )
        f1_score = confusion_matrix.measures()["f1_score"]
        candidates.append(
            struct(f1_score.alias("f1"), lit(-threshold).alias("negated"))
        )
    return (
        evaluation.operating_points(segmented, keys)
        .groupBy(*keys)
        .agg(
            (F.sum("frauds") + F.sum("non_frauds")).alias("transactions"),
            F.sum("frauds").alias("frauds"),
            evaluation.roc_area().alias("roc_area"),
            greatest(*candidates).alias("best"),
        )
        .withColumns(
            {"best_threshold": -col("best.negated"), "best_f1": col("best.f1")}
        )
        .drop("best")
    )


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lift, cumulative recall and calibration per model and score decile."""
    scored = read_labelled_scores(spark, data_dir).select(
        "model_name", "transaction_id", "fraud_probability", "is_fraud"
    )
    sort_order = [desc("fraud_probability"), "transaction_id"]
    decile = floor(DECILES * (col("rank") - 1) / col("rank_overall")) + 1
    decile_stats = (
        with_running(scored, _MODEL_KEYS, sort_order, {"rank": lit(1)})
        .groupBy("model_name", decile.cast("int").alias("decile"))
        .agg(
            count("*").alias("transactions"),
            F.sum("is_fraud").alias("frauds"),
            avg("fraud_probability").alias("mean_probability"),
            avg("is_fraud").alias("fraud_rate"),
        )
    )
    model_window = Window.partitionBy("model_name")
    total_frauds = F.sum("frauds").over(model_window)
    cumulative_frauds = F.sum("frauds").over(model_window.orderBy("decile"))
    return decile_stats.withColumns(
        {
            "lift": try_divide(
                "fraud_rate", total_frauds / F.sum("transactions").over(model_window)
            ),
            "cumulative_recall": try_divide(cumulative_frauds, total_frauds),
        }
    )


def rules_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud detected by the heuristic rules, by each model and by both."""
    history = rules.with_rule_hits(
        read_input(spark, data_dir, "labelled_txns"),
        read_input(spark, data_dir, "cardholders"),
    )
    return (
        read_labelled_scores(spark, data_dir, history)
        .groupBy(
            "model_name",
            flag(evaluation.is_predicted_by_default()).alias("by_model"),
            greatest(*rules.RULE_PROBABILITIES).alias("by_rule"),
        )
        .agg(
            count("*").alias("transactions"),
            F.sum("is_fraud").alias("frauds"),
            avg("is_fraud").alias("fraud_rate"),
            money.total(_fraud_loss()).alias("fraud_amount"),
        )
    )


def approx_weekly_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's weekly ROC AUC to within 0.005, without sorting the scores.

    Builds a quantile sketch per week and class in one pass, then computes the AUC from the sketches.
    """
    keys = ["model_name", "week_start"]
    quantiles = [
        (index + 0.5) / ROC_SKETCH_POINTS for index in range(ROC_SKETCH_POINTS)
    ]
    sketch = percentile_approx("fraud_probability", quantiles, ROC_SKETCH_ACCURACY)
    quantile_scores = (
        read_labelled_scores(spark, data_dir)
        .groupBy(
            "model_name",
            clock.week_start(clock.parse_utc("timestamp")).alias("week_start"),
            "is_fraud",
        )
        .agg(count("*").alias("class_rows"), sketch.alias("scores"))
        .filter(col("week_start").isNotNull())
        .select("*", posexplode("scores").alias("point", "fraud_probability"))
    )
    # Attach each class's exact row count to its first quantile only, so it is counted once.
    class_counts = {
        name: when((col("point") == 0) & (col("is_fraud") == label), col("class_rows"))
        for name, label in (("fraud_rows", 1), ("other_rows", 0))
    }
    points = evaluation.operating_points(
        quantile_scores, keys, running_sums=class_counts, sliced=False
    )
    return points.groupBy(*keys).agg(
        zero_if_null(F.max("fraud_rows")).alias("frauds"),
        zero_if_null(F.max("other_rows")).alias("non_frauds"),
        evaluation.roc_area().alias("roc_area"),
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_input(spark, data_dir, "backtest_scores")
    return scores.filter(col("fraud_probability").isNotNull())


def _fraud_loss() -> Column:
    return when((col("is_fraud") == 1) & (col("amount") > 0), col("amount"))
