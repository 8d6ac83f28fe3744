"""Exact evaluation metrics for fraud classifiers.

*Scored rows* have a non-null ``fraud_probability`` and an ``is_fraud`` of 0 or 1. Every metric is
computed per group of ``keys``, such as a model, and no group has to fit into one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from tillwatch.functions.basic import (
    ColumnOrName,
    as_column,
    flag,
    ratio_or_zero,
    zero_if_null,
)
from tillwatch.operators.ordered import top_n_per_group, with_running

# Candidate decision thresholds, and the minimum recall and precision the selected one should meet.
CANDIDATE_THRESHOLDS = (0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7)
MIN_RECALL = 0.8
MIN_PRECISION = 0.6

# Until a threshold is selected, a model predicts fraud strictly above this probability.
DEFAULT_THRESHOLD = 0.5

CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
QUALITY_METRICS = ("accuracy", "precision", "recall", "f1_score", "auc_roc")


@dataclass(frozen=True)
class ConfusionMatrix:
    """A binary confusion matrix, defined by true positives, false positives and class totals."""

    true_positives: Column
    false_positives: Column
    frauds: Column
    non_frauds: Column

    def measures(self) -> dict[str, Column]:
        """Return the four counts and their derived rates, with 0 where a denominator is 0."""
        tp, fp = self.true_positives, self.false_positives
        predicted_positives = tp + fp
        tn = self.non_frauds - fp
        return {
            "precision": ratio_or_zero(tp, predicted_positives),
            "recall": ratio_or_zero(tp, self.frauds),
            "f1_score": ratio_or_zero(2 * tp, predicted_positives + self.frauds),
            "accuracy": ratio_or_zero(tp + tn, self.frauds + self.non_frauds),
            "true_positives": tp,
            "false_positives": fp,
            "false_negatives": self.frauds - tp,
            "true_negatives": tn,
            "false_positive_rate": ratio_or_zero(fp, self.non_frauds),
        }


def is_confirmed() -> Column:
    """Return whether a row has a confirmed fraud label."""
    return col("is_fraud").isin(0, 1)


def is_predicted_by_default() -> Column:
    """Return whether the model predicts fraud at the default threshold."""
    return col("fraud_probability") > DEFAULT_THRESHOLD


def class_counts() -> list[Column]:
    """Return aggregates that count the ``frauds`` and ``non_frauds`` among labelled rows."""
    label = col("is_fraud")
    return [
        count_if(label == 1).alias("frauds"),
        count_if(label == 0).alias("non_frauds"),
    ]


def class_weights(labelled_df: DataFrame) -> DataFrame:
    """Compute the row count, share, and forest and boosting weights of each observed class."""
    counts_df = labelled_df.filter(is_confirmed()).groupBy("is_fraud").count()
    class_count = col("count")
    global_window = Window.partitionBy()
    total_count = F.sum(class_count).over(global_window)
    return counts_df.select(
        "is_fraud",
        class_count.alias("transactions"),
        (class_count / total_count).alias("share"),
        (total_count / (count("*").over(global_window) * class_count)).alias(
            "balanced_weight"
        ),
        when(col("is_fraud") == 1, (total_count - class_count) / class_count)
        .otherwise(1.0)
        .alias("boosting_weight"),
    )


def highest_threshold_reached(thresholds: Sequence[float]) -> Column:
    """Return the highest threshold at or below ``fraud_probability``, or null if there is none.

    Rows in the same bucket get the same prediction at every threshold, so can be pre-aggregated.
    """
    probability = col("fraud_probability")
    return coalesce(
        *(when(probability >= t, t) for t in sorted(thresholds, reverse=True))
    )


def threshold_report(
    scored_df: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute counts and rates for predicting fraud at or above each threshold, in one pass."""
    buckets_df = scored_df.groupBy(
        *keys, highest_threshold_reached(thresholds).alias("reached")
    ).agg(*class_counts())
    metrics = build_confusion_matrix(col("reached") >= col("threshold")).measures()
    return (
        buckets_df.withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy(*keys, "threshold")
        .agg(*(value.alias(name) for name, value in metrics.items()))
    )


def best_threshold(report_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each group's highest-F1 row, preferring rows that meet minimum recall and precision."""
    meets_minimums = (col("recall") >= MIN_RECALL) & (col("precision") >= MIN_PRECISION)
    sort_order = [desc("meets_floors"), desc("f1_score"), asc("threshold")]
    return top_n_per_group(
        report_df.withColumn("meets_floors", flag(meets_minimums)), keys, sort_order
    )


def operating_points(
    scored_df: DataFrame,
    keys: Sequence[str],
    score_column: str = "fraud_probability",
    running_sums: Mapping[str, ColumnOrName] | None = None,
    sliced: bool = True,
) -> DataFrame:
    """Return one row per group and distinct score, with its ``frauds`` and ``non_frauds`` counts.

    ``true_positives`` and ``false_positives`` count the rows at or above the score, and each entry
    of ``running_sums`` sums a value over those rows. See ``with_running`` for ``sliced``.
    """
    extra_sums = running_sums or {}
    points_df = scored_df.groupBy(*keys, score_column).agg(
        *class_counts(),
        *(F.sum(value).alias(name) for name, value in extra_sums.items())
    )
    values = {"true_positives": "frauds", "false_positives": "non_frauds"}
    values |= {name: name for name in extra_sums}
    return with_running(points_df, keys, [desc(score_column)], values, sliced=sliced)


def build_confusion_matrix(is_predicted_fraud: Column) -> ConfusionMatrix:
    """Build confusion matrix aggregates over ``class_counts`` rows for the given prediction."""
    predicted_positives = (
        zero_if_null(F.sum(when(is_predicted_fraud, as_column(count_column))))
        for count_column in ("frauds", "non_frauds")
    )
    return ConfusionMatrix(*predicted_positives, F.sum("frauds"), F.sum("non_frauds"))


def roc_area() -> Column:
    """Return the area under the ROC curve as an aggregate over ``operating_points``.

    This is how often a fraud outranks a non-fraud, counting ties as half. Null if a class is absent.
    """
    frauds_above = col("true_positives") - col("frauds") / 2
    pair_count = F.sum("frauds").cast("double") * F.sum("non_frauds")
    return try_divide(F.sum(col("non_frauds") * frauds_above), pair_count)


def pr_area() -> Column:
    """Return the trapezoidal precision-recall AUC as an aggregate over ``operating_points``.

    The curve starts at recall 0 with the first point's precision. Null if a class is absent.
    """
    tp = col("true_positives")
    frauds = col("frauds")
    predicted_positives = tp + col("false_positives")
    precision = tp / predicted_positives
    prev_precision = try_divide(
        tp - frauds, predicted_positives - frauds - col("non_frauds")
    )
    area = F.sum(frauds * (precision + coalesce(prev_precision, precision)) / 2)
    return when(F.sum("non_frauds") > 0, try_divide(area, F.sum("frauds")))


def decision_metrics(
    scored_df: DataFrame, keys: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    """Return a ``metric`` and ``metric_value`` row per group and metric, at the default threshold.

    Valid names are the keys of ``ConfusionMatrix.measures``, ``auc_roc`` and ``pr_area``.
    """
    metrics = build_confusion_matrix(is_predicted_by_default()).measures()
    metrics |= {"auc_roc": roc_area(), "pr_area": pr_area()}
    return (
        operating_points(scored_df, keys)
        .groupBy(*keys)
        .agg(*(metrics[name].cast("double").alias(name) for name in metric_names))
        .unpivot(list(keys), list(metric_names), "metric", "metric_value")
    )
