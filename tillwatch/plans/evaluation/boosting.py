"""Learning curves for stored boosted models, evaluated after each boosting round."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, lit, log1p, posexplode_outer, when

from tillwatch.concurrency import side_by_side
from tillwatch.models.registry import ModelCatalog
from tillwatch.models.trees import BOOSTED, ModelVersion, TreeModel
from tillwatch.operators import evaluation
from tillwatch.plans.features.history import load_confirmed_inputs
from tillwatch.sources.inputs import create_literal_df, ensure_parallelism
from tillwatch.sources.scratch import materialize

# Margins are rounded so that sums which differ only by floating-point noise count as ties.
MARGIN_DECIMALS = 9

_MARGIN_SCHEMA = {
    "model_id": "bigint",
    "tree_no": "bigint",
    "margin": "double",
    "is_fraud": "int",
}


def boosting_round_curve(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute log loss and precision-recall AUC on labelled history after each boosting round.

    The curve shows when adding trees stops improving the model.
    """
    catalog = ModelCatalog.open(spark, data_dir, registry_dir)
    boosted_versions = [
        version for version in catalog.usable_versions() if version.kind == BOOSTED
    ]
    inputs = materialize(load_confirmed_inputs(spark, data_dir))

    def materialize_curve(version: ModelVersion) -> DataFrame:
        return materialize(
            _compute_learning_curve(
                _compute_margins(ensure_parallelism(inputs), catalog.load(version))
            )
        )

    curves = side_by_side(spark, materialize_curve, boosted_versions)
    return reduce(
        DataFrame.union,
        curves
        or [_compute_learning_curve(create_literal_df(spark, [], _MARGIN_SCHEMA))],
    )


def _compute_learning_curve(margins: DataFrame) -> DataFrame:
    # -ln(p) = softplus(-margin) and -ln(1 - p) = softplus(margin), in a form that cannot overflow.
    margin = col("margin")
    frauds = col("frauds")
    non_frauds = col("non_frauds")
    misclassified = when(margin > 0, non_frauds).otherwise(frauds)
    loss = misclassified * F.abs(margin) + (frauds + non_frauds) * log1p(
        exp(-F.abs(margin))
    )
    keys = ["model_id", "tree_no"]
    return (
        evaluation.operating_points(margins, keys, "margin")
        .groupBy(*keys)
        .agg(
            (F.sum(loss) / F.sum(frauds + non_frauds)).alias("log_loss"),
            evaluation.pr_area().alias("pr_area"),
        )
    )


def _compute_margins(inputs: DataFrame, model: TreeModel) -> DataFrame:
    margins = inputs.select(
        "is_fraud", model.running_margins(MARGIN_DECIMALS).alias("margins")
    )
    margins_by_tree = margins.select(
        "is_fraud", posexplode_outer("margins").alias("place", "margin")
    )
    return margins_by_tree.select(
        lit(model.version.model_id).cast("bigint").alias("model_id"),
        get(lit(list(model.trees)), "place").cast("bigint").alias("tree_no"),
        "margin",
        "is_fraud",
    )
