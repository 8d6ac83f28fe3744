"""Training labels, and the heuristic rules used for risk scoring and labelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch import layouts
from tillwatch.functions.basic import flag
from tillwatch.functions.clock import format_utc
from tillwatch.operators import rules
from tillwatch.operators.evaluation import class_weights
from tillwatch.sources import scratch
from tillwatch.sources.inputs import read_cities, read_input
from tillwatch.sources.tables import Table


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud and non-fraud labels and compute their class weights."""
    return class_weights(read_input(spark, data_dir, "labelled_txns"))


def cardholder_rule_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by age, limit and city, and audit the stored score against the rule."""
    cardholders = read_input(spark, data_dir, "cardholders")
    stored_score = col("risk_score")
    audit_status = (
        when(stored_score.isNull(), "missing")
        .when(stored_score < col("base_score"), "below")
        .when(stored_score > col("max_score"), "above")
        .otherwise("ok")
    )
    return rules.with_risk_points(cardholders, read_cities(spark, data_dir)).select(
        "customer_id",
        "age_points",
        "limit_points",
        "city_points",
        "base_score",
        "max_score",
        audit_status.alias("audit"),
    )


def fraud_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule hits and implied fraud probability for each historical transaction."""
    history = read_input(spark, data_dir, "labelled_txns")
    return rules.with_rule_hits(
        history, read_input(spark, data_dir, "cardholders")
    ).select(
        "transaction_id",
        *rules.RULE_PROBABILITIES,
        rules.rule_probability().alias("rule_probability"),
    )


def bootstrap_rule_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 42,
    background_chance: float = rules.BACKGROUND_PROBABILITY,
) -> DataFrame:
    """Label served transactions using the fraud rules, to test training without confirmed labels.

    Writes ``bootstrap_cardholders``, with missing risk scores imputed by the rule, and
    ``bootstrap_labels`` in the labelled transaction schema. Fraud labels are sampled with the
    probability implied by the rule hits, and ``label_cause`` records the reason. Labels are
    deterministic for a given seed. They are synthetic and do not reflect actual outcomes.
    """
    output_dir = scratch.resolve_output_folder(spark, output_dir)
    imputed = rules.impute_missing_scores(
        read_input(spark, data_dir, "cardholders"), read_cities(spark, data_dir), seed
    )
    cardholders = Table(spark, f"{output_dir}/bootstrap_cardholders").replace(imputed)
    labelled = (
        rules.with_rule_hits(read_input(spark, data_dir, "served_txns"), cardholders)
        .withColumn("label_cause", rules.sample_fraud_cause(seed, background_chance))
        .withColumn("is_fraud", flag(col("label_cause").isNotNull()))
        .withColumn("timestamp", format_utc("timestamp"))
        .withColumnsRenamed({"latitude": "txn_lat", "longitude": "txn_lon"})
        .select(*layouts.LABELLED_TRANSACTION_SCHEMA, "label_cause")
    )
    return Table(spark, f"{output_dir}/bootstrap_labels").replace(labelled)
