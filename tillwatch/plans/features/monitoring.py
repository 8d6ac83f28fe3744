"""Feature monitoring reports: training-serving skew, drift and fraud rates by flag pattern."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    rint,
    try_divide,
    when,
)

from tillwatch import layouts
from tillwatch.functions.basic import flag, zero_if_null
from tillwatch.operators.features import scoring_inputs
from tillwatch.operators.ordered import with_running
from tillwatch.plans.features.history import (
    load_confirmed_inputs,
    load_historical_inputs,
    load_training_records,
)
from tillwatch.plans.features.live import live_features
from tillwatch.sources.scratch import materialize

# Values within this tolerance are treated as equal, so rounding noise is not reported as skew.
SKEW_TOLERANCE = 1e-6

DRIFT_BINS = 10
DRIFT_DECIMALS = 6
# Additive smoothing, so that empty bins have a nonzero proportion and a defined logarithm.
DRIFT_PSEUDOCOUNT = 0.5

WARNING_FLAGS = (
    "exceeds_monthly_limit",
    "is_high_amount",
    "is_night_txn",
    "is_rapid_txn",
    "is_senior_customer",
    "is_unusual_spending",
    "is_very_high_amount",
    "is_weekend",
    "is_young_customer",
)
MAX_PATTERN_FLAGS = 3


def train_serve_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each feature differs between its training and serving definitions."""

    def pack_features(df: DataFrame, side: str) -> DataFrame:
        return df.select("transaction_id", array(*scoring_inputs()).alias(side))

    pairs = (
        pack_features(load_training_records(spark, data_dir), "training")
        .join(
            pack_features(load_historical_inputs(spark, data_dir), "serving"),
            "transaction_id",
        )
        .withColumn("feature", lit(list(layouts.SCORING_INPUT_SCHEMA)))
        .select(inline(arrays_zip("feature", "training", "serving")))
    )
    difference = F.abs(col("training") - col("serving"))
    is_mismatch = difference > SKEW_TOLERANCE
    return pairs.groupBy("feature").agg(
        F.count("*").alias("rows_compared"),
        count_if(is_mismatch).alias("rows_differing"),
        avg("training").alias("training_mean"),
        avg("serving").alias("serving_mean"),
        zero_if_null(F.max(when(is_mismatch, difference))).alias("max_difference"),
    )


def feature_drift_report(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Measure the drift between each feature's training and live distributions.

    Uses the population stability index (PSI), with bin edges at the exact training deciles.
    By convention, a PSI below 0.1 is stable and one above 0.25 calls for retraining.
    """
    training = materialize(
        _count_values(_unpivot_features(load_historical_inputs(spark, data_dir)))
    )
    live = _unpivot_features(live_features(spark, data_dir, features_dir))
    # Small enough to broadcast: one row per scoring input, each with at most nine edges.
    edges = _compute_bin_edges(training)

    def sum_for_dataset(is_live: bool, column: str) -> Column:
        return zero_if_null(F.sum(when(col("is_live") == is_live, col(column))))

    edges_below = (
        flag(get("edges", index) < col("value")) for index in range(DRIFT_BINS - 1)
    )
    binned = (
        live.withColumn("is_live", lit(True))
        .unionByName(training.select(*live.columns, lit(False).alias("is_live")))
        .join(broadcast(edges), "feature")
        .groupBy(
            "feature",
            array_size("edges").alias("last_bin"),
            sum(edges_below).alias("bin"),
        )
        .agg(
            sum_for_dataset(False, "rows").alias("training_rows"),
            sum_for_dataset(False, "value_sum").alias("training_sum"),
            sum_for_dataset(True, "rows").alias("live_rows"),
            sum_for_dataset(True, "value_sum").alias("live_sum"),
        )
    )
    return _compute_psi(binned)


def flag_pattern_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confirmed fraud rate and lift for combinations of up to three warning flags.

    Rows are pre-aggregated by flag bitmask, which has at most 512 values. Only these aggregates
    are matched against the patterns.
    """
    flag_bits = {name: 1 << index for index, name in enumerate(WARNING_FLAGS)}
    patterns = [
        pattern
        for size in range(1, MAX_PATTERN_FLAGS + 1)
        for pattern in combinations(WARNING_FLAGS, size)
    ]
    masks = map_from_arrays(
        lit([",".join(pattern) for pattern in patterns]),
        lit([sum(flag_bits[name] for name in pattern) for pattern in patterns]),
    )
    global_window = Window.partitionBy()
    fraud_rate = F.sum("frauds") / F.sum("transactions")
    return (
        load_confirmed_inputs(spark, data_dir)
        .groupBy(
            sum(col(name) * bit for name, bit in flag_bits.items()).alias("raised")
        )
        .agg(F.count("*").alias("transactions"), F.sum("is_fraud").alias("frauds"))
        .withColumn(
            "base_rate",
            F.sum("frauds").over(global_window)
            / F.sum("transactions").over(global_window),
        )
        .select("*", explode(masks).alias("pattern", "mask"))
        .filter(col("raised").bitwiseAND(col("mask")) == col("mask"))
        .groupBy("pattern")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("frauds").alias("frauds"),
            fraud_rate.alias("fraud_rate"),
            try_divide(fraud_rate, F.max("base_rate")).alias("lift"),
        )
    )


def _unpivot_features(df: DataFrame) -> DataFrame:
    """Unpivot the scoring inputs to long format, with a rounded ``value`` for binning."""
    unpivoted = df.select(*scoring_inputs()).unpivot([], None, "feature", "value_sum")
    exact = col("value_sum")
    # Skip decimal rounding for whole numbers: it is slow, and most values are whole.
    rounded = when(rint(exact) == exact, exact).otherwise(
        F.round(exact, DRIFT_DECIMALS)
    )
    return unpivoted.withColumns({"value": rounded, "rows": lit(1)})


def _count_values(values: DataFrame) -> DataFrame:
    return values.groupBy("feature", "value").agg(
        F.sum("rows").alias("rows"), F.sum("value_sum").alias("value_sum")
    )


def _compute_bin_edges(value_counts: DataFrame) -> DataFrame:
    def get_decile(position: Column) -> Column:
        decile = floor(position * DRIFT_BINS / col("last_position_overall"))
        return least(decile, lit(DRIFT_BINS - 1))

    ranked = with_running(
        value_counts, ["feature"], ["value"], {"last_position": "rows"}
    )
    last_position = col("last_position")
    edges = ranked.filter(
        get_decile(last_position) > get_decile(last_position - col("rows"))
    )
    return edges.groupBy("feature").agg(collect_list("value").alias("edges"))


def _compute_psi(binned: DataFrame) -> DataFrame:
    window = Window.partitionBy("feature")
    num_bins = col("last_bin") + 1

    def compute_psi_term(live_rows: Column, training_rows: Column) -> Column:
        live_share, training_share = (
            (count + DRIFT_PSEUDOCOUNT)
            / (F.sum(name).over(window) + DRIFT_PSEUDOCOUNT * num_bins)
            for count, name in (
                (live_rows, "live_rows"),
                (training_rows, "training_rows"),
            )
        )
        return (live_share - training_share) * log(live_share / training_share)

    psi_terms = {
        "term": compute_psi_term(col("live_rows"), col("training_rows")),
        "empty_term": compute_psi_term(lit(0), lit(0)),
    }
    empty_bins_psi = (F.max(num_bins) - F.count("*")) * F.max("empty_term")
    return (
        binned.withColumns(psi_terms)
        .groupBy("feature")
        .agg(
            F.max(num_bins).alias("bins"),
            try_divide(F.sum("training_sum"), F.sum("training_rows")).alias(
                "training_mean"
            ),
            try_divide(F.sum("live_sum"), F.sum("live_rows")).alias("live_mean"),
            (F.sum("term") + empty_bins_psi).alias("stability_index"),
        )
        .filter(col("live_mean").isNotNull())
    )
