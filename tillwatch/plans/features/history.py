"""Features of the labelled history, using the training table and live scoring definitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch import layouts
from tillwatch.functions.clock import parse_utc
from tillwatch.operators import features
from tillwatch.operators.evaluation import is_confirmed
from tillwatch.sources import scratch
from tillwatch.sources.inputs import read_input
from tillwatch.sources.tables import Table


def history_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table written by ``extend_labelled_history``."""
    return Table(spark, f"{output_dir}/labelled_history")


def read_labelled_history(
    spark: SparkSession, data_dir: str, history_dir: str | None
) -> DataFrame:
    """Read the extended history from ``history_dir`` if set, otherwise the ``labelled_txns`` input."""
    if history_dir:
        return (
            history_table(spark, history_dir)
            .read()
            .select(*layouts.LABELLED_TRANSACTION_SCHEMA)
        )
    return read_input(spark, data_dir, "labelled_txns")


def training_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table written by ``build_training_features``."""
    return Table(spark, f"{output_dir}/training_features")


def load_training_records(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Return the training records.

    They are recomputed unless ``features_dir`` points to the output directory of an earlier build.
    """
    if features_dir:
        stored = training_table(spark, features_dir).read()
        return layouts.validate_schema(
            stored, layouts.TRAINING_RECORD_SCHEMA, "the stored training table"
        )
    transactions = _filter_valid_timestamps(
        read_labelled_history(spark, data_dir, history_dir)
    )
    records = features.whole_history_features(
        transactions, read_input(spark, data_dir, "cardholders")
    )
    return layouts.validate_schema(
        records, layouts.TRAINING_RECORD_SCHEMA, "the training table"
    )


def point_in_time_inputs(
    history: DataFrame, cardholders: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute point-in-time scoring inputs per historical transaction, with its label and timestamp."""
    enriched = features.point_in_time_features(
        _filter_valid_timestamps(history).filter("amount > 0"), cardholders
    )
    input_cols = features.scoring_inputs()
    return enriched.select(
        "transaction_id", *input_cols, "is_fraud", "timestamp", *extra_cols
    )


def load_historical_inputs(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Read the labelled history and compute its ``point_in_time_inputs``."""
    history = read_labelled_history(spark, data_dir, history_dir)
    return point_in_time_inputs(history, read_input(spark, data_dir, "cardholders"))


def load_confirmed_inputs(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Return the rows of ``load_historical_inputs`` that have a confirmed label.

    Unlabelled rows still contribute to the lookback windows.
    """
    return load_historical_inputs(spark, data_dir, history_dir).filter(is_confirmed())


def build_training_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Write ``training_features``: labelled history with whole-history customer statistics.

    These statistics leak future data and differ from the live features of the same name.
    For a model that will score live traffic, use ``point_in_time_training_features``.
    """
    table = training_table(spark, scratch.resolve_output_folder(spark, output_dir))
    with scratch.scope():
        return table.replace(load_training_records(spark, data_dir, history_dir))


def point_in_time_training_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Write ``model_input``: labelled history with exactly the features used in live scoring."""
    inputs = load_historical_inputs(spark, data_dir, history_dir).drop("timestamp")
    layouts.validate_schema(inputs, layouts.TRAINING_INPUT_SCHEMA, "the model input")
    return Table(
        spark, f"{scratch.resolve_output_folder(spark, output_dir)}/model_input"
    ).replace(inputs)


def _filter_valid_timestamps(history: DataFrame) -> DataFrame:
    parsed = history.withColumn("timestamp", parse_utc("timestamp"))
    return parsed.filter(col("timestamp").isNotNull())
