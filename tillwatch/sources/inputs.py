"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch import layouts
from tillwatch.sources.files import Location

INPUT_SCHEMAS = {
    "txn_messages": layouts.MESSAGE_SCHEMA,
    "cardholders": layouts.CARDHOLDER_SCHEMA,
    "labelled_txns": layouts.LABELLED_TRANSACTION_SCHEMA,
    "backtest_scores": layouts.BACKTEST_SCORE_SCHEMA,
    "served_txns": layouts.SERVED_TRANSACTION_SCHEMA,
    "triage_actions": layouts.TRIAGE_ACTION_SCHEMA,
    "fraud_outcomes": layouts.FRAUD_OUTCOME_SCHEMA,
    "cities": layouts.CITY_SCHEMA,
    "model_versions": layouts.MODEL_VERSION_SCHEMA,
    "model_trees": layouts.MODEL_TREE_SCHEMA,
}

MAX_BROADCAST_CITY_BYTES = 4 * 2**20


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are treated as UTC."""
    schema = layouts.to_ddl(INPUT_SCHEMAS[name])
    return spark.read.schema(schema).parquet(input_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log with enough partitions to parse it in parallel."""
    return ensure_parallelism(read_input(spark, data_dir, "txn_messages"))


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city lookup table, with a broadcast hint if it is within the size limit.

    A few cities account for most transactions, so a shuffle by city would be skewed.
    """
    cities = read_input(spark, data_dir, "cities")
    can_broadcast = (
        Location(spark, input_path(data_dir, "cities")).size()
        <= MAX_BROADCAST_CITY_BYTES
    )
    return cities.hint("broadcast") if can_broadcast else cities


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that underuses the cores, before work that costs more than a shuffle.

    An input that already has enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files, oldest first. By default, all pending files form one micro-batch."""
    reader = spark.readStream.schema(layouts.to_ddl(INPUT_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = input_path(data_dir, name)
    if Location(spark, path).is_file():
        # The file source rejects a single-file path, but accepts a glob pattern that matches it.
        path = input_path(data_dir, f"{{{name}}}")
    return reader.parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: layouts.Schema
) -> DataFrame:
    """Create a small DataFrame from tuples, such as settings, without needing Python workers."""
    spark_schema = StructType.fromDDL(layouts.to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
