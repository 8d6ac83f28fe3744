"""Read corpus tables and sample training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tillwatch.sources.inputs import input_path, ensure_parallelism


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(input_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions for parallel text processing."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``; false for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the ``doc_id``, ``label`` and ``text`` of up to ``max_rows`` labelled documents.

    Selecting the IDs with the smallest hashes makes the sample deterministic. Null IDs and labels
    other than 0 and 1 are dropped. Rows are deduplicated by ID, keeping the maximum label and text.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
