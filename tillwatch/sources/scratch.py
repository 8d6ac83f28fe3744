"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They cut lineage and outlive lost executors. Only folders made here are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import Location

# Codec for transaction data. Much of it is random IDs, which Spark's default codec cannot compress.
COMPACT_CODEC = "zstd"

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/tillwatch/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path for a one-off run."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, to avoid recomputation.

    Unlike ``checkpoint()``, this allows column pruning and gives the planner accurate size
    statistics. The table is deleted when the enclosing ``scope`` or the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path, compression=compression)
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is None:
        Location(spark, path).remove_on_exit()
    else:
        scoped_dirs.append(Location(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def partitioned(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` partitioned by ``column`` for partition pruning, until the block exits."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    try:
        rows.write.parquet(path, partitionBy=column, compression=COMPACT_CODEC)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        Location(spark, path).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and sort order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scope() -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits."""
    scoped_dirs: list[Location] = []
    reset_token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for directory in scoped_dirs:
            directory.remove()
