"""Helpers that run streaming queries over all available input with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.sources import scratch
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import create_literal_df
from tillwatch.sources.tables import Table

_TOKEN_PREFIX = "batch-"


class MissingCheckpointError(RuntimeError):
    """Raised when a table was written by a stream whose checkpoint is missing."""


def append_new_rows(stream_df: DataFrame, path: str) -> DataFrame:
    """Append all unprocessed rows to a Parquet folder and return its full contents.

    Spark's file sink records each batch's files in a metadata log; readers see only those files.
    """
    if Location(stream_df.sparkSession, f"{path}/_spark_metadata").exists():
        _require_checkpoint(stream_df.sparkSession, path)
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), path
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def maintain_table(
    table: Table,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataFrame:
    """Call ``apply_batch`` with each pending micro-batch and its token; return ``table``'s rows.

    After a failure, Spark replays the last batch. It gets the same idempotency token and is skipped
    if already committed to ``table``. ``table`` must therefore be written last, and any earlier
    writes must be idempotent.
    """
    if (table.current().token or "").startswith(_TOKEN_PREFIX):
        _require_checkpoint(table.spark, table.path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = f"{_TOKEN_PREFIX}{batch_id}"
        if table.has(token):
            # A stateful query must still consume the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch.scope():
            apply_batch(batch_df, token)

    _run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        table.path,
    )
    if not table.exists():
        # No input has arrived yet. Process an empty batch to initialize the table schema.
        process_batch(create_literal_df(table.spark, [], dict(stream_df.dtypes)), -1)
    return table.read()


def _checkpoint_path(output_path: str) -> str:
    return f"{output_path}_checkpoint"


def _require_checkpoint(spark: SparkSession, output_path: str) -> None:
    # Without it, batch IDs restart at 0 and new batches would be skipped as already committed.
    if not Location(spark, _checkpoint_path(output_path)).exists():
        raise MissingCheckpointError(
            f"{output_path} cannot be continued without {_checkpoint_path(output_path)}; "
            "restore it, or start in a new output folder"
        )


def _run_available_now(writer: DataStreamWriter, output_path: str) -> None:
    writer = writer.option("checkpointLocation", _checkpoint_path(output_path))
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
