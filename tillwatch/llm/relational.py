"""DataFrame helpers shared by the deduplication operators."""

from collections.abc import Callable, Iterator, Sequence
from contextvars import copy_context
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, unhex, xxhash64

from tillwatch.functions.basic import ColumnOrName
from tillwatch.llm.arrays import changes
from tillwatch.operators.skew import salted_join
from tillwatch.sources.scratch import materialize, scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in shared storage and immediately clean up upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def keeping_only_the_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to materialise its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        caller_context = copy_context()
        with scope():
            return caller_context.run(stored, operator(*args, **kwargs))

    return wrapper


def fingerprint(*values: ColumnOrName) -> Column:
    """Return a 128-bit hash of the values, wide enough to make collisions negligible at scale."""
    hex_hashes = (lpad(F.hex(xxhash64(lit(seed), *values)), 16, "0") for seed in (1, 2))
    return unhex(concat(*hex_hashes))


def matched(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: ColumnOrName
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df``, salting hot keys to spread them across tasks."""
    joined_df = salted_join(
        rows, lookup_df.withColumn("_matched", lit(True)), keys, salt_by
    )
    return joined_df.filter("_matched").drop("_matched")


def label_components_by_min_id(components: DataFrame) -> DataFrame:
    """Return each ``node`` as ``id``, with the minimum node in its ``component`` as ``component_id``."""
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled_df = salted_join(components, min_ids, ["component"], "node")
    return labelled_df.select(col("node").alias("id"), "component_id")


def map_group_batches(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each batch and its group offsets.

    Unlike ``applyInArrow``, this passes many small groups per call. The caller must bound the
    group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch]) if pending else batch
            key_columns = (batch[key].to_numpy(zero_copy_only=False) for key in keys)
            offsets = np.flatnonzero(changes(*key_columns))
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
