"""Order-dependent calculations on groups that may be too large for one task.

A plain window processes each group in a single task. With ``sliced=True``, these operators first
range-partition the rows by group and sort order, splitting a large group into consecutive, evenly
sized slices. Slices are processed independently, and only a few rows per slice cross a boundary.
Tied rows stay in the same slice, so the sort key should be unique or the rows pre-aggregated.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    first,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from tillwatch.functions.basic import ColumnOrName, as_column
from tillwatch.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int = 1,
    position: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``position`` if given.

    Spark also applies the limit before the shuffle, so a large group shuffles few rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = rows.withColumn("_rank", rank).filter(col("_rank") <= n)
    return (
        top_df.withColumnRenamed("_rank", position)
        if position
        else top_df.drop("_rank")
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
    combine: Callable[[str], Column] = F.sum,
    sliced: bool = True,
) -> DataFrame:
    """Add running aggregates; ``combine`` is ``F.sum``, ``F.max`` or ``F.min``.

    Each entry of ``values`` adds a column ``<name>`` over the group's rows up to and including
    the current row, and a column ``<name>_overall`` over the whole group.
    """
    rows = rows.withColumns({name: as_column(value) for name, value in values.items()})
    group_window = Window.partitionBy(*keys)
    overall_aggs = {
        f"{name}_overall": combine(name).over(group_window) for name in values
    }

    def build_running_aggs(
        window: WindowSpec, end: int = Window.currentRow
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return {name: combine(name).over(frame) for name in values}

    if not sliced:
        return rows.withColumns(
            build_running_aggs(group_window.orderBy(*order)) | overall_aggs
        )

    # Prepend a row to each slice of a group that holds the aggregate of all preceding slices.
    sliced_df = _range_partition(rows, keys, order)
    prefix_aggs_df = (
        sliced_df.groupBy(_SLICE_COLUMN, *keys)
        .agg(*(combine(name).alias(name) for name in values))
        .withColumns(
            build_running_aggs(group_window.orderBy(_SLICE_COLUMN), -1)
            | overall_aggs
            | {"_opening": lit(True)}
        )
    )
    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(
        desc_nulls_last("_opening"), *order
    )
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced_df.unionByName(prefix_aggs_df, allowMissingColumns=True)
        .repartitionById(_count_slices(sliced_df), _SLICE_COLUMN)
        .withColumns(
            build_running_aggs(slice_window)
            | {name: first(name).over(cumulative_window) for name in overall_aggs}
        )
        .filter(col("_opening").isNull())
        .drop(_SLICE_COLUMN, "_opening")
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    offsets: Mapping[str, int],
    sliced: bool = True,
) -> DataFrame:
    """Add a lead of ``value`` for each entry of ``offsets``, or a lag if the offset is negative."""

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(value, offset).over(window) for name, offset in offsets.items()
        }

    group_window = Window.partitionBy(*keys).orderBy(*order)
    if not sliced:
        return rows.withColumns(build_offset_columns(group_window))

    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order)

    def is_near_boundary(distance: int) -> Column:
        before = lag(_SLICE_COLUMN, distance).over(slice_window)
        after = lead(_SLICE_COLUMN, distance).over(slice_window)
        return before.isNull() | after.isNull()

    # Recompute rows within max_offset of a slice boundary from the rows within twice that distance.
    max_offset = max(abs(offset) for offset in offsets.values())
    sliced_df = _range_partition(rows, keys, order)
    flagged_df = sliced_df.repartitionById(
        _count_slices(sliced_df), _SLICE_COLUMN
    ).withColumns(
        build_offset_columns(slice_window)
        | {
            "_border": is_near_boundary(max_offset),
            "_margin": is_near_boundary(2 * max_offset),
        }
    )
    boundary_df = (
        flagged_df.filter("_margin")
        .withColumns(build_offset_columns(group_window))
        .filter("_border")
    )
    return (
        flagged_df.filter(~col("_border"))
        .unionByName(boundary_df)
        .drop(_SLICE_COLUMN, "_border", "_margin")
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are sampled. Materialize the slices so that every reader sees the same ones.
    partitioned_df = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id()))


def _count_slices(sliced_df: DataFrame) -> int:
    return max(1, len(sliced_df.inputFiles()))
