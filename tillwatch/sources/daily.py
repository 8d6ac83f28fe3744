"""Date-partitioned Parquet tables, updated by rewriting the affected partitions.

This is Spark's dynamic partition overwrite, committed atomically like any other ``Table``.
Rows are merged at write time (copy-on-write), so readers just scan. Dates are ISO strings; their
number depends on the time span rather than the data volume, so they are safe to collect.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from tillwatch.sources.files import Location
from tillwatch.sources.scratch import COMPACT_CODEC, materialize
from tillwatch.sources.tables import (
    DATE_PARTITION_COLUMN,
    Commit,
    Table,
    WritePartition,
)

# Merges rows that share a key into a single row.
MergeFunction = Callable[[DataFrame], DataFrame]


def collect_distinct_dates(df: DataFrame, *date_exprs: Column) -> set[str]:
    """Collect the distinct values of the date expressions as ISO strings."""
    values = df.select(explode(array(*date_exprs).cast("array<string>"))).distinct()
    return {value for (value,) in values.collect()}


class DailyTable(Table):
    """A table partitioned by ``date``, with ``key`` as its primary key. Neither may be null."""

    _compression = COMPACT_CODEC

    def __init__(
        self, spark: SparkSession, path: str, date: Column, key: str = "transaction_id"
    ):
        super().__init__(spark, path, [DATE_PARTITION_COLUMN])
        self.date = date
        self.key = key

    def read_dates(self, dates: Collection[str]) -> DataFrame:
        """Read the current rows for the given dates. No other partition is listed or opened."""
        commit = self.current()
        return self._scan(
            commit, [write for write in commit.writes if write.day in dates]
        )

    def replace_dates(
        self,
        dates: Collection[str],
        df: DataFrame,
        token: str | None = None,
        properties: Mapping[str, Any] | None = None,
        copied_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the given date partitions with ``df`` and update the table properties.

        ``copied_df`` adds rows read directly from those partitions, which need no shuffle.
        """
        base = self.current()
        new_writes = self._write(base, df, token, copied_df) if dates else ()
        retained_writes = tuple(
            write for write in base.writes if write.day not in dates
        )
        properties = base.properties | dict(properties or {})
        if dates or token or properties != base.properties or not self.exists():
            schema = base.layout or dict(df.dtypes)
            self._commit(
                Commit(
                    base.number + 1,
                    retained_writes + new_writes,
                    schema,
                    properties,
                    token,
                )
            )

    def upsert(
        self,
        df: DataFrame,
        token: str | None = None,
        combine: MergeFunction | None = None,
        keys_move: bool = True,
    ) -> None:
        """Upsert ``df`` (one row per key), replacing matched rows or merging them with ``combine``.

        Only partitions with a changed row are written. Set ``keys_move`` if a key's date can
        change; its existing partition is then looked up by key alone.
        """
        if not self.current().writes:
            self.replace(df, token, self.current().properties)
            return
        df = materialize(df)
        dates = (
            self.dates_holding(df)
            if keys_move
            else collect_distinct_dates(df, self.date)
        )
        self.apply(self.changes(df, dates, combine), token)

    def dates_holding(self, df: DataFrame) -> set[str]:
        """Return the dates of the partitions that contain any key in ``df``."""
        return collect_distinct_dates(
            self.read().join(df.select(self.key), self.key, "left_semi"), self.date
        )

    def changes(
        self,
        df: DataFrame,
        dates: Collection[str],
        combine: MergeFunction | None = None,
    ) -> DataFrame:
        """Return the rows an upsert would insert (``sign`` 1) or delete (-1), in ``df``'s schema.

        ``df`` must be materialized, and ``dates`` must cover every partition containing its keys.
        """
        target_df = self.read_dates(dates).select(*df.columns)
        old_df = target_df.join(df.select(self.key), self.key, "left_semi")
        new_df = combine(df.unionByName(old_df)) if combine else df
        signed_df = new_df.withColumn("sign", lit(1)).unionByName(
            old_df.withColumn("sign", lit(-1))
        )
        net_changes = signed_df.groupBy(*df.columns).agg(F.sum("sign").alias("sign"))
        return materialize(net_changes.filter("sign != 0"))

    def changed(self, dates: Collection[str], changes: DataFrame) -> DataFrame:
        """Return the rows for ``dates`` with ``changes`` applied, limited to its data columns."""
        inserted_df = changes.filter("sign > 0").drop("sign")
        unchanged_df = self.read_dates(dates).join(
            changes.select(self.key), self.key, "left_anti"
        )
        return inserted_df.union(unchanged_df.select(*inserted_df.columns))

    def apply(
        self,
        changes: DataFrame,
        token: str | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Apply and commit ``changes``, which must include every column of the table."""
        dates = collect_distinct_dates(changes, self.date)
        self.replace_dates(dates, self.changed(dates, changes), token, properties)

    def _write(
        self,
        base: Commit,
        df: DataFrame,
        token: str | None,
        copied_df: DataFrame | None = None,
    ) -> tuple[WritePartition, ...]:
        copied_df = (
            None
            if copied_df is None
            else copied_df.withColumn(DATE_PARTITION_COLUMN, self.date)
        )
        (write,) = super()._write(
            base, df.withColumn(DATE_PARTITION_COLUMN, self.date), None, copied_df
        )
        write_dir = Location(self.spark, self._folder(write))
        partition_specs = (name.partition("=") for name in write_dir.children())
        return tuple(
            replace(write, day=day)
            for column, _, day in partition_specs
            if column == DATE_PARTITION_COLUMN
        )
