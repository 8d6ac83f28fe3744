"""Parquet output tables with atomic commits.

Spark writes each change to a new folder under ``data``. A numbered JSON file under ``commits``
then lists the folders that make up the table. Readers use the latest commit, so they never see a
partial write, and a job that fails before committing leaves the table unchanged. Files are never
overwritten or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwatch.layouts import SchemaError, to_ddl
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import create_literal_df

# Partition columns used in folder names: the write ID and the row date.
WRITE_PARTITION_COLUMN = "write_id"
DATE_PARTITION_COLUMN = "row_date"


@dataclass(frozen=True)
class WritePartition:
    """A data folder holding either an entire write or one ``day`` partition of it."""

    write_id: str
    token: str | None = None
    day: str | None = None


@dataclass(frozen=True)
class Commit:
    """A snapshot of the table state. Commit 0 represents the table before its first write."""

    number: int = 0
    writes: tuple[WritePartition, ...] = ()
    layout: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    token: str | None = None


class Table:
    """A versioned Parquet table that supports atomic replace and append."""

    _compression: str | None = None

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._last_seen = Commit()

    def current(self) -> Commit:
        """Return the latest commit. Numbers are contiguous, so no directory listing is needed."""
        number, step = self._last_seen.number, 1
        while step:
            if self._commit_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._last_seen.number:
            self._last_seen = self._load(number)
        return self._last_seen

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.current().number > 0

    def has(self, token: str | None) -> bool:
        """Return whether the latest commit or any active write has this idempotency token."""
        commit = self.current()
        return token is not None and token in (
            commit.token,
            *(w.token for w in commit.writes),
        )

    def folders(self) -> list[str]:
        """List the active Parquet folders, which contain exactly the current rows."""
        return [self._folder(write) for write in self.current().writes]

    def replaced_folders(self) -> list[str]:
        """List the folders no longer in use. They can be deleted while no job is running."""
        active = set(self.folders())
        active_parents = {folder.rpartition("/")[0] for folder in active}

        def list_unused(parent: str) -> list[str]:
            names = Location(self.spark, parent).children()
            return [
                f"{parent}/{n}"
                for n in names
                if "=" in n and f"{parent}/{n}" not in active
            ]

        writes = list_unused(f"{self.path}/data")
        return [
            part
            for w in writes
            for part in (list_unused(w) if w in active_parents else [w])
        ]

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        commit = self.current()
        return self._scan(commit, commit.writes)

    def read_as_of(self, commit_number: int) -> DataFrame:
        """Read the table as of the given commit."""
        commit = self._load(commit_number)
        return self._scan(commit, commit.writes)

    def read_write(self, token: str) -> DataFrame:
        """Read only the rows written with the given token."""
        commit = self.current()
        return self._scan(commit, [w for w in commit.writes if w.token == token])

    def replace(
        self,
        rows: DataFrame,
        token: str | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Replace the table contents with ``rows`` and return the new snapshot."""
        base = self.current()
        writes = self._write(base, rows, token)
        schema = dict(rows.dtypes)
        properties = dict(properties or {})
        self._commit(Commit(base.number + 1, writes, schema, properties, token))
        return self.read()

    def append(
        self,
        rows: DataFrame,
        token: str | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Append rows and update properties, unless ``token`` is already committed.

        New columns are added to the schema and are null in existing rows. Types cannot change.
        """
        if self.has(token):
            return
        base = self.current()
        schema = base.layout | dict(rows.dtypes)
        if changed := [
            name for name, dtype in base.layout.items() if schema[name] != dtype
        ]:
            raise SchemaError(
                f"{self.path}: cannot change the type of {', '.join(changed)}"
            )
        writes = base.writes + self._write(base, rows, token)
        properties = base.properties | dict(properties or {})
        self._commit(Commit(base.number + 1, writes, schema, properties, token))

    def _write(
        self,
        base: Commit,
        rows: DataFrame,
        token: str | None,
        copied: DataFrame | None = None,
    ) -> tuple[WritePartition, ...]:
        write = WritePartition(
            f"w{base.number + 1:010d}-{uuid.uuid4().hex[:12]}", token
        )
        if self._partition_by:
            # Rebalance to avoid small files; unlike repartition, it also splits skewed partitions.
            rows = rows.hint("rebalance", *self._partition_by)
        if copied is not None:
            rows = rows.unionByName(copied)
        rows.write.parquet(
            self._folder(write),
            partitionBy=list(self._partition_by),
            compression=self._compression,
        )
        return (write,)

    def _scan(self, commit: Commit, writes: Sequence[WritePartition]) -> DataFrame:
        if not commit.number:
            raise FileNotFoundError(f"{self.path}: no rows have been committed")
        if not writes:
            return create_literal_df(self.spark, [], commit.layout)
        return (
            self.spark.read.schema(to_ddl(commit.layout))
            .option("basePath", f"{self.path}/data")
            .parquet(*map(self._folder, writes))
            .select(*commit.layout)
        )

    def _commit(self, commit: Commit) -> None:
        draft_suffix = f".{uuid.uuid4().hex}.draft"
        self._commit_file(commit.number).publish_text(
            json.dumps(asdict(commit)), draft_suffix
        )
        self._last_seen = commit

    def _load(self, commit_number: int) -> Commit:
        metadata = json.loads(self._commit_file(commit_number).read_text())
        return Commit(
            **metadata
            | {"writes": tuple(WritePartition(**write) for write in metadata["writes"])}
        )

    def _commit_file(self, commit_number: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{commit_number:010d}.json")

    def _folder(self, write: WritePartition) -> str:
        folder = f"{self.path}/data/{WRITE_PARTITION_COLUMN}={write.write_id}"
        return f"{folder}/{DATE_PARTITION_COLUMN}={write.day}" if write.day else folder
