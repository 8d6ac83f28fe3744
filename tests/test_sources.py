"""Tests for output tables and intermediate tables."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit

from tests.comparison import collect_records, values
from tillwatch.layouts import SchemaError, validate_schema
from tillwatch.sources import scratch
from tillwatch.sources.daily import DailyTable
from tillwatch.sources.inputs import create_literal_df, ensure_parallelism
from tillwatch.sources.tables import Table

SCHEMA = {"key": "string", "number": "bigint"}


def make_numbers_df(spark, **numbers):
    return create_literal_df(spark, numbers.items(), SCHEMA)


def collect_numbers_by_key(df):
    return values(df, "key", "number")


def test_replace_does_not_affect_existing_readers(spark, output_dir):
    snapshot_df = Table(spark, output_dir).replace(make_numbers_df(spark, a=1, b=2))
    Table(spark, output_dir).replace(make_numbers_df(spark, c=3))
    assert collect_numbers_by_key(Table(spark, output_dir).read()) == {"c": 3}
    assert (
        collect_numbers_by_key(snapshot_df)
        == collect_numbers_by_key(Table(spark, output_dir).read_as_of(1))
        == {"a": 1, "b": 2}
    )
    assert collect_numbers_by_key(
        spark.read.parquet(*Table(spark, output_dir).folders())
    ) == {"c": 3}


def test_append_is_atomic_and_idempotent_on_retry(spark, output_dir, crash_at):
    table = Table(spark, f"{output_dir}/numbers")
    table.append(make_numbers_df(spark, a=1), "first")
    with crash_at("numbers"):
        table.append(make_numbers_df(spark, b=2), "second")
    assert collect_numbers_by_key(table.read()) == {"a": 1}
    for _ in range(2):
        table.append(make_numbers_df(spark, b=2), "second")
    assert collect_numbers_by_key(table.read()) == {"a": 1, "b": 2}


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
    spark, output_dir
):
    table = Table(spark, output_dir)
    table.append(make_numbers_df(spark, a=1))
    table.append(make_numbers_df(spark, b=2).withColumn("note", lit("new")))
    assert values(table.read(), "key", "note") == {"a": None, "b": "new"}
    with pytest.raises(SchemaError, match="note"):
        table.append(make_numbers_df(spark, c=3).withColumn("note", lit(1)))


def test_reading_missing_table_raises(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        Table(spark, output_dir).read()


def make_partitioned_table(spark, path):
    """Create a date-partitioned table with numbers 0-9 on one date, 10-19 on the next, and so on."""
    return DailyTable(
        spark, path, date_from_unix_date((col("number") / 10).cast("int")), "key"
    )


def test_upsert_writes_only_changed_partitions(spark, output_dir):
    table = make_partitioned_table(spark, output_dir)
    table.upsert(make_numbers_df(spark, same=1, changed=11, beside=12, moved=21))
    writes_before = set(table.current().writes)
    for _ in range(2):
        table.upsert(make_numbers_df(spark, same=1, changed=13, moved=31, new=32))
    assert table.current().number == 2
    assert {write.day for write in writes_before & set(table.current().writes)} == {
        "1970-01-01"
    }
    expected = {"same": 1, "changed": 13, "beside": 12, "moved": 31, "new": 32}
    assert collect_numbers_by_key(Table(spark, output_dir).read()) == expected
    assert collect_numbers_by_key(spark.read.parquet(*table.folders())) == expected
    assert collect_numbers_by_key(table.read_dates(["1970-01-03", "1970-01-04"])) == {
        "moved": 31,
        "new": 32,
    }


def test_read_excludes_replaced_folders(spark, output_dir):
    table = make_partitioned_table(spark, output_dir)
    for updates in ({"a": 1, "b": 11}, {"b": 12}, {"b": 13}):
        table.upsert(make_numbers_df(spark, **updates))
    replaced = [
        collect_numbers_by_key(spark.read.parquet(folder))
        for folder in sorted(table.replaced_folders())
    ]
    assert replaced == [{"b": 11}, {"b": 12}]
    files = table.read().inputFiles()
    assert not any(
        folder in file for folder in table.replaced_folders() for file in files
    )


@pytest.mark.parametrize(
    ("layout", "complaint"),
    [
        (SCHEMA | {"note": "string"}, "note is missing"),
        (SCHEMA | {"number": "int"}, "number is bigint, expected int"),
        ({"key": "string"}, "number is not declared"),
        ({"number": "bigint", "key": "string"}, "order"),
    ],
)
def test_schema_validation_error_describes_mismatch(spark, layout, complaint):
    with pytest.raises(SchemaError, match=complaint):
        validate_schema(make_numbers_df(spark), layout, "the rows")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def is_materialized(df):
        (file,) = (Path(uri.removeprefix("file://")) for uri in df.inputFiles())
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        return file.exists()

    with scratch.scope():
        outer_df = scratch.materialize(make_numbers_df(spark, a=1).coalesce(1))
        with scratch.scope():
            inner_df = scratch.materialize(outer_df)
            assert collect_records(inner_df) == collect_records(outer_df)
        assert is_materialized(outer_df) and not is_materialized(inner_df)
    assert not is_materialized(outer_df)


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)


def test_ensure_parallelism_shuffles_only_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(100, numPartitions=n) for n in (1, parallelism)
    )
    assert ensure_parallelism(single_partition_df).rdd.getNumPartitions() == parallelism
    assert ensure_parallelism(parallel_df) is parallel_df


def test_daily_table_compresses_random_ids(spark, output_dir):
    ids = [str(uuid.uuid5(uuid.NAMESPACE_OID, str(i))) for i in range(5000)]
    table = DailyTable(spark, output_dir, lit("2024-03-04").cast("date"), "key")
    assert set(
        collect_numbers_by_key(
            table.replace(make_numbers_df(spark, **dict.fromkeys(ids, 1)))
        )
    ) == set(ids)
    stored_bytes = sum(
        path.stat().st_size for path in Path(output_dir).rglob("*.parquet")
    )
    assert stored_bytes < 0.7 * sum(map(len, ids))
