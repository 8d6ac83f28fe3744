"""Write WARC archives, make whole-file gzip archives seekable, and read records by offset.

A single gzip stream is not splittable, so one task has to read it from the start. Normalising
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of
offsets. Any subset of records can then be read in parallel.

Tasks access files through PyArrow, so directories must be paths or URIs that it can open on every
executor. Files are committed atomically, and each step returns a materialized manifest of the files
from successful tasks, so failed or retried tasks neither lose nor duplicate records.
"""

import gzip
import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from io import BytesIO
from itertools import chain, groupby
from operator import itemgetter
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.relational import matched, stored
from tillwatch.llm.warc_records import (
    describe,
    parse_header_fields,
    page_record,
    split_records,
)
from tillwatch.session import get_shuffle_partitions

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**28

# Indexed records are partitioned into ranges of this many compressed bytes.
_READ_BYTES = 2**21

_BATCH_ROWS = 10_000
_BATCH_PAYLOAD_BYTES = 2**22

_INDEX_SCHEMA = "path string, offset long, length long, record_id string, record_type string, url string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row to whole-file gzip archives; return their ``path`` and ``records``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets a response record and the
    others get revisit records. Duplicate rows produce identical records, a row with a null id is
    always a response, a null ``url`` becomes ``about:blank``, and other columns are ignored.
    Empty input produces no files.
    """
    payloads_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    digests_df = stored(
        payloads_df.where(length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("copies")
    )
    revisits_df = stored(
        matched(digests_df, originals_df.where("copies > 1"), ["digest"], "page_id")
        .where("page_id != refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    to_record = partial(
        page_record, uuid.uuid4(), f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            path = f"{output_dir}/pages-{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            with (
                _open_atomic_output(path) as file,
                gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
            ):
                for row in chain([first_row], rows):
                    stream.write(to_record(**row).to_bytes())
                    record_count += 1
                    if file.tell() >= archive_bytes:
                        break
            yield {"path": path, "records": record_count}

    records_df = payloads_df.join(revisits_df, ["page_id", "digest"], "left").drop(
        "digest"
    )
    return stored(_map_rows(records_df, write_partition, "path string, records long"))


def normalise_archives(
    archives_df: DataFrame, output_dir: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each archive in the ``path`` column to ``output_dir``, one gzip member per record.

    Returns each ``source`` with its new ``path``, ``index_path`` and ``records`` count. Headers and
    content are preserved byte for byte, and each task holds one record in memory at a time. The
    index has one JSON line per record. Null and duplicate paths are skipped; a corrupt archive
    fails the job.
    """
    sources_df = stored(archives_df.select("path").dropna().distinct())

    def normalise_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            _normalise_archive(row["path"], output_dir, compression_level)
            for row in rows
        )

    partitioned_df = sources_df.repartition(max(1, sources_df.count()))
    schema = "source string, path string, index_path string, records long"
    return stored(_map_rows(partitioned_df, normalise_partition, schema))


def read_index(normalised_df: DataFrame) -> DataFrame:
    """Return one row per record of the normalised archives, reading only the sidecar indexes."""

    def read_partition(archives: Iterator[dict]) -> Iterator[dict]:
        for archive in archives:
            with (
                _open_input(archive["index_path"]) as file,
                gzip.GzipFile("", "rb", 0, file) as lines,
            ):
                yield from (
                    {"path": archive["path"], **json.loads(line)} for line in lines
                )

    num_partitions = normalised_df.sparkSession.sparkContext.defaultParallelism
    return _map_rows(
        normalised_df.select("path", "index_path").repartition(num_partitions),
        read_partition,
        _INDEX_SCHEMA,
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the records for the given index rows, decompressing only their gzip members."""

    def read_partition(entries: Iterator[dict]) -> Iterator[dict]:
        for path, members in groupby(entries, itemgetter("path")):
            with _open_input(path) as file:
                for member in members:
                    content = gzip.decompress(
                        file.read_at(member["length"], member["offset"])
                    )
                    yield from map(describe, split_records(BytesIO(content)))

    partitioned_df = index_df.select("path", "offset", "length").repartition(
        get_shuffle_partitions(index_df.sparkSession),
        "path",
        floor(col("offset") / _READ_BYTES),
    )
    return _map_rows(
        partitioned_df.sortWithinPartitions("path", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _normalise_archive(
    source: str, output_dir: str, compression_level: int
) -> dict[str, object]:
    # Prefix with a path hash, since archives in different directories may share a name.
    source_hash = hashlib.sha256(source.encode()).hexdigest()[:12]
    path = f"{output_dir}/{source_hash}-{PurePosixPath(source).name}"
    index_path = f"{path}.index.json.gz"
    record_count = 0
    with (
        _open_input(source) as source_file,
        _open_atomic_output(index_path) as index_file,
        gzip.GzipFile("", "wb", compression_level, index_file, mtime=0) as index,
        _open_atomic_output(path) as archive,
    ):
        for record in split_records(gzip.GzipFile("", "rb", 0, source_file)):
            fields = parse_header_fields(record.header)
            entry = {
                "offset": archive.tell(),
                "length": archive.write(
                    gzip.compress(record.to_bytes(), compression_level, mtime=0)
                ),
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            record_count += 1
    return {
        "source": source,
        "path": path,
        "index_path": index_path,
        "records": record_count,
    }


def _open_input(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success."""
    fs, path = FileSystem.from_uri(uri)
    temp_path = PurePosixPath(path).with_name(f".draft-{uuid.uuid4().hex}")
    fs.create_dir(str(temp_path.parent))
    with fs.open_output_stream(
        str(temp_path), compression=None, buffer_size=2**16
    ) as file:
        yield file
    fs.move(str(temp_path), path)


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, payload_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            results.append(result)
            payload_bytes += len(result.get("payload") or b"")
            if len(results) >= _BATCH_ROWS or payload_bytes >= _BATCH_PAYLOAD_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, payload_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_partition, schema)
