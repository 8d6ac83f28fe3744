"""Message counts per arrival date, updated incrementally from new files in the message log."""

from collections import Counter
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, unix_micros, when, xxhash64

from tillwatch.functions import clock
from tillwatch.sources.inputs import input_path, read_input


@dataclass(frozen=True)
class Arrivals:
    """Daily message counts (``sizes``) and a ``digest`` of the files modified up to ``until``."""

    sizes: dict[str, int] = field(default_factory=dict)
    until: int = -1
    digest: int | None = None

    def updated(self, spark: SparkSession, data_dir: str) -> Self:
        """Return the counts with new files added, or a full recount if older files have changed."""
        files = spark.read.format("binaryFile").load(
            input_path(data_dir, "txn_messages")
        )
        modified_at = unix_micros("modificationTime")
        file_hash = xxhash64("path", "length", modified_at)
        watermark, digest, old_files_digest = files.agg(
            coalesce(F.max(modified_at), lit(-1)),
            bit_xor(file_hash),
            bit_xor(when(modified_at <= self.until, file_hash)),
        ).first()
        base = self if old_files_digest == self.digest else Arrivals()
        is_new = unix_micros("_metadata.file_modification_time").between(
            base.until + 1, watermark
        )
        messages = read_input(spark, data_dir, "txn_messages").filter(is_new)
        daily_counts = (
            messages.groupBy(clock.utc_date("received_at").cast("string"))
            .count()
            .collect()
        )
        return Arrivals(
            dict(Counter(base.sizes) + Counter(dict(daily_counts))), watermark, digest
        )
