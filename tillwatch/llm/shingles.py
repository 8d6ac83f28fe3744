"""Build document shingle sets and cheaply prune documents that cannot have a near-duplicate.

Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains the 64-bit hashes
of its distinct n-grams of ``words`` words. A shorter document has one shingle of all its words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from tillwatch.llm.arrays import (
    changes,
    distinct,
    hash_spans,
    make_list_array,
    offsets_to_segment_ids,
)
from tillwatch.llm.relational import map_group_batches
from tillwatch.llm.texts import (
    NON_SPACE_MASK,
    TextBlock,
    iter_blocks,
    hash_ngrams,
    map_texts,
)
from tillwatch.session import get_shuffle_partitions

# Shingles are counted in hash buckets. For the shuffle, each batch of text is packed into one row
# per bucket.
_TEXT_BYTES_PER_BUCKET = 2**23
_TEXT_BYTES_PER_BATCH = 2**21


def build_shingle_sets(docs: DataFrame, words: int, threshold_pct: int) -> DataFrame:
    """Return one row per ``doc_id`` with its shingle set's ``size`` and its ``shingles``.

    ``shingles`` is null if the set is empty, or if so many shingles are known to be unique that the
    document cannot share ``threshold_pct`` percent of them with any other document.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        4 * get_shuffle_partitions(docs.sparkSession),
        text_bytes // _TEXT_BYTES_PER_BUCKET,
    )
    texts = (
        docs.filter(col("doc_id").isNotNull())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("text").alias("text"))
    )
    packed_shingles = texts.mapInArrow(
        partial(_pack_shingles_by_bucket, words=words, buckets=num_buckets),
        "bucket long, codes binary, owners binary",
    )
    unique_by_doc = map_group_batches(
        packed_shingles, ["bucket"], _find_unique_code_docs, "doc_id long"
    ).groupBy("doc_id")

    def build_shingle_lists(block: TextBlock) -> pa.Array:
        hashes, offsets = _hash_shingles(block, words)
        return make_list_array(hashes.view(np.int64), offsets)

    size = F.size("shingles").cast("long")
    is_candidate = (size > 0) & (
        100 * (size - coalesce("count", lit(0))) >= threshold_pct * size
    )
    return (
        texts.join(unique_by_doc.count(), "doc_id", "left")
        .select(
            "doc_id",
            "count",
            map_texts("text", build_shingle_lists, "array<long>", as_bytes=True),
        )
        .toDF("doc_id", "count", "shingles")
        .select(
            "doc_id",
            size.alias("size"),
            when(is_candidate, col("shingles")).alias("shingles"),
        )
    )


def _hash_shingles(
    block: TextBlock, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = block.words(NON_SPACE_MASK)
    hashes = hash_spans(block.lowered(), words.starts, words.ends)
    return distinct(*hash_ngrams(hashes, words.offsets, shingle_size))


def _pack_shingles_by_bucket(
    batches: Iterator[pa.RecordBatch], words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack shingles by bucket as 32-bit hash codes, along with their document ids.

    Sampling half the hash space is enough for pruning, and collisions only make it less effective.
    Two occurrences prove that a shingle is shared, so each packed row keeps at most two.
    """
    for batch in batches:
        for row_slice, block in iter_blocks(batch["text"], _TEXT_BYTES_PER_BATCH):
            hashes, offsets = _hash_shingles(block, words)
            sample_idx = np.flatnonzero(hashes & 2**32)
            sample_idx = sample_idx[np.argsort(hashes[sample_idx])]
            is_first = changes(hashes[sample_idx])
            sample_idx = sample_idx[is_first | np.roll(is_first, 1)]
            # Keep document order within each bucket so the document ids compress well.
            bucket_ids = ((hashes[sample_idx] >> 33) * buckets >> 31).view(np.int64)
            sample_idx = np.sort(bucket_ids << 32 | sample_idx) & 0xFFFFFFFF
            doc_ids = batch["doc_id"][row_slice].to_numpy()[
                offsets_to_segment_ids(offsets)[sample_idx]
            ]
            bucket_offsets = np.append(
                np.flatnonzero(changes(bucket_ids)), len(sample_idx)
            )
            codes = _build_binary_array(
                hashes[sample_idx].astype(np.uint32), bucket_offsets
            )
            columns = [
                bucket_ids[bucket_offsets[:-1]],
                codes,
                _build_binary_array(doc_ids, bucket_offsets),
            ]
            yield pa.record_batch(columns, ["bucket", "codes", "owners"])


def _build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _find_unique_code_docs(
    parcels: pa.RecordBatch, bucket_offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the document id of each hash code that occurs exactly once in its bucket."""
    for start, end in pairwise(bucket_offsets):
        codes = np.frombuffer(
            b"".join(parcels["codes"][start:end].to_pylist()), np.uint32
        )
        doc_ids = np.frombuffer(
            b"".join(parcels["owners"][start:end].to_pylist()), np.int64
        )
        packed_keys = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
        is_first = changes(packed_keys >> 32)
        unique_idx = packed_keys[is_first & np.roll(is_first, -1)] & 0xFFFFFFFF
        yield pa.record_batch([np.sort(doc_ids[unique_idx])], ["doc_id"])
