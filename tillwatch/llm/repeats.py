"""Exact substring deduplication: remove long substrings that occur more than once in a corpus.

A *window* is a substring of ``min_length`` bytes. The corpus is too large for a single index, so it
is first partitioned to co-locate identical windows:

1. A window's *anchor* is its minimizer, the smallest hash of its half-length substrings. Identical
   windows have the same anchor. Adjacent windows usually share one too, and then form a *chunk*.
2. A chunk with a unique anchor has no duplicates. The rest are grouped by their anchor's first
   occurrence. Anchors that are adjacent there share a group, so copied passages stay contiguous.
3. Groups are packed into run-length indexes, whose matching statistics identify duplicate windows.

An anchor with more chunks than fit in a group is a *hot key*. Its windows are counted by hash
instead, which Spark pre-aggregates, so a very frequent passage cannot overload a task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    dense_rank,
    explode,
    floor,
    inline,
    lit,
    log2,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    make_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    make_struct_array,
)
from tillwatch.llm.relational import (
    keeping_only_the_result,
    map_group_batches,
    matched,
    stored,
)
from tillwatch.llm.run_index import MAX_INDEX_BYTES, RunLengthIndex
from tillwatch.llm.spans import remove_byte_spans, merge_spans, span
from tillwatch.llm.texts import Spans, TextBlock, map_texts

MIN_LENGTH = 400
INDEX_BYTES = 2**20

# An index processes its passages in lockstep, which is fastest when none is very long.
_CHUNKS_PER_PASSAGE = 24

# Rows with the same id may have different texts, so the key also includes a hash of the text.
_TEXT_KEY_COLUMNS = ["doc_id", "variant"]


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Remove every byte covered by a duplicated substring of ``min_length`` UTF-8 bytes.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the merged removed ``spans`` as byte
    offsets, and the ``kept`` bytes, which may end mid-character. All occurrences are removed, even
    within a single text, and matches never cross text boundaries. Null text is treated as empty, a
    null id is a regular id, duplicate rows count as copies of each other, and other columns are
    ignored. ``index_bytes`` limits memory per task and does not affect the result.
    """
    if min_length < 1 or not 4 * min_length < index_bytes <= MAX_INDEX_BYTES * 2 // 3:
        raise ValueError(
            "index_bytes must hold a few windows, and leave an index room to spare"
        )
    text = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select("doc_id", text.alias("text"), F.hash(text).alias("variant"))
    spans = coalesce("found", array())
    return _join_matches(
        texts, _find_repeated_spans(texts, min_length, index_bytes), "left"
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remove_byte_spans(col("text"), spans).alias("kept"),
    )


@keeping_only_the_result
def _find_repeated_spans(
    texts: DataFrame, min_length: int, index_bytes: int
) -> DataFrame:
    passages = _build_passages(
        texts, _group_candidate_chunks(texts, min_length, index_bytes), min_length
    )
    indexed_ranges = map_group_batches(
        passages.filter(col("group").isNotNull()),
        ["group"],
        partial(_find_windows_by_index, min_length=min_length, index_bytes=index_bytes),
        f"doc_id {dict(texts.dtypes)['doc_id']}, variant int, start long, end long",
    )
    hot_key_ranges = _find_windows_by_count(
        passages.filter(col("group").isNull()), min_length
    )
    return (
        indexed_ranges.unionByName(hot_key_ranges)
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(_aggregate_covered_spans(min_length).alias("found"))
    )


def _group_candidate_chunks(
    texts: DataFrame, min_length: int, index_bytes: int
) -> DataFrame:
    """Return the chunks that may contain duplicates, with their ``group`` (null for hot keys)."""
    chunk_array = map_texts(
        "text",
        partial(_split_into_chunks, min_length=min_length),
        "array<struct<start: int, windows: int, anchor: long, recurs: boolean>>",
        as_bytes=True,
    )
    chunks = stored(
        texts.withColumn("found", chunk_array)
        .select(*_TEXT_KEY_COLUMNS, posexplode("found").alias("number", "piece"))
        .select(*_TEXT_KEY_COLUMNS, "number", "piece.*")
    )
    chunk_position = shiftrightunsigned(xxhash64(*_TEXT_KEY_COLUMNS), 2) + col("number")
    anchor_stats = chunks.groupBy("anchor").agg(
        count("*").alias("size"),
        F.max("recurs").alias("recurs"),
        F.min(chunk_position).alias("home"),
    )
    # Anchors with more chunks are grouped with fewer neighbours, so each group fits in an index.
    max_chunks = index_bytes // (2 * min_length + 2)
    level = floor(log2(max_chunks / col("size")) / 3).cast("int")
    group_key = xxhash64(level, call_function("shiftright", col("home"), 3 * level))
    anchor_groups = anchor_stats.filter("size > 1 OR recurs").select(
        "anchor", when(level >= 0, group_key).alias("group")
    )
    return matched(chunks, stored(anchor_groups), ["anchor"], chunk_position)


def _split_into_chunks(block: TextBlock, min_length: int) -> pa.Array:
    """Split each text's windows into chunks. ``recurs`` flags an anchor repeated in its chunk."""
    anchor_length = (min_length + 1) // 2
    hashes_per_window = min_length - anchor_length + 1
    hashes = _rolling_hashes(
        np.append(block.data, np.zeros(min_length, np.uint8)), anchor_length
    )
    packed_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_keys, hashes_per_window)[: len(block.data)]

    is_start = changes(minimizers)
    is_start[block.offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    text_ids = np.searchsorted(block.offsets, starts, "right") - 1
    anchors = hashes[minimizers[starts] & 0xFFFFFFFF]
    starts = starts - block.offsets[text_ids]
    window_counts = block.lengths - min_length + 1
    in_bounds = starts < window_counts[text_ids]
    text_ids = text_ids[in_bounds]
    anchors = anchors[in_bounds]
    starts = starts[in_bounds]

    first_idx = np.flatnonzero(changes(text_ids, anchors, starts // hashes_per_window))
    has_repeated_anchor = np.diff(first_idx, append=len(starts)) > 1
    text_ids = text_ids[first_idx]
    anchors = anchors[first_idx]
    starts = starts[first_idx]
    window_offsets = sizes_to_offsets(np.maximum(window_counts, 0))
    chunks = make_struct_array(
        start=starts.astype(np.int32),
        windows=np.diff(
            window_offsets[text_ids] + starts, append=window_offsets[-1]
        ).astype(np.int32),
        anchor=anchors.view(np.int64),
        recurs=has_repeated_anchor,
    )
    return make_list_array(chunks, np.searchsorted(text_ids, np.arange(len(block) + 1)))


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every ``length``-byte substring by repeated doubling."""
    hashes, hashed_length = data.astype(np.uint64), 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-hashed_length]
            * np.uint64(pow(int(GOLDEN_RATIO_64), hashed_length, 2**64))
            + hashes[hashed_length:]
        )
        hashed_length *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + data[hashed_length:]
            hashed_length += 1
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_passages(texts: DataFrame, chunks: DataFrame, min_length: int) -> DataFrame:
    """Merge adjacent chunks of the same group into passages and extract their ``bytes``."""
    rank = dense_rank().over(
        Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("group", "number")
    )
    passage_ranges = stored(
        chunks.withColumn("stretch", col("number") - rank)
        .groupBy(
            *_TEXT_KEY_COLUMNS,
            "group",
            "stretch",
            floor(col("number") / _CHUNKS_PER_PASSAGE),
        )
        .agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("windows")).alias("end"),
        )
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(collect_list(struct("group", "start", "end")).alias("found"))
    )
    passage_length = col("end") - col("start") + min_length - 1
    return stored(
        _join_matches(texts, passage_ranges, "inner")
        .select(*_TEXT_KEY_COLUMNS, "text", inline("found"))
        .withColumn("bytes", substring("text", col("start") + 1, passage_length))
        .drop("text")
    )


def _join_matches(texts: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    """Sort-merge join ``found`` onto the texts. It grows with the corpus, so is not broadcast."""
    matches = matches.toDF("found_id", "found_variant", "found").hint("merge")
    join_condition = col("doc_id").eqNullSafe(col("found_id")) & (
        texts.variant == matches.found_variant
    )
    return texts.join(matches, join_condition, how)


def _find_windows_by_index(
    passages: pa.RecordBatch,
    group_offsets: np.ndarray,
    min_length: int,
    index_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of window starts whose matching statistics are at least ``min_length``."""
    byte_offsets = sizes_to_offsets(pc.binary_length(passages["bytes"]).to_numpy() + 1)[
        group_offsets
    ]
    start = 0
    while start < len(byte_offsets) - 1:
        end = max(
            start + 1,
            np.searchsorted(byte_offsets, byte_offsets[start] + index_bytes, "right")
            - 1,
        )
        batch = passages[group_offsets[start] : group_offsets[end]]
        start = end
        block = TextBlock.of(batch["bytes"])
        match_lengths = RunLengthIndex.of(block).matching_statistics()
        duplicates = Spans.of_runs(match_lengths >= min_length, block.offsets)
        passage_ids = offsets_to_segment_ids(duplicates.offsets)
        shift = (batch["start"].to_numpy() - block.offsets[:-1])[passage_ids]
        key_columns = batch.select(_TEXT_KEY_COLUMNS).take(passage_ids).columns
        columns = [*key_columns, duplicates.starts + shift, duplicates.ends + shift]
        yield pa.record_batch(columns, [*_TEXT_KEY_COLUMNS, "start", "end"])


def _find_windows_by_count(passages: DataFrame, min_length: int) -> DataFrame:
    """Return each passage's range of window starts, plus a reversed range per unique window."""
    position = col("at")
    window_bytes = substring("bytes", position - col("start") + 1, min_length)
    unique_windows = (
        passages.withColumn("at", explode(sequence("start", col("end") - 1)))
        .groupBy(xxhash64(window_bytes), crc32(window_bytes))
        .agg(
            count("*").alias("size"),
            *(F.min(name).alias(name) for name in [*_TEXT_KEY_COLUMNS, "at"]),
        )
        .filter("size = 1")
    )
    return passages.select(*_TEXT_KEY_COLUMNS, "start", "end").union(
        unique_windows.select(*_TEXT_KEY_COLUMNS, position + 1, position)
    )


def _aggregate_covered_spans(min_length: int) -> Column:
    """Aggregate ranges of window starts into the byte spans that those windows cover."""
    # Sorting starts and ends separately subtracts each reversed range from the range containing it.
    starts, ends = (sort_array(collect_list(name)) for name in ("start", "end"))
    ranges = F.filter(zip_with(starts, ends, span), lambda r: r["start"] < r["end"])
    return merge_spans(
        transform(ranges, lambda r: span(r["start"], r["end"] + min_length - 1))
    )
