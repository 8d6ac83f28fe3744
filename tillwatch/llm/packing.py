"""Pack tokenised documents into fixed-capacity sequences, splitting only oversized documents.

Only the histogram of chunk lengths is collected to the driver, where ``packing_plan`` decides how
many sequences get each combination of lengths. Spark ranks the chunks within each length, and the
rank determines each chunk's slot in the plan. The layout does not depend on partitioning.
"""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from tillwatch.llm.arrays import sizes_to_offsets, make_struct_array
from tillwatch.llm.corpus import unique_column_name
from tillwatch.llm.packing_plan import Configuration, plan_sequences
from tillwatch.llm.relational import stored
from tillwatch.llm.tokens import ID_BYTES, token_ids
from tillwatch.operators.ordered import with_running

CAPACITY = 2048
END_ID = 0

# Loaded from the directory in the TOKENIZER_DIR environment variable when no path is given.
DEFAULT_TOKENIZER = "word_bpe_49k.json"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start``, ``length`` and the token ``ids``
    as little-endian 32-bit integers. A null or empty text yields one chunk containing only
    ``end_id``. Duplicate rows and rows with a null ID are kept; other columns are ignored.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    last_chunk_index = ((F.length("ids") - 1) / (capacity * ID_BYTES)).cast("int")
    start = col("piece").cast("long") * capacity
    return (
        docs.select("doc_id", token_ids("text", path, end_id).alias("ids"))
        .withColumn("piece", explode(sequence(lit(0), last_chunk_index)))
        .withColumn("ids", substring("ids", start * ID_BYTES + 1, capacity * ID_BYTES))
        .withColumns(
            {"start": start, "length": (F.length("ids") / ID_BYTES).cast("long")}
        )
        .select("doc_id", "piece", "start", "length", "ids")
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both 0-based with no gaps.

    Chunks of equal ``length`` are assigned to slots in ``doc_id``, ``piece`` order.
    """
    chunks = stored(chunks)
    is_valid_length = col("length").between(1, capacity)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        chunks.groupBy(when(is_valid_length, col("length"))).count().collect()
    ):
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        histogram[length] = count
    rank_col = unique_column_name(chunks, "rank")
    location_col = unique_column_name(chunks, "place")
    return (
        with_running(chunks, ["length"], ["doc_id", "piece"], {rank_col: lit(1)})
        .withColumn(
            location_col,
            _locate_chunk(plan_sequences(histogram), col("length"), col(rank_col)),
        )
        .withColumns(
            {name: col(location_col)[name] for name in ("sequence_id", "offset")}
        )
        .drop(rank_col, f"{rank_col}_overall", location_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and chunk start ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Return each chunk's packed location, with an ``ids_crc32`` checksum instead of token IDs."""
    chunks = tokenize_and_chunk(docs, tokenizer_path, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def _locate_chunk(plan: Counter[Configuration], length: Column, rank: Column) -> Column:
    """Return a chunk's sequence ID and offset from its 1-based rank among equal-length chunks."""
    slots, first_sequence_id = [], 0
    for configuration, count in sorted(plan.items(), reverse=True):
        layout = zip(configuration, sizes_to_offsets(configuration))
        slots += [(size, first_sequence_id, offset, count) for size, offset in layout]
        first_sequence_id += count
    sizes, first_sequence_ids, offsets, counts = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    cumulative_counts = sizes_to_offsets(counts)

    def lookup_locations(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        chunk_index = (
            cumulative_counts[np.searchsorted(sizes, lengths)] + ranks.to_numpy() - 1
        )
        slot = np.searchsorted(cumulative_counts, chunk_index, "right") - 1
        sequence_id = first_sequence_ids[slot] + chunk_index - cumulative_counts[slot]
        return make_struct_array(sequence_id=sequence_id, offset=offsets[slot])

    return arrow_udf(lookup_locations, "sequence_id long, offset long")(length, rank)
