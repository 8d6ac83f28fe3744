"""Vectorised text processing within a task: split and hash blocks of bytes with NumPy."""

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillwatch.functions.basic import ColumnOrName, as_column
from tillwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_true_runs,
)

# Bytes of text a task processes at a time. A longer text gets a block of its own.
BLOCK_BYTES = 2**19

# Terminates each text in a block. This byte never occurs in valid UTF-8.
END_BYTE = 0xFF


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a lookup table of the bytes matching a one-byte regex. ``END_BYTE`` never matches."""
    return np.array(
        [bool(re.match(pattern, bytes([value]))) for value in range(END_BYTE)] + [False]
    )


def _build_case_fold_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    folded = np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(0)
    )
    for code_point in range(0x10000):
        if unicodedata.category(chr(code_point)) in ("Lu", "Lt", "Mn", "Mc"):
            folded[code_point] = ord(chr(code_point).lower()[0])
    return folded


# Maps the code points of letters and combining marks to lowercase, and all others to 0.
CASE_FOLD_TABLE = _build_case_fold_table()

NON_SPACE_MASK = build_byte_mask(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Spans:
    """Sorted spans within a block. The spans of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(cls, mask: np.ndarray, text_offsets: np.ndarray) -> "Spans":
        """Build spans from maximal true runs. The mask must be false at the end of each text."""
        starts, ends = find_true_runs(mask)
        return cls(starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each span."""
        return self.ends - self.starts

    def cut(self, data: np.ndarray) -> pa.Array:
        """Extract the bytes of each span. The spans must not overlap."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))


@dataclass(frozen=True)
class TextBlock:
    """Whole texts in one byte array, each terminated by ``END_BYTE``. Nulls become empty texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Build a block from an Arrow string or binary array."""
        empty, terminator = (
            pa.scalar(value, pa.large_binary()) for value in (b"", bytes([END_BYTE]))
        )
        non_null = texts.cast(pa.large_binary()).fill_null(empty)
        terminated = pc.binary_join_element_wise(non_null, empty, terminator)
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets) - 1

    def lowered(self) -> np.ndarray:
        """Return the bytes with ASCII A-Z lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return self.data + is_upper * np.uint8(32)

    def words(self, byte_mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes matching a mask from ``build_byte_mask``."""
        return Spans.of_runs(byte_mask.take(self.data), self.offsets)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and text offsets, with each ``END_BYTE`` replaced by a newline."""
        text = self.data.tobytes().replace(bytes([END_BYTE]), b"\n").decode()
        return np.frombuffer(text.encode("utf-32-le"), "<u4"), self.in_code_points(
            self.offsets
        )

    def in_code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert positions in the block from bytes to code points."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return positions - np.searchsorted(continuations, positions)


def iter_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Split an array into blocks of about ``block_bytes``, yielding ``(row_slice, block)``."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
        )
        yield slice(start, end), TextBlock.of(texts[start:end])
        start = end


def map_texts(
    text: ColumnOrName,
    func: Callable[[TextBlock], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
    as_bytes: bool = False,
) -> Column:
    """Apply ``func`` to blocks of texts as an Arrow UDF. It must return one value per text.

    Invalid UTF-8 is converted to replacement characters first, unless ``as_bytes`` is set.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, block in iter_blocks(texts, block_bytes):
                yield func(block)

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it a second time.
    block_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return block_udf(
        text if as_bytes else make_valid_utf8(as_column(text).cast("string"))
    )


def hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine each text's word hashes into n-gram hashes and return them with per-text offsets.

    A text with at least one but fewer than ``n`` words produces one n-gram of all its words.
    """
    word_counts = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, n))
    padded = np.zeros(padded_offsets[-1] + n, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words
    hashes = padded[:-n].copy()
    for step in range(1, n):
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
        hashes += padded[step : step - n]
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - n + 1, 1), 0)
    return mix64(
        hashes[concat_ranges(padded_offsets[:-1], ngram_counts)]
    ), sizes_to_offsets(ngram_counts)
