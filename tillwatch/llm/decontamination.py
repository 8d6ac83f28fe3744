"""Detect and remove benchmark contamination in training texts.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. The benchmark items are indexed in a suffix automaton that is sent to the executors, so
documents are scanned without a shuffle. A benchmark too large for one automaton is split into
shards, with one pass over the documents per shard.

A *window* is any ``window`` consecutive words of an item, or the whole item if it is shorter. A
word in a document is *contaminated* if it falls within an occurrence of a window.

Each row is evaluated independently on its full text, so duplicate rows get the same result. Null
texts have no words. Duplicate items count once. An item with a null id still marks words as
contaminated, but is omitted from ``item_ids``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    concat,
    concat_ws,
    greatest,
    octet_length,
    sort_array,
    struct,
)

from tillwatch.llm.arrays import (
    make_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_true_runs,
    make_struct_array,
)
from tillwatch.llm.corpus import unique_column_name
from tillwatch.llm.spans import merge_spans, replace_spans, total_length
from tillwatch.llm.suffix_automaton import UNKNOWN_TOKEN, SuffixAutomaton
from tillwatch.llm.texts import Spans, TextBlock, build_byte_mask, map_texts
from tillwatch.operators.ordered import with_running
from tillwatch.sources.scratch import materialize

WINDOW_WORDS = 10

# Maximum benchmark text per automaton. A shard may exceed this by at most one item.
MAX_AUTOMATON_BYTES = 8 * 2**20

_WORD_BYTES = build_byte_mask(rb"[0-9A-Za-z\x80-\xFE]")
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_OVERLAP_SCHEMA = f"n_words long, longest_match long, item_ids array<string>, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "overlap",
    window: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add or replace a struct column describing the overlap of each ``text`` with the benchmark.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The struct contains ``n_words``, the
    ``longest_match`` with any item (in words), the sorted ``item_ids`` (as strings) of items with a
    matching window, and the contaminated ranges in words (``word_spans``) and in code points
    (``spans``).
    """
    indexes = _build_indexes(benchmark, window, max_automaton_bytes)
    docs = docs.withColumn(
        output_col, map_texts("text", next(indexes), _OVERLAP_SCHEMA)
    )
    shard_col = unique_column_name(docs, "more")
    for index in indexes:
        # Materialize each pass so that only one automaton is in memory at a time.
        docs = materialize(docs).withColumn(
            shard_col, map_texts("text", index, _OVERLAP_SCHEMA)
        )
        docs = docs.withColumn(
            output_col, _merge_overlaps(col(output_col), col(shard_col))
        ).drop(shard_col)
    return docs


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
) -> DataFrame:
    """Replace each contaminated span of ``text`` with a newline and drop heavily contaminated rows.

    A row is dropped if its fraction of contaminated words exceeds ``max_coverage``; 0 drops every
    row with any contamination. Uncontaminated rows and all other columns are unchanged.
    """
    overlap_col = unique_column_name(docs, "overlap")
    overlap = col(overlap_col)
    return (
        with_overlap(docs, benchmark, overlap_col, window)
        .filter(
            total_length(overlap["word_spans"]) <= max_coverage * overlap["n_words"]
        )
        .withColumn("text", replace_spans(col("text"), overlap["spans"], "\n"))
        .drop(overlap_col)
    )


class BenchmarkIndex:
    """A suffix automaton over benchmark items. Call it with a block to get each text's overlap.

    Each state represents at most one window, so state ids also serve as window ids.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        block = TextBlock.of(texts)
        words = block.words(_WORD_BYTES)
        self.vocabulary = words.cut(block.lowered()).unique()
        tokens, offsets = self._tokens(block, words)
        self.automaton = SuffixAutomaton.of(tokens.tolist())
        links = self.automaton.links
        depths = self.automaton.depths

        states, match_lengths = self.automaton.match(tokens)
        item_rows = offsets_to_segment_ids(offsets)
        sizes = np.clip(np.diff(words.offsets), 1, window)[item_rows]
        window_ends = np.flatnonzero(match_lengths >= sizes)
        window_ids = self._nearest(depths[links] < window)[states[window_ends]]
        self.window_sizes = np.zeros_like(depths)
        self.window_sizes[window_ids] = sizes[window_ends]
        self.nearest_window = self._nearest(self.window_sizes > 0)

        self.item_ids = item_ids.drop_null().unique().sort()
        item_indices = (
            pc.index_in(item_ids, self.item_ids)
            .fill_null(-1)
            .to_numpy()[item_rows[window_ends]]
        )
        has_id = item_indices >= 0
        self.items, self.item_offsets = _group_distinct_values(
            window_ids[has_id], item_indices[has_id], len(depths)
        )

    def __call__(self, block: TextBlock) -> pa.Array:
        words = block.words(_WORD_BYTES)
        tokens, offsets = self._tokens(block, words)
        states, match_lengths = self.automaton.match(tokens)
        last_positions, window_ids = self._occurrences(states, match_lengths)

        start_counts = np.bincount(
            last_positions + 1 - self.window_sizes[window_ids], None, len(tokens)
        )
        end_counts = np.bincount(last_positions + 1, None, len(tokens))
        starts, ends = find_true_runs(np.cumsum(start_counts - end_counts) > 0)
        span_offsets = np.searchsorted(starts, offsets)
        text_ids = offsets_to_segment_ids(span_offsets)
        byte_offsets = (
            block.offsets[text_ids],
            words.starts[starts - text_ids],
            words.ends[ends - 1 - text_ids],
        )
        text_start, start, end = block.in_code_points(np.array(byte_offsets))
        word_spans = make_struct_array(
            start=starts - offsets[text_ids], end=ends - offsets[text_ids]
        )
        return make_struct_array(
            n_words=np.diff(words.offsets),
            longest_match=np.maximum.reduceat(match_lengths, offsets[:-1]),
            item_ids=self._item_lists(
                offsets_to_segment_ids(offsets)[last_positions], window_ids, len(block)
            ),
            word_spans=make_list_array(word_spans, span_offsets),
            spans=make_list_array(
                make_struct_array(start=start - text_start, end=end - text_start),
                span_offsets,
            ),
        )

    def _tokens(self, block: TextBlock, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``UNKNOWN_TOKEN`` after each text, and the text offsets."""
        word_ids = pc.index_in(words.cut(block.lowered()), self.vocabulary).fill_null(
            UNKNOWN_TOKEN
        )
        tokens = np.insert(word_ids.to_numpy(), words.offsets[1:], UNKNOWN_TOKEN)
        return tokens, words.offsets + np.arange(len(words.offsets))

    def _nearest(self, is_target: np.ndarray) -> np.ndarray:
        """Map each state to the first target on its suffix link chain, or to the start state."""
        nearest = np.where(is_target, np.arange(len(is_target)), self.automaton.links)
        while (nearest != nearest[nearest]).any():
            nearest = nearest[nearest]
        return nearest

    def _occurrences(self, states: np.ndarray, match_lengths: np.ndarray) -> np.ndarray:
        """Return the last token position and the window id of every window occurrence."""
        occurrences = [np.zeros((2, 0), np.int64)]
        positions = np.arange(len(states))
        window_ids = self.nearest_window[states]
        while window_ids.any():
            positions = positions[window_ids > 0]
            window_ids = window_ids[window_ids > 0]
            is_full_match = match_lengths[positions] >= self.window_sizes[window_ids]
            occurrences.append(
                np.array([positions[is_full_match], window_ids[is_full_match]])
            )
            window_ids = self.nearest_window[self.automaton.links[window_ids]]
        return np.hstack(occurrences)

    def _item_lists(
        self, text_ids: np.ndarray, window_ids: np.ndarray, text_count: int
    ) -> pa.Array:
        window_ids, offsets = _group_distinct_values(text_ids, window_ids, text_count)
        counts = self.item_offsets[window_ids + 1] - self.item_offsets[window_ids]
        items = self.items[concat_ranges(self.item_offsets[window_ids], counts)]
        items, offsets = _group_distinct_values(
            np.repeat(offsets_to_segment_ids(offsets), counts), items, text_count
        )
        return make_list_array(self.item_ids.take(items), offsets)


def _group_distinct_values(
    group_ids: np.ndarray, values: np.ndarray, group_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's sorted distinct values as a flat array, and the group offsets."""
    group_ids, values = np.divmod(np.unique(group_ids << 32 | values), 2**32)
    return values, sizes_to_offsets(np.bincount(group_ids, minlength=group_count))


def _build_indexes(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Yield one index per size-bounded shard of the benchmark. Always yields at least one."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.filter(col("text") != "")
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    shard_count = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / max_bytes)
    shards = [items]
    if shard_count > 1:
        with_offsets = materialize(
            with_running(items, [], ["item_id", "text"], {"end": item_bytes})
        )
        shards = [
            with_offsets.filter(ceil(with_offsets.end / max_bytes) == i + 1)
            for i in range(shard_count)
        ]
    for shard in shards:
        table = shard.select("item_id", "text").toArrow()
        yield BenchmarkIndex(
            *(column.combine_chunks() for column in table.columns), window
        )


def _merge_overlaps(left: Column, right: Column) -> Column:
    return struct(
        left["n_words"].alias("n_words"),
        greatest(left["longest_match"], right["longest_match"]).alias("longest_match"),
        sort_array(array_union(left["item_ids"], right["item_ids"])).alias("item_ids"),
        *(
            merge_spans(concat(left[name], right[name])).alias(name)
            for name in ("word_spans", "spans")
        ),
    )
