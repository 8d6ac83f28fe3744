"""Tests for the array helpers shared by all operators, checked against pure Python."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, lit, sqrt

from tests.llm.samples import make_text_block
from tillwatch.llm.arrays import hash_spans, make_list_array
from tillwatch.llm.lanes import LANE_LENGTH, run_state_machine
from tillwatch.llm.relational import map_group_batches
from tillwatch.llm.texts import NON_SPACE_MASK, iter_blocks, map_texts


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAb \n\0é😀", max_size=40), min_size=1, max_size=6)
)
def test_words_are_split_lowercased_and_hashed_without_collisions(texts):
    block = make_text_block(texts)
    word_spans = block.words(NON_SPACE_MASK)
    words = word_spans.cut(block.lowered())
    expected = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    assert make_list_array(words, word_spans.offsets).to_pylist() == expected
    hashes = hash_spans(block.lowered(), word_spans.starts, word_spans.ends).tolist()
    assert (
        len(set(hashes))
        == len(set(zip(hashes, words.to_pylist())))
        == len(words.unique())
    )


@pytest.mark.parametrize("length", [0, 1, LANE_LENGTH, 12 * LANE_LENGTH + 1])
def test_parallel_lanes_match_sequential_run_when_states_never_converge(length):
    def step(state, symbol):
        return (3 * state + symbol) % 101

    symbols = np.random.default_rng(length).integers(50, size=length)
    expected = list(accumulate(symbols, step, initial=7))[1:]
    assert run_state_machine(step, np.int64(7), symbols).tolist() == expected
    assert (
        run_state_machine(step, np.int64(7), symbols, single_step=step).tolist()
        == expected
    )


def test_only_single_text_blocks_exceed_size_limit():
    texts = pa.array(["x" * size for size in (3, 3, 3, 50, 0, 8)])
    assert [block.lengths.tolist() for _, block in iter_blocks(texts, 10)] == [
        [3, 3],
        [3],
        [50],
        [0, 8],
    ]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    def count_code_points(block):
        return pa.array(np.diff(block.code_points()[1]) - 1)

    # This string is intentionally invalid UTF-8.
    invalid_utf8 = lit(b"a\xff\xc3").cast("string")
    assert (
        spark.range(1)
        .select(map_texts(invalid_utf8, count_code_points, "long"))
        .first()[0]
        == 3
    )


def test_groups_are_not_split_across_arrow_batches(spark, configure):
    def count_group_rows(batch, offsets):
        yield pa.record_batch(
            [batch["key"].take(offsets[:-1]), np.diff(offsets)], ["key", "size"]
        )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    df = spark.range(100).select(floor(sqrt("id")).alias("key"))
    actual = map_group_batches(
        df, ["key"], count_group_rows, "key long, size long"
    ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(10)]
