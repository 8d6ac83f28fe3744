"""Tests for tokenisation, planning and packing against the reference tokenizer and known optima."""

import os
import random
import string
from collections import Counter
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_text_block,
    make_documents,
    make_documents_from_texts,
    generate_text,
)
from tillwatch.llm import tokens
from tillwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    build_packing_layout,
)
from tillwatch.llm.packing_plan import (
    best_fit_decreasing,
    solve_knapsack,
    plan_sequences,
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_plan_matches_histogram(plan, histogram):
    packed_counts = np.zeros_like(histogram)
    for configuration, count in plan.items():
        assert 0 < sum(configuration) < len(histogram) and count > 0
        np.add.at(packed_counts, list(configuration), count)
    assert packed_counts.tolist() == histogram.tolist()


@settings(deadline=None, database=None, max_examples=25)
@given(st.lists(st.sampled_from([0, 0, 1, 3, 50, 10**10]), min_size=1, max_size=20))
def test_plan_matches_histogram_and_is_no_worse_than_best_fit(counts):
    histogram = np.array([0, *counts])
    plan = plan_sequences(histogram)
    assert_plan_matches_histogram(plan, histogram)
    assert plan.total() <= best_fit_decreasing(histogram).total()


def test_plan_is_near_optimal_on_best_fit_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert best_fit_decreasing(histogram).total() == 11_000
    assert plan_sequences(histogram).total() <= 9002


def test_plan_approaches_lower_bound_without_small_chunks():
    histogram = np.bincount(
        np.random.default_rng(0).integers(400, 1000, 10**6), minlength=2049
    )
    plan = plan_sequences(histogram)
    lower_bound = histogram @ np.arange(2049) / 2048
    assert_plan_matches_histogram(plan, histogram)
    assert (
        plan.total()
        < 1.005 * lower_bound
        < 1.06 * lower_bound
        < best_fit_decreasing(histogram).total()
    )


def test_knapsack_maximises_value_for_every_capacity():
    lengths = [3, 4, 7, 10]
    prices = np.random.default_rng(1).uniform(0.8, 1.2, 26) * np.arange(26)
    choices = [
        c for count in range(9) for c in combinations_with_replacement(lengths, count)
    ]
    for capacity, solution in enumerate(solve_knapsack(np.array(lengths), prices)):
        max_value = max(
            prices[list(choice)].sum() for choice in choices if sum(choice) <= capacity
        )
        assert sum(solution) <= capacity and prices[
            list(solution)
        ].sum() == pytest.approx(max_value)


def test_word_encoder_matches_full_text_encoder():
    tokenizer_json = Path(get_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    assert tokens._supports_word_encoding(tokenizer_json)
    fragments = [
        *string.printable,
        *" Jj\u030c\u0338\xa0\x1cΣİé中" * 3,
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    block = make_text_block(
        ["".join(rng.choices(fragments, k=60)) for _ in range(3000)]
    )
    word_encoder = tokens._WordEncoder(tokenizer_json, 0)
    text_encoder = tokens._TextEncoder(tokenizer_json, 0)
    assert word_encoder(block).equals(text_encoder(block))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_all_document_tokens(spark, name):
    tokenizer_edge_cases = [
        "It's 12.5% İ ΟΔΟΣ 'll é ́x\xa0y\x1cz",
        "a<|endoftext|>b <|ENDOFTEXT|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        "a " * 63,
        "a " * 64,
        generate_text(0, 9000),
    ]
    rows = [
        *enumerate(texts + [generate_text(seed, seed) for seed in range(40)]),
        (None, "b"),
        (3, "\0"),
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(make_documents(spark, rows), get_tokenizer_path(name), 64),
        64,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    actual = Counter(
        (
            r.doc_id,
            r.piece,
            r.start,
            *sequences[r.sequence_id][r.offset :][: r.length].tolist(),
        )
        for r in packed_df.collect()
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64


def test_layout_is_independent_of_partitioning(spark):
    docs_df = make_documents_from_texts(
        spark, [generate_text(seed % 20, seed % 20) for seed in range(300)]
    )
    single_partition_df, multi_partition_df = (
        build_packing_layout(docs_df.repartition(count), capacity=100)
        for count in (1, 5)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())


def test_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_chunks(
            tokenize_and_chunk(make_documents_from_texts(spark, ["a b c d e"])),
            capacity=4,
        )


def test_empty_input_returns_no_chunks(spark):
    assert build_packing_layout(make_documents_from_texts(spark, [])).collect() == []
