"""Tests for repeated substring removal against a brute-force sliding window count."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import brute_force_remove_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_text_block,
    make_documents,
    replace_random_words,
    make_documents_from_texts,
    generate_text,
)
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.run_index import RunLengthIndex


def collect_removals(docs_df, **options):
    rows = remove_repeats(docs_df, **options).collect()
    return sorted(
        ((r[0], r[1], list(map(tuple, r[2])), bytes(r[3])) for r in rows), key=repr
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=25), min_size=1, max_size=5))
def test_matching_statistics_return_longest_repeat_at_each_position(texts):
    substring_counts = Counter(
        t[a:b] for t in texts for b in range(len(t) + 1) for a in range(b)
    )
    expected = [
        max(
            (b - a for b in range(a + 1, len(t) + 1) if substring_counts[t[a:b]] > 1),
            default=0,
        )
        for t in texts
        for a in range(len(t) + 1)
    ]
    assert (
        RunLengthIndex.of(make_text_block(texts)).matching_statistics().tolist()
        == expected
    )


def test_duplicate_texts_barely_increase_index_size():
    single_copy_index, multi_copy_index = (
        RunLengthIndex.of(make_text_block([generate_text(1, 300)] * count))
        for count in (1, 50)
    )
    assert len(multi_copy_index.targets) <= len(single_copy_index.targets) + 50


@pytest.mark.parametrize("length, index_bytes", [(400, 2**20), (400, 4000), (21, 900)])
def test_remove_repeats_matches_brute_force(spark, length, index_bytes):
    passage = generate_text(1, 90)
    long_text = generate_text(2, 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 40)} {passage} {generate_text(-seed - 99, 30)}"
            for seed in range(10, 40)
        ),
        *(replace_random_words(generate_text(3, 400), seed, 3) for seed in range(4)),
        long_text,
        replace_random_words(long_text, 1, 40),
        "abc" * 500,
        f"{generate_text(4, 80)} | {generate_text(4, 80)}",
    ]
    id_edge_cases = [
        (None, generate_text(5, 70)),
        (None, passage),
        (-1, generate_text(6, 90)),
        (-1, generate_text(6, 90)),
    ]
    rows = [*enumerate(texts), *id_edge_cases, (-1, generate_text(7, 90))]
    actual = collect_removals(
        make_documents(spark, rows), min_length=length, index_bytes=index_bytes
    )
    assert actual == brute_force_remove_repeats(rows, length)


def test_repeat_must_reach_min_length_within_one_document(spark):
    shared = generate_text(8, 200, ["ka", "lo", "mi", "ren"])
    texts = [
        f"1{shared[:400]}1",
        f"2{shared[:400]}2",
        f"3{shared[500:899]}",
        f"{shared[500:899]}4",
    ]
    texts += ["z" * 400, "y" * 401]
    actual = collect_removals(make_documents_from_texts(spark, texts))
    assert [spans for _, _, spans, _ in actual] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [(0, 401)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_removals(make_documents_from_texts(spark, [])) == []
