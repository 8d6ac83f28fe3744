"""Tests for suffix automaton benchmark matching, checked against a brute-force window scan."""

import random
import re

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.decontamination import decontaminate, with_overlap
from tillwatch.sources.inputs import create_literal_df


def make_benchmark(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, {"item_id": "bigint", "text": "string"})
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, window):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    longest_match = 0
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        ngrams = {
            tuple(item_words[a:b]) for b in range(len(item_words) + 1) for a in range(b)
        }
        for start in range(len(words)):
            for end in range(start + 1, min(start + len(item_words), len(words)) + 1):
                if tuple(words[start:end]) in ngrams:
                    longest_match = max(longest_match, end - start)
                    if end - start == min(window, len(item_words)):
                        matched_positions.update(range(start, end))
                        item_ids.add(item_id)
    return (
        len(words),
        longest_match,
        sorted(map(str, item_ids - {None})),
        sorted(matched_positions),
    )


@pytest.mark.parametrize(
    "window, max_automaton_bytes", [(10, 2**20), (5, 2**20), (5, 200)]
)
def test_overlap_matches_brute_force(spark, window, max_automaton_bytes):
    rng = random.Random(window)

    def make_random_text(num_words):
        return "".join(
            rng.choice(("a", "B", "é9")) + rng.choice(" -_\n") for _ in range(num_words)
        )

    items = [(item_id, make_random_text(rng.randint(3, 16))) for item_id in range(20)]
    items += [
        items[0],
        (3, make_random_text(12)),
        (30, items[1][1]),
        (None, make_random_text(4)),
        (31, None),
        (32, "?!"),
    ]
    items += [(33, "rare"), (34, "a rare"), (35, "b a rare b")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randrange(60)) for _ in range(80)),
        make_random_text(700),
        "a RARE b",
    ]
    texts += [
        f"{make_random_text(3)}{item_text}other {item_text}"
        for _, item_text in items[:20]
    ]
    benchmark_df = make_benchmark(spark, items)
    overlap_df = with_overlap(
        make_documents_from_texts(spark, texts),
        benchmark_df,
        "overlap",
        window,
        max_automaton_bytes,
    )
    actual = [
        (*row[:3], [position for span in row.word_spans for position in range(*span)])
        for _, row in sorted(overlap_df.select("doc_id", "overlap").collect())
    ]
    assert actual == [brute_force_overlap(text, items, window) for text in texts]


def test_removes_benchmark_passages_and_drops_mostly_contaminated_documents(spark):
    item_text = "One two three four five six seven eight nine ten eleven"
    prefix = generate_text(1, 100_000)
    contaminated_row = (
        1,
        f"{prefix}: TWO, three four five six seven eight nine ten eleven! é",
    )
    clean_rows = [(2, item_text[:44]), (3, None), (None, ""), (2, item_text[:44])]
    docs = make_documents(spark, [contaminated_row, (4, item_text), *clean_rows])
    benchmark_df = make_benchmark(spark, [(1, item_text)])
    expected = make_documents(spark, [(1, f"{prefix}: \n! é"), *clean_rows]).collect()
    assert decontaminate(docs, benchmark_df).collect() == expected
    assert decontaminate(docs, benchmark_df, max_coverage=0).collect() == expected[1:]
    assert decontaminate(docs, make_benchmark(spark, [])).collect() == docs.collect()
