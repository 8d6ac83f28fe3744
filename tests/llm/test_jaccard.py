"""Tests for the grouped prefix join, checked against all-pairs comparison."""

import random

import pytest

from tests.llm.brute_force import brute_force_text_components
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_documents_from_texts,
    generate_text,
)
from tillwatch.llm import jaccard
from tillwatch.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING


def collect_near_duplicate_groups(docs, **options):
    return sorted(map(tuple, near_duplicate_groups(docs, **options).collect()))


def test_components_match_brute_force_for_duplicates_chains_and_edge_cases(spark):
    edit_chain = [generate_text(1, 120)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *reversed(edit_chain),
        *(
            replace_random_words(generate_text(2, 150), seed, seed % 7)
            for seed in range(40)
        ),
        *(
            f"{generate_text(3, 60)} {generate_text(seed, seed)}"
            for seed in range(4, 40)
        ),
        *(
            replace_random_words(generate_text(40, 20_000), seed, 100)
            for seed in range(2)
        ),
        *("One two", "one\tTWO", "one two three", "É a", "é a", "one\xa0two"),
    ]
    assert collect_near_duplicate_groups(
        make_documents_from_texts(spark, texts)
    ) == brute_force_text_components(texts)


@pytest.mark.parametrize("percent, groups_per_tile", [(75, 2), (60, 64)])
def test_components_match_brute_force_with_many_pairs_at_threshold(
    spark, configure, percent, groups_per_tile
):
    configure({HOT_KEY_ROWS_SETTING: 5, "spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(percent)
    letters = "abcdefghijklmnopqrstuvwxyz"[: 92 - percent]
    texts = [" ".join(rng.sample(letters, rng.randint(3, 9))) for _ in range(400)]
    expected = brute_force_text_components(texts, 1, percent)
    assert 30 < len({component_id for _, _, component_id in expected}) < 370
    options = {"words": 1, "percent": percent, "groups_per_tile": groups_per_tile}
    assert (
        collect_near_duplicate_groups(
            make_documents_from_texts(spark, texts), **options
        )
        == expected
    )


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    comparison_counts = []
    original_verify = jaccard._PrefixJoin._verified

    def verify_spy(prefix_join, pairs_df):
        comparison_counts.append(pairs_df.count())
        return original_verify(prefix_join, pairs_df)

    monkeypatch.setattr(jaccard._PrefixJoin, "_verified", verify_spy)
    texts = [
        replace_random_words(generate_text(5, 120), seed, 1) for seed in range(1000)
    ]
    assert {
        component_id
        for _, _, component_id in collect_near_duplicate_groups(
            make_documents_from_texts(spark, texts)
        )
    } == {0}
    assert sum(comparison_counts) < 10 * len(texts)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(6, 100)
    other_text = generate_text(7, 100)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (None, other_text),
    ]
    docs = make_documents(
        spark, [*rows, (7, None), (8, "a"), (8, "b"), (9, other_text)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        rows[1],
        (7, None),
        (8, "b"),
        (9, other_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_near_duplicate_groups(make_documents_from_texts(spark, [])) == []
