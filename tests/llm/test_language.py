"""Tests for language identification, using synthetic languages with different syllable sets."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.samples import (
    make_documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.arrays import sizes_to_offsets
from tillwatch.llm.language import (
    viterbi_decode,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tillwatch.sources.inputs import create_literal_df

TRAINING_SCHEMA = {"lang": "string", "text": "string"}
SYLLABLES = {
    "north": ["th", "wor", "ing", "sh", "ea", "ly", "an"],
    "south": ["ción", "lla", "que", "os", "ña", "do", "an"],
    "east": ["жи", "ро", "ст", "ка", "ны"],
    "far": ["山", "水", "人", "大"],
}


def generate_language_text(language, seed=0, words=20):
    return generate_text(seed, words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, seed))
        for language in SYLLABLES
        for seed in range(100, 130)
    ]
    rows += [(None, "unlabelled"), ("north", None), ("silent", "123"), rows[0]]
    return train_language_model(
        with_conflicting_columns(create_literal_df(spark, rows, TRAINING_SCHEMA))
    )


def predict_languages(spark, texts, model):
    predictions_df = make_documents_from_texts(spark, texts).select(
        "doc_id", identify_language("text", model)
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_identifies_held_out_texts_case_insensitively(spark, model):
    expected = [*SYLLABLES] * 10
    texts = [
        generate_language_text(language, seed, 5).upper()
        for seed, language in enumerate(expected)
    ]
    predictions = predict_languages(spark, texts, model)
    assert [row.lang for row in predictions] == expected and min(
        row.score for row in predictions
    ) > 0.95


def test_segments_mixed_language_text_without_splitting_on_one_short_word(spark, model):
    segments = [
        ("east", generate_language_text("east")),
        (
            "north",
            f"{generate_language_text('north')} os {generate_language_text('north', 1)}",
        ),
    ]
    segments.append(("south", generate_language_text("south", words=100_000)))
    text = "😀 " + " -- ".join(segment for _, segment in segments)
    (prediction,) = predict_languages(spark, [text], model)
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang == "south" and 0.99 < prediction.score < 1


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    *no_letter_predictions, greek_prediction = predict_languages(
        spark, [None, "", "12 ?! ½", "́", "λόγος"], model
    )
    assert [tuple(row) for row in no_letter_predictions] == [("und", 0.0, [])] * 4
    assert greek_prediction.lang in SYLLABLES and greek_prediction.score == 0
    assert predict_languages(spark, [None], model) == [("und", 0.0, [])]


def test_filter_keeps_identified_rows_unchanged(spark, model):
    valid_rows = [
        (1, generate_language_text("far")),
        (1, generate_language_text("far")),
        (None, generate_language_text("north")),
    ]
    docs = make_documents(spark, [*valid_rows, (2, None), (3, "42"), (4, "λόγος")])
    assert (
        filter_by_language_score(docs, model).collect()
        == make_documents(spark, valid_rows).collect()
    )


def test_viterbi_decode_finds_optimal_path():
    def score_path(labels, scores):
        num_switches = sum(
            previous != current for previous, current in pairwise(labels)
        )
        return sum(row[label] for row, label in zip(scores, labels)) - 5 * num_switches

    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets(rng.integers(7, size=150))
    scores = rng.integers(-8, 1, (offsets[-1], 3), np.int32)
    labels = viterbi_decode(scores, offsets, penalty=5)
    for start, end in pairwise(offsets):
        best_score = max(
            score_path(path, scores[start:end])
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], scores[start:end]) == best_score


def test_training_accepts_empty_input_and_enforces_max_languages(spark):
    empty_model = train_language_model(create_literal_df(spark, [], TRAINING_SCHEMA))
    assert (
        filter_by_language_score(
            make_documents_from_texts(spark, ["a", "1", None]), empty_model
        ).count()
        == 1
    )
    (prediction,) = predict_languages(spark, ["a"], empty_model)
    assert (prediction.lang, prediction.score) == ("und", 0.0)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            create_literal_df(spark, [("a", "x"), ("b", "y")], TRAINING_SCHEMA),
            max_languages=1,
        )
