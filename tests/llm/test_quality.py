"""Tests for the additive quality model on held-out data."""

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_text_block,
    make_documents,
    make_documents_from_texts,
    generate_text,
)
from tillwatch.llm.additive import BoostingSettings, fit_additive_model
from tillwatch.llm.corpus import sample_labelled_documents
from tillwatch.llm.quality import (
    quality_score,
    compute_text_statistics,
    train_quality_model,
)
from tillwatch.sources.inputs import create_literal_df

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def generate_sample_text(seed):
    """Return prose for even seeds and synthetic low-quality text for odd seeds."""
    text = generate_text(seed, 30 + seed % 90)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:30]}\n" * 20,
    ]
    return low_quality_texts[seed % 3] if seed % 2 else text


def score_texts(spark, texts, model):
    scored_df = make_documents_from_texts(spark, texts).select(
        "doc_id", quality_score("text", model)
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_classifies_held_out_text_and_handles_edge_cases(spark):
    rows = [(doc_id, generate_sample_text(doc_id)) for doc_id in range(200)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(201)]
    docs_df = make_documents(
        spark, [*rows, *rows[:5], (200, None), (None, "a"), (300, "b"), (301, "c")]
    )
    labels = create_literal_df(
        spark, [*labels, *labels[:3], (None, 1), (300, None), (301, 7)], LABEL_SCHEMA
    )
    assert sample_labelled_documents(docs_df, labels, "quality", 1000).count() == 201
    assert sample_labelled_documents(docs_df, labels, "quality", 150).count() == 150

    model = train_quality_model(docs_df, labels, max_rows=150)
    scores = score_texts(
        spark, [generate_sample_text(seed) for seed in range(1000, 1100)], model
    )
    assert [score >= 0.7 for score in scores] == [True, False] * 50
    edge_case_scores = score_texts(
        spark, [*EDGE_CASE_TEXTS, generate_text(1, 200_000)], model
    )
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:2000], labels[:2000], BoostingSettings(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[2000:]) > 0.5) == labels[2000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert (
        (1, 3) in model.tables
        and accuracy > 0.95
        and fit_and_evaluate(pairs=0)[1] < 0.6
    )


def test_text_statistics_are_computed_per_document():
    statistics = compute_text_statistics(
        make_text_block(["noise " * 9, "Ab cd.\nab CD.\n#12", None])
    )
    expected = {
        "capital_share": 3 / 17,
        "digit_share": 2 / 17,
        "symbol_share": 1 / 17,
        "word_length": 13 / 5,
        "ended_line_share": 2 / 3,
        "repeated_word_share": 2 / 5,
        "repeated_line_share": 1 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[2] for values in statistics.values())


def test_scores_default_to_one_half_without_labels(spark):
    model = train_quality_model(
        make_documents_from_texts(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert score_texts(spark, ["a", None], model) == [0.5, 0.5]
