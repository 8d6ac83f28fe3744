"""Tests for the factorization machine on held-out data. The insults and groups are fictional."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_from_texts,
    generate_text,
)
from tillwatch.llm.additive import logistic
from tillwatch.llm.factorization import (
    OptimizerSettings,
    FactorizationMachine,
    SparseRows,
)
from tillwatch.llm.toxicity import toxicity_score, train_toxicity_model
from tillwatch.sources.inputs import create_literal_df

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}

# Each word is toxic only when paired with its target group, so no single word predicts the label.
INSULT_TARGETS = {"grubby": "Zorbs", "shifty": "Quexians"}


def example(number):
    rng = random.Random(f"example {number}")
    word = rng.choice([*INSULT_TARGETS])
    group = rng.choice([*INSULT_TARGETS.values()])
    return f"{group}, {generate_text(number, 12)} {word}!", int(
        INSULT_TARGETS[word] == group
    )


def score_texts(spark, texts, model):
    scored_df = make_documents_from_texts(spark, texts).select(
        "doc_id", toxicity_score("text", model)
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def test_latent_factors_learn_interactions_that_linear_weights_miss(spark):
    texts, labels = zip(*map(example, range(1400)))
    docs_df = make_documents_from_texts(spark, texts[:1200])
    labels_df = create_literal_df(spark, enumerate(labels[:1200]), LABEL_SCHEMA)

    def evaluate_accuracy(settings):
        model = train_toxicity_model(docs_df, labels_df, settings=settings)
        return np.mean(
            (score_texts(spark, texts[1200:], model) >= 0.7) == labels[1200:]
        )

    assert (
        evaluate_accuracy(OptimizerSettings()) > 0.97
        and evaluate_accuracy(OptimizerSettings(rank=0)) < 0.65
    )


def test_detects_insults_anywhere_in_text_and_handles_edge_cases(spark):
    rows = [(n, generate_text(n, 50) + " Snarf!" * (n % 4 == 0)) for n in range(200)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (201, 0),
        (202, None),
        (None, 1),
    ]
    docs_df = make_documents(
        spark, [*rows, *rows[:9], (201, None), (202, "a"), (None, "b")]
    )
    model = train_toxicity_model(
        docs_df, create_literal_df(spark, labels * 2, LABEL_SCHEMA)
    )
    long_text = generate_text(999, 100_000)
    scores = score_texts(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text + " SNARF" * 2000], model
    )
    assert scores[0] == scores[1] and 0 <= scores.min() and scores[:-1].max() < 0.3
    assert 0.7 < scores[-1] <= 1


def test_score_includes_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.1, rng.normal(size=6), rng.normal(size=(3, 6)))
    row = {0: 0.5, 2: 0.1, 3: 0.9, 5: 0.3}
    log_odds = 0.1 + sum(model.weights[i] * row[i] for i in row)
    for i, j in combinations(row, 2):
        log_odds += model.factors[:, i] @ model.factors[:, j] * row[i] * row[j]
    rows = SparseRows(np.array([*row]), np.array([*row.values()]), np.array([0, 0, 4]))
    assert model.probabilities(rows) == pytest.approx(
        logistic(np.array([0.1, log_odds]))
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = train_toxicity_model(
        make_documents_from_texts(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert score_texts(spark, ["a", None], model).tolist() == [0.5, 0.5]
