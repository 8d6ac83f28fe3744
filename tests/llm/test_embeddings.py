"""Tests for p-stable LSH near-duplicate vector detection, checked against all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.brute_force import brute_force_vector_components
from tests.llm.samples import with_conflicting_columns
from tillwatch.llm import embeddings
from tillwatch.llm.embeddings import near_duplicate_vectors
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.sources.inputs import create_literal_df

EMBEDDING_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}


def collect_near_duplicate_vectors(spark, rows, **options):
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, rows, EMBEDDING_SCHEMA)
    )
    return sorted(map(tuple, near_duplicate_vectors(vectors_df, **options).collect()))


@pytest.mark.parametrize("block_rows", [512, 16, 4])
def test_counts_edges_once_for_dense_clusters_and_duplicates(
    spark, configure, block_rows
):
    configure({HOT_KEY_ROWS_SETTING: block_rows})
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 32))[np.maximum(rng.integers(-40, 60, 300), 0)]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.03], (300, 1)
    )
    vectors = vectors * rng.choice([1, 7.5], (300, 1))
    labels = rng.integers(2, size=300)
    rows = list(zip(range(300), vectors.tolist(), labels.tolist()))
    assert collect_near_duplicate_vectors(
        spark, rows, block_rows=block_rows
    ) == brute_force_vector_components(vectors, labels)


def test_dense_cluster_is_compared_only_with_boundary_vectors(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = embeddings._tiles

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embeddings, "_tiles", tiles_spy)
    noise_scale = np.array([0.02] * 500 + [0.14] * 5)[:, np.newaxis]
    vectors = 1 + noise_scale * np.random.default_rng(3).normal(size=(505, 32))
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    settings = embeddings.LshSettings(recall=0.9999)
    actual = collect_near_duplicate_vectors(
        spark, rows, settings=settings, block_rows=8
    )
    assert actual == brute_force_vector_components(vectors, np.zeros(505))
    assert 0 < sum(tile_row_counts) < 2 * settings.tables * len(rows)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, rows = np.random.default_rng(2), []
    for pair_index in range(1000):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.98001 if pair_index < 500 else 0.97999
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_index, base.tolist(), 0),
            (2 * pair_index + 1, rotated.tolist(), 0),
        ]
    neighbor_counts = [
        num_neighbors
        for _, num_neighbors, _, _ in collect_near_duplicate_vectors(spark, rows)
    ]
    assert np.mean(neighbor_counts[:1000]) >= 0.97 and max(neighbor_counts) == 1
    assert not any(neighbor_counts[1000:])


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 0.0], 1),
        (30, [1e300, 0.0], 1),
        *[(31, [1e-300, 0.0], 1)] * 2,
    ]
    assert collect_near_duplicate_vectors(spark, rows) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_near_duplicate_vectors(spark, []) == []
