"""Tests for model selection, validation and scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests import awkward
from tests.builders import (
    make_dataframe,
    make_messages,
    make_model_version,
    make_transaction,
    make_decision_stump,
)
from tests.comparison import assert_matches_spec, values
from tillwatch import layouts
from tillwatch.jobs import JOBS
from tillwatch.models import registry
from tillwatch.models.external import ExternalModel
from tillwatch.models.registry import ModelCatalog, ModelRegistry, NoUsableModelError
from tillwatch.models.trees import build_tree
from tillwatch.sources.tables import Table

FEATURES = ("amount", "hour", "risk_score")
INPUT_SCHEMA = {
    "transaction_id": "string",
    "risk_score": "int",
    "hour": "bigint",
    "amount": "double",
}


def make_model_catalog(spark, model_versions, model_trees):
    return ModelCatalog(
        make_dataframe(spark, model_versions, layouts.MODEL_VERSION_SCHEMA),
        make_dataframe(spark, model_trees, layouts.MODEL_TREE_SCHEMA),
    )


def generate_unbalanced_tree(rng):
    nodes = [{"leaf": rng.random()}]
    for _ in range(rng.choice((0, 1, 30))):
        leaf_index = rng.choice(
            [index for index, node in enumerate(nodes) if "leaf" in node]
        )
        split = {"feature": rng.choice(FEATURES), "cut": rng.randrange(-1, 4)}
        nodes[leaf_index] = split | {"high": len(nodes), "low": len(nodes) + 1}
        nodes += [{"leaf": rng.random()}, {"leaf": rng.random()}]
    return nodes


def get_leaf_value(nodes, row):
    node = nodes[0]
    while "leaf" not in node:
        node = nodes[
            node["low" if (row[node["feature"]] or 0) <= node["cut"] else "high"]
        ]
    return node["leaf"]


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_scores_match_reference_tree_traversal(spark, kind):
    rng = random.Random(2)
    trees = [generate_unbalanced_tree(rng) for _ in range(9)]
    rows = [
        {"transaction_id": str(n)}
        | {name: rng.choice((None, -1, 0, 1, 3)) for name in FEATURES}
        for n in range(200)
    ]
    tree_rows = [
        {"model_id": 1, "tree_no": n, "nodes": nodes}
        for n, nodes in enumerate(trees, 1)
    ]
    model = make_model_catalog(
        spark, [make_model_version(1, kind, FEATURES)], tree_rows
    ).current()
    actual = values(
        model.score(make_dataframe(spark, rows, INPUT_SCHEMA)),
        "transaction_id",
        "fraud_probability",
    )
    for row in rows:
        total = sum(get_leaf_value(nodes, row) for nodes in trees)
        expected = (
            total / len(trees) if kind == "forest" else 1 / (1 + math.exp(-total))
        )
        assert actual[row["transaction_id"]] == pytest.approx(expected, rel=1e-12)


def test_current_model_is_latest_usable_with_ties_broken_by_highest_id(spark):
    catalog = make_model_catalog(spark, **awkward.generate_model_tables())
    assert catalog.current().version.model_id == 3
    assert {model.version.model_id for model in catalog.latest_of_each_kind()} == {3, 9}


def test_invalid_models_and_inputs_fail_before_scoring(spark, monkeypatch):
    catalog = make_model_catalog(spark, **awkward.generate_model_tables())
    with pytest.raises(NoUsableModelError):
        make_model_catalog(
            spark, [make_model_version(1, "forest", ["shoe_size"])], []
        ).current()
    with pytest.raises(NoUsableModelError, match="77"):
        catalog.by_id(77)
    with pytest.raises(layouts.SchemaError, match="customer_age"):
        catalog.by_id(9).score(
            make_dataframe(spark, [], INPUT_SCHEMA | {"customer_age": "string"})
        )
    with pytest.raises(ValueError, match="never reaches a leaf"):
        build_tree(
            [{"feature": "amount", "cut": 1, "low": 0, "high": 0, "leaf": None}],
            FEATURES,
        )
    monkeypatch.setattr(registry, "MAX_MODEL_NODES", 8)
    with pytest.raises(ValueError, match="more than 8"):
        catalog.current()


def test_interrupted_publish_registers_no_version_and_does_not_corrupt_later_versions(
    spark, output_dir, crash_at
):
    def publish(tree_count):
        trees = [
            make_decision_stump(0, tree_no, "amount", 1, 0, 1)
            for tree_no in range(1, tree_count + 1)
        ]
        trees = make_dataframe(spark, trees, layouts.MODEL_TREE_SCHEMA).drop("model_id")
        return model_registry.publish(
            trees, "forest", ["amount"], 0.4, {"trees": tree_count}
        )

    model_registry = ModelRegistry(spark, output_dir)
    first_id = publish(1)
    with crash_at("model_versions"):
        publish(3)
    last_id = publish(2)
    catalog = model_registry.catalog()
    assert [version.model_id for version in catalog.versions] == [first_id, last_id]
    assert [len(catalog.load(version).trees) for version in catalog.versions] == [1, 2]
    assert model_registry.lineage(first_id) == {"trees": 1}


@pytest.fixture
def one_forest(inputs):
    return inputs.add(
        txn_messages=make_messages(
            [
                make_transaction("small", 0, 100.0),
                make_transaction("large", 900, 100.01),
            ]
        ),
        model_versions=[make_model_version(1, "forest", ["amount"])],
        model_trees=[make_decision_stump(1, 1, "amount", 100, 0.25, 0.5)],
    )


@pytest.mark.parametrize(
    ("answer", "complaint"),
    [
        ([0.5], "shape"),
        ([-1, 2], "not probabilities"),
        ([np.nan, np.nan], "not probabilities"),
    ],
)
def test_external_model_validates_input_columns_and_predictions(
    spark, answer, complaint
):
    class ConstantClassifier:
        def predict_proba(self, features):
            return np.tile(answer, (len(features), 1))

    df = make_dataframe(spark, [{"transaction_id": "a"}], INPUT_SCHEMA)
    with pytest.raises(layouts.SchemaError, match="shoe_size"):
        ExternalModel(ConstantClassifier(), ["shoe_size"]).score(df)
    with pytest.raises(PythonException, match=complaint):
        ExternalModel(ConstantClassifier(), FEATURES).score(df).collect()


@pytest.mark.parametrize("name", ["boosting_round_curve"])
def test_node_limit_applies_per_model(spark, inputs, monkeypatch, name):
    monkeypatch.setattr(registry, "MAX_MODEL_NODES", 9)
    assert_matches_spec(
        JOBS[name](spark, inputs.add(**awkward.generate_input_tables())),
        name,
        inputs.path,
    )
