"""Score a DataFrame with a published tree model in a single narrow stage.

Trees are stored as data, and a model may have hundreds of thousands of nodes, far more than Spark
can compile into one expression. They are traversed with NumPy over Arrow batches instead.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from tillwatch import layouts
from tillwatch.functions.basic import flag, zero_if_null
from tillwatch.workers import register_pickle_by_value

FOREST = "forest"
BOOSTED = "boosted"

register_pickle_by_value(__name__)


class Tree(NamedTuple):
    """A tree stored as parallel node arrays. Both child pointers of a leaf refer to itself."""

    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    leaf: np.ndarray
    depth: int


@dataclass(frozen=True)
class ModelVersion:
    """Metadata for a published model version."""

    model_id: int
    kind: str
    threshold: float
    feature_names: tuple[str, ...]

    def features_beyond_scoring(self) -> list[str]:
        """Return the model's features that are unavailable in live scoring."""
        return sorted(set(self.feature_names) - set(layouts.SCORING_INPUT_SCHEMA))


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A model version and its trees, keyed by tree number in ascending order."""

    version: ModelVersion
    trees: dict[int, Tree]

    def at_threshold(self, threshold: float) -> Self:
        """Return a copy of the model with the given decision threshold."""
        if not 0 <= threshold <= 1:
            raise ValueError(f"the threshold {threshold} is not a probability")
        return replace(self, version=replace(self.version, threshold=threshold))

    def score(
        self, df: DataFrame, keep: Sequence[str] = ("transaction_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns with the fraud probability, prediction and threshold.

        Features are resolved by name, and nulls become 0. A missing feature raises ``SchemaError``.
        """
        layouts.require_numeric_columns(
            df, self.version.feature_names, f"model {self.version.model_id}"
        )
        scored_df = df.select(*keep, self.probability().alias("fraud_probability"))
        return with_decision(scored_df, self.version.threshold)

    def inputs(self) -> list[Column]:
        """Return the feature columns in model order, as doubles with nulls replaced by 0."""
        return [
            zero_if_null(name).cast("double") for name in self.version.feature_names
        ]

    def probability(self, inputs: Sequence[Column] | None = None) -> Column:
        """Return the fraud probability for ``inputs``, which default to the feature columns."""
        trees = list(self.trees.values())
        is_forest = self.version.kind == FOREST

        @arrow_udf("double")
        def tree_probability(*columns: pa.Array) -> pa.Array:
            total = sum(_predict_leaf_values(trees, columns))
            return pa.array(
                total / len(trees) if is_forest else 1 / (1 + np.exp(-total))
            )

        return tree_probability(*_ensure_nonempty_inputs(inputs or self.inputs()))

    def running_margins(self, decimals: int) -> Column:
        """Return an array of the rounded cumulative sum of leaf values after each tree."""
        trees = list(self.trees.values())

        @arrow_udf("array<double>")
        def tree_margins(*columns: pa.Array) -> pa.Array:
            margins = np.cumsum(
                list(_predict_leaf_values(trees, columns)), axis=0
            ).T.round(decimals)
            row_offsets = np.arange(0, margins.size + 1, len(trees), dtype=np.int32)
            return pa.ListArray.from_arrays(row_offsets, margins.ravel())

        return tree_margins(*_ensure_nonempty_inputs(self.inputs()))


def with_decision(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add the prediction (``fraud_probability >= threshold``) and the threshold used."""
    return scored_df.withColumns(
        {
            "is_fraud_predicted": flag(col("fraud_probability") >= threshold),
            "threshold_used": lit(float(threshold)),
        }
    )


def build_tree(nodes: Sequence[dict], feature_names: Sequence[str]) -> Tree:
    """Convert stored nodes (``feature``, ``cut``, ``low``, ``high``, ``leaf``) to arrays."""
    feature_indices = {name: index for index, name in enumerate(feature_names)}
    is_split = np.array([node["leaf"] is None for node in nodes])
    children = np.array(
        [
            (node["high"], node["low"]) if is_split[i] else (i, i)
            for i, node in enumerate(nodes)
        ]
    )
    depth, level = 0, np.array([0])
    while is_split[level].any():
        depth = depth + 1
        level = np.unique(children[level])
        if depth >= len(nodes):
            raise ValueError("a path through the tree never reaches a leaf")
    return Tree(
        feature=np.array([feature_indices.get(node["feature"], 0) for node in nodes]),
        cut=np.array([node["cut"] for node in nodes], dtype=float),
        children=children.ravel(),
        leaf=np.array([node["leaf"] for node in nodes], dtype=float),
        depth=depth,
    )


def _predict_leaf_values(
    trees: Sequence[Tree], columns: Sequence[pa.Array]
) -> Iterator[np.ndarray]:
    """Yield each tree's leaf values for all rows, using a vectorized level-by-level traversal."""
    row_indices = np.arange(len(columns[0]))
    values = np.concatenate([column.to_numpy() for column in columns])
    for tree in trees:
        column_offsets = tree.feature * len(row_indices)
        node_indices = np.zeros_like(row_indices)
        for _ in range(tree.depth):
            is_low_branch = (
                values[column_offsets[node_indices] + row_indices]
                <= tree.cut[node_indices]
            )
            node_indices = tree.children[2 * node_indices + is_low_branch]
        yield tree.leaf[node_indices]


def _ensure_nonempty_inputs(inputs: Sequence[Column]) -> Sequence[Column]:
    # The UDF needs a column to determine the batch size, even if the model has no features.
    return inputs or [lit(0.0)]
