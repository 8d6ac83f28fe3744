"""Model registry: look up published models and publish new versions."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, posexplode, unix_micros

from tillwatch import layouts
from tillwatch.models.trees import ModelVersion, TreeModel, build_tree
from tillwatch.sources.inputs import create_literal_df, read_input
from tillwatch.sources.tables import Table

# A model's trees are serialized to every executor. This caps them at about 80 MB.
MAX_MODEL_NODES = 2_000_000


class NoUsableModelError(LookupError):
    """Raised when no published model can be used for scoring."""


class ModelCatalog:
    """Read access to models stored in a versions table and a trees table."""

    def __init__(self, versions: DataFrame, trees: DataFrame):
        self._versions = versions
        self._trees = trees

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, registry_dir: str | None = None
    ) -> Self:
        """Open the catalog from ``registry_dir`` if given, otherwise from the input tables."""
        if registry_dir:
            return ModelRegistry(spark, registry_dir).catalog()
        return cls(
            *(
                read_input(spark, data_dir, table)
                for table in ("model_versions", "model_trees")
            )
        )

    @cached_property
    def versions(self) -> list[ModelVersion]:
        """All versions in publication order. Their count does not grow with transaction volume."""
        rows = self._versions.withColumn(
            "published_at", unix_micros("published_at")
        ).collect()
        return [
            ModelVersion(
                row.model_id,
                row.model_kind,
                row.optimal_threshold,
                (*row.feature_names,),
            )
            for row in sorted(rows, key=lambda row: (row.published_at, row.model_id))
        ]

    def usable_versions(self) -> list[ModelVersion]:
        """Return the versions whose features are all available at scoring time."""
        return [
            version
            for version in self.versions
            if not version.features_beyond_scoring()
        ]

    def current_version(self) -> ModelVersion:
        """Return the most recently published usable version."""
        if usable := self.usable_versions():
            return usable[-1]
        raise NoUsableModelError("no published model uses only the scoring inputs")

    def current(self) -> TreeModel:
        """Load the model used for live scoring."""
        return self.load(self.current_version())

    def latest_of_each_kind(self) -> list[TreeModel]:
        """Load the latest usable model of each kind, including the current model."""
        ordered_versions = [*self.usable_versions(), self.current_version()]
        return list(
            map(
                self.load,
                {version.kind: version for version in ordered_versions}.values(),
            )
        )

    def by_id(self, model_id: int) -> TreeModel:
        """Load the model with the given id."""
        if matches := [
            version for version in self.versions if version.model_id == model_id
        ]:
            return self.load(matches[0])
        raise NoUsableModelError(f"model {model_id} has not been published")

    def load(self, version: ModelVersion) -> TreeModel:
        """Load the trees for the given version."""
        return load_trees(
            version, self._trees.filter(col("model_id") == version.model_id)
        )


class ModelRegistry:
    """A directory of published models, using the same two tables as the input models.

    Trees are written before the version row. A failure between the two writes leaves orphaned
    trees under an id that is never reused.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = Table(spark, f"{path}/model_versions")
        self._trees = Table(spark, f"{path}/model_trees")

    def adopt(self, versions: DataFrame, trees: DataFrame) -> None:
        """Import models with their ids and timestamps, skipping ids up to the last one assigned."""
        model_ids = sorted(
            row.model_id for row in versions.select("model_id").collect()
        )
        idempotency_token = f"adopted {model_ids}"
        if model_ids and not self._versions.has(idempotency_token):
            new_trees_df = trees.filter(col("model_id") > self._last_id())
            self._trees.append(
                new_trees_df,
                idempotency_token,
                {"last_id": max(self._last_id(), *model_ids)},
            )
            imported_df = self._trees.read_write(idempotency_token)
            self._versions.append(
                versions.join(imported_df, "model_id", "left_semi"), idempotency_token
            )

    def publish(
        self,
        trees: DataFrame,
        kind: str,
        feature_names: Sequence[str],
        threshold: float,
        lineage: Mapping[str, Any],
    ) -> int:
        """Publish ``trees`` (``tree_no``, ``nodes``) as a new version and return its id."""
        model_id = self._last_id() + 1
        trees = trees.withColumn("model_id", lit(model_id).cast("bigint"))
        trees = trees.select(*layouts.MODEL_TREE_SCHEMA)
        layouts.validate_schema(trees, layouts.MODEL_TREE_SCHEMA, "model trees")
        self._trees.append(trees, properties={"last_id": model_id})
        version = (model_id, kind, None, threshold, list(feature_names))
        self._versions.append(
            create_literal_df(
                self._spark, [version], layouts.MODEL_VERSION_SCHEMA
            ).withColumn("published_at", current_timestamp()),
            properties={str(model_id): dict(lineage)},
        )
        return model_id

    def lineage(self, model_id: int) -> dict[str, Any]:
        """Return the inputs, parameters and metrics recorded for a version."""
        return self._versions.current().properties[str(model_id)]

    def catalog(self) -> ModelCatalog:
        """Return a catalog of all versions published so far."""
        if not self._versions.exists():
            raise NoUsableModelError("no model has been published")
        return ModelCatalog(self._versions.read(), self._trees.read())

    def _last_id(self) -> int:
        return self._trees.current().properties.get("last_id", 0)


def load_trees(version: ModelVersion, trees: DataFrame) -> TreeModel:
    """Build a model from ``trees`` (``tree_no``, ``nodes``), enforcing ``MAX_MODEL_NODES``."""
    nodes_df = trees.select("tree_no", posexplode("nodes").alias("place", "node"))
    node_table = nodes_df.limit(MAX_MODEL_NODES + 1).toArrow()
    if len(node_table) > MAX_MODEL_NODES:
        raise ValueError(
            f"model {version.model_id} has more than {MAX_MODEL_NODES} tree nodes"
        )
    if not len(node_table):
        raise NoUsableModelError(f"model {version.model_id} has no trees")
    nodes_by_tree: dict[int, list[dict]] = {}
    for row in node_table.sort_by(
        [("tree_no", "ascending"), ("place", "ascending")]
    ).to_pylist():
        nodes_by_tree.setdefault(row["tree_no"], []).append(row["node"])
    feature_names = version.feature_names
    return TreeModel(
        version,
        {
            tree_no: build_tree(nodes, feature_names)
            for tree_no, nodes in nodes_by_tree.items()
        },
    )
