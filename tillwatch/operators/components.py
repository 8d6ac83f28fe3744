"""Distributed connected components for graphs of any size and topology.

Each iteration splits the edges into partitions of bounded size, contracts the local components in
each, and keeps only the edges between them. Nodes are ranked by a reseeded hash in every iteration,
which shrinks any graph by a constant factor on average, so the iteration count is logarithmic
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tillwatch.operators.skew import salted_join
from tillwatch.sources.scratch import materialize
from tillwatch.workers import register_pickle_by_value

# Spark config key for the approximate number of edges each task holds in memory.
EDGES_PER_TASK_SETTING = "spark.tillwatch.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 500_000

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by a member node.

    ``edges`` must have non-null ``source`` and ``target`` columns, both integers or both strings.
    """
    edges_per_task = edges.sparkSession.conf.get(
        EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK)
    )
    edges = materialize(edges.select("source", "target"))
    edge_count = edges.count()
    label_history: list[DataFrame] = []
    while edge_count or not label_history:
        num_partitions = max(1, math.ceil(edge_count / int(edges_per_task)))
        local_components_df = materialize(
            _merge_locally(edges, num_partitions, seed=len(label_history))
        )
        label_history.append(
            local_components_df.filter("is_chosen").select("node", "component")
        )
        cross_edges_df = local_components_df.filter(
            col("piece") != col("component")
        ).select("piece", "component")
        edges = cross_edges_df.toDF("source", "target").distinct()
        edge_count = edges.count() if num_partitions > 1 else 0

    labels_df = label_history.pop()
    for previous_labels_df in reversed(label_history):
        mapping_df = labels_df.toDF("component", "merged_into")
        relabelled_df = salted_join(
            previous_labels_df, mapping_df, ["component"], "node"
        ).select("node", coalesce("merged_into", "component").alias("component"))
        labels_df = materialize(relabelled_df)
    return labels_df


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of ``node_col`` to ``df``, which must be distinct and materialized.

    An isolated node is its own component.
    """
    labels_df = connected_components(edges).withColumnRenamed("node", node_col)
    labelled_df = salted_join(df, labels_df, [node_col], struct(*df.columns))
    return labelled_df.withColumn("component", coalesce("component", node_col))


def find_component_roots(
    node_count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Map each zero-based node index to the lowest index in its component, within one task."""
    roots = np.arange(node_count)
    while ((source_roots := roots[sources]) != (target_roots := roots[targets])).any():
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _merge_locally(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return one row per node and partition containing it, with its local component as ``piece``.

    Exactly one row per node has ``is_chosen`` set; its ``piece`` becomes the node's ``component``.
    """
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("node"))
        for name in ("source", "target")
    ]
    high = greatest(*endpoints)
    low = least(*endpoints)
    ranked_df = edges.select(high["node"], low["node"], high["rank"], low["rank"]).toDF(
        "high", "low", "high_rank", "low_rank"
    )
    node_type = dict(edges.dtypes)["source"]
    # Range partitioning co-locates a typical node's edges but splits those of high-degree nodes.
    if num_partitions > 1:
        ranked_df = ranked_df.repartitionByRange(
            num_partitions, "high_rank", "low_rank"
        )
    else:
        ranked_df = ranked_df.coalesce(1)
    local_components_df = ranked_df.mapInArrow(
        _find_local_components, f"node {node_type}, piece {node_type}"
    )
    node_window = Window.partitionBy("node").orderBy("piece")
    is_chosen = row_number().over(node_window) == 1
    return local_components_df.withColumns(
        {"component": first("piece").over(node_window), "is_chosen": is_chosen}
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each connected component within a partition with its lowest-ranked node."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.concat_batches(edge_batches)
    endpoints = pa.concat_arrays([edges["high"], edges["low"]]).dictionary_encode()
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), dtype=np.int64)
    ranks[node_indices] = np.concatenate([edges["high_rank"], edges["low_rank"]])
    rank_order = np.argsort(ranks)
    high, low = np.argsort(rank_order)[node_indices].reshape(2, -1)
    roots = find_component_roots(len(nodes), high, low)
    yield pa.record_batch(
        [nodes.take(rank_order), nodes.take(rank_order[roots])], ["node", "piece"]
    )
