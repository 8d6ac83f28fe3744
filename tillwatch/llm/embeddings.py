"""Find near-duplicate embeddings with Euclidean p-stable LSH and exact cosine verification.

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table projects
the vectors onto random Gaussian directions and quantizes the projections into bins; vectors in the
same bins share a bucket (Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme
based on p-stable distributions", 2004). Only vectors with the same label and bucket are compared.

Identical vectors are deduplicated before comparison. Large buckets are split into blocks, and each
pair of blocks is a *tile* computed with one matrix product. Tiles emit link counts and one edge per
vector rather than all pairs, and a pair is counted only in the first table where it collides.

Dense clusters of near duplicates need no pairwise comparisons. Vectors within half the distance
threshold of the centroid form a *clique*: by the triangle inequality, every pair of them is linked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.arrays import make_list_array, mix64, sizes_to_offsets, segment_sums
from tillwatch.llm.relational import (
    fingerprint,
    keeping_only_the_result,
    map_group_batches,
    matched,
    label_components_by_min_id,
    stored,
)
from tillwatch.operators.components import connected_components, find_component_roots
from tillwatch.operators.ordered import top_n_per_group
from tillwatch.operators.skew import salted_join

MIN_COSINE = 0.98
BLOCK_ROWS = 512

# Clique detection takes several passes, so it only pays off for buckets with more blocks than this.
_HOT_BUCKET_BLOCKS = 4

_BUCKET_COLUMNS = ["label", "table", "key"]


@dataclass(frozen=True)
class LshSettings:
    """Parameters of the LSH tables.

    ``recall`` is the probability of finding a pair exactly at the threshold, and determines the
    number of tables. ``width`` is the bin width as a multiple of the distance threshold. Each
    additional projection reduces the collision probability of unrelated vectors about fourfold.
    """

    projections: int = 10
    width: float = 5.0
    recall: float = 0.99
    seed: int = 0

    @property
    def tables(self) -> int:
        """The minimum number of tables needed to reach the target recall."""
        boundary_term = (
            math.sqrt(2 / math.pi) / self.width * -math.expm1(-(self.width**2) / 2)
        )
        collision_prob = math.erf(self.width / math.sqrt(2)) - boundary_term
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(collision_prob**self.projections))
        )


@keeping_only_the_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: LshSettings = LshSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``min_cosine``.

    Returns each ``vec_id`` with its ``n_links``, the minimum id in its connected component as
    ``component_id``, and a ``kept`` flag that is true for that minimum id. Similarity is computed
    in double precision, and there are no false positives.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if it contains
    a null or non-finite value. Vectors of different dimensions are never linked. Rows with a null
    id are dropped, duplicate ids resolve to the row with the greatest label and ``embedding``, and
    other columns are ignored. ``block_rows`` bounds memory use per task.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    rows = stored(_with_digests(embeddings))
    valid_rows = rows.filter("digest IS NOT NULL")
    digest_links = _links_by_digest(valid_rows, min_cosine, settings, block_rows)
    valid_results = salted_join(
        valid_rows.select("vec_id", "digest"), digest_links, ["digest"], "vec_id"
    )
    return (
        rows.filter("digest IS NULL")
        .selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
        .unionByName(valid_results.drop("digest"))
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _links_by_digest(
    valid_rows: DataFrame, min_cosine: float, settings: LshSettings, block_rows: int
) -> DataFrame:
    """Compute the ``n_links`` and ``component_id`` shared by all rows with the same digest."""
    max_distance = math.sqrt(2 - 2 * min_cosine)

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return _compute_bucket_keys(vectors, settings.width * max_distance, settings)

    first_values = (first(name).alias(name) for name in ("label", "embedding"))
    vectors = stored(
        valid_rows.groupBy("digest")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"), *first_values)
        .withColumn("keys", arrow_udf(hash_vectors, "array<long>")("embedding"))
        .withColumns({"clique": col("id"), "clique_rows": col("copies")})
    )
    buckets = stored(_find_candidate_buckets(vectors))
    if not (hot_buckets := buckets.filter(_is_hot_bucket(block_rows))).isEmpty():
        vectors = stored(_with_cliques(vectors, hot_buckets, max_distance))
        buckets = stored(_find_candidate_buckets(vectors))
    tile_links = stored(
        map_group_batches(
            _tiles(vectors, buckets, block_rows),
            [*_BUCKET_COLUMNS, "low", "high"],
            partial(_find_links_in_tiles, min_cosine=min_cosine),
            "id long, links long, root long",
        )
    )
    edges = tile_links.select("id", "root").union(vectors.select("id", "clique"))
    edges = edges.filter("id != root").toDF("source", "target").distinct()
    return (
        vectors.join(
            tile_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(label_components_by_min_id(connected_components(edges)), "id", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + clique_rows - 1 AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a ``digest`` of the label and vector, null if either is invalid."""
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    return (
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
        .withColumn("digest", when(is_valid, fingerprint("label", "embedding")))
    )


def _normalise_vectors(vectors: pa.Array) -> pa.Array:
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    offsets = sizes_to_offsets(lengths)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1]).repeat(lengths)
    return make_list_array(
        values / np.sqrt(segment_sums(values**2, offsets)).repeat(lengths), offsets
    )


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _compute_bucket_keys(
    vectors: pa.Array, width: float, settings: LshSettings
) -> pa.Array:
    """Return each vector's bucket key per table, using separate projections per vector length."""
    shape = settings.tables, settings.projections
    lengths = vectors.value_lengths().to_numpy()
    keys = np.zeros((len(vectors), settings.tables), np.uint64)
    for length in np.unique(lengths):
        rng = np.random.default_rng([settings.seed, length])
        directions = rng.normal(size=(length, *shape))
        shifts = rng.uniform(size=shape)
        multipliers = rng.integers(2**64, size=shape, dtype=np.uint64)
        unit_vectors = _to_matrix(_normalise_vectors(vectors.filter(lengths == length)))
        bins = np.floor(
            np.tensordot(unit_vectors, directions, 1) / width + shifts
        ).astype(np.int64)
        keys[lengths == length] = ((2 * bins + 1).view(np.uint64) * multipliers).sum(
            axis=2
        )
    return make_list_array(
        mix64(keys).view(np.int64).ravel(),
        np.arange(len(vectors) + 1) * settings.tables,
    )


def _explode_buckets(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        "id", "clique", "label", posexplode("keys").alias("table", "key")
    )


def _is_hot_bucket(block_rows: int) -> Column:
    return col("n") > _HOT_BUCKET_BLOCKS * block_rows


def _find_candidate_buckets(vectors: DataFrame) -> DataFrame:
    """Return buckets that may contain new links, with their size ``n`` and largest clique ``core``.

    Bucket statistics are computed from ids alone. Buckets with a single clique, or with the same
    members as a bucket in an earlier table, cannot add links, so no vectors are shuffled for them.
    """
    bucket_stats = (
        _explode_buckets(vectors)
        .groupBy(*_BUCKET_COLUMNS, "clique")
        .agg(count("*").alias("rows"), bit_xor(xxhash64("id")).alias("members"))
        .groupBy(*_BUCKET_COLUMNS)
        .agg(
            F.sum("rows").alias("n"),
            bit_xor("members").alias("members"),
            F.max(struct("rows", "clique")).alias("core"),
        )
    )
    return top_n_per_group(
        bucket_stats.filter("n > core.rows"), ["n", "members", "core"], ["table"]
    )


def _with_cliques(
    vectors: DataFrame, hot_buckets: DataFrame, max_distance: float
) -> DataFrame:
    """Label each dense cluster's clique with its minimum id and row count, including duplicates."""
    assignments = stored(
        matched(_explode_buckets(vectors), hot_buckets, _BUCKET_COLUMNS, "id").select(
            *_BUCKET_COLUMNS, "id"
        )
    )
    # Buckets from different tables belong to the same cluster if they have the same minimum id.
    cluster_ids = assignments.groupBy(*_BUCKET_COLUMNS).agg(F.min("id").alias("crowd"))
    unit_vector = arrow_udf(_normalise_vectors, "array<double>")("embedding")
    members = stored(
        matched(assignments, cluster_ids, _BUCKET_COLUMNS, "id")
        .groupBy("id")
        .agg(F.min("crowd").alias("crowd"))
        .join(vectors, "id")
        .select("id", "crowd", "copies", unit_vector.alias("unit"))
    )
    centroids = (
        members.select("crowd", posexplode("unit").alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(avg("value").alias("mean"))
        .groupBy("crowd")
        .agg(sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"))
    )
    squared_diffs = zip_with("unit", "centre", lambda value, mean: (value - mean) ** 2)
    centroid_distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    clique_members = matched(members, centroids, ["crowd"], "id").filter(
        centroid_distance < 0.4999 * max_distance
    )
    clique_members = stored(clique_members.select("id", "crowd", "copies"))
    cliques = clique_members.groupBy("crowd").agg(
        F.min("id").alias("least"), F.sum("copies").alias("rows")
    )
    clique_labels = matched(clique_members, cliques, ["crowd"], "id").select(
        "id", "least", "rows"
    )
    return vectors.join(clique_labels, "id", "left").withColumns(
        {"clique": coalesce("least", "id"), "clique_rows": coalesce("rows", "copies")}
    )


def _tiles(vectors: DataFrame, buckets: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every tile it belongs to.

    A hot bucket's core clique is assigned to its last blocks, which are not paired with each other.
    """
    core_rows = when(_is_hot_bucket(block_rows), col("core.rows")).otherwise(0)
    in_core = (core_rows > 0) & (col("clique") == col("core.clique"))
    non_core_blocks, core_blocks = (
        ceil(rows / block_rows) for rows in (col("n") - core_rows, core_rows)
    )
    id_hash = xxhash64("id")
    block = when(in_core, non_core_blocks + pmod(id_hash, core_blocks)).otherwise(
        pmod(id_hash, non_core_blocks)
    )
    partner_count = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    return (
        matched(_explode_buckets(vectors), buckets, _BUCKET_COLUMNS, "id")
        .drop("label", "clique")
        .join(vectors, "id")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), partner_count - 1)))
        .select(
            *_BUCKET_COLUMNS,
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            *("block", "id", "copies", "embedding"),
            concat(array("clique"), F.slice("keys", 1, col("table"))).alias("met_in"),
        )
    )


def _find_links_in_tiles(
    rows: pa.RecordBatch, tile_offsets: np.ndarray, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and local component root of each vector with new links in a tile."""
    ids, copies, block, low, high = (
        rows[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
    )
    link_counts = np.zeros(len(rows), np.int64)
    roots = ids.copy()
    unit_vectors = _normalise_vectors(rows["embedding"])
    for tile in (slice(*bounds) for bounds in pairwise(tile_offsets)):
        tile_vectors = _to_matrix(unit_vectors[tile])
        left, right = (
            np.flatnonzero(block[tile] == side[tile]) for side in (low, high)
        )
        is_similar = tile_vectors[left] @ tile_vectors[right].T >= min_cosine
        is_diagonal = low[tile.start] == high[tile.start]
        left_rows, right_rows = np.nonzero(
            np.triu(is_similar, 1) if is_diagonal else is_similar
        )
        left, right = left[left_rows], right[right_rows]
        for keys in _to_matrix(rows["met_in"][tile]).T:
            is_new = keys[left] != keys[right]
            left, right = left[is_new], right[is_new]
        np.add.at(link_counts[tile], left, copies[tile][right])
        np.add.at(link_counts[tile], right, copies[tile][left])
        roots[tile] = ids[tile][find_component_roots(len(tile_vectors), left, right)]
    yield pa.record_batch([ids, link_counts, roots], ["id", "links", "root"]).filter(
        link_counts > 0
    )
