"""An exact Jaccard self-join of documents on word shingles, using grouped prefix filtering.

Two documents are *linked* if the Jaccard similarity of their shingle sets is at least ``percent``.
With each set sorted rarest shingle first, linked sets must share one of their first few shingles,
the *prefix*. Documents with the same size and prefix form a *group*: pairs of groups are filtered
once, and only the remaining candidates are expanded to member pairs and verified on the full sets
(Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

A cluster of near duplicates has a quadratic number of links, but a linear number is enough to
connect it. Each shingle's groups are therefore first compared with a single *leader*. A final pass
verifies all candidates not already known to be connected, so the connected components are exact.

Documents are keyed by id. Rows with a null id are dropped, and duplicate ids resolve to the
greatest text. A text that is null or has no words has an empty shingle set and no links.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.corpus import unique_column_name
from tillwatch.llm.relational import (
    fingerprint,
    keeping_only_the_result,
    matched,
    label_components_by_min_id,
    stored,
)
from tillwatch.llm.shingles import build_shingle_sets
from tillwatch.operators.components import connected_components
from tillwatch.operators.ordered import top_n_per_group
from tillwatch.operators.skew import salted_join

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75

# Approximate tile size when comparing a shingle's groups. Once the average group has at most this
# many comparisons left, another round of leader comparisons would cost more than it saves.
GROUPS_PER_TILE = 64

# Columns the filter needs from each inverted index entry (one per group and prefix shingle).
# ``head`` is the group's minimum id, and ``remaining`` counts its shingles from this one onwards.
_INDEX_ENTRY_COLUMNS = ["head", "component", "size", "remaining"]


@keeping_only_the_result
def near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    groups_per_tile: int = GROUPS_PER_TILE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``.

    ``component_id`` is the minimum id in the document's connected component, which includes
    transitive links. ``groups_per_tile`` does not affect the result.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and percent must be from 1 to 100"
        )
    digest = when(col("shingles").isNotNull(), fingerprint("shingles"))
    documents = stored(
        build_shingle_sets(docs, words, percent).withColumn("digest", digest)
    )
    distinct_docs = top_n_per_group(
        documents.filter("digest IS NOT NULL"), ["digest"], ["doc_id"]
    )
    sets = stored(distinct_docs.withColumnRenamed("doc_id", "id"))

    components = label_components_by_min_id(
        _PrefixJoin(sets, percent, groups_per_tile).components()
    )
    digest_components = sets.join(components, "id", "left").select(
        "digest", coalesce("component_id", "id").alias("component_id")
    )
    sizes = documents.select("doc_id", col("size").alias("n_shingles"), "digest")
    doc_components = salted_join(
        sizes.filter("digest IS NOT NULL"), digest_components, ["digest"], "doc_id"
    )
    singletons = sizes.filter("digest IS NULL").withColumn(
        "component_id", col("doc_id")
    )
    return singletons.unionByName(doc_components).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Keep one row, with all its columns, for the minimum ``doc_id`` in each component."""
    row_col = unique_column_name(docs, "row")
    representatives = near_duplicate_groups(docs, words, percent).filter(
        "doc_id = component_id"
    )
    return (
        docs.join(representatives.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by(struct(docs["*"]), struct("text")).alias(row_col))
        .select(f"{row_col}.*")
    )


@dataclass(frozen=True)
class _Grouping:
    """Shingle sets and their groups. Once links are known, groups are split by ``component``."""

    members: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, members: DataFrame) -> "_Grouping":
        """Aggregate the members into one row per group and materialize the result."""
        first_values = (
            first(name).alias(name) for name in ("size", "shared", "prefix")
        )
        groups = members.groupBy("group", "component").agg(
            F.min("id").alias("head"), count("*").alias("members"), *first_values
        )
        return cls(members, stored(groups))

    def entries(self) -> DataFrame:
        """Return the inverted index entries: one row per group and prefix shingle."""
        exploded = self.groups.select(
            "*", posexplode("prefix").alias("position", "shingle")
        )
        remaining = col("shared") - col("position")
        return exploded.withColumn("remaining", remaining).select(
            "shingle", *_INDEX_ENTRY_COLUMNS
        )

    def pairs_with_themselves(self) -> DataFrame:
        """Return a self-pair for each group with more than one member."""
        return self.groups.filter("members > 1").select("head", "head")

    def expanded(self, pairs: DataFrame, endpoint_col: str) -> DataFrame:
        """Expand the group head in ``endpoint_col`` of each pair to every member of that group."""
        key = struct("group", "component").alias("key")
        heads = self.groups.filter("members > 1").select(
            key, col("head").alias(endpoint_col)
        )
        members = matched(self.members.select(key, "id"), heads, ["key"], "id").select(
            endpoint_col, "id"
        )
        pairs = stored(pairs)
        members = stored(members.filter(col("id") != col(endpoint_col)))
        member_pairs = matched(members, pairs, [endpoint_col], "id").withColumn(
            endpoint_col, col("id")
        )
        return pairs.unionByName(member_pairs.drop("id"))


class _PrefixJoin:
    """A prefix-filtered self-join over distinct ``sets``, each with an ``id`` and a ``size``."""

    def __init__(self, sets: DataFrame, percent: int, groups_per_tile: int):
        self.sets = sets
        self.percent = percent
        self.groups_per_tile = groups_per_tile

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``node``, the id of a set with at least one link."""
        prefixes = stored(self._prefixes())
        grouping = _Grouping.of(
            prefixes.withColumn("component", lit(None).cast("long"))
        )
        entries = grouping.entries()
        pairs = self._pairs_with_leaders(entries, entries).union(
            grouping.pairs_with_themselves()
        )
        links = self._verified(grouping.expanded(pairs.distinct(), "target"))

        # Pick new leaders from outside each shingle's main component while that saves enough work.
        comparisons = math.inf
        while True:
            components = connected_components(links)
            members = prefixes.join(
                components.withColumnRenamed("node", "id"), "id", "left"
            )
            grouping = _Grouping.of(
                members.withColumn("component", coalesce("component", "id"))
            )
            entries = stored(self._unsettled(grouping.entries()))
            is_outside_main = col("component") != col("main")
            prev_comparisons = comparisons
            comparisons_expr = F.sum(when(is_outside_main, col("n")))
            entry_count, comparisons = entries.agg(count("*"), comparisons_expr).first()
            if not comparisons:
                return components
            if (
                comparisons <= entry_count * self.groups_per_tile
                or comparisons > prev_comparisons / 2
            ):
                break
            pairs = self._pairs_with_leaders(
                entries, entries.filter(is_outside_main)
            ).distinct()
            links = links.union(self._verified(grouping.expanded(pairs, "target")))

        # Verify all remaining candidate pairs that could merge two components.
        pairs = self._all_pairs(entries, entries.filter(is_outside_main)).distinct()
        new_links = self._verified(
            grouping.expanded(grouping.expanded(pairs, "source"), "target")
        )
        return (
            components
            if new_links.isEmpty()
            else connected_components(links.union(new_links))
        )

    def _prefixes(self) -> DataFrame:
        """Compute each set's ``prefix`` and ``group``.

        Shingles unique to one set count towards its size but are excluded from the prefix.
        """
        postings = self.sets.select("id", "size", explode("shingles").alias("shingle"))
        frequencies = stored(postings.groupBy("shingle").count().filter("count > 1"))
        min_overlap = expr(f"({self.percent} * size + 99) DIV 100")
        prefix_length = (size("ordered") - min_overlap + 1).cast("int")
        return (
            matched(postings, frequencies, ["shingle"], "id")
            .repartition("id")
            .groupBy("id", "size")
            .agg(sort_array(collect_list(struct("count", "shingle"))).alias("ordered"))
            .filter(prefix_length > 0)
            .withColumn("prefix", F.slice("ordered.shingle", 1, prefix_length))
            .select("id", "size", size("ordered").alias("shared"), "prefix")
            .withColumn("group", fingerprint("size", "prefix"))
        )

    def _unsettled(self, entries: DataFrame) -> DataFrame:
        """Return entries of shingles whose ``n`` groups are not all in the ``main`` component."""
        best_case_bounds = F.min("size").alias("size"), F.max("remaining").alias(
            "remaining"
        )
        shingle_stats = (
            entries.groupBy("shingle", "component")
            .agg(count("*").alias("n"), *best_case_bounds)
            .groupBy("shingle")
            .agg(
                F.max(struct("n", "component"))["component"].alias("main"),
                F.sum("n").alias("n"),
                count("*").alias("components"),
                struct(*best_case_bounds).alias("other"),
            )
            .filter("components > 1")
        )
        unresolved = matched(entries, shingle_stats, ["shingle"], "head").filter(
            self._may_link()
        )
        return unresolved.drop("other", "components")

    def _pairs_with_leaders(self, entries: DataFrame, eligible: DataFrame) -> DataFrame:
        """Pair each shingle's groups with its leader: the eligible group where it ranks earliest."""
        remaining_ratio = (col("remaining") / col("size")).alias("earliness")
        leader = F.max(struct(remaining_ratio, *_INDEX_ENTRY_COLUMNS)).alias("other")
        leaders = eligible.groupBy("shingle").agg(leader)
        return self._filtered(matched(entries, leaders, ["shingle"], "head"))

    def _all_pairs(self, entries: DataFrame, probe_entries: DataFrame) -> DataFrame:
        """Pair each probe entry with all groups that share its shingle, joining tile by tile."""
        tile_count = ceil(col("n") / self.groups_per_tile)
        replicated_probes = probe_entries.select(
            "shingle",
            struct(*_INDEX_ENTRY_COLUMNS).alias("other"),
            explode(sequence(lit(0), tile_count - 1)).alias("tile"),
        )
        tiled = entries.withColumn("tile", pmod(xxhash64("head"), tile_count))
        pairs = self._filtered(tiled.join(replicated_probes, ["shingle", "tile"]))
        endpoint_cols = pairs.columns
        return pairs.select(least(*endpoint_cols), greatest(*endpoint_cols)).toDF(
            *endpoint_cols
        )

    def _filtered(self, entry_pairs: DataFrame) -> DataFrame:
        is_unconnected = coalesce(col("component") != col("other.component"), lit(True))
        candidates = entry_pairs.filter(is_unconnected & self._may_link())
        return candidates.select(
            col("other.head").alias("source"), col("head").alias("target")
        )

    def _may_link(self) -> Column:
        """Build the positional filter for an entry and ``other``.

        It is true if they could reach the threshold, assuming this is their first common shingle.
        """
        max_overlap = least("remaining", "other.remaining")
        return self._is_enough(max_overlap, col("size") + col("other.size"))

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            total_size.cast("long") - overlap
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        sources = self.sets.select(
            col("id").alias("source"), col("shingles").alias("left")
        )
        targets = self.sets.select(
            col("id").alias("target"), col("shingles").alias("right")
        )
        overlap = size(array_intersect("left", "right"))
        return stored(
            matched(pairs.filter("source != target"), sources, ["source"], "target")
            .join(targets, "target")
            .filter(self._is_enough(overlap, size("left") + size("right")))
            .select("source", "target")
        )
