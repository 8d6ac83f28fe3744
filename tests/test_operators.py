"""Tests that operators which partition large groups match simple whole-group calculations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.comparison import assert_same_rows, collect_by_key, values
from tillwatch.operators import evaluation, ordered
from tillwatch.operators.components import EDGES_PER_TASK_SETTING, connected_components
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys, salted_join
from tillwatch.sources.inputs import create_literal_df

SCORED_SCHEMA = {"model": "string", "fraud_probability": "double", "is_fraud": "int"}


@pytest.fixture(autouse=True)
def many_small_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_skewed_groups(spark, num_rows):
    rng = random.Random(num_rows)
    keys = ("hot",) * 6 + ("a", "z", None)
    rows = [
        (rng.choice(keys), position, rng.choice((None, -3, 1, 7)))
        for position in range(num_rows)
    ]
    return create_literal_df(
        spark, rows, {"key": "string", "place": "int", "value": "bigint"}
    )


@pytest.mark.parametrize(
    ("keys", "combine"), [(["key"], F.sum), (["key"], F.max), ([], F.sum)]
)
def test_partitioned_running_aggregates_match_plain_window(spark, keys, combine):
    args = (
        make_skewed_groups(spark, 200),
        keys,
        [desc("place")],
        {"so_far": "value"},
        combine,
    )
    assert_same_rows(ordered.with_running(*args), ordered.with_running(*args, False))


@pytest.mark.parametrize("size", [12, 40, 200])
def test_partitioned_lag_and_lead_match_plain_window_even_with_tiny_partitions(
    spark, size
):
    offsets = {"far_back": -3, "back": -1, "own": 0, "ahead": 2}
    args = (make_skewed_groups(spark, size), ["key"], ["place"], "place", offsets)
    assert_same_rows(
        ordered.with_neighbours(*args), ordered.with_neighbours(*args, sliced=False)
    )


def test_large_group_is_split_across_partitions(spark):
    df = spark.range(8_000).withColumn("key", lit("hot"))
    ranked_df = ordered.with_running(df, ["key"], ["id"], {"rank": lit(1)})
    partition_by_rank = values(
        ranked_df.withColumn("task", spark_partition_id()), "rank", "task"
    )
    assert sorted(partition_by_rank) == list(range(1, 8_001))
    assert max(Counter(partition_by_rank.values()).values()) < 1_500


def test_hot_key_must_meet_both_row_count_and_share_thresholds(spark, configure):
    row_id = col("id")
    key = when(row_id < 30_000, "fleet").when(
        row_id < 33_000, "large, but a small share"
    )
    df = spark.range(100_000).select(
        key.otherwise(row_id.cast("string")).alias("customer")
    )
    assert find_hot_keys(df, "customer") == {}
    configure({HOT_KEY_ROWS_SETTING: 1_000})
    assert find_hot_keys(df, "customer") == {"fleet": pytest.approx(0.3, abs=0.02)}


def test_salted_join_matches_plain_join_and_balances_partitions(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    keys = (
        [0.0] * 1500
        + [-0.0] * 500
        + [None] * 1500
        + [-7.0] * 1500
        + [*map(float, range(1000))]
    )
    skewed_df = create_literal_df(
        spark, enumerate(keys), {"id": "int", "key": "double"}
    )
    lookup_df = spark.range(900).select(
        col("id").cast("double").alias("key"), lit("x").alias("x")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id")
    assert_same_rows(
        joined_df.drop("key"), skewed_df.join(lookup_df, "key", "left").drop("key")
    )
    partition_by_id = values(
        joined_df.withColumn("task", spark_partition_id()), "id", "task"
    )
    assert max(Counter(partition_by_id.values()).values()) < 1500


def brute_force_components(edges):
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return components


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, configure, edges_per_task
):
    configure({EDGES_PER_TASK_SETTING: edges_per_task})
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (-1, -1), (5, 4), (5, 4)]
    components_df = connected_components(
        create_literal_df(spark, edges, {"source": "int", "target": "int"})
    )
    actual = {}
    for node, component in values(components_df, "node", "component").items():
        actual.setdefault(component, set()).add(node)
    assert sorted(actual.values(), key=min) == sorted(
        brute_force_components(edges), key=min
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_roc_auc_and_pr_auc_match_brute_force(spark):
    rng = random.Random(8)
    rows = [
        (round(rng.random() ** (2 - label), 1), label) for label in [0] * 150 + [1] * 50
    ]
    positives, negatives = (
        [score for score, label in rows if label == target] for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    pr_curve = []
    for threshold in sorted({score for score, _ in rows}, reverse=True):
        flagged_labels = [label for score, label in rows if score >= threshold]
        pr_curve.append(
            (
                sum(flagged_labels) / len(positives),
                sum(flagged_labels) / len(flagged_labels),
            )
        )
    segment_starts = [(0, pr_curve[0][1]), *pr_curve]
    pr_auc = sum(
        (r1 - r0) * (p0 + p1) / 2
        for (r0, p0), (r1, p1) in zip(segment_starts, pr_curve)
    )

    scored_df = create_literal_df(
        spark, [("m", *row) for row in rows] + [("one class", 0.3, 0)], SCORED_SCHEMA
    )
    metrics_df = evaluation.decision_metrics(
        scored_df, ["model"], ["auc_roc", "pr_area", "precision"]
    )
    actual = {
        key: row["metric_value"]
        for key, row in collect_by_key(metrics_df, "model", "metric").items()
    }
    assert actual["m", "auc_roc"] == pytest.approx(
        u_statistic / (len(positives) * len(negatives))
    )
    assert actual["m", "pr_area"] == pytest.approx(pr_auc)
    assert actual["one class", "auc_roc"] is actual["one class", "pr_area"] is None
    assert actual["one class", "precision"] == 0


def test_threshold_selection_prioritises_metric_floors_over_f1(spark):
    counts = {
        # Above 0.3 the F1 is higher, but the recall is only 0.75.
        ("floors first", 0.9, 1): 15,
        ("floors first", 0.3, 1): 5,
        ("floors first", 0.3, 0): 10,
        ("floors first", 0.2, 0): 50,
        ("no floor met", 0.6, 1): 1,
        ("no floor met", 0.1, 1): 3,
        ("no floor met", 0.4, 0): 9,
    }
    scored_df = create_literal_df(spark, Counter(counts).elements(), SCORED_SCHEMA)
    best_df = evaluation.best_threshold(
        evaluation.threshold_report(scored_df, ["model"]), ["model"]
    )
    assert set(collect_by_key(best_df, "model", "threshold", "meets_floors")) == {
        ("floors first", 0.25, 1),
        ("no floor met", 0.45, 0),
    }
