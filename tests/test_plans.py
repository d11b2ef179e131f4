"""Check the distributed primitives against naive implementations, on skewed data with a hot key."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_INPUT_CONF,
    arrow_table,
    assert_rows_equal,
    collect_sorted_rows,
    settings,
    written_rows,
)
from tidebook.plans import blocks, graphs, joins, ranking, scans, staging


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows have key 0, a tenth have a null key, and a third have a null value."""
    return spark.range(4000).selectExpr(
        "id",
        "id div 300 AS block",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id % 97 END AS key",
        "if(id % 3 = 0, NULL, pmod(hash(id), 50) - 20) AS value",
    )


def create_edges_df(spark, edges):
    return spark.createDataFrame(
        arrow_table("src bigint, dst bigint", ({"src": a, "dst": b} for a, b in edges))
    )


def compute_distances(start: int, adjacency: dict) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, set()).difference(distances):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_ranking_matches_naive_window(skewed):
    order_by = [F.desc_nulls_first("value"), "id"]
    window = Window.partitionBy("key")
    naive_df = skewed.select(
        "*",
        F.row_number().over(window.orderBy(*order_by)).alias("place"),
        F.count("*").over(window),
    )
    assert_rows_equal(
        ranking.rank_within_group(skewed, ["key"], order_by),
        collect_sorted_rows(naive_df),
    )
    for n in (3, 1500):
        expected_df = naive_df.filter(F.col("place") <= n).select(
            *skewed.columns, "place"
        )
        assert_rows_equal(
            ranking.top_n_per_group(skewed, ["key"], order_by, n),
            collect_sorted_rows(expected_df),
        )


def test_blockwise_windows_match_naive_window(skewed):
    df = skewed.filter("key IS NOT NULL")
    window = Window.partitionBy("key").orderBy("id")
    assert_rows_equal(
        blocks.with_next_value(df, ["key"], "block", "id", "next"),
        collect_sorted_rows(df.select("*", F.lead("id").over(window))),
    )
    sums_df = blocks.with_running_sums(df, ["key"], "block", "id", {"sum": "value"})
    assert_rows_equal(
        sums_df.select("id", "sum"),
        collect_sorted_rows(df.select("id", F.zeroifnull(F.sum("value").over(window)))),
    )
    previous_df = blocks.with_previous_value(
        df, ["key"], "block", "id", "value", "before"
    )
    naive_df = df.select(
        "id", F.last("value", ignorenulls=True).over(blocks.earlier(window))
    )
    assert_rows_equal(previous_df.select("id", "before"), collect_sorted_rows(naive_df))


def test_block_sizes_are_balanced_on_skewed_column(spark):
    skewed_df = spark.range(4000).selectExpr(
        "if(id < 3990, id, id * 1000000000000) AS seq"
    )
    sizes = collect_sorted_rows(
        blocks.with_block(
            skewed_df, "seq", blocks.compute_block_bounds(skewed_df, "seq")
        )
        .groupBy("block")
        .count()
    )
    assert len(sizes) == scans.choose_num_tasks(skewed_df)
    assert max(count for _, count in sizes) <= 1.5 * 4000 / len(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_splits_hot_key(spark, skewed, how):
    dimension_df = spark.range(120).selectExpr("id div 2 AS key", "id AS detail")
    joined_df = joins.lookup_join(skewed, dimension_df, ["key"], how)
    assert_rows_equal(
        joined_df, collect_sorted_rows(skewed.join(dimension_df, "key", how))
    )
    hot_rows_per_partition = Counter(
        collect_sorted_rows(joined_df.filter("key = 0").select(F.spark_partition_id()))
    )
    assert max(hot_rows_per_partition.values()) <= hot_rows_per_partition.total() / 2


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1400)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ] + [(5000, 5000), (5001, None)]
    adjacency = defaultdict(set)
    for a, b in edges:
        if b not in (a, None):
            adjacency[a].add(b)
            adjacency[b].add(a)
    components = defaultdict(set)
    for node, component in collect_sorted_rows(
        graphs.connected_components(create_edges_df(spark, edges))
    ):
        components[component].add(node)
    assert set(map(frozenset, components.values())) == {
        frozenset(compute_distances(node, adjacency)) for node in adjacency
    }


def chain_into_a_hub(rng: random.Random) -> list[tuple[int, int]]:
    edges = (
        [(n, n + 1) for n in range(37)]
        + [(37, n) for n in range(100, 400)]
        + [(20, 3), (5, 30), (7, 7)]
    )
    return edges + [
        (rng.randrange(350, 500), rng.randrange(350, 600)) for _ in range(260)
    ]


def tangle_with_a_tail(rng: random.Random) -> list[tuple[int, int]]:
    return [(rng.randrange(80), rng.randrange(200)) for _ in range(1200)] + [
        (0, -1),
        (-1, -2),
        (-2, -3),
        (-3, -4),
    ]


def deep_bushy_tree(rng: random.Random) -> list[tuple[int, int]]:
    """Build a 40-edge chain ending in a hub with 1,000 children and 3,000 more randomly attached descendants."""
    edges = [(n, n + 1) for n in range(40)] + [(40, n) for n in range(100, 1100)]
    return edges + [(rng.randrange(100, n), n) for n in range(1100, 4100)]


def ring_with_shortcuts(rng: random.Random) -> list[tuple[int, int]]:
    """Build a strongly connected graph of 1,500 nodes, which has no subtrees to collapse."""
    return [
        (n, dst)
        for n in range(1500)
        for dst in ((n + 1) % 1500, *rng.sample(range(1500), 15))
    ]


@pytest.mark.parametrize(
    "graph",
    [chain_into_a_hub, tangle_with_a_tail, deep_bushy_tree, ring_with_shortcuts],
)
def test_reachable_counts_by_level_match_bfs_from_every_node(spark, graph, monkeypatch):
    monkeypatch.setattr(graphs, "LOT_EDGES", 10_000)
    edges = graph(random.Random(2))
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
    counts = Counter(
        (node, level)
        for node in adjacency
        for level in compute_distances(node, adjacency).values()
        if level
    )
    with written_rows() as writes:
        assert_rows_equal(
            graphs.count_reachable_by_level(create_edges_df(spark, edges)),
            [(*key, count) for key, count in counts.items()],
        )
    if graph is deep_bushy_tree:
        assert (
            sum(map(len, writes)) < 3 * (len(edges) + len(counts)) < counts.total() / 5
        )
    if graph is ring_with_shortcuts:
        assert (
            counts.total() == 1500 * 1499 and sum(map(len, writes)) < counts.total() / 5
        )


def test_staging_scope_cleans_up_only_its_own_files(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(staging.materialize(spark.range(3)))
    with staging.staging_scope():
        scoped_file = get_first_input_file(staging.materialize(spark.range(3)))
        assert scoped_file.is_relative_to(
            urlparse(staging.get_checkpoint_dir(spark)).path
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
