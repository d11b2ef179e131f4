"""Build a vector similarity graph with NN-descent (Dong, Charikar and Li, 2011), implemented as a sequence of joins.

Each node keeps a list of its nearest neighbours found so far. A neighbour's neighbour is likely to be a neighbour, so
each round compares all pairs within each neighbourhood and merges the better candidates into the lists. The lists are
initialized from the leaves of random projection trees. A pair whose similarity meets the threshold is a link. When a
list fills up with links, its capacity is doubled until there is free space, so links are never dropped.

In a large cluster the lists would grow quadratically, so links between two dense (high-degree) nodes are not stored.
Instead, both nodes get a tie: a placeholder edge to the smallest node id reachable through such links. This preserves
connectivity, and the omitted links are counted exactly at the end (`tidebook.llm.balls`).

The search is approximate, so recall is audited by comparing a sample of probe nodes with all others. More trees are
built while recall is below the target. If the target is not met within the round limit, the search falls back to
brute force.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.arrays import (
    find_component_roots,
    find_run_offsets,
    iter_slices,
    l2_normalize,
    align_batches_by_key,
)
from tidebook.llm.balls import count_links
from tidebook.llm.frames import (
    Batches,
    Columns,
    bounded_sample,
    map_batches,
    map_columns,
)
from tidebook.plans.graphs import connected_components
from tidebook.plans.joins import lookup_join
from tidebook.plans.ranking import top_n_per_group
from tidebook.plans.scans import get_shuffle_partitions
from tidebook.plans.staging import materialize, materialize_with_cleanup

log = logging.getLogger(__name__)

EDGE_SCHEMA = "node long, neighbour long, cosine double"
DEGREE_SCHEMA = "node long, degree long"

# Cosine value that marks an edge as a tie rather than a link. It is outside the valid cosine range.
TIE_SENTINEL = 2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    `neighbours` is the initial capacity of a neighbour list, and nodes with at least `dense_links` links are connected
    by ties. Each forest has `trees` trees with up to `leaf_size` nodes per leaf. Neighbourhoods larger than
    `tile_size` are compared in tiles.

    The recall audit samples `probes` nodes by hash and grows the sample, up to `max_probes`, until `linked_probes` of
    them have a link. It passes if recall is at least `min_recall`. The search stops once the audit passes and either a
    round adds no links or `max_rounds` is reached. If the audit still fails at that limit, a brute-force comparison
    completes the graph.
    """

    threshold: float = 0.98
    neighbours: int = 8
    dense_links: int = 64
    trees: int = 8
    leaf_size: int = 128
    tile_size: int = 512
    probes: int = 1000
    max_probes: int = 16_000
    linked_probes: int = 100
    min_recall: float = 0.99
    max_rounds: int = 12


@dataclass(frozen=True)
class RecallAudit:
    """Recall estimated by comparing a sample of probe nodes with all other nodes.

    `recall` is the fraction of a probe's true degree found in the graph, averaged over the `linked_probes` probes that
    have a link, or None if there are none. `descent_recall` is the recall before any brute-force fallback.
    """

    linked_probes: int
    recall: float | None
    descent_recall: float | None


@dataclass(frozen=True)
class SimilarityGraph:
    """Result of the similarity search.

    `linked` has one row (node, component, degree) per node with a link, where the degree is the total weight of the
    nodes it links to. `links` contains the stored links (node, neighbour, cosine) in both directions.
    """

    linked: DataFrame
    links: DataFrame
    audit: RecallAudit


def build_similarity_graph(
    nodes: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> SimilarityGraph:
    """Link rows (node, block, vector, weight) in the same `block` whose cosine similarity meets the threshold.

    Vectors must be finite, non-zero and of equal dimension within a block. `nodes` is read in every round.
    """

    def update_lists(
        lists: DataFrame | None, propose: Callable[[], DataFrame]
    ) -> DataFrame:
        return materialize_with_cleanup(
            nodes.sparkSession, lambda: _merge_proposals(lists, propose(), descent)
        )

    def build_audited_graph(lists: DataFrame) -> SimilarityGraph:
        links = lists.filter(F.col("cosine") >= descent.threshold)
        linked_df = materialize_with_cleanup(
            nodes.sparkSession,
            partial(_compute_components_and_degrees, nodes, links, descent),
        )
        recall = _compute_recall(linked_df, true_degrees_df)
        return SimilarityGraph(
            linked_df,
            links.filter(F.col("cosine") < TIE_SENTINEL).drop("is_new"),
            RecallAudit(num_probes, recall, recall),
        )

    true_degrees_df, num_probes = _sample_true_degrees(nodes, descent)
    lists = update_lists(None, partial(_propose_from_forest, nodes, descent, seed=0))
    for num_rounds in count():
        has_converged = (
            num_rounds > 0
            and lists.filter(
                (F.col("cosine") >= descent.threshold) & F.col("is_new")
            ).isEmpty()
        )
        if num_rounds < descent.max_rounds and not has_converged:
            lists = update_lists(lists, partial(_local_join, nodes, lists, descent))
            continue
        graph = build_audited_graph(lists)
        log.info("After %d rounds: %s", num_rounds, graph.audit)
        if graph.audit.recall >= descent.min_recall if num_probes else has_converged:
            return graph
        if num_rounds >= descent.max_rounds:
            log.warning(
                "The descent has not met its audit in %d rounds, so all nodes are compared",
                num_rounds,
            )
            exact_graph = build_audited_graph(
                update_lists(lists, partial(_brute_force_links, nodes, descent))
            )
            return replace(
                exact_graph,
                audit=replace(exact_graph.audit, descent_recall=graph.audit.recall),
            )
        lists = update_lists(
            lists, partial(_propose_from_forest, nodes, descent, seed=num_rounds)
        )


def _propose_from_forest(
    nodes: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Propose candidate edges by comparing nodes within the leaves of a random projection forest.

    A node's path encodes which side of each random hyperplane it falls on. Nodes are sorted by path and split into
    evenly sized leaves, so a dense cluster spans many leaves instead of producing one oversized leaf.
    """

    def compute_paths(batches: Batches) -> Batches:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                unit_vectors = l2_normalize(rows["vector"])
                for tree in range(descent.trees):
                    sign_bits = (
                        unit_vectors
                        @ np.random.default_rng([seed, tree]).normal(size=(dim, 64))
                        > 0
                    )
                    path = (
                        np.packbits(sign_bits, axis=1)
                        .view(">i8")
                        .ravel()
                        .astype(np.int64)
                    )
                    yield rows.append_column(
                        "tree", np.full(len(rows), tree)
                    ).append_column("path", path)

    def compare_leaves(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for run in iter_slices(
                find_run_offsets(batch["tree"].to_numpy(), batch["block"].to_numpy())
            ):
                ids = batch["node"][run].to_numpy()
                unit_vectors = l2_normalize(batch["vector"][run])
                for leaf in np.array_split(
                    np.arange(len(ids)), -(-len(ids) // descent.leaf_size)
                ):
                    min_cosines = np.full(len(leaf), -np.inf)
                    is_dense = np.zeros(len(leaf), bool)
                    yield from _select_proposals(
                        ids[leaf],
                        _pairwise_cosines(unit_vectors[leaf], leaf),
                        min_cosines,
                        is_dense,
                        descent,
                    )

    paths_df = map_batches(
        nodes, compute_paths, f"{nodes.schema.toDDL()}, tree long, path long"
    )
    sort_keys = ["tree", "block", "path", "node"]
    return map_columns(
        paths_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        compare_leaves,
        EDGE_SCHEMA,
    )


def _local_join(
    nodes: DataFrame, lists: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Propose candidate edges within each neighbourhood that has a new member.

    A neighbourhood consists of a node, its neighbour list and its nearest reverse neighbours. Linked nodes have nearly
    identical neighbourhoods, so these are merged under the smallest node id to compare a cluster once rather than once
    per member.
    """
    is_link = F.col("cosine") >= descent.threshold
    stats_df = lists.groupBy("node").agg(
        F.least("node", F.min(F.when(is_link, F.col("neighbour")))).alias("group"),
        F.when(F.count("*") >= descent.neighbours, F.min("cosine"))
        .otherwise(-np.inf)
        .alias("floor"),
        (
            (F.count_if(is_link) >= descent.dense_links)
            | (F.max("cosine") == TIE_SENTINEL)
        ).alias("is_dense"),
    )
    reverse_df = lists.filter(~is_link).selectExpr(
        "neighbour AS node", "node AS neighbour", "cosine", "is_new"
    )
    neighbourhoods_df = lists.unionByName(
        _top_k_neighbours(reverse_df, descent).drop("place")
    ).join(stats_df, "node")
    members_df = neighbourhoods_df.select(
        "group", F.explode(F.array("node", "neighbour")).alias("node"), "is_new"
    )
    members_df = materialize(
        members_df.groupBy("group", "node").agg(F.bool_or("is_new").alias("is_new"))
    )

    def propose(tile: pa.RecordBatch, cosines: np.ndarray) -> Iterator[Columns]:
        ids, min_cosines, is_dense = (
            tile[name].to_numpy(zero_copy_only=False)
            for name in ("node", "floor", "is_dense")
        )
        return _select_proposals(ids, cosines, min_cosines, is_dense, descent)

    return _compare_within_groups(
        members_df, nodes.join(stats_df.drop("group"), "node"), descent, propose
    )


def _brute_force_links(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Propose every link by running a tiled all-pairs comparison within each block."""

    def propose(tile: pa.RecordBatch, cosines: np.ndarray) -> Iterator[Columns]:
        min_cosines = np.full(len(tile), np.inf)
        is_dense = np.zeros(len(tile), bool)
        return _select_proposals(
            tile["node"].to_numpy(), cosines, min_cosines, is_dense, descent
        )

    members_df = nodes.selectExpr("block AS group", "node", "true AS is_new")
    return _compare_within_groups(members_df, nodes, descent, propose)


def _compare_within_groups(
    members_df: DataFrame,
    nodes: DataFrame,
    descent: NNDescentConfig,
    propose: Callable[[pa.RecordBatch, np.ndarray], Iterator[Columns]],
) -> DataFrame:
    """Apply `propose` to the pairwise cosines of each group in `members_df` (group, node, is_new) with a new member.

    Large groups are hash-partitioned into buckets. Each tile compares two buckets, or one bucket with itself, and can
    be processed by any task.
    """
    sizes_df = members_df.groupBy("group").agg(
        F.ceil(F.count("*") / descent.tile_size), F.bool_or("is_new")
    )
    large_groups_df = sizes_df.toDF("group", "parts", "is_active").filter("parts > 1")
    bucket = F.pmod(F.xxhash64("node"), "parts")
    other_bucket = F.col("other")
    is_active = F.coalesce(
        "is_active", F.bool_or("is_new").over(Window.partitionBy("group", bucket))
    )
    sized_df = lookup_join(members_df, large_groups_df, ["group"]).fillna({"parts": 1})
    active_df = (
        sized_df.withColumn("is_active", is_active)
        .filter("is_active")
        .join(nodes, "node")
    )
    tiled_df = active_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ).select(
        F.xxhash64(
            "group", F.least(bucket, other_bucket), F.greatest(bucket, other_bucket)
        ).alias("tile"),
        F.when(bucket == other_bucket, F.col("node")).otherwise(bucket).alias("side"),
        *nodes.columns,
    )

    def compare_tiles(batches: Batches) -> Iterator[Columns]:
        for batch in align_batches_by_key(batches, "tile"):
            for rows in iter_slices(
                find_run_offsets(batch["tile"].to_numpy(), batch["block"].to_numpy())
            ):
                tile = batch[rows]
                yield from propose(
                    tile,
                    _pairwise_cosines(
                        l2_normalize(tile["vector"]), tile["side"].to_numpy()
                    ),
                )

    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(tiled_df), "tile"
    ).sortWithinPartitions("tile", "block", "node")
    return map_columns(partitioned_df, compare_tiles, EDGE_SCHEMA)


def _select_proposals(
    ids: np.ndarray,
    cosines: np.ndarray,
    min_cosines: np.ndarray,
    is_dense: np.ndarray,
    descent: NNDescentConfig,
) -> Iterator[Columns]:
    """Yield ties for links between dense nodes, all other links, and each node's top non-links above `min_cosines`."""
    is_link = cosines >= descent.threshold
    is_dense = is_dense | (is_link.sum(axis=1) >= descent.dense_links)
    is_tied = is_link & is_dense & is_dense[:, None]
    if is_tied.any():
        roots = find_component_roots(len(ids), *is_tied.nonzero())
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        (tied_rows,) = is_tied.any(axis=1).nonzero()
        yield ids[tied_rows], min_ids[roots[tied_rows]], np.full(
            len(tied_rows), TIE_SENTINEL
        )

    non_link_cosines = np.where(is_link, -np.inf, cosines)
    is_candidate = non_link_cosines > min_cosines[:, None]
    if len(ids) > descent.neighbours:
        outside_top_k = np.argpartition(non_link_cosines, -descent.neighbours, axis=1)[
            :, : -descent.neighbours
        ]
        is_candidate[np.arange(len(ids))[:, None], outside_top_k] = False
    rows, columns = np.nonzero(is_candidate | (is_link & ~is_tied))
    yield ids[rows], ids[columns], cosines[rows, columns]


def _merge_proposals(
    lists: DataFrame | None, proposals_df: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge proposals into the lists and flag new edges with `is_new`. Resize each list and truncate it to capacity."""
    edges_df = proposals_df.withColumn("is_new", F.lit(True))
    if lists is not None:
        edges_df = edges_df.unionByName(lists.withColumn("is_new", F.lit(False)))
    edges_df = edges_df.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    edges_df = materialize(edges_df)
    is_link = F.col("cosine") >= descent.threshold
    links = edges_df.filter(is_link)

    num_links = F.coalesce("count", F.lit(0))
    doublings = F.when(num_links < descent.neighbours, 0).otherwise(
        F.floor(F.log2(num_links / descent.neighbours)) + 1
    )
    capacity = descent.neighbours * F.pow(2, doublings)
    non_links_df = _top_k_neighbours(edges_df.filter(~is_link), descent).join(
        links.groupBy("node").count(), "node", "left"
    )
    return links.unionByName(
        non_links_df.filter(num_links + F.col("place") <= capacity).select(
            *edges_df.columns
        )
    )


def _top_k_neighbours(edges_df: DataFrame, descent: NNDescentConfig) -> DataFrame:
    return top_n_per_group(
        edges_df, ["node"], [F.desc("cosine"), "neighbour"], descent.neighbours
    )


def _compute_components_and_degrees(
    nodes: DataFrame, links: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return rows (node, component, degree). Links among a component's tied nodes are counted without being stored."""
    components_df = connected_components(
        links.filter("node > neighbour").selectExpr("node AS src", "neighbour AS dst")
    )
    tied_df = (
        links.filter(F.col("cosine") == TIE_SENTINEL)
        .select("node", F.lit(True).alias("is_tied"))
        .distinct()
    )
    node_info_df = materialize(
        components_df.join(nodes.select("node", "weight"), "node").join(
            tied_df, "node", "left"
        )
    )

    members_df = (
        node_info_df.filter("is_tied")
        .selectExpr("component AS group", "node")
        .join(nodes.drop("block"), "node")
    )
    tied_degrees_df = nodes.selectExpr("node", "weight AS degree").limit(0)
    if not tied_df.isEmpty():
        tied_degrees_df = count_links(
            materialize(members_df), descent.threshold, descent.tile_size
        )
    stored_links_df = links.filter(F.col("cosine") < TIE_SENTINEL).join(
        node_info_df.withColumnRenamed("node", "neighbour"), "neighbour"
    )
    stored_links_df = stored_links_df.selectExpr(
        "node", "if(is_tied, 0, weight) AS degree", "if(is_tied, weight, 0) AS to_tied"
    )
    totals_df = (
        stored_links_df.unionByName(tied_degrees_df, allowMissingColumns=True)
        .groupBy("node")
        .sum("degree", "to_tied")
    )
    degrees_df = node_info_df.join(totals_df.toDF("node", "degree", "to_tied"), "node")
    return degrees_df.selectExpr(
        "node", "component", "if(is_tied, degree, degree + to_tied) AS degree"
    )


def _sample_true_degrees(
    nodes: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, int]:
    """Return `_compute_probe_degrees` and its row count, growing the sample up to the limit until enough have links."""
    sample_size = descent.probes
    max_sample_size = min(descent.max_probes, nodes.count())
    while True:
        true_degrees_df = materialize(
            _compute_probe_degrees(nodes, sample_size, descent)
        )
        if (
            num_linked := true_degrees_df.count()
        ) >= descent.linked_probes or sample_size >= max_sample_size:
            return true_degrees_df, num_linked
        sample_size = min(4 * sample_size, max_sample_size)


def _compute_probe_degrees(
    nodes: DataFrame, sample_size: int, descent: NNDescentConfig
) -> DataFrame:
    """Compute the `true_degree` of each probe that has links by comparing it with every node in its block."""
    sample = bounded_sample(nodes, "vector", sample_size).toArrow().sort_by("block")
    blocks = sample["block"].to_numpy()
    vectors = sample["vector"].combine_chunks()
    sample_ids = sample["node"].to_numpy()
    probes_by_block = {
        blocks[run.start]: (sample_ids[run], l2_normalize(vectors[run]))
        for run in iter_slices(find_run_offsets(blocks))
    }
    broadcast_probes = nodes.sparkSession.sparkContext.broadcast(probes_by_block)

    def compare_with_probes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            batch = batch.sort_by("block")
            for run in iter_slices(
                find_run_offsets(
                    batch["block"].to_numpy(),
                    np.arange(len(batch)) // descent.tile_size,
                )
            ):
                if block_probes := broadcast_probes.value.get(
                    batch["block"][run.start].as_py()
                ):
                    (probe_ids, probe_vectors), ids = (
                        block_probes,
                        batch["node"][run].to_numpy(),
                    )
                    is_link = (
                        probe_vectors @ l2_normalize(batch["vector"][run]).T
                        >= descent.threshold
                    )
                    yield probe_ids, (is_link & (probe_ids[:, None] != ids)) @ batch[
                        "weight"
                    ][run].to_numpy()

    degrees_df = map_columns(nodes, compare_with_probes, DEGREE_SCHEMA).filter(
        "degree > 0"
    )
    return degrees_df.groupBy("node").agg(F.sum("degree").alias("true_degree"))


def _compute_recall(linked_df: DataFrame, true_degrees_df: DataFrame) -> float | None:
    """Return recall macro-averaged over probes with links, so one large cluster cannot mask many missed pairs."""
    if not (num_probes := true_degrees_df.count()):
        return None
    return (
        linked_df.join(true_degrees_df, "node")
        .selectExpr("sum(least(degree / true_degree, 1))")
        .first()[0]
        or 0
    ) / num_probes


def _pairwise_cosines(unit_vectors: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Return an exactly symmetric cosine similarity matrix, with pairs on the same side masked to -inf."""
    cosines = unit_vectors @ unit_vectors.T
    return np.where(sides[:, None] == sides, -np.inf, np.maximum(cosines, cosines.T))
