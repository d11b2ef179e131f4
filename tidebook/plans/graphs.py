"""Graph traversals implemented as joins. A long chain takes a number of iterations logarithmic in its length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.plans.blocks import earlier
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize

# In a forest, path doubling finds only a few new paths per known path. A much higher ratio indicates duplicates.
MAX_EXTENSIONS_PER_PATH = 8

# Subtrees are collapsed while an iteration removes at least this fraction and this number of edges. After that the
# graph is mostly chains, which path doubling traverses in far fewer iterations. Neither threshold affects the result.
MIN_CONTRACTED_FRACTION = 1 / 32
MIN_CONTRACTED_EDGES = 16

# The source nodes in a block are searched together, as a bitmask in one long. They are numbered within hash buckets
# (`lot`), with one bucket per roughly `LOT_EDGES` edges.
SOURCES_PER_BLOCK = 64
LOT_EDGES = 2**16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, component) row for each node that has a neighbour in the undirected edges (src, dst).

    The graph is contracted until no edges remain, as in Boruvka's algorithm with hashes as weights. A star or a
    clique collapses in one iteration and a chain shrinks to under half its length. Labels are then propagated from
    the last (smallest) iteration back to the first, so the total work is a geometric series.
    """
    edges = materialize(_normalize_edges(edges))
    label_stack = []
    while not label_stack or not edges.isEmpty():
        labels = _contract_edges(edges, seed=len(label_stack))
        edges = materialize(_normalize_edges(_relabel(edges, labels, "src", "dst")))
        label_stack.append(labels)
    labels = label_stack.pop()
    while label_stack:
        labels = materialize(_relabel(label_stack.pop(), labels, "component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Follow each node's minimum-weight edge and assign it the label of that neighbour's minimum-weight edge.

    An edge's weight is the smaller of its endpoints' hashes, and its label is the endpoint with that hash.
    """
    src_hash = f"xxhash64({seed}, src)"
    dst_hash = f"xxhash64({seed}, dst)"
    adjacency = edges.selectExpr(
        "inline(array(struct(src AS node, dst AS neighbour), struct(dst AS node, src AS neighbour)))",
        f"least({src_hash}, {dst_hash}) AS weight",
        f"if({src_hash} < {dst_hash}, src, dst) AS label",
    )
    min_edges = materialize(
        adjacency.groupBy("node").agg(
            F.min(F.struct("weight", "label", "neighbour")).alias("edge")
        )
    )
    neighbours = min_edges.selectExpr("node", "edge.neighbour AS component")
    return materialize(
        _relabel(
            neighbours,
            min_edges.selectExpr("node", "edge.label AS component"),
            "component",
        )
    )


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in `columns` with their component labels, leaving unlabelled nodes unchanged."""
    result = df
    for column in columns:
        mapping = labels.selectExpr(f"node AS {column}", "component AS _label")
        result = lookup_join(result, mapping, [column], key_source=df).withColumn(
            column, F.coalesce("_label", column)
        )
        result = result.select(*df.columns)
    return result


def count_reachable_by_level(edges: DataFrame) -> DataFrame:
    """For directed edges (src, dst), count the `nodes` at each shortest-path distance (`level`) from each `src`.

    A node is never counted as reachable from itself. Subtrees of single-parent nodes are collapsed bottom-up into
    per-level counts, so their nodes are never joined to their ancestors. The remaining graph is searched with a
    multi-source BFS, and the counts are aggregated directly from its bitmasks.
    """
    core_edges, subtree_counts = _collapse_subtrees(
        materialize(edges.filter("src != dst").select("src", "dst").distinct())
    )
    representatives = materialize(_map_leaves_to_representatives(core_edges))
    subtree_weights = (
        subtree_counts.selectExpr("src AS member", "level AS depth", "nodes")
        .join(representatives, "member")
        .drop("member")
    )
    weights = representatives.selectExpr(
        "dst", "0 AS depth", "1L AS nodes"
    ).unionByName(subtree_weights)
    weights = weights.groupBy("dst", "depth").agg(F.sum("nodes").alias("nodes"))

    search_edges = materialize(
        lookup_join(
            core_edges,
            representatives.filter("member = dst").select("dst"),
            ["dst"],
            "inner",
        )
    )
    sources = materialize(_assign_source_bits(search_edges))
    reachable = lookup_join(
        _multi_source_bfs(search_edges, sources), weights, ["dst"], "inner"
    )
    counts = _sum_nodes_per_source(
        reachable.withColumn("level", F.expr("level + depth")), sources, "level"
    )
    return (
        counts.unionByName(subtree_counts)
        .groupBy("src", "level")
        .agg(F.sum("nodes").alias("nodes"))
    )


def _summarize_parents(edges: DataFrame) -> DataFrame:
    """For each `dst` with a parent, return its `lowest` and `highest` parent, its `parents` count and `is_leaf`."""
    by_node = edges.union(edges.selectExpr("NULL AS src", "src AS dst")).groupBy("dst")
    agg_exprs = ("min(src) AS lowest", "max(src) AS highest", "count(src) AS parents")
    return by_node.agg(
        *map(F.expr, agg_exprs), F.expr("count(src) = count(*) AS is_leaf")
    ).filter("parents > 0")


def _collapse_subtrees(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the remaining edges and partial counts (src, level, nodes) of each node's collapsed descendants."""
    subtree_counts = edges.selectExpr("src", "0 AS level", "0L AS nodes").limit(0)
    while True:
        leaves = materialize(
            _summarize_parents(edges)
            .filter("is_leaf AND parents = 1")
            .selectExpr("lowest AS src", "dst")
        )
        if leaves.count() < max(
            MIN_CONTRACTED_EDGES, MIN_CONTRACTED_FRACTION * edges.count()
        ):
            return edges, subtree_counts
        rolled_up = (
            subtree_counts.withColumnRenamed("src", "dst")
            .join(leaves, "dst")
            .selectExpr("src", "level + 1", "nodes")
        )
        counts = (
            leaves.selectExpr("src", "1 AS level", "1L AS nodes")
            .union(rolled_up)
            .groupBy("src", "level")
        )
        subtree_counts = subtree_counts.union(
            materialize(counts.agg(F.sum("nodes").alias("nodes")))
        )
        flagged_edges = lookup_join(edges, leaves.toDF("parent", "dst"), ["dst"])
        edges = materialize(flagged_edges.filter("parent IS NULL").select("src", "dst"))


def _map_leaves_to_representatives(edges: DataFrame) -> DataFrame:
    """Map each node that has a parent (`member`) to its representative node (`dst`).

    Leaves with the same one or two parents share a representative, which avoids joining every leaf of a hub to all
    of the hub's ancestors.
    """
    group_keys = _summarize_parents(edges).selectExpr(
        "dst AS member",
        "if(is_leaf AND parents <= 2, array(lowest, highest), array(dst)) AS kind",
    )
    return lookup_join(
        group_keys,
        group_keys.groupBy("kind").agg(F.min("member").alias("dst")),
        ["kind"],
    ).drop("kind")


def _assign_source_bits(edges: DataFrame) -> DataFrame:
    """Assign each `src` a `block` and a `bit` position in that block's bitmask."""
    num_buckets = edges.count() // LOT_EDGES + 1
    bucketed = (
        edges.select("src")
        .distinct()
        .withColumn("lot", F.pmod(F.xxhash64("src"), F.lit(num_buckets)))
    )
    numbered = bucketed.withColumn(
        "place", F.row_number().over(Window.partitionBy("lot").orderBy("src")) - 1
    )
    block = f"(place div {SOURCES_PER_BLOCK}) * {num_buckets} + lot"
    bit = f"place % {SOURCES_PER_BLOCK}"
    return numbered.selectExpr("src", f"{block} AS block", f"{bit} AS bit")


def _multi_source_bfs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (block, dst, level, members), where `members` is the bitmask of sources at distance `level` from `dst`.

    This is a multi-source breadth-first search (Then et al., 2014). The state holds the latest iteration's visits,
    plus all earlier visits merged into one level-0 row per block and node. Extending the frontier by known paths
    doubles the search depth, so a long chain takes few iterations. In a dense graph that would visit each node many
    times, so the frontier is extended by single edges instead.
    """
    state = sources.selectExpr(
        "block", "src AS dst", "0 AS level", "shiftleft(1L, bit) AS members"
    )
    one_hop_paths = edges.selectExpr("src AS via", "dst", "1 AS level")
    paths, depth, stride = state.limit(0), 0, 1
    while stride:
        frontier = state.filter(F.col("level") == depth).selectExpr(
            "block", "dst AS via", "members"
        )
        extensions = (
            one_hop_paths
            if stride == 1
            else _get_frontier_paths(frontier, paths, sources)
        )
        new_paths = lookup_join(extensions, frontier, ["via"], "inner").withColumn(
            "level", F.col("level") + depth
        )
        state = materialize(
            _keep_min_level_per_source(
                state.withColumn("level", F.lit(0)).unionByName(new_paths.drop("via"))
            )
        )
        paths = paths.unionByName(state.filter("level > 0"))
        depth = depth + stride
        stride = _choose_next_stride(state, sources, depth)
    return paths


def _get_frontier_paths(
    frontier: DataFrame, known_paths: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the known paths (via, dst, level) that start at a frontier node."""
    start_nodes = (
        frontier.select("via")
        .distinct()
        .join(sources.withColumnRenamed("src", "via"), "via")
    )
    starts_by_block = start_nodes.groupBy("block").agg(
        F.collect_list(F.struct("via", "bit")).alias("starts")
    )
    paths = lookup_join(known_paths, starts_by_block, ["block"], "inner").select(
        F.inline("starts"), "dst", "level", "members"
    )
    return paths.filter("getbit(members, bit) = 1").select("via", "dst", "level")


def _keep_min_level_per_source(visits: DataFrame) -> DataFrame:
    """Keep each source's bit only at the lowest level at which it visits a node."""
    merged = visits.groupBy("block", "dst", "level").agg(
        F.bit_or("members").alias("members")
    )
    seen_mask = F.bit_or("members").over(
        earlier(Window.partitionBy("block", "dst").orderBy("level"))
    )
    new_mask = F.col("members").bitwiseAND(
        F.bitwise_not(F.coalesce(seen_mask, F.lit(0)))
    )
    return merged.withColumn("members", new_mask).filter("members != 0")


def _sum_nodes_per_source(df: DataFrame, sources: DataFrame, *keys: str) -> DataFrame:
    """Sum `nodes` by `keys` for each `src` in the `members` bitmask, without exploding to (source, node) pairs."""
    sum_exprs = ", ".join(
        f"sum(nodes * getbit(members, {bit}))" for bit in range(SOURCES_PER_BLOCK)
    )
    totals = df.groupBy("block", *keys).agg(F.expr(f"array({sum_exprs}) AS sums"))
    by_bit = totals.selectExpr(
        "block", *keys, "posexplode_outer(sums) AS (bit, nodes)"
    ).filter("nodes > 0")
    return by_bit.join(sources, ["block", "bit"]).select("src", *keys, "nodes")


def _choose_next_stride(state: DataFrame, sources: DataFrame, depth: int) -> int:
    """Return how many hops the next iteration can add, based on its join size, or 0 if no path can be extended."""
    path_ends = state.filter(F.col("level") == depth).selectExpr(
        "dst AS via", "1 AS ends", "0L AS starts"
    )
    path_starts = _sum_nodes_per_source(
        state.selectExpr("*", "1L AS nodes"), sources
    ).selectExpr("src", "0", "nodes - 1")
    counts_by_node = (
        path_ends.union(path_starts)
        .groupBy("via")
        .sum("ends", "starts")
        .toDF("via", "ends", "starts")
    )
    num_paths, num_extensions = counts_by_node.selectExpr(
        "sum(starts)", "sum(double(ends) * starts)"
    ).first()
    if not num_extensions:
        return 0
    return depth if num_extensions <= MAX_EXTENSIONS_PER_PATH * num_paths else 1
