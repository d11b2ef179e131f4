"""Sharding by consistent hashing with bounded loads, implemented in pure Spark SQL.

Each shard owns many virtual nodes on a hash ring. A row is assigned to the first node clockwise from its key whose
shard is not full (Mirrokni, Thorup and Zadimoghaddam, 2018). This bounds the load per shard, and adding a shard moves
only slightly more than that shard's share of the rows.

Rows are assigned in ring order, so each node receives a contiguous range. Overflow can therefore be computed from
per-node counts, and a row's rank on the ring is enough to look up its shard.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from tidebook.plans.ranking import rank_within_group

RING_SIZE = 2**62

# The ring is collected into a single row and broadcast, so the node count is capped.
MAX_RING_NODES = 2**17


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within that shard to each row.

    With no slack, shard sizes differ by at most one. With slack, no shard exceeds `1 + slack` times the mean, rounded
    up, and fewer rows overflow their first node. Null is treated as a regular key. Rows with the same key overflow like
    any other rows, ordered by a hash of their columns, so a hot key cannot cause skew. Existing `shard` and `slot`
    columns are replaced, all other columns pass through, and empty input produces empty output.
    """
    num_nodes = num_shards * virtual_nodes
    if num_shards < 1 or not 1 <= num_nodes <= MAX_RING_NODES or slack < 0:
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_NODES} virtual nodes and a slack that is not negative"
        )
    keyed_df = alias_passthrough_columns(df)
    tiebreaker = F.xxhash64(*(F.col(name).cast("string") for name in keyed_df.columns))
    keyed_df = keyed_df.withColumns(
        {
            "ring": F.lit(0),
            "position": hash_key_to_ring(keyed_df[df.columns.index(key)]),
        }
    )
    ranked_df = rank_within_group(keyed_df, ["ring"], ["position", tiebreaker])
    num_rows = ranked_df.count()

    arcs = _build_ring_arcs(build_hash_ring(df.sparkSession, num_shards, virtual_nodes))
    initial_assignments = _range_join(
        ranked_df.select("position"), F.col("position"), arcs, RING_SIZE // num_nodes
    )
    node_loads = arcs.join(
        initial_assignments.groupBy("node").count(), "node", "left"
    ).fillna({"count": 0})
    if slack:
        capacities = [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    else:
        capacities = [
            num_rows // num_shards + (shard < num_rows % num_shards)
            for shard in range(num_shards)
        ]

    rank = F.col("place") - 1
    assigned_df = _range_join(
        ranked_df,
        rank,
        _allocate_rank_ranges(node_loads, capacities),
        num_rows // num_nodes + 1,
    )
    return restore_passthrough_columns(
        assigned_df,
        df.columns,
        shard=F.col("shard"),
        slot=F.col("first_slot") + rank - F.col("low"),
    )


def hash_key_to_ring(key: Column) -> Column:
    """Return a key's position on the hash ring."""
    return _hash_to_ring(F.lit("key"), key)


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return (position, shard) for each virtual node. A shard's positions do not depend on the number of shards."""
    shard = (F.col("id") % num_shards).cast("int")
    nodes = spark.range(num_shards * virtual_nodes, numPartitions=1)
    return nodes.select(
        _hash_to_ring(shard, F.floor(F.col("id") / num_shards)).alias("position"),
        shard.alias("shard"),
    )


def _hash_to_ring(*columns: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(RING_SIZE))


def _build_ring_arcs(ring: DataFrame) -> DataFrame:
    """Return (node, shard, low, high) arcs in clockwise order. The first node is repeated for the wraparound arc."""
    sorted_ring = ring.agg(
        F.array_sort(F.collect_list(F.struct("position", "shard"))).alias("nodes")
    )
    wraparound_node = F.col("nodes")[0].withField("position", F.lit(RING_SIZE - 1))
    closed_ring = sorted_ring.select(
        F.array_append("nodes", wraparound_node).alias("nodes")
    )
    arcs = F.transform(
        "nodes",
        lambda node, i: F.struct(
            i.alias("node"),
            node["shard"].alias("shard"),
            F.coalesce(F.get("nodes", i - 1)["position"] + 1, F.lit(0)).alias("low"),
            node["position"].alias("high"),
        ),
    )
    return closed_ring.select(F.inline(arcs))


def _allocate_rank_ranges(node_loads: DataFrame, capacities: list[int]) -> DataFrame:
    """Return the rank range allocated to each node as (low, high, shard, first_slot).

    The first pass visits every node and assigns it as many pending rows as its shard has capacity for. Any remaining
    rows wrap around to a second pass, in which only the first node of each shard can still accept rows.
    """
    shard_capacities = F.lit(capacities).cast("array<long>")
    zero = F.lit(0).cast("long")

    def build_state(
        num_seen: Column, num_assigned: Column, shard_loads: Column, allocations: Column
    ) -> Column:
        return F.struct(
            num_seen.alias("arrived"),
            num_assigned.alias("taken"),
            shard_loads.alias("filled"),
            allocations.alias("grants"),
        )

    def allocate_node(acc: Column, node: Column) -> Column:
        shard = node["shard"]
        num_seen = acc["arrived"] + node["count"]
        num_accepted = F.least(
            num_seen - acc["taken"], shard_capacities[shard] - acc["filled"][shard]
        )
        allocation = F.struct(
            acc["taken"].alias("low"),
            (acc["taken"] + num_accepted - 1).alias("high"),
            shard.alias("shard"),
            acc["filled"][shard].alias("first_slot"),
        )
        return build_state(
            num_seen,
            acc["taken"] + num_accepted,
            F.transform(
                acc["filled"],
                lambda load, i: F.when(i == shard, load + num_accepted).otherwise(load),
            ),
            F.when(
                num_accepted > 0, F.array_append(acc["grants"], allocation)
            ).otherwise(acc["grants"]),
        )

    nodes_df = node_loads.agg(
        F.array_sort(F.collect_list(F.struct("node", "shard", "count"))).alias("nodes")
    )
    second_pass_nodes = F.expr(
        "transform(array_distinct(nodes.shard), (shard, node) -> struct(node, shard, 0L AS count))"
    )
    empty_allocations = F.array().cast(
        "array<struct<low: long, high: long, shard: int, first_slot: long>>"
    )
    initial_state = build_state(
        zero, zero, F.array_repeat(zero, len(capacities)), empty_allocations
    )
    return nodes_df.select(
        F.inline(
            F.aggregate(
                F.concat("nodes", second_pass_nodes), initial_state, allocate_node
            )["grants"]
        )
    )


def _range_join(
    df: DataFrame, value: Column, intervals: DataFrame, bin_size: int
) -> DataFrame:
    """Join each row to the [low, high] interval containing `value`, using fixed-width bins as the join key."""

    def to_bin(col: Column) -> Column:
        return F.call_function("div", col, F.lit(bin_size))

    bins = F.explode(F.sequence(to_bin(F.col("low")), to_bin(F.col("high"))))
    binned_intervals = F.broadcast(
        intervals.filter("low <= high").withColumn("cell", bins)
    )
    return df.join(
        binned_intervals,
        (to_bin(value) == F.col("cell")) & value.between(F.col("low"), F.col("high")),
    )
