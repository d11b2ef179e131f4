"""Exact similarity link counts within large vector clusters, without an all-pairs comparison.

A cluster is partitioned into *balls* of nearby vectors, each with a centre and an angular radius. By the triangle
inequality, two balls may be too far apart to share any link, or so close that all their pairs link. Only the remaining
ball pairs are compared vector by vector: a few per ball in an elongated cluster, and none in a compact one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import l2_normalize
from tidebook.llm.frames import Batches, Columns, map_columns, ship_library_to_workers
from tidebook.plans.joins import lookup_join
from tidebook.plans.ranking import top_n_per_group
from tidebook.plans.scans import get_shuffle_partitions
from tidebook.plans.staging import materialize

# Maximum number of cells a cell is split into per pass, and number of ball centres on each side of a comparison tile.
FAN_OUT = 64
CENTRES_PER_TILE = 512

# Angular tolerance in radians, well above floating-point rounding error.
TOLERANCE = 1e-6


def count_links(members: DataFrame, threshold: float, ball_size: int) -> DataFrame:
    """Return partial weighted degrees as (node, degree) rows.

    A node's rows sum to the weight of the other nodes in its group whose cosine similarity to it is at least
    `threshold`. `members` has the columns (group, node, vector, weight) and is scanned several times.
    """
    ship_library_to_workers(members.sparkSession)
    bounds = F.arrow_udf(_compute_ball_bounds, "centre array<double>, radius double")(
        "members.vector"
    )
    balls = materialize(
        _split_into_balls(
            _assign_cells(members, threshold, ball_size), ball_size
        ).withColumn("shape", bounds)
    )
    pairs = materialize(
        near_pairs(balls.select("group", "ball", "weight", "shape.*"), threshold)
    )

    def count_pairwise_links(batches: Batches) -> Iterator[Columns]:
        for pair in (row for batch in batches for row in batch.to_struct_array()):
            left, right = (
                _unpack_members(pair[side].values) for side in ("members", "others")
            )
            is_link = (left[2] @ right[2].T >= threshold) & (
                left[0][:, None] != right[0]
            )
            yield left[0], is_link @ right[1]
            if pair["ball"] != pair["other"]:
                yield right[0], left[1] @ is_link

    fully_linked = (
        pairs.filter("is_whole")
        .groupBy("ball")
        .agg(F.sum("other_weight").alias("degree"))
    )
    fully_linked_degrees = balls.join(fully_linked, "ball").select(
        F.explode("members.node").alias("node"), "degree"
    )
    candidates = (
        pairs.filter("NOT is_whole AND ball < other")
        .select("ball", "other")
        .union(balls.select("ball", "ball"))
    )
    left_members = candidates.join(balls.select("ball", "members"), "ball").repartition(
        get_shuffle_partitions(balls), "other"
    )
    paired_members = left_members.join(
        balls.selectExpr("ball AS other", "members AS others"), "other"
    )
    return fully_linked_degrees.union(
        map_columns(paired_members, count_pairwise_links, "node long, degree long")
    )


def near_pairs(balls: DataFrame, threshold: float) -> DataFrame:
    """Return the ordered ball pairs (ball, other, other_weight, is_whole) that may contain a link.

    `is_whole` is true when every vector in one ball is guaranteed to link to every vector in the other.
    """
    max_angle = _cosine_to_angle(threshold)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids, weights, radii, sides = (
            tile[name].to_numpy() for name in ("ball", "weight", "radius", "side")
        )
        centres = l2_normalize(tile["centre"].combine_chunks())
        slack = radii[:, None] + radii + TOLERANCE
        cosines = centres @ centres.T
        angles = np.arccos(np.maximum(cosines, cosines.T).clip(-1, 1))
        left, right = pair_indices = np.nonzero(
            (angles - slack <= max_angle) & (sides[:, None] != sides)
        )
        columns = [
            ids[left],
            ids[right],
            weights[right],
            (angles + slack)[pair_indices] <= max_angle,
        ]
        return pa.table(columns, ["ball", "other", "other_weight", "is_whole"])

    group_sizes = balls.groupBy("group").count().filter("count > 1")
    num_buckets = F.ceil(F.col("count") / CENTRES_PER_TILE)
    bucket = F.pmod(F.xxhash64("ball"), num_buckets)
    other_bucket = F.col("partner")
    with_sizes = lookup_join(balls, group_sizes, ["group"], "inner")
    replicated = with_sizes.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    side = F.when(bucket == other_bucket, F.col("ball")).otherwise(bucket)
    tiles = replicated.withColumns(
        {
            "side": side,
            "tile": F.least(bucket, other_bucket) * num_buckets
            + F.greatest(bucket, other_bucket),
        }
    )
    schema = "ball long, other long, other_weight long, is_whole boolean"
    return tiles.groupBy("group", "tile").applyInArrow(find_tile_pairs, schema)


def _assign_cells(members: DataFrame, threshold: float, ball_size: int) -> DataFrame:
    """Add a `cell` column. Each pass reassigns a cell's members to the nearest of its hash-sampled pivots.

    The number of pivots scales with cell size. A further sampled pivot is used if it is at least twice the threshold
    angle from every pivot already selected.
    """
    two_hop_cosine = math.cos(2 * _cosine_to_angle(threshold))

    def assign_nearest_pivot(batches: Batches) -> Iterator[Columns]:
        for chunk in (row for batch in batches for row in batch.to_struct_array()):
            (nodes, _, unit_vectors), (pivots, _, centres) = (
                _unpack_members(chunk[name].values) for name in ("members", "pivots")
            )
            is_selected = np.arange(len(pivots)) <= 2 * (
                chunk["size"].as_py() // ball_size
            )
            is_close = centres @ centres.T > two_hop_cosine
            for pivot in np.flatnonzero(~is_selected):
                is_selected[pivot] = not is_close[pivot, is_selected].any()
            yield nodes, pivots[is_selected][
                (unit_vectors @ centres[is_selected].T).argmax(axis=1)
            ]

    assigned = members.withColumn("cell", F.col("group"))
    max_group_size = (
        members.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    )
    for iteration in range(
        math.ceil(math.log(4 * max_group_size / ball_size, FAN_OUT / 2))
        if max_group_size > ball_size
        else 0
    ):
        sample_order = [F.xxhash64(F.lit(iteration), "vector"), "node"]
        sampled = top_n_per_group(
            assigned, ["group", "cell"], sample_order, FAN_OUT
        ).groupBy("group", "cell")
        pivots = sampled.agg(
            F.sort_array(
                F.collect_list(F.struct("place", "node", "weight", "vector"))
            ).alias("pivots")
        )
        chunks = lookup_join(
            _split_into_balls(assigned, ball_size),
            pivots,
            ["group", "cell"],
            "inner",
            key_source=assigned,
        )
        assigned = materialize(
            members.join(
                map_columns(chunks, assign_nearest_pivot, "node long, cell long"),
                "node",
            )
        )
    return assigned


def _split_into_balls(df: DataFrame, ball_size: int) -> DataFrame:
    """Hash-bucket each cell's `members` into rows of up to roughly `ball_size`. The `ball` id is the smallest node."""
    cell_sizes = df.groupBy("group", "cell").agg(F.count("*").alias("size"))
    bucket = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / ball_size))
    members = F.collect_list(F.struct("node", "weight", "vector")).alias("members")
    grouped = lookup_join(df, cell_sizes, ["group", "cell"], "inner").groupBy(
        "group", "cell", "size", bucket.alias("part")
    )
    return grouped.agg(
        F.min("node").alias("ball"), F.sum("weight").alias("weight"), members
    )


def _cosine_to_angle(cosine: float) -> float:
    return math.acos(max(-1.0, min(cosine, 1.0)))


def _unpack_members(members: pa.StructArray) -> Columns:
    return (
        members.field("node").to_numpy(),
        members.field("weight").to_numpy(),
        l2_normalize(members.field("vector")),
    )


def _compute_ball_bounds(balls: pa.Array) -> pa.Array:
    """Return the centre and angular radius of each list of vectors.

    The centre is the mean direction, or the first vector's direction if the mean is near zero. The radius is the
    largest angle between the centre and any vector.
    """
    bounds = []
    for unit_vectors in (l2_normalize(vectors.values) for vectors in balls):
        mean = unit_vectors.mean(axis=0)
        centre = (
            mean / norm
            if (norm := np.linalg.norm(mean)) > TOLERANCE
            else unit_vectors[0]
        )
        bounds.append((centre, _cosine_to_angle((unit_vectors @ centre).min())))
    return pa.array(
        bounds, pa.struct({"centre": pa.list_(pa.float64()), "radius": pa.float64()})
    )
