"""Exact top-k inner product search over an M-tree whose pages are stored as DataFrame rows.

The root page is broadcast. Each root entry routes to a cell of nearby vectors, which is stored in one or more
subtrees of bounded size. A query first searches one subtree of its nearest cell. The k-th best score there is a lower
bound (`floor`), which is then used with each cell's covering radius to prune the cells that cannot reach it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import lengths_to_offsets
from tidebook.llm.frames import Batches, bounded_sample, is_finite, map_batches
from tidebook.llm.mtree import (
    Page,
    QueryBatch,
    SphericalMetric,
    best_first_search,
    bulk_load,
)
from tidebook.plans.ranking import top_n_per_group
from tidebook.plans.scans import get_shuffle_partitions
from tidebook.plans.staging import materialize

# Maximum number of pivots sampled for the root page. Every vector is indexed regardless of the sample.
MAX_CELLS = 4096

QUERIES_PER_TASK = 2048
ROWS_PER_BATCH = 256

# `score` is null on int64 overflow. `rounded` is its floating-point approximation, so the hit can still be ranked.
_HIT_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "rounded": pa.float64(),
    }
)

PAGE_SCHEMA = (
    "tree long, page long, ids array<long>, points array<double>, parent_distances array<double>,"
    " radii array<double>, children array<long>"
)


@dataclass(frozen=True)
class RootPage:
    """The pivot (routing vector), covering radius and subtree range of each cell."""

    sphere: SphericalMetric
    pivots: np.ndarray
    radii: np.ndarray
    tree_offsets: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    root: RootPage
    pages: DataFrame


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of `embedding` to floor(scale * x) and return (vec_id, point) rows.

    Drops rows with a null id, a null vector, or a null or non-finite component. Rows are deduplicated by id, keeping
    the smallest point. Other columns are not read.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
    )
    # Doubles of magnitude 2**52 or more are already integral, and may overflow the long that `floor` returns.
    point = F.min(
        F.transform(
            scaled, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x)).otherwise(x)
        )
    ).alias("point")
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        point
    )


def build_index(
    points: DataFrame, tree_size: int = 8192, page_size: int = 128
) -> VectorIndex:
    """Build an index over the (vec_id, point) rows from `quantize`. Shorter points are zero-padded.

    A cell with more than `tree_size` vectors (e.g. many duplicates) is hash-partitioned by id into several subtrees.
    """
    if tree_size < 1 or page_size < 2:
        raise ValueError("A tree must hold a vector, and a page two entries")
    sc = points.sparkSession.sparkContext
    squared_norm = F.aggregate("point", F.lit(0.0), lambda acc, x: acc + x * x)
    num_points, dimensions, max_squared_norm = points.select(
        F.count("*"), F.max(F.size("point")), F.max(squared_norm)
    ).first()
    metric = SphericalMetric(dimensions or 0, float(max_squared_norm or 0))
    if not math.isfinite(4 * metric.square_radius):
        raise OverflowError("A vector's squared length does not fit a double")
    sample = bounded_sample(
        points, "vec_id", min(MAX_CELLS, -(-2 * num_points // tree_size))
    ).toArrow()
    broadcast_pivots = sc.broadcast(
        _to_matrix(sample["point"].combine_chunks(), metric)
    )

    def assign_cells(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            distances = metric.distances(
                _to_matrix(batch["point"], metric), broadcast_pivots.value
            )
            yield batch.append_column("cell", distances.argmin(axis=1)).append_column(
                "distance", distances.min(axis=1)
            )

    def build_subtree(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        pages = bulk_load(
            rows["vec_id"].to_numpy(),
            _to_matrix(rows["point"].combine_chunks(), metric),
            metric,
            page_size,
        )
        fields = {
            name: [value.ravel() for value in values]
            for name, values in zip(Page._fields, zip(*pages))
        }
        return pa.table(
            {
                "tree": [rows["tree"][0].as_py()] * len(pages),
                "page": np.arange(len(pages)),
                **fields,
            }
        )

    schema = "vec_id long, point array<double>, cell long, distance double"
    routed = materialize(
        map_batches(points.select("vec_id", "point"), assign_cells, schema)
    )
    tree_counts = np.zeros(len(sample), np.int64)
    radii = np.zeros(len(sample))
    for cell, count, radius in (
        routed.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        tree_counts[cell], radii[cell] = -(-count // tree_size), radius
    tree_id = _select_subtree(
        F.col("cell").cast("int"), lengths_to_offsets(tree_counts), "vec_id"
    )
    partitioned = routed.withColumn("tree", tree_id).repartition(
        get_shuffle_partitions(routed), "tree"
    )
    root = RootPage(
        metric,
        broadcast_pivots.value[tree_counts > 0],
        radii[tree_counts > 0],
        lengths_to_offsets(tree_counts[tree_counts > 0]),
    )
    return VectorIndex(
        root,
        materialize(
            partitioned.groupBy("tree").applyInArrow(build_subtree, PAGE_SCHEMA)
        ),
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return the top k matches by inner product for each query, as (query_id, rank, vec_id, score) rows.

    `queries` holds (vec_id, point) rows from `quantize`. Ties are broken by the smaller id, and a query with fewer
    than k candidates returns all of them. By default, the indexed vector with the query's own id is excluded. An empty
    index or query set returns no rows. Vectors of any size are searched, and the search fails only if a score in the
    result overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = queries.select(F.col("vec_id").alias("query_id"), "point")
    initial_hits = materialize(
        _search_subtrees(
            index,
            queries.withColumn("floor", F.lit(-math.inf)),
            k,
            exclude_self,
            is_first=True,
        )
    )
    lower_bounds = initial_hits.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("rounded")).alias("floor")
    )
    bounded_queries = queries.join(lower_bounds, "query_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(-math.inf))
    )
    hits = initial_hits.union(
        _search_subtrees(index, bounded_queries, k, exclude_self, is_first=False)
    )
    top_hits = top_n_per_group(
        hits,
        ["query_id"],
        [F.desc("rounded"), F.desc_nulls_first("score"), "vec_id"],
        k,
    )
    overflow_error = F.raise_error(
        F.format_string(
            "The score of %d for query %d does not fit 64 bits", "vec_id", "query_id"
        )
    )
    return top_hits.select(
        "query_id",
        F.col("place").alias("rank"),
        "vec_id",
        F.coalesce("score", overflow_error).alias("score"),
    )


def _search_subtrees(
    index: VectorIndex, queries: DataFrame, k: int, exclude_self: bool, is_first: bool
) -> DataFrame:
    """Search each query's first subtree if `is_first`, otherwise all remaining subtrees that cannot be pruned.

    Each task processes one subtree and one block of queries.
    """
    broadcast_root = queries.sparkSession.sparkContext.broadcast(index.root)
    metric = index.root.sphere

    def to_query_batch(batch: pa.RecordBatch) -> QueryBatch:
        return QueryBatch(
            _to_matrix(batch["point"], metric), metric, k, batch["floor"].to_numpy()
        )

    def find_candidate_cells(batches: Batches) -> Batches:
        root = broadcast_root.value
        for batch in _split_batches(batches) if len(root.pivots) else ():
            query_batch = to_query_batch(batch)
            row_indices = np.arange(len(batch))
            distances = query_batch.distances(row_indices, root.pivots)
            is_candidate = (
                distances - root.radii <= query_batch.reach(row_indices)[:, None]
            ) & (not is_first)
            cells = pa.ListArray.from_arrays(
                lengths_to_offsets(is_candidate.sum(axis=1)),
                is_candidate.nonzero()[1].astype(np.int32),
            )
            yield batch.append_column(
                "home", distances.argmin(axis=1).astype(np.int32)
            ).append_column("cells", cells)

    def search_tree(query_table: pa.Table, page_table: pa.Table) -> pa.Table:
        if not len(query_table):
            return pa.schema(_HIT_TYPE).empty_table()
        page_table = page_table.sort_by("page")
        pages = [
            Page(*fields)
            for fields in zip(*(page_table[name].to_numpy() for name in Page._fields))
        ]
        pages = [
            page._replace(points=page.points.reshape(len(page.ids), metric.dimensions))
            for page in pages
        ]
        query_batch = to_query_batch(pa.concat_batches(query_table.to_batches()))
        query_ids = query_table["query_id"].to_numpy()
        best_first_search(pages, query_batch, query_ids if exclude_self else None)
        hits = [
            (
                query_ids[row],
                vec_id,
                score if -(2**63) <= score < 2**63 else None,
                float(score),
            )
            for row, vec_id, score in query_batch.hits()
        ]
        return pa.Table.from_struct_array(pa.array(hits, _HIT_TYPE))

    schema = (
        "query_id long, point array<double>, floor double, home int, cells array<int>"
    )
    routed = materialize(
        map_batches(
            queries.select("query_id", "point", "floor"), find_candidate_cells, schema
        )
    )
    offsets = F.lit(index.root.tree_offsets)
    cell = F.col("cell")
    first_tree_id = _select_subtree(F.col("home"), index.root.tree_offsets, "query_id")
    if is_first:
        query_tree_pairs = routed.withColumn("tree", first_tree_id)
    else:
        tree_ids = F.explode(F.sequence(offsets[cell], offsets[cell + 1] - 1))
        query_tree_pairs = (
            routed.withColumn("cell", F.explode("cells"))
            .withColumn("tree", tree_ids)
            .filter(F.col("tree") != first_tree_id)
        )
    query_tree_pairs = query_tree_pairs.select("query_id", "point", "floor", "tree")
    block_counts = query_tree_pairs.groupBy("tree").agg(
        F.ceil(F.count("*") / QUERIES_PER_TASK).alias("blocks")
    )
    salted_queries = query_tree_pairs.join(block_counts, "tree").withColumn(
        "block", F.pmod(F.xxhash64("query_id"), "blocks")
    )
    replicated_pages = index.pages.join(block_counts, "tree").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    num_partitions = get_shuffle_partitions(query_tree_pairs)
    salted_queries, replicated_pages = (
        df.drop("blocks").repartition(num_partitions, "tree", "block")
        for df in (salted_queries, replicated_pages)
    )
    cogrouped = salted_queries.groupBy("tree", "block").cogroup(
        replicated_pages.groupBy("tree", "block")
    )
    return cogrouped.applyInArrow(
        search_tree, "query_id long, vec_id long, score long, rounded double"
    )


def _select_subtree(cell: Column, tree_offsets: np.ndarray, key: str) -> Column:
    """Select one of the cell's subtrees by hashing the `key` column."""
    offsets = F.lit(tree_offsets)
    return offsets[cell] + F.pmod(F.xxhash64(key), offsets[cell + 1] - offsets[cell])


def _split_batches(batches: Batches) -> Batches:
    return (
        batch[start : start + ROWS_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
    )


def _to_matrix(points: pa.Array, metric: SphericalMetric) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to the metric's dimensions."""
    lengths = points.value_lengths().to_numpy()
    matrix = np.zeros((len(points), max(metric.dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = points.flatten().to_numpy()
    return matrix[:, : metric.dimensions]
