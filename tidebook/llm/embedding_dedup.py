"""Near-duplicate detection for embeddings, using connected components of a cosine similarity graph built by NN-descent.

Identical vectors are collapsed into one node, so exact duplicates add no comparisons.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import is_finite
from tidebook.llm.nn_descent import RecallAudit, NNDescentConfig, build_similarity_graph
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class EmbeddingGroups:
    """The result of `group_embeddings`.

    `members` has one row (vec_id, n_links, component_id, kept) per input row. `links` has one row (vec_id, other_id,
    cosine) per linked pair of distinct vectors, each identified by its smallest `vec_id`; pairs inside a large
    cluster are counted but not listed. `audit` is the result of a brute-force recall check on a sample of rows.
    """

    members: DataFrame
    links: DataFrame
    audit: RecallAudit


def group_embeddings(
    vectors: DataFrame,
    by: str | None = "label",
    descent: NNDescentConfig = NNDescentConfig(),
) -> EmbeddingGroups:
    """Link rows with the same `by` value whose `embedding` cosine similarity, in double precision, meets the threshold.

    `n_links` is the number of other rows directly linked to a row. `component_id` is the smallest `vec_id` in the
    row's connected component, and `kept` is true if that is the row's own id. A row has no links if `by` is null, or
    if its vector is null, empty, all zeros, or contains a null or non-finite element. Vectors of different lengths
    are never linked. Rows with null or duplicate ids are processed like any others, but a null id never identifies a
    component. Other columns are not read, and an empty input yields no rows.
    """
    spark = vectors.sparkSession
    group_key = F.lit(0) if by is None else F.col(by)
    vector = F.col("embedding")
    can_link = (
        group_key.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(salt), group_key, vector).alias(salt)
            for salt in ("low", "high")
        )
    )
    rows = vectors.select(
        "vec_id",
        F.when(can_link, digest).alias("digest"),
        F.xxhash64(group_key, F.size(vector)).alias("block"),
        vector.alias("vector"),
    )
    distinct_vectors = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "block")
        .agg(
            F.min("vec_id").alias("least"),
            F.count("*").alias("weight"),
            F.first("vector").alias("vector"),
        )
    )
    nodes = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    graph = build_similarity_graph(
        nodes.select("node", "block", "vector", "weight"), descent
    )
    linked = materialize_with_cleanup(
        spark, lambda: _summarize_linked_vectors(nodes, graph.linked)
    )

    component_id = F.coalesce("component_id", "vec_id")
    members = lookup_join(rows.select("vec_id", "digest"), linked, ["digest"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
    neighbour_ids = nodes.selectExpr("node AS neighbour", "least AS other")
    pairs = (
        graph.links.filter("node < neighbour")
        .join(nodes, "node")
        .join(neighbour_ids, "neighbour")
    )
    pairs = pairs.selectExpr(
        "least(least, other) AS vec_id", "greatest(least, other) AS other_id", "cosine"
    )
    return EmbeddingGroups(members, pairs, graph.audit)


def _summarize_linked_vectors(nodes: DataFrame, linked_nodes: DataFrame) -> DataFrame:
    """Return (digest, n_links, component_id) for each vector that has an exact duplicate or a link."""
    linked = nodes.join(linked_nodes, "node", "left").selectExpr(
        "digest",
        "least",
        "coalesce(component, node) AS component",
        "weight - 1 + coalesce(degree, 0) AS n_links",
    )
    linked = materialize(linked.filter("n_links > 0"))
    component_ids = linked.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    return lookup_join(linked, component_ids, ["component"]).select(
        "digest", "n_links", "component_id"
    )
