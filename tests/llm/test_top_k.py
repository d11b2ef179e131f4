"""Test M-tree top-k search against brute-force scoring."""

import math

import numpy as np
import pytest

from tests.llm.corpora import (
    VECTOR_SCHEMA,
    random_vectors_near,
    create_df,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql_definition,
    assert_rows_equal,
    settings,
)
from tidebook.llm import top_k
from tidebook.llm.mtree import QueryBatch, SphericalMetric, best_first_search, bulk_load
from tidebook.llm.queries import nearest_embeddings


def brute_force_top_k(
    points: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = (points @ points[query_id]).tolist()
    return [
        (scores[i], i)
        for i in sorted(
            set(range(len(points))) - {query_id}, key=lambda i: (-scores[i], i)
        )[:k]
    ]


def build_tree(points: np.ndarray, page_size: int):
    points = points.astype(float)
    metric = SphericalMetric(points.shape[1], float((points**2).sum(axis=1).max()))
    return bulk_load(np.arange(len(points)), points, metric, page_size), metric


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 3), (3, 2), (8, 1000), (4, 10**9), (64, 50), (2, 1)]
)
def test_tree_returns_exact_top_k_with_ties_and_duplicates(dimensions, spread):
    points = np.random.default_rng(dimensions).integers(
        1 - spread, spread, (700, dimensions)
    )
    pages, metric = build_tree(points, page_size=8)
    assert max(len(page.ids) for page in pages) <= 8
    query_batch = QueryBatch(points[::25].astype(float), metric, 5)
    query_ids = np.arange(0, 700, 25)
    best_first_search(pages, query_batch, excluded=query_ids)
    expected = (brute_force_top_k(points, query_id, 5) for query_id in query_ids)
    assert query_batch.hits() == [
        (row, vec_id, score)
        for row, hits in enumerate(expected)
        for score, vec_id in hits
    ]


def test_bounds_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(0)
    points = (
        256
        * np.concatenate(
            [
                random_vectors_near(rng, centroid, 100, 0.1)
                for centroid in rng.normal(size=(60, 16))
            ]
        )
    ).astype(int)
    pages, metric = build_tree(points, page_size=32)
    assert (
        best_first_search(pages, QueryBatch(points[::100].astype(float), metric, 5))
        / 60
        < len(points) / 5
    )


def test_search_is_exact_across_multiple_cells_trees_and_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "QUERIES_PER_TASK", 16)
    rng = np.random.default_rng(1)
    clusters = [
        random_vectors_near(rng, centroid, 60, 0.2) * rng.uniform(0.5, 2)
        for centroid in rng.normal(size=(10, 8))
    ]
    vectors = rng.permutation(
        np.concatenate([*clusters, np.ones((300, 8)), np.zeros((20, 8))])
    ).astype(np.float32)
    with settings(spark, LARGE_INPUT_CONF):
        points_df = top_k.quantize(
            create_df(
                spark,
                VECTOR_SCHEMA,
                [(i, vector, None) for i, vector in enumerate(vectors.tolist())],
            )
        )
        result_df = top_k.search(
            top_k.build_index(points_df, tree_size=100, page_size=8),
            points_df.filter("vec_id % 10 = 0"),
            7,
        )
        quantized = np.floor(256 * vectors.astype(float)).astype(int)
        expected = {
            query_id: enumerate(brute_force_top_k(quantized, query_id, 7), 1)
            for query_id in range(0, len(quantized), 10)
        }
        assert_rows_equal(
            result_df,
            [
                (query_id, rank, i, score)
                for query_id in expected
                for rank, (score, i) in expected[query_id]
            ],
        )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (0, [1.0, -0.001]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (None, [9.0, 0.0]),
        *enumerate(invalid_vectors, 3),
    ]
    points_df = top_k.quantize(
        with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows))
    )
    result_df = top_k.search(
        top_k.build_index(points_df), points_df.filter("vec_id != 1"), 5
    )
    assert_rows_equal(
        result_df, [(0, 1, 1, 256 * 512), (0, 2, 2, 0), (2, 1, 0, 0), (2, 2, 1, 0)]
    )


def test_scores_any_magnitude_exactly_and_raises_only_if_returned_score_overflows(
    spark,
):
    vectors = [
        [1, 2**-8],
        [1e7, 0],
        [0.5, 0],
        [2.0**40, 0],
        [2.0**40, 2**-8],
        [-3e38, 0],
        [2.0**100, -(2.0**108)],
    ]
    points_df = top_k.quantize(create_df(spark, VECTOR_SCHEMA, enumerate(vectors)))
    index = top_k.build_index(points_df, tree_size=4, page_size=2)
    query_df = points_df.filter("vec_id = 0")
    expected = [(4, 2**56 + 1), (3, 2**56), (1, 655_360_000_000), (2, 2**15), (6, 0)]
    assert_rows_equal(
        top_k.search(index, query_df, 5),
        [(0, rank, *hit) for rank, hit in enumerate(expected, 1)],
    )
    with pytest.raises(Exception, match="score of 5 for query 0 does not fit"):
        top_k.search(index, query_df, 6).collect()


def test_empty_index_returns_no_results(spark):
    empty_df, query_df = (
        top_k.quantize(create_df(spark, VECTOR_SCHEMA, rows))
        for rows in ([], [(0, [1.0])])
    )
    assert top_k.search(top_k.build_index(empty_df), query_df, 5).count() == 0


def test_full_table_matches_sql_definition(spark, data_dir):
    assert_matches_sql_definition(
        nearest_embeddings(spark, data_dir), "nearest_embeddings", data_dir
    )
