"""Tests for NN-descent embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpora import (
    VECTOR_SCHEMA,
    random_vectors_near,
    create_df,
    with_conflicting_columns,
)
from tests.support import arrow_table, assert_rows_equal, collect_sorted_rows
from tidebook.llm import balls
from tidebook.llm.embedding_dedup import group_embeddings
from tidebook.llm.nn_descent import NNDescentConfig
from tidebook.llm.queries import embedding_duplicates
from tidebook.plans.staging import materialize

MEMBER_SCHEMA = "group long, node long, vector array<double>, weight long"


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = ids
    while (
        (min_ids := np.where(adjacency, components, ids.max()).min(axis=1))
        != components
    ).any():
        components = min_ids
    return list(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            components.tolist(),
            (ids == components).tolist(),
        )
    )


def make_clustered_rows(seed: int) -> list[tuple]:
    """Generate noise, pairs on both sides of the threshold, a chain, loose and dense clusters, and exact duplicates."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(103, 32))
    angles = np.arange(12)[:, None] * 0.15
    vector_sets = [
        rng.normal(size=(900, 32)),
        *(random_vectors_near(rng, centre, 2, 0.14) for centre in centres[:100]),
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
        random_vectors_near(rng, centres[100], 80, 0.15),
        random_vectors_near(rng, centres[101], 300, 0.05),
        np.tile(centres[102], (500, 1)),
    ]
    vectors = np.concatenate(vector_sets)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    return list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels.tolist())
    )


def test_groups_match_brute_force_with_saturated_neighbour_lists_and_tiling(spark):
    rows = make_clustered_rows(5)
    groups = group_embeddings(
        create_df(spark, VECTOR_SCHEMA, rows),
        descent=NNDescentConfig(dense_links=24, leaf_size=64, tile_size=100),
    )
    assert_rows_equal(groups.members, brute_force_groups(rows))
    links = collect_sorted_rows(groups.links)
    assert groups.audit.recall == 1 and all(
        a < b and 0.98 <= cosine <= 1 for a, b, cosine in links
    )
    assert len(links) < math.comb(270, 2) / 4


def test_descent_improves_recall_and_falls_back_to_exhaustive_search(spark):
    rows = make_clustered_rows(6)
    no_descent, with_descent = (
        group_embeddings(
            create_df(spark, VECTOR_SCHEMA, rows),
            descent=NNDescentConfig(trees=2, leaf_size=4, max_rounds=rounds),
        )
        for rounds in (0, 4)
    )
    assert (
        no_descent.audit.descent_recall < 0.5
        and with_descent.audit.descent_recall > 0.9
        and no_descent.audit.recall == 1
    )
    assert_rows_equal(no_descent.members, brute_force_groups(rows))


@pytest.fixture
def ball_pairs(monkeypatch) -> list[tuple]:
    """Record each candidate ball pair: both weights, and whether its links were counted without comparing vectors."""
    recorded_pairs = []
    original_near_pairs = balls.near_pairs

    def spy_near_pairs(balls_df, threshold):
        pairs_df = original_near_pairs(balls_df, threshold)
        recorded_pairs.extend(
            collect_sorted_rows(
                pairs_df.join(balls_df, "ball").select(
                    "weight", "other_weight", "is_whole"
                )
            )
        )
        return pairs_df

    monkeypatch.setattr(balls, "near_pairs", spy_near_pairs)
    return recorded_pairs


def make_curve_vectors(num_vectors: int) -> tuple[np.ndarray, list[int]]:
    """Return vectors along a winding curve, each linked to about 100 neighbours, and their exact degrees."""
    angles = (
        np.arange(num_vectors)[:, None]
        * np.random.default_rng(7).uniform(0.2, 1.5, 16)
        * math.acos(0.98)
        / 50
    )
    curve = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    unit_vectors = curve / np.linalg.norm(curve.astype(float), axis=1, keepdims=True)
    return (
        curve,
        np.concatenate(
            [
                (batch @ unit_vectors.T >= 0.98).sum(axis=1) - 1
                for batch in np.split(unit_vectors, 20)
            ]
        ).tolist(),
    )


def test_job_groups_elongated_cluster_exactly(spark, lake):
    curve, degrees = make_curve_vectors(1500)
    lake.land(
        "embeddings",
        arrow_table(
            VECTOR_SCHEMA,
            (dict(vec_id=i, embedding=v, label=0) for i, v in enumerate(curve)),
        ),
    )
    assert_rows_equal(
        embedding_duplicates(spark, lake.folder),
        [(i, n, 0, i == 0, 1.0, 1000) for i, n in enumerate(degrees)],
    )


def test_elongated_cluster_has_few_candidate_balls_per_vector(spark, ball_pairs):
    curve, degrees = make_curve_vectors(12_000)
    members_df = materialize(
        create_df(
            spark,
            MEMBER_SCHEMA,
            [(0, node, vector, 1) for node, vector in enumerate(curve.tolist())],
        )
    )
    assert_rows_equal(
        balls.count_links(members_df, 0.98, NNDescentConfig.tile_size)
        .groupBy("node")
        .sum("degree"),
        enumerate(degrees),
    )
    assert 0 < sum(weight for weight, _, _ in ball_pairs) < 6 * len(curve)


def test_tight_cluster_links_are_counted_without_pairwise_comparison(
    spark, ball_pairs, monkeypatch
):
    monkeypatch.setattr(balls, "CENTRES_PER_TILE", 16)
    vectors = (
        random_vectors_near(np.random.default_rng(8), np.ones(8), 300, 0.02).tolist()
        + [[-1.0] * 8] * 40
    )
    rows = [(7, node, vector, 2) for node, vector in enumerate(vectors)]
    members_df = create_df(spark, MEMBER_SCHEMA, rows)
    degrees_df = (
        balls.count_links(members_df, 0.98, ball_size=30).groupBy("node").sum("degree")
    )
    assert_rows_equal(
        degrees_df, [(node, 2 * 299 if node < 300 else 2 * 39) for node in range(340)]
    )
    assert all(is_whole for _, _, is_whole in ball_pairs)


@pytest.mark.parametrize("pairs", [0, 20])
def test_audit_samples_enough_linked_probes_or_reports_null_recall(spark, pairs):
    vectors = np.random.default_rng(9).normal(size=(600, 32))
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(
            np.concatenate([vectors, vectors[:pairs] + 0.01]).tolist()
        )
    ]
    audit = group_embeddings(
        create_df(spark, VECTOR_SCHEMA, rows),
        descent=NNDescentConfig(probes=20, linked_probes=10),
    ).audit
    assert (audit.linked_probes >= 10, audit.recall) == (
        (True, 1.0) if pairs else (False, None)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1], [math.inf, 0]]
    rows = [
        (1, [1.0, 0.0], 7),
        (1, [1.0, 0.0], 7),
        (None, [3e38, 1e30], 7),
        (2, [1e-40, 0.0], 7),
        (3, [1.0, 0.0], 8),
        (4, [1.0, 0.0, 0.0], 7),
        *((5 + i, [1.0, 0.0], None) for i in range(2)),
        *((7 + i, vector, 7) for i, vector in enumerate(invalid_vectors * 2)),
    ]
    members_df = group_embeddings(
        with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows))
    ).members
    expected_linked = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    assert_rows_equal(
        members_df, [*expected_linked, *((i, 0, i, True) for i in range(3, 19))]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_embeddings(create_df(spark, VECTOR_SCHEMA, [])).members.count() == 0
