"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

An M-tree requires a metric, so each vector is augmented with an extra component that places it on a common sphere.
Queries use 0 for that component, so Euclidean distance decreases as the inner product increases (Bachrach et al.,
2014). Distances are used only for pruning, with a tolerance for rounding error. Components are integers stored as
doubles, and scores are exact at any magnitude.
"""

import heapq
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, product
from typing import NamedTuple

import numpy as np

# Pruning tolerance relative to the vector norms. The rounding error of a distance is far smaller than this.
TOLERANCE = 1e-6

# If the product of two vectors' norms is below this, every partial sum of their inner product is exact as a double.
MAX_EXACT_DOUBLE = 2.0**52


@dataclass(frozen=True)
class SphericalMetric:
    """Distance metric for vectors with at most `dimensions` components and a squared norm up to `square_radius`."""

    dimensions: int
    square_radius: float

    def distances(self, points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the pairwise distances between points and pivots after lifting both onto the sphere."""
        return np.sqrt(
            np.maximum(
                2 * (self.square_radius - self._lift(points) @ self._lift(pivots).T), 0
            )
        )

    def _lift(self, points: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                points,
                np.sqrt(np.maximum(self.square_radius - (points**2).sum(axis=1), 0)),
            ]
        )


class QueryBatch:
    """A batch of query vectors, tracking each query's current top-k hits and minimum score for new candidates."""

    def __init__(
        self,
        vectors: np.ndarray,
        metric: SphericalMetric,
        k: int = 0,
        min_scores: np.ndarray | None = None,
    ):
        self.vectors = vectors
        self.floors = (
            np.full(len(vectors), -np.inf)
            if min_scores is None
            else np.nextafter(min_scores, -np.inf)
        )
        self.best_scores = np.full((len(vectors), k), -np.inf)
        self.best_ids = np.zeros((len(vectors), k), np.int64)
        self._lengths = np.linalg.norm(vectors, axis=1)
        self._squares = self._lengths**2 + metric.square_radius

    def scores(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the exact inner products of the selected queries and `points`, using Python ints for large values."""
        scores = self.vectors[rows] @ points.T
        large_pairs = np.argwhere(
            np.outer(self._lengths[rows], np.linalg.norm(points, axis=1))
            >= MAX_EXACT_DOUBLE
        )
        scores = scores.astype(object) if len(large_pairs) else scores
        for row, entry in large_pairs:
            scores[row, entry] = sum(
                int(x) * int(y) for x, y in zip(self.vectors[rows[row]], points[entry])
            )
        return scores

    def distances(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(self._squares[rows, None] - 2 * self.vectors[rows] @ points.T, 0)
        )

    def reach(self, rows: np.ndarray) -> np.ndarray:
        """Return each selected query's search radius, beyond which no vector can meet its minimum score."""
        squared_norms = self._squares[rows]
        return np.sqrt(
            np.maximum(squared_norms - 2 * self.floors[rows], 0)
        ) + TOLERANCE * np.sqrt(squared_norms)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a page's scores into the top-k hits and update the minimum scores. Ties go to the smaller id."""
        may_improve = (scores >= self.floors[rows, None]).any(axis=1)
        rows, scores = rows[may_improve], scores[may_improve]
        ids = np.column_stack([self.best_ids[rows], np.broadcast_to(ids, scores.shape)])
        scores, id_order = np.column_stack(
            [self.best_scores[rows], scores]
        ), np.argsort(ids, axis=1)
        score_order = np.argsort(
            -np.take_along_axis(scores, id_order, 1), axis=1, kind="stable"
        )
        top_k = np.take_along_axis(
            id_order, score_order[:, : self.best_ids.shape[1]], 1
        )
        self.best_scores = self.best_scores.astype(scores.dtype, copy=False)
        self.best_scores[rows], self.best_ids[rows] = (
            np.take_along_axis(values, top_k, 1) for values in (scores, ids)
        )
        kth_scores = np.nextafter(self.best_scores[rows, -1].astype(float), -np.inf)
        self.floors[rows] = np.maximum(self.floors[rows], kth_scores)

    def hits(self) -> list[tuple[int, int, int]]:
        """Return (row, id, score) for each top-k hit that meets its query's minimum score, best first per query."""
        indices = np.nonzero(
            (self.best_scores >= self.floors[:, None]) & (self.best_scores > -np.inf)
        )
        return list(
            zip(
                indices[0].tolist(),
                self.best_ids[indices].tolist(),
                map(int, self.best_scores[indices]),
            )
        )


class Page(NamedTuple):
    """A tree node. Leaves hold data vectors; internal nodes hold routing vectors with a child and a covering radius."""

    ids: np.ndarray
    points: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def bulk_load(
    ids: np.ndarray, points: np.ndarray, metric: SphericalMetric, page_size: int
) -> list[Page]:
    """Return a new tree's pages, root first. Vectors are partitioned by nearest sampled pivot until they fit a page."""
    rng, pages = np.random.default_rng(0), []
    pending = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
    while pending:
        rows, parent_distances = pending.popleft()
        if len(rows) <= page_size:
            pages.append(
                Page(
                    ids[rows],
                    points[rows],
                    parent_distances,
                    np.zeros(len(rows)),
                    np.zeros(0, np.int64),
                )
            )
            continue
        pivots = rng.choice(
            len(rows),
            min(page_size, len(rows), -(-3 * len(rows) // (2 * page_size))),
            False,
        )
        distances = metric.distances(points[rows], points[rows[pivots]])
        nearest = distances.argmin(axis=1)
        if (nearest == nearest[0]).all():
            # Duplicate vectors cannot be separated by distance, so assign them round-robin.
            nearest = np.arange(len(rows)) % len(pivots)
        used_pivots = np.unique(nearest)
        partitions = [
            (rows[nearest == pivot], distances[nearest == pivot, pivot])
            for pivot in used_pivots
        ]
        radii = np.array([pivot_distances.max() for _, pivot_distances in partitions])
        children = len(pages) + 1 + len(pending) + np.arange(len(used_pivots))
        routing_rows = rows[pivots[used_pivots]]
        pages.append(
            Page(
                ids[routing_rows],
                points[routing_rows],
                parent_distances[pivots[used_pivots]],
                radii,
                children,
            )
        )
        pending.extend(partitions)
    return pages


def best_first_search(
    pages: Sequence[Page], queries: QueryBatch, excluded: np.ndarray | None = None
) -> int:
    """Update `queries` in place with their top-k hits and return the number of scores computed.

    `excluded` optionally gives one id to skip per query. Pages are visited in order of the lower bound on the distance
    to their subtree. All queries whose search radius overlaps a page are evaluated in one matrix multiplication. An
    entry is pruned if the triangle inequality on its stored parent distance rules it out for all of those queries.
    Each query first descends directly to its nearest leaf, so that batching does not delay its initial score bound.
    """
    all_rows = np.arange(len(queries.vectors))
    num_scores = 0
    push_counter = count(1)
    frontier = [(False, 0.0, 0, pages[0], all_rows, *np.zeros((2, len(all_rows))))]
    while frontier:
        is_backtracking, _, _, page, rows, bounds, query_parent_distances = (
            heapq.heappop(frontier)
        )
        search_radii = queries.reach(rows)
        is_candidate = (
            np.abs(page.parent_distances - query_parent_distances[:, None])
            <= search_radii[:, None] + page.radii
        )
        is_candidate &= (bounds <= search_radii)[:, None]
        rows, (entries,) = (
            rows[is_candidate.any(axis=1)],
            is_candidate.any(axis=0).nonzero(),
        )
        num_scores += len(rows) * len(entries)
        if len(rows) and len(page.children):
            distances = queries.distances(rows, page.points[entries])
            bounds = distances - page.radii[entries]
            nearest = distances.argmin(axis=1)
            for (entry, child), is_deferred in product(
                enumerate(page.children[entries]), (False, True)
            ):
                if (
                    mask := (is_backtracking | (nearest != entry)) == is_deferred
                ).any():
                    visit = (
                        pages[child],
                        rows[mask],
                        bounds[mask, entry],
                        distances[mask, entry],
                    )
                    heapq.heappush(
                        frontier,
                        (
                            is_deferred,
                            bounds[mask, entry].min(),
                            next(push_counter),
                            *visit,
                        ),
                    )
        elif len(rows):
            scores = queries.scores(rows, page.points[entries])
            if excluded is not None:
                scores[excluded[rows, None] == page.ids[entries]] = -np.inf
            queries.offer(rows, scores, page.ids[entries])
    return num_scores
