"""Find the lexicographically smallest paths in an edge-labelled DAG using prefix doubling.

As in suffix array construction (Manber and Myers, 1993), round k ranks each edge by the first 2^k labels of the
smallest path starting with it, and stores a jump pointer to the node where that prefix ends. The path continues along
that node's lowest-ranked edge, so combining two ranks gives the rank of a prefix twice as long, and composing two
pointers gives the next pointer.
"""

import numpy as np

from tidebook.llm.arrays import lengths_to_offsets


def find_lexicographic_min_paths(
    sources: np.ndarray,
    targets: np.ndarray,
    labels: np.ndarray,
    start_nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated edges of the smallest path from each start node to a sink, and each path's offsets.

    Labels must be small non-negative integers, unique among a node's outgoing edges. The number of rounds is
    logarithmic in the longest path length, and each round is vectorized over all paths.
    """
    sentinel_edge = len(sources)
    num_nodes = (
        max(values.max(initial=0) for values in (sources, targets, start_nodes)) + 2
    )
    # Append a sentinel edge to mark the end of a path. It sorts before all other edges and points to a dummy node.
    ranks, pointers = np.append(labels.astype(np.int64) + 1, 0), np.append(
        targets, num_nodes - 1
    )

    def find_best_edges() -> np.ndarray:
        min_ranks = np.full(num_nodes, np.iinfo(np.int64).max)
        np.minimum.at(min_ranks, sources, ranks[:sentinel_edge])
        best_edges, (min_rank_edges,) = (
            np.full(num_nodes, sentinel_edge),
            (ranks[:sentinel_edge] == min_ranks[sources]).nonzero(),
        )
        best_edges[sources[min_rank_edges]] = min_rank_edges
        return best_edges

    best_edges = find_best_edges()
    (path_ids,) = (best_edges[start_nodes] != sentinel_edge).nonzero()
    path_edges = best_edges[start_nodes[path_ids]]
    while (
        has_next := (next_edges := best_edges[pointers])[path_edges] != sentinel_edge
    ).any():
        path_edges = np.append(path_edges, next_edges[path_edges[has_next]])
        path_ids = np.append(path_ids, path_ids[has_next])
        ranks = np.unique(
            ranks * (ranks.max() + 1) + ranks[next_edges], return_inverse=True
        )[1]
        pointers, best_edges = pointers[next_edges], find_best_edges()
    return path_edges[np.argsort(path_ids, kind="stable")], lengths_to_offsets(
        np.bincount(path_ids, minlength=len(start_nodes))
    )
