"""Vectorized NumPy helpers for tasks that process many runs or groups at once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offsets of runs of rows that are equal in all columns, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def iter_slices(offsets: np.ndarray) -> Iterator[slice]:
    """Iterate over the slices between consecutive offsets."""
    return map(slice, offsets[:-1].tolist(), offsets[1:].tolist())


def align_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Re-chunk batches sorted by a numeric key column so that no key spans two batches."""
    pending = []
    for batch in batches:
        keys = batch[key_column].to_numpy()
        last_run_start = keys.searchsorted(keys[-1])
        if last_run_start or (
            pending and pending[-1][key_column][-1].as_py() != keys[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """For each node from 0 to `num_nodes - 1`, return the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    edges = np.stack([src, dst])
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix of unit-norm rows. Scaling first avoids overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("rd,rd->r", matrix, matrix))[:, None]
