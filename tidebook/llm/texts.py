"""Flat NumPy views of Arrow text batches, for vectorized word-level processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidebook.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_slices,
)

# Word separator bytes.
WHITESPACE = b" \t\n\v\f\r"

# Bytes of text a task processes at a time. The intermediate arrays use roughly 30 times as much memory.
CHUNK_BYTES = 2**20


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Hashes are deterministic across processes."""
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    remaining_bytes = (np.repeat(lengths, block_counts) - block_offsets).astype(
        np.uint64
    )
    values = uint64_windows[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64(mix64(values) + remaining_bytes * GOLDEN_GAMMA)),
        ]
    )
    return np.diff(prefix_sums[lengths_to_offsets(block_counts)])


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and its value offsets. The array must have no nulls."""
    _, offset_buffer, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` as a zero-copy binary array with one value per pair of consecutive element offsets."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` bytes each, without splitting any text."""
    return iter_slices(find_run_offsets(flatten(texts)[1][:-1] // chunk_bytes))


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose `text` column holds about `chunk_bytes` bytes."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class Words:
    """Texts split into words. Word i is `data[starts[i]:ends[i]]`; text t has words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        data, text_offsets = flatten(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = np.frombuffer(
            data.tobytes().translate(bytes(b not in separators for b in range(256))),
            bool,
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return cls(
            data,
            starts,
            np.flatnonzero(is_boundary & prev_in_word),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or of its first `max_bytes` bytes if given."""
        return hash_spans(
            self.data, self.starts, (self.ends - self.starts).clip(max=max_bytes)
        )


@dataclass(frozen=True)
class Lexicon:
    """A hash index over distinct binary values, with vectorized lookup."""

    values: pa.Array

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hash_values(self.values)
        order = np.argsort(hashes)
        return hashes[order], order

    def find(self, queries: pa.Array) -> np.ndarray:
        """Return the index of each query value, or -1 if absent. Hash collisions are resolved by comparing bytes."""
        (hashes, order), query_hashes = self._by_hash, _hash_values(queries)
        indices = np.full(len(queries), -1)
        pending = np.argsort(query_hashes)
        probes = hashes.searchsorted(query_hashes[pending])
        while len(pending):
            is_candidate = probes < len(hashes)
            is_candidate[is_candidate] = (
                hashes[probes[is_candidate]] == query_hashes[pending[is_candidate]]
            )
            pending = pending[is_candidate]
            probes = probes[is_candidate]
            is_equal = pc.equal(
                self.values.take(order[probes]), queries.take(pending)
            ).to_numpy(zero_copy_only=False)
            indices[pending[is_equal]] = order[probes[is_equal]]
            pending = pending[~is_equal]
            probes = probes[~is_equal] + 1
        return indices


def _hash_values(values: pa.Array) -> np.ndarray:
    data, offsets = flatten(values)
    return hash_spans(data, offsets[:-1], np.diff(offsets))
