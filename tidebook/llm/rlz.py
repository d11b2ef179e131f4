"""Word-level relative Lempel-Ziv (RLZ) parsing of a block of text (Kuruppu, Puglisi and Zobel, 2010).

The block is indexed as the reference, and each of its texts is parsed left to right into factors: word sequences
that also occur at an earlier position in the corpus.
"""

from collections.abc import Callable

import numpy as np

from tidebook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from tidebook.llm.texts import Words

# Runs of repeated windows longer than STRETCH_WINDOWS are split, and each step processes at most STRETCHES_PER_STEP
# runs. This bounds the number of steps and the memory per step without changing which words the factors cover.
STRETCH_WINDOWS = 2**13
STRETCHES_PER_STEP = 2**13


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeated doubling. The last two ranges combined may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` words, given the hash of each word."""
    return sliding_reduce(word_hashes, width, lambda left, right: mix64(left) + right)


def find_window_starts(words: Words, window: int) -> np.ndarray:
    """Return the start index of every window that fits within a single text."""
    return concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))


def find_long_factors(
    words: Words, corpus_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each factor of at least `window` words.

    `corpus_offsets` holds the corpus position of each text's first word. Together, the factors cover exactly the
    windows that also occur earlier in the block. A plain greedy parse would miss windows that straddle the end of a
    factor, so parsing resumes at the first such window instead of after the factor. No factor contains a window's
    first occurrence, so the runs between first occurrences are parsed in parallel, even within one text.

    The index is hash-based, but every match is verified word by word, so a collision never produces a false factor.
    """
    symbols = words.values().dictionary_encode().indices.to_numpy()
    text_ends = np.repeat(words.offsets[1:], words.counts)
    seeds, sources = _find_seed_matches(
        symbols,
        find_window_starts(words, window),
        concat_ranges(corpus_offsets, words.counts),
        window,
    )

    starts = [np.zeros(0, np.int64)]
    lengths = [np.zeros(0, np.int64)]
    pending = _group_seed_runs(seeds)
    while len(pending):
        cursors, ends = pending[:STRETCHES_PER_STEP].T
        target_starts = seeds[cursors]
        source_starts = sources[cursors]
        max_lengths = np.minimum(
            text_ends[target_starts] - target_starts,
            text_ends[source_starts] - source_starts,
        )
        match_lengths = _common_lengths(
            symbols,
            target_starts,
            source_starts,
            np.minimum(max_lengths, ends - cursors + window - 1),
        )
        is_long = match_lengths >= window
        starts.append(target_starts[is_long])
        lengths.append(match_lengths[is_long])
        cursors = cursors + np.maximum(match_lengths - window + 1, 1)
        pending = np.concatenate(
            [
                np.column_stack([cursors, ends])[cursors < ends],
                pending[STRETCHES_PER_STEP:],
            ]
        )
    return np.concatenate(starts), np.concatenate(lengths)


def build_coverage_mask(
    size: int, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _find_seed_matches(
    symbols: np.ndarray, window_starts: np.ndarray, positions: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose hash occurs earlier in the corpus, and the earliest occurrence of each."""
    if not len(window_starts):
        return window_starts, window_starts
    hashes = hash_ngrams(mix64(symbols.astype(np.uint64) + 1), window)[window_starts]
    order = np.argsort(hashes)
    entries = window_starts[order]
    bounds = find_run_offsets(hashes[order])
    is_repeat = positions[entries] > np.minimum.reduceat(
        positions[entries], bounds[:-1]
    ).repeat(np.diff(bounds))
    earliest = np.maximum.reduceat(
        np.where(is_repeat, -1, entries), bounds[:-1]
    ).repeat(np.diff(bounds))
    sources = np.full(len(symbols), -1)
    sources[entries[is_repeat]] = earliest[is_repeat]
    seeds = np.flatnonzero(sources >= 0)
    return seeds, sources[seeds]


def _group_seed_runs(seeds: np.ndarray) -> np.ndarray:
    """Return a [start, end) index range into `seeds` for each run of consecutive seeds, splitting long runs."""
    run_keys = seeds - np.arange(len(seeds))
    bounds = find_run_offsets(
        run_keys,
        concat_ranges(0, np.diff(find_run_offsets(run_keys))) // STRETCH_WINDOWS,
    )
    return np.column_stack([bounds[:-1], bounds[1:]])


def _common_lengths(
    symbols: np.ndarray, here: np.ndarray, there: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each position pair, up to a positive limit, using doubling strides."""
    lengths = np.zeros(len(here), np.int64)
    pending = np.arange(len(here))
    stride = 32
    while len(pending):
        widths = np.minimum(limits[pending] - lengths[pending], stride)
        offsets = concat_ranges(lengths[pending], widths)
        is_mismatch = (
            symbols[here[pending].repeat(widths) + offsets]
            != symbols[there[pending].repeat(widths) + offsets]
        )
        stride_ends = lengths[pending] + widths
        lengths[pending] = np.minimum.reduceat(
            np.where(is_mismatch, offsets, stride_ends.repeat(widths)),
            lengths_to_offsets(widths)[:-1],
        )
        pending = pending[
            (lengths[pending] == stride_ends) & (stride_ends < limits[pending])
        ]
        stride = 2 * stride
    return lengths
