"""Near-duplicate detection with SimHash, using a byte-position inverted index and a count filter.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. Pairs are therefore counted
across the posting lists of each (position, byte), and only those with at least 8 - d matches are compared bit by bit.

A single index over the whole corpus would have only 2,048 posting lists, each holding 1/256 of all fingerprints, so
the index is partitioned into buckets. A bucket holds the fingerprints that match in 7 - d selected bytes, and enough
byte combinations are used that every near-duplicate pair shares a bucket. Oversized buckets are split recursively
on their remaining bits.
"""

import json
from functools import cache, partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidebook.llm.arrays import (
    find_component_roots,
    concat_ranges,
    find_run_offsets,
    iter_slices,
)
from tidebook.llm.frames import (
    Batches,
    map_batches,
    apply_text_udf,
    ensure_min_parallelism,
    text_bytes,
)
from tidebook.plans.graphs import connected_components
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize, materialize_with_cleanup

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEED = 42

# Larger buckets are split again. Their fingerprints vary in more than 8 bits, so a split is always possible.
MAX_BUCKET_SIZE = 256

# Per-task batch sizes: the approximate number of pairs counted at once, and the number of shingle hashes summed at once.
PAIRS_PER_BATCH = 2**19
SHINGLES_PER_BATCH = 2**16 - 1


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return one (doc_id, fingerprint, component_id) row per input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and `component_id` is the smallest
    id in the connected component. Texts without words have fingerprint 0 and are matched like any other. Null ids sort
    last, so `component_id` is null only if every id in the group is null. Duplicate rows each produce a result, long
    texts are not truncated, other columns are not read, and empty input returns no rows.
    """
    grouped = _assign_groups(documents, shingle_words, max_distance)
    return grouped.select(
        "row.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per `find_near_duplicate_groups` group, choosing one with the smallest id."""
    canonical_keys = materialize(
        _assign_groups(documents, shingle_words, max_distance)
        .filter("row = first")
        .groupBy("first")
        .count()
    )
    canonical_docs = documents.join(
        canonical_keys, _row_key(documents) == canonical_keys["first"], "left_semi"
    )
    return (
        canonical_docs
        if canonical_keys.filter("count > 1").isEmpty()
        else canonical_docs.dropDuplicates(["doc_id", "text"])
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Build (src, dst) edges between distinct `fingerprint` values, with the same connectivity as all near-duplicate pairs.

    Each task reduces its verified pairs to a spanning forest, which avoids a quadratic edge count for large groups.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("A byte index needs a distance from 0 to 6 bits")

    def build_edges(batches: Batches) -> Batches:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for chunk in iter_slices(
                find_run_offsets(np.cumsum(sizes**2) // (2 * PAIRS_PER_BATCH))
            ):
                members = batch["members"][chunk].flatten().to_numpy()
                masks = batch["mask"][chunk].to_numpy()
                yield _build_spanning_forest(
                    *near_pairs(members, sizes[chunk], masks, max_distance)
                )

    return map_batches(
        _build_candidate_buckets(fingerprints, max_distance),
        build_edges,
        "src long, dst long",
    )


def near_pairs(
    members: np.ndarray, sizes: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the fingerprint pairs within `max_distance` in each bucket.

    `members` holds consecutive buckets of the given `sizes`. Members of a bucket match on the bits of its mask.
    """
    min_matches = 8 - max_distance
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    member_bytes = members.view(np.uint8).reshape(-1, 8)
    # All members share the bucket's key bytes, so these count as matches for every pair without a posting list.
    is_key_byte = masks.view(np.uint8).reshape(-1, 8) == 0xFF
    is_implicit_match = is_key_byte & (is_key_byte.cumsum(axis=1) < min_matches)

    matches = []
    for position in range(8):
        rows = np.flatnonzero(~is_implicit_match[bucket_ids, position])
        terms = bucket_ids[rows] * 256 + member_bytes[rows, position]
        order = np.argsort(terms, kind="stable")
        postings = rows[order]
        list_offsets = find_run_offsets(terms[order])
        n_following = (
            np.repeat(list_offsets[1:], np.diff(list_offsets))
            - np.arange(len(rows))
            - 1
        )
        matches.append(
            np.repeat(postings, n_following) << 32
            | postings[concat_ranges(np.arange(len(rows)) + 1, n_following)]
        )
    pairs, match_counts = np.unique(np.concatenate(matches), return_counts=True)

    candidates = pairs[
        match_counts + is_implicit_match.sum(axis=1)[bucket_ids[pairs >> 32]]
        >= min_matches
    ]
    left = members[candidates >> 32]
    right = members[candidates & 0xFFFFFFFF]
    is_near = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return left[is_near], right[is_near]


def _row_key(documents: DataFrame) -> Column:
    """Build a sort key that orders rows by id, nulls last, with the text hash as a tiebreaker."""
    doc_id = documents["doc_id"]
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(documents["text"]).alias("hash"),
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (row, fingerprint, first) rows, where `row` is the row key and `first` is the smallest key in its group."""
    spark = documents.sparkSession

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(fingerprint, shingle_words=shingle_words), texts.to_pylist()),
            pa.int64(),
        )

    def build_groups() -> DataFrame:
        distinct_fingerprints = materialize(
            fingerprinted.groupBy("fingerprint").agg(F.min("row").alias("first"))
        )
        components = connected_components(
            build_fingerprint_edges(distinct_fingerprints, max_distance)
        ).toDF("fingerprint", "component")
        labelled = lookup_join(distinct_fingerprints, components, ["fingerprint"])
        matched = materialize(labelled.filter("component IS NOT NULL"))
        canonical_keys = matched.groupBy("component").agg(F.min("first").alias("first"))
        merged = lookup_join(matched.drop("first"), canonical_keys, ["component"])
        return merged.unionByName(labelled.filter("component IS NULL")).drop(
            "component"
        )

    texts = ensure_min_parallelism(
        documents.select(_row_key(documents).alias("row"), text_bytes())
    )
    fingerprinted = materialize(
        texts.select(
            "row",
            apply_text_udf(spark, compute_fingerprints, "long", F.col("text")).alias(
                "fingerprint"
            ),
        )
    )
    return lookup_join(
        fingerprinted, materialize_with_cleanup(spark, build_groups), ["fingerprint"]
    )


def _build_candidate_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build (mask, members) buckets of 2 to MAX_BUCKET_SIZE fingerprints that match on the mask's bits.

    Every near-duplicate pair shares at least one bucket.
    """
    pending, masks, finalized = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        refinements_json = json.dumps(
            {mask: _refine_mask(mask, max_distance) for mask in masks}
        )
        refined_masks = F.from_json(
            F.lit(refinements_json), "map<string, array<long>>"
        )[F.col("mask").cast("string")]
        entries = pending.select("fingerprint", F.explode(refined_masks).alias("mask"))
        entries = (entries.distinct() if finalized else entries).withColumn(
            "bits", F.expr("fingerprint & mask")
        )
        oversized = materialize(
            entries.groupBy("mask", "bits")
            .count()
            .filter(F.col("count") > MAX_BUCKET_SIZE)
        )
        if masks := (
            []
            if oversized.isEmpty()
            else oversized.agg(F.collect_set("mask")).first()[0]
        ):
            flagged = materialize(lookup_join(entries, oversized, ["mask", "bits"]))
            entries = flagged.filter("count IS NULL")
            pending = flagged.filter("count IS NOT NULL")
        finalized.append(entries.select("mask", "bits", "fingerprint"))
    buckets = (
        reduce(DataFrame.union, finalized)
        .groupBy("mask", "bits")
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    return buckets.filter(F.size("members") > 1).select("mask", "members")


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into eight parts (initially the bytes) and extend the mask by each covering combination."""
    free_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    ).view(np.int64)
    part_masks = [int(bits.sum()) for bits in np.array_split(free_bits, 8)]
    return [
        mask + sum(part_masks[part] for part in combo)
        for combo in _build_covering_combinations(max_distance)
    ]


@cache
def _build_covering_combinations(max_distance: int) -> list[tuple[int, ...]]:
    """Greedily select combinations of 7 - d out of eight parts so that any d parts are disjoint from at least one.

    For d = 3 this gives 14 combinations.
    """
    uncovered, selected = [
        set(parts) for parts in combinations(range(8), max_distance)
    ], []
    while uncovered:
        candidates = combinations(range(8), 7 - max_distance)
        selected.append(
            max(
                candidates,
                key=lambda combo: sum(parts.isdisjoint(combo) for parts in uncovered),
            )
        )
        uncovered = [parts for parts in uncovered if not parts.isdisjoint(selected[-1])]
    return selected


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = find_component_roots(len(nodes), *endpoints)
    is_child = nodes != nodes[roots]
    return pa.record_batch({"src": nodes[is_child], "dst": nodes[roots][is_child]})
