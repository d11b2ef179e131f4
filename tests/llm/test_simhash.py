"""Test SimHash near-duplicate grouping against a brute-force comparison of all fingerprint pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    create_df,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    collect_sorted_rows,
    settings,
)
from tidebook.llm.queries import read_table, simhash_duplicates
from tidebook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    near_pairs,
)


def plain_fingerprint(text: str | None) -> int:
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(num_nodes)))


def brute_force_components(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    return find_components(
        len(values),
        np.argwhere(
            np.bitwise_count(values[:, None] ^ values) <= max_distance
        ).tolist(),
    )


def flip_random_bits(
    rng: random.Random, value: int, bits: list[int], count: int
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(bits, count))


def test_fingerprint_matches_reference_implementation():
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b C a B c",
        random_text(random.Random(0), 70_000, vocabulary=1),
    ]:
        assert fingerprint((text or "").encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_count_filter_has_no_false_negatives(distance):
    rng = random.Random(distance)
    values = np.array(
        [
            flip_random_bits(rng, 2**63 + 5, list(range(64)), rng.randrange(5))
            for _ in range(150)
        ],
        np.uint64,
    )
    left, right = near_pairs(
        values.view(np.int64), np.array([150]), np.zeros(1, np.int64), distance
    )
    expected = [
        (a, b)
        for a, b in combinations(values.tolist(), 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert sorted(
        zip(left.view(np.uint64).tolist(), right.view(np.uint64).tolist())
    ) == sorted(expected)


@pytest.mark.parametrize("distance", [2, 3])
def test_connected_components_match_brute_force_with_skewed_shards(spark, distance):
    rng = random.Random(distance)
    uniform = [rng.getrandbits(64) for _ in range(300)]
    neighbors = [
        flip_random_bits(rng, value, list(range(64)), rng.randrange(1, 6))
        for value in uniform
    ]
    skewed = [
        flip_random_bits(rng, uniform[0], list(range(40, 64)), rng.randrange(24))
        for _ in range(1200)
    ]
    dense = [
        flip_random_bits(rng, uniform[1], list(range(12)), rng.randrange(12))
        for _ in range(700)
    ]
    values = sorted({*uniform, *neighbors, *skewed, *dense})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    edges = collect_sorted_rows(
        build_fingerprint_edges(
            create_df(spark, "fingerprint long", zip(signed)), distance
        )
    )
    node_index = {value: i for i, value in enumerate(signed)}
    assert find_components(
        len(values), [(node_index[a], node_index[b]) for a, b in edges]
    ) == brute_force_components(values, distance)


def test_full_table_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *sorted(
            read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
        )
    )
    values = list(map(plain_fingerprint, texts))
    with settings(spark, LARGE_INPUT_CONF):
        expected = [
            (i, f"{value:016x}", ids[root])
            for i, value, root in zip(ids, values, brute_force_components(values))
        ]
        assert_rows_equal(simhash_duplicates(spark, data_dir), expected)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (4, None),
        (2, " "),
        (None, "a b"),
        (7, "A B"),
        (7, "A B"),
        (7, "other words"),
        *[(None, "no id")] * 2,
    ]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    groups_df = find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_rows_equal(
        groups_df, [(4, 2), (2, 2), (None, 7), *[(7, 7)] * 3, *[(None, None)] * 2]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, " "), (7, "A B"), (7, "other words"), (None, "no id")],
    )
    assert_preserves_conflicting_columns(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
