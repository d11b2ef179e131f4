"""Test consistent hashing with bounded loads against a row-by-row reference implementation."""

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    create_df,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_INPUT_CONF,
    arrow_table,
    assert_rows_equal,
    collect_sorted_rows,
    settings,
)
from tidebook.llm.queries import document_shards
from tidebook.llm.sharding import assign_shards, hash_key_to_ring, build_hash_ring


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    loads = Counter(shard for shard, _ in assignments)
    assert {loads[shard] for shard in range(num_shards)} <= {
        len(assignments) // num_shards,
        -(-len(assignments) // num_shards),
    }
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]


@pytest.mark.parametrize(
    ("virtual_nodes", "slack", "room"),
    [(3, 0.0, [201] * 3 + [200] * 2), (20, 0.05, [211] * 5)],
)
def test_assigns_each_row_to_first_clockwise_shard_with_capacity(
    spark, virtual_nodes, slack, room
):
    docs_df = spark.range(1003).toDF("doc_id")
    ring = collect_sorted_rows(build_hash_ring(spark, 5, virtual_nodes))
    loads = Counter()
    expected = []
    for position, doc_id in collect_sorted_rows(
        docs_df.select(hash_key_to_ring(F.col("doc_id")), "doc_id")
    ):
        start_index = bisect_left(ring, (position,))
        shard = next(
            shard
            for _, shard in ring[start_index:] + ring
            if loads[shard] < room[shard]
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows_equal(
            assign_shards(docs_df, 5, virtual_nodes=virtual_nodes, slack=slack),
            expected,
        )


def test_adding_a_shard_reassigns_few_rows(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(docs_df, num_shards).select("doc_id", "shard").collect())
        for num_shards in (16, 17)
    )
    assert (
        sum(before[doc_id] != after[doc_id] for doc_id in before)
        < 2.5 * len(before) / 17
    )


@pytest.mark.parametrize("ids", [[], [4], [7] * 200 + [None] * 150 + list(range(99))])
def test_shards_stay_balanced_with_small_inputs_and_skewed_or_null_keys(spark, ids):
    sharded_df = assign_shards(
        with_conflicting_columns(
            create_df(spark, DOCUMENT_SCHEMA, [(i, None) for i in ids])
        ),
        16,
    )
    assert sharded_df.count() == len(ids)
    assert_balanced_and_contiguous(
        collect_sorted_rows(sharded_df.select("shard", "slot")), 16
    )
    if ids:
        assert_preserves_conflicting_columns(sharded_df, "shard", "slot")


def test_full_table_is_sharded_without_python_udfs(spark, data_dir):
    sharded_df = document_shards(spark, data_dir)
    assert_balanced_and_contiguous(
        collect_sorted_rows(sharded_df.select("shard", "slot")), 16
    )
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    assert [dtype for _, dtype in sharded_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]


def test_size_and_checksum_use_utf8_bytes_and_treat_null_as_empty(lake):
    lake.land(
        "documents",
        arrow_table(
            DOCUMENT_SCHEMA,
            [{"doc_id": i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)],
        ),
    )
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [(i, len(data) + 1, zlib.crc32(data)) for i, data in enumerate(encoded)]
    assert lake.run(document_shards, "doc_id", "size", "text_crc32") == expected
