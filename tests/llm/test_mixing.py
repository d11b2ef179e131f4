"""Tests for source mixing by Poisson resampling: copy distribution, source shares and determinism."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    create_df,
    with_conflicting_columns,
)
from tests.support import LARGE_INPUT_CONF, assert_rows_equal, settings
from tidebook.llm.mixing import mix_sources, poisson_cdf, compute_source_rates
from tidebook.llm.queries import read_table, source_mix

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("rate", [1e-9, 0.3, 1, 17.5, 2000, 1e6])
def test_poisson_cdf_matches_cumulative_pmf(rate):
    min_k, cdf = poisson_cdf(rate)
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        for k in range(min_k, min_k + len(cdf))
    ]
    assert cdf == pytest.approx(np.cumsum(pmf), abs=1e-7)


def test_rates_reflect_source_sizes_and_weights(spark):
    docs_df = create_df(
        spark,
        SCHEMA,
        [(1, "x" * 6, "a"), (2, "", "a"), (3, None, "a"), (4, None, None)],
    )
    assert_rows_equal(
        compute_source_rates(docs_df), [("a", 9, 0.75, 7.5 / 9), (None, 1, 0.25, 2.5)]
    )
    assert_rows_equal(
        compute_source_rates(docs_df, {None: 3, "absent": 5}, epochs=2),
        [("a", 9, 0.0, 0.0), (None, 1, 1.0, 20.0)],
    )
    assert_rows_equal(
        compute_source_rates(docs_df, boosts={None: 3, "absent": 5}),
        [("a", 9, 0.5, 5 / 9), (None, 1, 0.5, 5.0)],
    )
    with pytest.raises(ValueError, match="negative"):
        compute_source_rates(docs_df, {"a": -1})


def test_mix_matches_target_shares_and_shuffles_deterministically(spark):
    small_sources = ["rare", None, "unwanted"]
    docs_df = create_df(
        spark,
        SCHEMA,
        [(i, "text", "hot" if i % 10 else small_sources[i % 3]) for i in range(30_000)],
    )
    rates_df = compute_source_rates(docs_df, {"hot": 5, "rare": 3, None: 2})
    mixed_rows = mix_sources(docs_df, rates_df).collect()
    shares = {
        source: count / 30_000
        for source, count in Counter(row.source for row in mixed_rows).items()
    }
    assert shares == pytest.approx({"hot": 0.5, "rare": 0.3, None: 0.2}, abs=0.015)

    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert np.var([copy_counts[i] for i in range(0, 30_000, 30)]) == pytest.approx(
        9, rel=0.15
    )
    assert sorted((row.doc_id, row.copy) for row in mixed_rows) == [
        (i, n) for i in sorted(copy_counts) for n in range(copy_counts[i])
    ]
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert (
        abs(
            np.corrcoef([row.doc_id for row in mixed_rows], range(len(mixed_rows)))[
                0, 1
            ]
        )
        < 0.03
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert mix_sources(docs_df.repartition(3), rates_df).collect() == mixed_rows
    assert mix_sources(docs_df, rates_df, seed=1).first() != mixed_rows[0]


def test_copy_count_matches_inverse_cdf_of_row_hash(spark):
    docs_df = create_df(
        spark, SCHEMA, [(i, f"text {i}", "ab"[i % 7 == 0]) for i in range(2000)]
    )
    rates_df = compute_source_rates(docs_df, {"a": 1, "b": 2})
    expected = []
    hashed_df = docs_df.join(rates_df, "source").select(
        "doc_id", "rate", F.xxhash64(F.lit(0), "doc_id", "text")
    )
    for doc_id, rate, signed_hash in hashed_df.collect():
        remaining_mass, copies = ((signed_hash % 2**64 >> 12) + 0.5) / 2**52, 0
        while (
            remaining_mass := remaining_mass
            - math.exp(-rate) * rate**copies / math.factorial(copies)
        ) > 0:
            copies += 1
        expected += [(doc_id, copy) for copy in range(copies)]
    assert_rows_equal(mix_sources(docs_df, rates_df).select("doc_id", "copy"), expected)


def test_upsamples_edge_case_rows_thousands_of_times(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMA, [(None, None, None), (1, "", "a"), (1, "", "a")])
    )
    mixed_df = mix_sources(
        docs_df, compute_source_rates(docs_df, temperature=1, epochs=3000)
    )
    counts_df = mixed_df.groupBy("source").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copies")
    )
    for _, row_count, distinct_copies, copies in counts_df.collect():
        assert distinct_copies == copies == pytest.approx(
            3000, rel=0.1
        ) and row_count in (copies, 2 * copies)
    assert_preserves_conflicting_columns(mixed_df, "rate", "copy")


def test_preserves_long_text_and_handles_empty_input(spark):
    long_text_df = create_df(spark, SCHEMA, [(1, "x" * 3_000_000, "a")])
    empty_df = create_df(spark, SCHEMA, [])
    assert (
        mix_sources(long_text_df, compute_source_rates(long_text_df, epochs=9))
        .select(F.min(F.length("text")))
        .first()[0]
        == 3_000_000
    )
    assert mix_sources(empty_df, compute_source_rates(empty_df)).count() == 0


def test_full_table_row_count_is_approximately_preserved(spark, data_dir):
    input_count = read_table(spark, data_dir, "documents").count()
    assert source_mix(spark, data_dir).count() == pytest.approx(input_count, rel=0.15)
