"""Tests for the sparse divergence audit against a dense computation over every group and term."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support import (
    LARGE_INPUT_CONF,
    arrow_table,
    assert_matches_sql_definition,
    assert_rows_equal,
    run_duckdb_query,
    collect_sorted_rows,
    settings,
)
from tidebook.definitions import load_definition_sql
from tidebook.llm.divergence import (
    find_distinctive_terms,
    compute_source_divergences,
    compute_term_distributions,
)
from tidebook.llm.queries import read_table, source_divergence_audit

SCHEMA = "text string, lang string, source string"


def make_skewed_rows() -> list[tuple]:
    """Build rows with one hot source and many small ones.

    Also includes a language whose terms are all filtered out, a single-source language, and a group with no terms.
    """
    rng = random.Random(11)
    words = [
        "".join(rng.choices("abcXYZÄä日", k=rng.randint(1, 4))) for _ in range(500)
    ]

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(words[: rng.choice([5, 50, 500])]) + rng.choice(" \n7_'[")
            for _ in range(num_words)
        )

    sources = ["hot"] * 15 + [None, "", "é", "Z", *(f"s{n}" for n in range(20))]
    languages = ["en", "en", "de", None, ""]
    rows = [
        (make_text(rng.randrange(40)), rng.choice(languages), rng.choice(sources))
        for _ in range(600)
    ]
    rows += [(text, "en", "odd") for text in EDGE_CASE_TEXTS * 3] + [
        (make_text(200_000), "de", "long"),
        ("1 2 3", "en", "digits"),
    ]
    return rows + [
        ("once", "bare", "a"),
        ("twice", "bare", "b"),
        (None, "bare", "c"),
        *[("alone", "lone", "a")] * 3,
    ]


def test_sharded_sparse_aggregation_matches_dense_sums(spark, lake):
    lake.land(
        "documents",
        arrow_table(
            SCHEMA,
            [dict(zip(("text", "lang", "source"), row)) for row in make_skewed_rows()],
        ),
    )
    expected = collect_sorted_rows(
        run_duckdb_query(lake.folder, load_definition_sql("source_divergence_audit"))
    )
    documents_df = with_conflicting_columns(
        read_table(spark, lake.folder, "documents")
    ).withColumn("peer", F.lit("own"))
    with settings(spark, LARGE_INPUT_CONF):
        distributions = compute_term_distributions(documents_df)
        results = {
            "pair": compute_source_divergences(distributions, shard_postings=200),
            "term": find_distinctive_terms(distributions),
        }
        for part, result_df in results.items():
            assert_rows_equal(
                result_df, [(*row[:2], *row[3:]) for row in expected if row[2] == part]
            )


def test_two_sources_match_hand_computed_values(spark):
    distributions = compute_term_distributions(
        create_df(spark, SCHEMA, [("x X x", "en", "a"), ("y", "en", "b")]),
        min_documents=1,
    )
    dist_a = (800_000_001, 200_000_001)
    dist_b = (333_333_334, 666_666_667)
    pooled = (666_666_667, 333_333_334)
    divergence_ab, divergence_ba = (
        sum((p - q) ** 2 // q for p, q in zip(*pair))
        for pair in ((dist_a, dist_b), (dist_b, dist_a))
    )
    assert_rows_equal(
        compute_source_divergences(distributions),
        [("en", "a", "b", divergence_ab, 1), ("en", "b", "a", divergence_ba, 1)],
    )
    expected_terms = [
        ("a", "x", (dist_a[0] - pooled[0]) ** 2 // pooled[0]),
        ("b", "y", (dist_b[1] - pooled[1]) ** 2 // pooled[1]),
    ]
    assert_rows_equal(
        find_distinctive_terms(distributions),
        [("en", *row, 1) for row in expected_terms],
    )


def test_handles_empty_input_and_rejects_zero_smoothing(spark):
    distributions = compute_term_distributions(create_df(spark, SCHEMA, []))
    assert (
        compute_source_divergences(distributions).count()
        == find_distinctive_terms(distributions).count()
        == 0
    )
    with pytest.raises(ValueError, match="smoothing"):
        compute_term_distributions(create_df(spark, SCHEMA, []), smoothing=0)


def test_full_table_matches_sql_definition(spark, data_dir):
    assert_matches_sql_definition(
        source_divergence_audit(spark, data_dir), "source_divergence_audit", data_dir
    )
