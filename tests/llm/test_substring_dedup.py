"""Test Relative Lempel-Ziv substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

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
    arrow_table,
    assert_matches_sql_definition,
    assert_rows_equal,
    settings,
)
from tidebook.llm import rlz
from tidebook.llm.queries import repeated_passages
from tidebook.llm.rlz import build_coverage_mask, find_long_factors
from tidebook.llm.substring_dedup import remove_repeated_passages
from tidebook.llm.texts import Words


def expected_kept_words(texts: list[str | None], window: int) -> list[list[str]]:
    seen, kept_words = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return kept_words


def test_parse_is_greedy_and_checks_windows_across_factor_boundaries():
    words = Words.of(pa.array(["a b c d e", "d e f", "x a b c d e f y"]))
    starts, lengths = find_long_factors(words, np.array([0, 100, 200]), window=3)
    assert list(zip(starts - words.offsets[2], lengths)) == [(1, 5), (4, 3)]


def get_unmatched_words(texts: list[str], window: int) -> list[str]:
    words = Words.of(pa.array(texts))
    is_duplicate = build_coverage_mask(
        len(words.starts),
        *find_long_factors(words, np.arange(len(texts)) << 32, window),
    )
    return [word.decode() for word in words.values().filter(~is_duplicate).to_pylist()]


@pytest.mark.parametrize("window", [1, 2, 5, 9])
@pytest.mark.parametrize("bound", [1, 7, 2**13])
def test_factor_coverage_is_independent_of_chunk_size(monkeypatch, window, bound):
    monkeypatch.setattr(rlz, "STRETCH_WINDOWS", bound)
    monkeypatch.setattr(rlz, "STRETCHES_PER_STEP", bound)
    rng = random.Random(window)
    texts = [
        random_text(rng, rng.randrange(150), vocabulary=rng.choice([2, 3, 50]))
        for _ in range(20)
    ]
    texts += ["", "again " * 40, *texts[:3]]
    assert get_unmatched_words(texts, window) == sum(
        expected_kept_words(texts, window), []
    )


def test_text_with_many_factors_is_parsed_in_few_batches(monkeypatch):
    batch_sizes = []
    original_common_lengths = rlz._common_lengths

    def spy_common_lengths(symbols, target_starts, source_starts, limits):
        batch_sizes.append(len(target_starts))
        return original_common_lengths(symbols, target_starts, source_starts, limits)

    monkeypatch.setattr(rlz, "_common_lengths", spy_common_lengths)
    text = " ".join(random.Random(0).choices("01", k=200_000))
    assert [get_unmatched_words([text], 20)] == expected_kept_words([text], 20)
    assert len(batch_sizes) < 50 and sum(batch_sizes) > 5000


@pytest.mark.parametrize(
    ("window", "anchor_words", "max_block_passages"),
    [(20, 8, 4096), (20, 8, 3), (5, 2, 10), (1, 8, 50)],
)
def test_removed_words_match_brute_force(
    spark, window, anchor_words, max_block_passages
):
    rng = random.Random(window)
    passages = [random_text(rng, rng.choice([8, 19, 20, 21, 60])) for _ in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            rng.choice(" \n\t").join(
                rng.choices([*passages, random_text(rng, 9), random_text(rng, 30)], k=5)
            )
            for _ in range(150)
        ),
        *(random_text(rng, 3000, vocabulary=2) for _ in range(4)),
        *[passages[0] + " " + random_text(rng, 50)] * 60,
        "again " * 3000,
        *(
            f"{random_text(rng, period)} " * (25 // period + 1)
            for period in range(1, 15)
        ),
        " ".join([random_text(rng, 100_000)] * 2),
    ]
    rng.shuffle(texts)
    with settings(spark, LARGE_INPUT_CONF):
        rows = remove_repeated_passages(
            documents(spark, texts), window, anchor_words, max_block_passages
        ).collect()
    for row, text, expected_words in zip(
        sorted(rows), texts, expected_kept_words(texts, window), strict=True
    ):
        assert words_of(row.text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(words_of(text)),
            sum(span.length for span in row.spans),
        )
        assert row.n_removed == row.n_words - len(expected_words) and (
            row.n_removed or row.text == text
        )


def test_preserves_whitespace_and_orders_null_negative_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (5, " x\ta  b\nc y\n"),
        (-3, "a b c"),
        (-3, "a b c"),
        (6, None),
        (7, "z a b c"),
    ]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)), window=3
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "spans"),
        [
            (None, "", [(0, 3)]),
            (5, " x\ty\n", [(1, 3)]),
            *[(-3, "a b c", [])] * 2,
            (6, None, []),
            (7, "z ", [(1, 3)]),
        ],
    )
    assert_preserves_conflicting_columns(cleaned_df, "spans")


def test_corpus_is_shuffled_once(spark, data_dir):
    with settings(spark, LARGE_INPUT_CONF):
        cleaned_df = remove_repeated_passages(
            spark.read.parquet(f"{data_dir}/documents.parquet")
        )
        cleaned_df.collect()
    final_plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet [doc_id") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_full_table_matches_sql_definition(spark, data_dir):
    assert_matches_sql_definition(
        repeated_passages(spark, data_dir), "repeated_passages", data_dir
    )


def test_null_and_blank_texts_report_zero_kept_words(spark, lake):
    passage = random_text(random.Random(0), 25)
    texts = [*EDGE_CASE_TEXTS, passage, passage, f"\v{passage}\f end\r"]
    lake.land(
        "documents",
        arrow_table(
            DOCUMENT_SCHEMA,
            [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
        ),
    )
    assert_matches_sql_definition(
        repeated_passages(spark, lake.folder), "repeated_passages", lake.folder
    )
