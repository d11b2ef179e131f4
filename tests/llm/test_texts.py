"""Tests for the shared operator utilities: word splitting, cached tokenization, sampling and aggregation."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_TEXTS
from tidebook.llm import texts
from tidebook.llm.arrays import iter_slices, align_batches_by_key
from tidebook.llm.frames import bounded_sample, top_n_by_count, tree_sum_vectors
from tidebook.llm.texts import Lexicon, Words, iter_chunk_slices
from tidebook.llm.tokens import Encoder, resolve_tokenizer_path

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　́aB7.,'ßΣ日",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(EDGE_CASE_TEXT_LISTS)
def test_words_match_bytes_split_on_sliced_array(values):
    words = Words.of(pa.array(["before", *values, "after"])[1:-1])
    actual = words.values().to_pylist()
    assert [actual[word_slice] for word_slice in iter_slices(words.offsets)] == [
        value.encode().split() for value in values
    ]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_chunks_cover_batch_without_splitting_texts():
    assert list(iter_chunk_slices(pa.array(["ab", "cd", "e" * 9, "", "f"]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(iter_chunk_slices(pa.array([], pa.string()))) == []


def test_align_batches_merges_key_group_spanning_batches():
    batches = (pa.record_batch({"k": values}) for values in ([1, 2], [2], [2, 3], [4]))
    assert [batch["k"].to_pylist() for batch in align_batches_by_key(batches, "k")] == [
        [1],
        [2, 2, 2],
        [3],
        [4],
    ]


def test_lexicon_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        texts, "hash_spans", lambda data, starts, lengths: lengths.astype(np.uint64)
    )
    lexicon = Lexicon(pa.array([b"ab", b"", b"cd", b"xyz"]))
    assert lexicon.find(pa.array([b"cd", b"ef", b"ab", b"", b"long one"])).tolist() == [
        2,
        -1,
        0,
        1,
        -1,
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "with a prefix space"]
)
def test_cached_encoder_matches_tokenizers_library(name):
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(name if Path(name).suffix else "byte_bpe_50k.json")
    )
    if not Path(name).suffix:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str(), cached_pieces=64)

    @HYPOTHESIS_SETTINGS
    @given(
        EDGE_CASE_TEXT_LISTS | st.just([text or "" for text in EDGE_CASE_TEXTS[:-1]])
    )
    def assert_token_ids_match(values):
        ids, offsets = encoder.encode(pa.array(values, pa.string()), 7)
        expected = [
            tokenizer.encode(value, add_special_tokens=False).ids + [7]
            for value in values
        ]
        assert [
            ids[token_slice].tolist() for token_slice in iter_slices(offsets)
        ] == expected

    assert_token_ids_match()


def test_bounded_sample_and_top_n_respect_row_limits(spark):
    numbers_df = spark.range(1, 1001)
    sample = bounded_sample(numbers_df, "id", 10).collect()
    assert (
        len(sample) == 10
        and sample == bounded_sample(numbers_df.repartition(3), "id", 10).collect()
    )
    top_ids = sorted(row.id for row in top_n_by_count(numbers_df, "id", 100).collect())
    assert 50 < len(top_ids) <= 100 and top_ids == list(
        range(1001 - len(top_ids), 1001)
    )


def test_tree_sum_aggregates_across_partitions(spark):
    def count_and_sum(batches):
        return (
            np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches
        )

    assert tree_sum_vectors(
        spark.range(100, numPartitions=20), 20, count_and_sum, 2
    ).tolist() == [100, 4950]
    assert tree_sum_vectors(spark.range(0), 1, count_and_sum, 2).tolist() == [0, 0]
