"""Tests for rANS blocks and token files: lossless round trips, random access and corruption detection."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import LARGE_INPUT_CONF, assert_rows_equal, settings
from tidebook.llm.queries import read_table, token_file_index
from tidebook.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from tidebook.llm.token_files import read_token_files, write_token_files
from tidebook.llm.tokens import resolve_tokenizer_path

TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")


def expected_rows(rows: list[tuple]) -> list[tuple]:
    encodings = Tokenizer.from_file(TOKENIZER).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (doc_id, start, len(token_ids), token_ids.tobytes())
        for (doc_id, _), start, token_ids in zip(rows, starts, ids)
    ]


@pytest.mark.parametrize("count", [1, 2, 383, 385, 1000, 1001, 70_001])
@pytest.mark.parametrize("alphabet", [1, 3, 50_000])
def test_block_round_trips_and_supports_range_reads(count, alphabet):
    ids = (np.random.default_rng(count).zipf(1.2, count) % alphabet).astype("<u4")
    table = FrequencyTable.from_counts(np.bincount(ids))
    block = encode_block(ids, table, segment_ids=1000)
    for start, stop in [
        (0, None),
        (count // 3, count // 2),
        (count - 1, count + 5),
        (count, count),
    ]:
        assert (
            decode_block(block, table, start, stop).tolist() == ids[start:stop].tolist()
        )


def test_block_size_is_close_to_entropy_bound():
    ids = (np.random.default_rng(0).zipf(1.1, 600_000) % 50_000).astype("<u4")
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        len(encode_block(ids, FrequencyTable.from_counts(counts)))
        < 1.03 * entropy_bytes
    )


def test_detects_corruption_and_mismatched_frequency_table():
    ids = np.arange(5000, dtype="<u4") % 97
    table = FrequencyTable.from_counts(np.bincount(ids))
    block = encode_block(ids, table)
    # Simulate corruption by flipping one bit, with and without recomputing the CRC trailer to mask it.
    flipped_block = block[:900] + bytes([block[900] ^ 0x40]) + block[901:]
    flipped_payload = block[:903] + bytes([block[903] ^ 0x40]) + block[904:-4]
    for corrupt_block in (
        flipped_block,
        block[:-9],
        b"",
        flipped_payload + zlib.crc32(flipped_payload).to_bytes(4, "little"),
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, table)
    wrong_table = FrequencyTable.from_counts(np.array([0, 1, 2]))
    with pytest.raises(CorruptBlockError):
        decode_block(block, wrong_table)
    with pytest.raises(ValueError, match="missing"):
        encode_block(np.zeros(3, "<u4"), wrong_table)


def test_token_files_store_all_rows_ordered_by_doc_id(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 40) for _ in range(200)),
        random_text(rng, 150_000),
    ]
    rows = [
        *((3 * i - 5, text) for i, text in enumerate(texts)),
        (9000, "twice"),
        (9000, "twice"),
        (None, "no id"),
    ]
    unordered_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rng.sample(rows, len(rows)))
    )
    with settings(spark, LARGE_INPUT_CONF):
        write_token_files(
            unordered_df, str(tmp_path), TOKENIZER, end_id=0, block_text_bytes=2000
        )

    expected = expected_rows(rows)
    assert len(list(tmp_path.glob("tokens/blocks/part=*"))) > 1
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    assert_rows_equal(
        read_token_files(spark, str(tmp_path), (50, 200)),
        [r for r in expected[:-1] if 50 <= r[0] <= 200],
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(unordered_df, str(tmp_path), TOKENIZER, end_id=0)


def test_retry_succeeds_after_interrupt_between_block_and_frequency_writes(
    spark, tmp_path
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    docs_df = documents(spark, ["one", "two"])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(spark, "createDataFrame", raise_interrupt)
        write_token_files(docs_df, str(tmp_path), TOKENIZER, end_id=0)
    assert any(tmp_path.glob("_drafts/*/blocks"))
    write_token_files(docs_df, str(tmp_path), TOKENIZER, end_id=0)
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), expected_rows([(0, "one"), (1, "two")])
    )


def test_empty_corpus_writes_empty_files(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER, end_id=0)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_full_table_index_matches_tokenizer(spark, data_dir):
    rows = sorted(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows_equal(
        token_file_index(spark, data_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected_rows(rows)],
    )
