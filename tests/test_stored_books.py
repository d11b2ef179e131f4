"""Tests that order book state I/O scales with micro-batch size and that out-of-order messages are rejected."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import feed, flat
from tests.replays import to_feed_rows, random_book_messages, replay_books
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    collect_sorted_rows,
    scanned_rows,
    settings,
    written_rows,
)
from tidebook.sources import tables
from tidebook.sources.tables import Table
from tidebook.streaming.arbitrage import stream_cross_venue_arbitrage
from tidebook.streaming.books import (
    DEPTH,
    LIVE_BOOKS,
    stream_liquidity_sampler,
    stream_live_books,
)
from tidebook.streaming.index import stream_book_index
from tidebook.streaming.runner import Pace
from tidebook.streaming.state import BookStateStore


def test_small_batch_on_deep_books_reads_and_writes_only_changed_levels(
    spark, lake, tmp_path
):
    deep_levels = [(price, 1) for price in range(1, 3001)]
    lake.land(
        "feed_messages",
        feed(flat(0, deep_levels, deep_levels, market=market) for market in "ABC"),
    )
    stream_live_books(spark, lake.folder, f"{tmp_path}/out")
    small_batch = [
        flat(1, [(1, 0), (2, 5)], market="A"),
        flat(1, [(9, 9)], snapshot=True, market="B"),
    ]
    lake.land("feed_messages", feed(small_batch, 10))
    with written_rows() as writes, scanned_rows(spark) as scans:
        books = stream_live_books(spark, lake.folder, f"{tmp_path}/out")
    assert 3 <= sum(map(len, writes)) <= 15 and sum(scans) <= 30
    assert_matches_sql_definition(books, "stream_live_books", lake.folder)


@pytest.mark.parametrize(
    "job", [stream_liquidity_sampler, stream_book_index, stream_cross_venue_arbitrage]
)
def test_deep_book_is_not_scanned_when_only_another_book_is_due_for_sampling(
    spark, lake, tmp_path, job
):
    deep_levels = [(price, 1) for price in range(1, 3001)]
    lake.land(
        "feed_messages",
        feed(
            [
                flat(0, deep_levels, deep_levels, market="A"),
                flat(0, [(1, 1)], [(4, 1)], market="B"),
            ]
        ),
    )
    with settings(spark, {"parquet.page.row.count.limit": "100"}):
        job(spark, lake.folder, f"{tmp_path}/out")
    lake.land(
        "feed_messages",
        feed([flat(1, [(1, 0)], market="A"), flat(3600, [(2, 5)], market="B")], 10),
    )
    with written_rows() as writes, scanned_rows(spark) as scans:
        result = job(spark, lake.folder, f"{tmp_path}/out")
    # Jobs that store a full book per sample need one scan of its keys to check that the sample exists.
    sample_key_rows = 0 if job is stream_liquidity_sampler else 2 * len(deep_levels)
    assert 3 <= sum(map(len, writes)) <= 60 and sum(scans) <= sample_key_rows + 600
    assert_matches_sql_definition(result, job.__name__, lake.folder)


def test_compacted_changelog_matches_reference_replay(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    messages = random_book_messages(seed=4, count=420)
    # This large first message makes the oldest directory too big to compact, so newer ones must retain their tombstones.
    messages[0] = messages[0]._replace(
        symbol="HOT", snapshot=False, bids=[(price, price) for price in range(1, 4000)]
    )
    for offset in range(0, len(messages), 70):
        lake.land("feed_messages", to_feed_rows(messages[offset : offset + 70]))
    books = stream_live_books(
        spark, lake.folder, f"{tmp_path}/out", pace=Pace(files_per_batch=1)
    )
    assert_rows_equal(books, replay_books(messages)[0])
    oldest_dir, _ = Table.within(spark, f"{tmp_path}/out", LIVE_BOOKS).folders(
        [("changes",)]
    )
    assert "version=00000001" in oldest_dir


def test_tombstones_do_not_accumulate_in_book_without_snapshots(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 1)
    for seq, size in ((1, 1), (2, 0)):
        lake.land(
            "feed_messages",
            feed(
                [flat(0, [(price, size) for price in range(1, 100)], [(500, 1)])], seq
            ),
        )
    stream_live_books(
        spark, lake.folder, f"{tmp_path}/out", pace=Pace(files_per_batch=1)
    )
    changelog_df = spark.read.parquet(
        *Table.within(spark, f"{tmp_path}/out", LIVE_BOOKS).folders([("changes",)])
    )
    assert collect_sorted_rows(changelog_df.select("price")) == [(None,), (500,)]


@pytest.mark.parametrize(
    ("job", "late_seq"), [(stream_live_books, 20), (stream_liquidity_sampler, 15)]
)
def test_late_or_duplicate_file_fails_stream_without_changing_state(
    spark, lake, tmp_path, job, late_seq
):
    def collect_stored_rows() -> list:
        state_store = BookStateStore(Table.within(spark, output, LIVE_BOOKS))
        return collect_sorted_rows(state_store.levels()) + collect_sorted_rows(
            Table.within(spark, output, DEPTH).read()
        )

    output = f"{tmp_path}/out"
    lake.land("feed_messages", feed([flat(0, [(1, 1)], market="A")], 20))
    lake.land("feed_messages", feed([flat(0, [(1, 1)], market="B")], 10))
    job(spark, lake.folder, output, pace=Pace(files_per_batch=1))
    rows_before = collect_stored_rows()
    lake.land(
        "feed_messages",
        feed(
            [flat(60, [(1, 7)], market="A"), flat(60, [(1, 7)], market="B")], late_seq
        ),
    )
    expected_error = (
        f"Message {late_seq} of A at home_perps has landed after message 20"
    )
    with pytest.raises(StreamingQueryException, match=expected_error):
        job(spark, lake.folder, output)
    assert collect_stored_rows() == rows_before and len(rows_before) == 2
