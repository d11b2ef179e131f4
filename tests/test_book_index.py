"""Tests that replaying a time range from the book index matches the same range of a full sequential replay."""

import pytest

from tests.builders import at
from tests.replays import BookMessage, to_feed_rows, random_book_messages, replay_books
from tests.support import (
    DISABLE_AQE_CONF,
    Lake,
    assert_matches_sql_definition,
    assert_rows_equal,
    count_scanned,
    crash_after_commit,
    run_duckdb_query,
    collect_sorted_rows,
    settings,
    utc,
)
from tidebook.definitions import load_definition_sql
from tidebook.jobs import liquidity
from tidebook.operators import keyframes
from tidebook.streaming import index
from tidebook.streaming.index import stream_book_index
from tidebook.streaming.runner import Pace

# Five days of messages, about 12 per active minute. Some arrive hours late and some have future timestamps.
# Messages that set a level can also be duplicated days later.
MESSAGES = [
    message._replace(seconds=message.seconds // 24 * 2400 + message.seconds % 24)
    for position, message in enumerate(random_book_messages(3, 2050))
    if 2 * position - message.seconds <= 70 or any(dict(message.bids).values())
]
INDEXED_MESSAGE_COUNT = 1900


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the raw data and index directories.

    The index is built over several micro-batches, with one crash and restart, and lags behind the raw data.
    """
    lake = Lake(spark, tmp_path_factory.mktemp("raw"))
    index_dir = str(tmp_path_factory.mktemp("index"))
    for start, end in ((0, 700), (700, 701), (701, INDEXED_MESSAGE_COUNT)):
        lake.land("feed_messages", to_feed_rows(MESSAGES[start:end]), row_group_size=50)
    with crash_after_commit(1):
        stream_book_index(spark, lake.folder, index_dir, pace=Pace(files_per_batch=1))
    result = stream_book_index(
        spark, lake.folder, index_dir, pace=Pace(files_per_batch=1)
    )
    assert_matches_sql_definition(result, "stream_book_index", lake.folder)
    lake.land("feed_messages", to_feed_rows(MESSAGES[INDEXED_MESSAGE_COUNT:]))
    return lake.folder, index_dir


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (at(45_010), at(88_511)),
        (at(370_000), None),
        (None, at(1)),
        (at(-(10**6)), at(-(10**5))),
    ],
)
def test_indexed_time_range_matches_full_replay(spark, indexed, start, end):
    expected = [
        row
        for row in replay_books(MESSAGES)[1]
        if (start or row[3]) <= row[3] and (not end or row[3] < end)
    ]
    assert_rows_equal(
        liquidity.sampled_books(
            spark, indexed[0], start=start, end=end, index=indexed[1]
        ),
        expected,
    )


@pytest.mark.parametrize("job", [liquidity.depth_history, liquidity.spread_history])
def test_single_day_query_skips_decoding_messages_before_opening_books(
    spark, indexed, monkeypatch, job
):
    decoder_inputs = []
    original_decode = keyframes.book_messages
    for module in (keyframes, index):
        monkeypatch.setattr(
            module,
            "book_messages",
            lambda raw_df, symbols: decoder_inputs.append(raw_df)
            or original_decode(raw_df, symbols),
        )
    start, end = utc("2022-09-08"), utc("2022-09-09")
    expected = [
        row
        for row in collect_sorted_rows(
            run_duckdb_query(indexed[0], load_definition_sql(job.__name__))
        )
        if start <= row[2] < end
    ]
    assert_rows_equal(
        job(spark, indexed[0], start=start, end=end, index=indexed[1]), expected
    )

    first_seq = min(
        seq for _, _, seq, ts, *_ in replay_books(MESSAGES)[1] if start <= ts < end
    )
    unindexed_seqs, replayed_seqs = (
        [seq for (seq,) in collect_sorted_rows(raw_df.select("seq"))]
        for raw_df in decoder_inputs
    )
    assert (
        unindexed_seqs == [message.seq for message in MESSAGES[INDEXED_MESSAGE_COUNT:]]
        and replayed_seqs[0] == first_seq
    )
    with settings(spark, DISABLE_AQE_CONF):
        assert sum(map(count_scanned, decoder_inputs)) < len(MESSAGES) / 2


def test_indexed_query_includes_old_levels_and_unindexed_venues(spark, lake, tmp_path):
    messages = [
        BookMessage(n, "A", 86_400 * n, False, [(n + 1, 1)], []) for n in range(3)
    ]
    lake.land("feed_messages", to_feed_rows(messages))
    with pytest.raises(FileNotFoundError, match="has not been published"):
        liquidity.depth_history(spark, lake.folder, index=f"{tmp_path}/index")
    stream_book_index(spark, lake.folder, f"{tmp_path}/index")
    lake.land(
        "feed_messages",
        to_feed_rows([m._replace(seq=m.seq - 9) for m in messages], venue="home_spot"),
    )
    depth = lake.run(
        liquidity.depth_history,
        "venue",
        "bids",
        start=at(2 * 86_400),
        index=f"{tmp_path}/index",
    )
    assert depth == [("home_perps", 6), ("home_spot", 6)]
