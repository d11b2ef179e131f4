"""Tests for order book reconstruction, sampling and order pricing."""

from datetime import date, timedelta

import pytest

from tests.builders import START_TIME, at, feed, flat, to_iso_string
from tests.replays import to_feed_rows, random_book_messages, replay_books
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    collect_sorted_rows,
    settings,
)
from tidebook.jobs import books, liquidity
from tidebook.operators.samples import sample_books
from tidebook.sources.tables import Table

LADDER = flat(
    0, bids=[(99, 4), (98, 10)], asks=[(101, 5), (102, 10), (105, 100)], snapshot=True
)


def test_current_books_match_sequential_replay(lake):
    messages = random_book_messages(seed=1, count=1500)
    lake.land("feed_messages", to_feed_rows(messages)[::-1])
    assert_rows_equal(lake.run(books.current_books), replay_books(messages)[0])


@pytest.mark.parametrize(
    ("seed", "messages_per_block"), [(2, 1500), (3, 200), (4, 11), (5, 1)]
)
def test_samples_match_sequential_replay_for_any_block_size(
    spark, lake, seed, messages_per_block
):
    messages = random_book_messages(seed, count=1500)
    lake.land("feed_messages", to_feed_rows(messages)[::-1])
    bounds = [
        float(message.seq)
        for message in messages[messages_per_block::messages_per_block]
    ]
    samples_df = sample_books(
        books.normalize_l2_feeds(spark, lake.folder), bounds=bounds
    )
    assert_rows_equal(samples_df.drop("minute"), replay_books(messages)[1])


def test_samples_match_sequential_replay_with_skew_from_duplicate_deletes(spark, lake):
    messages = random_book_messages(seed=6, count=900)
    delete_message = messages[450]._replace(
        symbol="HOT", snapshot=False, bids=[(1, 0)], asks=[]
    )
    messages[::3] = [
        delete_message._replace(seq=message.seq) for message in messages[::3]
    ]
    lake.land("feed_messages", to_feed_rows(messages))
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows_equal(lake.run(liquidity.sampled_books), replay_books(messages)[1])


def test_samples_first_non_empty_book_state_per_minute(lake):
    payloads = [
        flat(5, [(99, 4)], [(101, 5)], snapshot=True),
        flat(40, [(99, 0), (98, 10)]),
        flat(70, asks=[(102, 10)]),
        flat(180, [(97, 1)], snapshot=True),
        flat(150, asks=[(103, 1)]),
        flat(240, snapshot=True),
        flat(260, [(96, 1)]),
    ]
    lake.land(
        "feed_messages", feed(payloads) + feed([LADDER], 100, venue="rival_perps")
    )
    assert lake.run(liquidity.depth_history, "ts", "bids", "asks") == [
        (at(5), 396, 505),
        (at(70), 980, 1525),
        (at(150), 97, 103),
        (at(180), 97, None),
        (at(260), 96, None),
    ]


def test_slippage_matrix_for_known_book(lake):
    lake.land(
        "feed_messages",
        feed(
            [
                LADDER,
                flat(0, asks=[(10, 100)], market="ONE-SIDED"),
                flat(0, market="EMPTY"),
            ]
        ),
    )
    slippage = lake.run(books.slippage_matrix, sizes=[300, 1000, 10_000, 25_000])
    assert_rows_equal(
        [row[1:] for row in slippage],
        [
            ("A-PERP", 300, 100 / 101, 1.0, 100 / 101 + 1),
            ("A-PERP", 1000, 149.5 / 101.495, 1.604, 149.5 / 101.495 + 1.604),
            ("A-PERP", 10_000, 449.2 / 104.492, None, None),
            ("A-PERP", 25_000, None, None, None),
            *[
                ("ONE-SIDED", size, None, None, None)
                for size in (300, 1000, 10_000, 25_000)
            ],
        ],
    )


def test_sufficient_depth_check_uses_exact_arithmetic(lake):
    exact_depth = flat(
        0, asks=[("0.1", 3), ("0.7", 1427), ("0.8", 1)], market="EXACTLY"
    )
    insufficient_depth = flat(
        0, asks=[("0.00000001", "99999999999.999999")], market="SHORT"
    )
    excess_depth = flat(
        0, asks=[("0.1", 3), ("0.7", 1427), ("0.8", 1), (1, 1)], market="SPARE"
    )
    lake.land("feed_messages", feed([exact_depth, insufficient_depth, excess_depth]))
    assert_rows_equal(
        lake.run(books.quote_ladder, "symbol", "buy", sizes=[1000]),
        [("EXACTLY", 0.6999), ("SHORT", None), ("SPARE", 0.6999)],
    )
    fills = lake.run(books.walk_book, "symbol", "fill", sizes=[1000])
    assert_rows_equal(
        [row for row in fills if row[0] == "SPARE"],
        [("SPARE", 0.3), ("SPARE", 0.8), ("SPARE", 998.9)],
    )


def test_slippage_report_names_columns_by_order_size(spark, lake):
    lake.land(
        "feed_messages",
        feed([LADDER], venue="rival_perps") + feed([LADDER], 2, venue="elsewhere"),
    )
    report_df = books.slippage_report(spark, lake.folder, sizes=[300, 25_000])
    assert report_df.columns[-2:] == ["pct_300", "pct_25k"]
    expected_values = ("A-PERP", "A", 100 / 101 + 1, None)
    assert_rows_equal(
        report_df,
        [(2, "rival_perps", *expected_values), (None, "elsewhere", *expected_values)],
    )


def test_as_of_join_matches_trades_to_latest_sample_regardless_of_age(lake):
    def make_trade(trade_id: int, seconds: float, side: str) -> dict:
        fields = {
            "id": str(trade_id),
            "timestamp": to_iso_string(at(seconds)),
            "side": side,
            "price": 101,
        }
        return {"type": "trade", "market": "A-PERP", **fields}

    samples = [
        flat(10, [(99, 1)], [(101, 1)]),
        flat(90, [(100, 1)]),
        flat(86_400 * 3, [(1, 1)], snapshot=True),
    ]
    trades = [
        make_trade(1, 9, "buy"),
        make_trade(2, 10, "buy"),
        make_trade(3, 89, "sell"),
        make_trade(4, 86_400 * 2, "buy"),
    ]
    trades += [make_trade(5, 86_400 * 4, "buy"), make_trade(2, 500, "sell")]
    lake.land("feed_messages", feed(samples) + feed(trades, 10, channel="trades"))
    assert_rows_equal(
        lake.run(
            liquidity.effective_spread,
            "trade_id",
            "sample_ts",
            "mid",
            "effective_spread_pct",
        ),
        [
            ("1", None, None, None),
            ("2", at(10), 100.0, 2.0),
            ("3", at(10), 100.0, -2.0),
            ("4", at(90), 100.5, 100 / 100.5),
            ("5", at(86_400 * 3), None, None),
        ],
    )


def test_price_impact_fit_excludes_locked_books(lake):
    locked_book = flat(0, [("0.1", 10**7)], [("0.1", 10**7)], market="LOCKED")
    lake.land(
        "feed_messages", feed([locked_book, flat(0, [(99, 10**4)], [(100, 10**4)])])
    )
    assert_rows_equal(
        lake.run(liquidity.price_impact_fit), [("home_perps", "A-PERP", 5, 0.0, 1.0)]
    )


def test_backfill_resumes_and_reprocesses_single_days(spark, lake, tmp_path):
    def write_messages(day_offset: int, seq: int, *payloads: str) -> None:
        lake.land(
            "feed_messages",
            feed(payloads, seq, received_at=START_TIME + timedelta(days=day_offset)),
        )

    def read_levels() -> list[tuple]:
        return [
            (day.day, price)
            for day, price in collect_sorted_rows(table.read().select("day", "price"))
        ]

    output_dir = str(tmp_path / "closing")
    table = Table(spark, output_dir, books.CLOSING_BOOKS)
    write_messages(0, 50, flat(0, [(1, 1)]))
    write_messages(1, 40, flat(0, snapshot=True))
    write_messages(2, 60, '{"type":"pong"}')
    write_messages(3, 70, flat(0, [(2, 1)]))
    books.backfill_closing_books(spark, lake.folder, output_dir)
    assert read_levels() == [(7, 1), (10, 2)]
    first_partition_dirs = table.folders([(date(2022, 9, 7),)])

    write_messages(0, 51, flat(0, [(9, 1)]))
    write_messages(3, 80, flat(0, [(3, 1)]))
    write_messages(4, 90, flat(0, [(4, 1)], market="OTHER"))
    books.backfill_closing_books(spark, lake.folder, output_dir)
    later_levels = [(10, 2), (10, 3), (11, 2), (11, 3), (11, 4)]
    assert read_levels() == [(7, 1), *later_levels]
    assert table.folders([(date(2022, 9, 7),)]) == first_partition_dirs

    books.redo_closing_books(spark, lake.folder, output_dir, date(2022, 9, 7))
    assert read_levels() == [(7, 1), (7, 9), *later_levels]
