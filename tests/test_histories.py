"""Check ticks, the PnL ledger and order lifecycles against reference replays and hand-computed results."""

import random
from collections import defaultdict, deque
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    MARKETS,
    at,
    feed,
    fill,
    flat,
    to_iso_string,
    order,
    make_referral,
)
from tests.replays import to_feed_rows, random_book_messages
from tests.support import (
    LARGE_INPUT_CONF,
    DISABLE_AQE_CONF,
    assert_rows_equal,
    collect_shuffle_stats,
    settings,
)
from tidebook.jobs import accounts, archive, books, referrals
from tidebook.operators.ticks import compute_top_of_book_ticks


def test_ticks_match_sequential_replay_across_many_blocks(spark, lake):
    messages = random_book_messages(seed=3, count=1200)
    levels = defaultdict(lambda: ({}, {}))
    previous_tops = defaultdict(lambda: (None,) * 4)
    expected = []
    for message in messages:
        if message.snapshot:
            levels.pop(message.symbol, None)
        top_of_book = ()
        for side, entries, select_best in zip(
            levels[message.symbol], (message.bids, message.asks), (max, min)
        ):
            side.update(entries)
            top_of_book += select_best(
                (level for level in side.items() if level[1]), default=(None, None)
            )
        if top_of_book != previous_tops[message.symbol]:
            expected.append(
                (
                    message.seq,
                    "home_perps",
                    message.symbol,
                    at(message.seconds),
                    *top_of_book,
                )
            )
        previous_tops[message.symbol] = top_of_book
    lake.land("feed_messages", to_feed_rows(messages))
    bounds = [message.seq for message in messages[70::70]]
    assert_rows_equal(
        compute_top_of_book_ticks(
            books.normalize_l2_feeds(spark, lake.folder), bounds, block_bits=3
        ),
        expected,
    )


def test_ticks_shuffle_one_row_per_message_not_per_level(spark, lake):
    bid_ladders = ([(price, 1 + n) for price in range(1, 11)] for n in range(2000))
    lake.land("feed_messages", feed(flat(0, bids) for bids in bid_ladders))
    with settings(spark, DISABLE_AQE_CONF):
        ticks_df = compute_top_of_book_ticks(
            books.normalize_l2_feeds(spark, lake.folder), [1000]
        )
        assert sum(row_count for _, row_count in collect_shuffle_stats(ticks_df)) < 2200
    assert_rows_equal(
        ticks_df.select("seq", "best_bid", "bid_size"),
        [(seq, 10, seq) for seq in range(1, 2001)],
    )


@pytest.mark.parametrize("block_bits", [0, 1, 2, 10])
def test_ticks_for_edge_case_messages_are_independent_of_block_boundaries(
    spark, lake, block_bits
):
    # These messages are synthetic; the fourth is truncated on purpose.
    payloads = [
        flat(1),
        flat(2, [(5, 1), (4, 2), (6, 1), (6, 0)], [(9, 3)]),
        flat(3, [(7, 0)]),
        flat(4, [(8, 1)])[:-5],
        flat(5),
        flat(6, [(5, 0)]),
        flat(7, [(4, 2)], [(9, 3)], snapshot=True),
        flat(8, snapshot=True),
        flat(9, [(3, 1)]),
    ]
    rows = feed(payloads)
    rows_with_nulls = [
        *feed([flat(0, [(99, 1)])], 20, venue=None),
        {**rows[0], "seq": 21, "payload": None},
    ]
    lake.land("feed_messages", [*rows, rows[1], rows[5], *rows_with_nulls])
    messages_df = books.normalize_l2_feeds(spark, lake.folder)
    with settings(spark, LARGE_INPUT_CONF):
        ticks_df = compute_top_of_book_ticks(messages_df, [3, 7], block_bits).drop(
            "venue", "symbol"
        )
        expected_by_seq = {
            2: (5, 1, 9, 3),
            6: (4, 2, 9, 3),
            8: (None,) * 4,
            9: (3, 1, None, None),
        }
        assert_rows_equal(
            ticks_df,
            [
                (seq, at(seq), *top_of_book)
                for seq, top_of_book in expected_by_seq.items()
            ],
        )
        assert_rows_equal(
            compute_top_of_book_ticks(messages_df.filter("seq < 0"), [], block_bits), []
        )


def replay_ledger(fills: list[dict]) -> list[tuple]:
    lots_by_account, ledger = defaultdict(deque), {}
    for row in sorted(fills, key=lambda row: (row["ts"], row["id"])):
        for role, side in (("taker", "buy"), ("maker", "sell")):
            if (account := row[role]) is None:
                continue
            open_lots, (realized, fees, *_) = lots_by_account[account], ledger.get(
                (account, row["ts"].date()), (0, 0)
            )
            remaining = (
                row["quantity"]
                * (1 if row["taker_side"] == side else -1)
                * (row["maker"] != row["taker"])
            )
            while remaining and open_lots and open_lots[0][0] * remaining < 0:
                quantity, price = open_lots.popleft()
                closed_quantity = min(quantity, -remaining, key=abs)
                realized = realized + closed_quantity * (row["price"] - price)
                remaining = remaining + closed_quantity
                if closed_quantity != quantity:
                    open_lots.appendleft((quantity - closed_quantity, price))
            if remaining:
                open_lots.append((remaining, row["price"]))
            position = sum(quantity for quantity, _ in open_lots)
            entry_price = (
                float(sum(quantity * price for quantity, price in open_lots) / position)
                if open_lots
                else None
            )
            fee = row["price"] * row["quantity"] * (row.get(f"{role}_fee") or 0)
            ledger[account, row["ts"].date()] = (
                realized,
                fees + fee,
                position,
                entry_price,
            )
    return [
        (account, "A-PERP", day, float(pnl), float(fees), *rest)
        for (account, day), (pnl, fees, *rest) in ledger.items()
    ]


def test_pnl_ledger_matches_fifo_replay(spark, lake):
    rng = random.Random(4)
    traders = ["hot"] * 4 + [None, *"abcdefgh"]
    fills = [
        fill(
            fill_id,
            f"2022-08-{rng.randint(1, 25):02d} {rng.choice([0, 1, 23]):02d}:{rng.choice([0, 59]):02d}",
            rng.choice(["0.00000003", "10.5", "11", "9999.99999999"]),
            rng.choice(
                [1, 1, 1, 2, 3, "0.000001"] if fill_id % 50 == 0 else [1, 1, 2, 3]
            ),
            *rng.choices(traders, k=2),
            taker_side=rng.choice(["buy", "sell"]),
            taker_fee=Decimal("0.0005"),
            maker_fee=rng.choice([None, Decimal("-0.0003")]),
        )
        for fill_id in range(700)
    ]
    invalid_fills = [
        fill(800, "2022-08-02", taker_side="hold"),
        fill(801, "2022-08-02", quantity=0, taker_side="buy"),
    ]
    null_price_copy = {**fills[0], "price": None}
    later_copy = {**fills[0], "ts": at(0)}
    lake.land("markets", MARKETS)
    lake.land("perp_fills", [null_price_copy, later_copy, *fills[1:], *invalid_fills])
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows_equal(lake.run(accounts.trading_pnl_ledger), replay_ledger(fills))


def test_order_closes_on_done_message_or_first_snapshot_time_missing_it(lake):
    def make_message(seconds: int, message_type: str, order_id: str, **fields) -> dict:
        return order(
            message_type,
            orderId=order_id,
            timestamp=to_iso_string(at(seconds)),
            **fields,
        )

    def make_snapshot(seconds: int, order_ids: str) -> dict:
        return make_message(
            seconds,
            "l3snapshot",
            "",
            bids=[order(orderId=order_id) for order_id in order_ids],
            asks=[],
        )

    early_done = make_message(0, "done", "1")
    partial_fill = make_message(-5, "fill", "1", size="0.5")
    payloads = [
        early_done,
        *(make_message(0, "open", order_id) for order_id in "1234"),
        early_done,
        partial_fill,
        partial_fill,
    ]
    payloads += [
        make_message(1, "fill", "1", size="0.25"),
        make_message(2, "open", "1", price="9"),
        make_message(3, "done", "5"),
    ]
    payloads += [
        make_snapshot(0, ""),
        make_snapshot(10, "12"),
        make_snapshot(10, "3"),
        make_snapshot(7200, "14"),
        make_snapshot(90_000, "13"),
    ]
    payloads += [make_message(7200, "done", "2"), make_message(7201, "done", "3")]
    lake.land("feed_messages", feed(payloads, channel="level3"))
    assert lake.run(
        archive.order_lifecycles, "order_id", "price", "closed_at", "outcome", "filled"
    ) == [
        ("1", 1.5, None, "resting", 0.75),
        ("2", 1.5, at(7200), "done", 0),
        ("3", 1.5, at(7200), "vanished", 0),
        ("4", 1.5, at(10), "vanished", 0),
    ]


def test_trade_leg_is_attributed_only_to_latest_referrer(lake):
    events = [
        make_referral("q", "m", "2022-08-10"),
        make_referral("p", "m", "2022-08-10"),
    ]
    lake.land(
        "referral_events", [*events, make_referral("q", "m", "2022-09-02", "fee", 3)]
    )
    lake.land("markets", MARKETS)
    days = ["2022-08-09", "2022-08-10", "2022-09-01", "2022-09-02"]
    self_trade = fill(9, "2022-09-03", None, 1, "m", "m")
    lake.land(
        "perp_fills",
        [*(fill(n, day, price=n) for n, day in enumerate(days)), self_trade],
    )
    lake.land("margin_accounts", [])
    expected_for_p = [
        ("p", "m", date(2022, 8, 1), 1, 1.0, 0),
        ("p", "m", date(2022, 9, 1), 1, 2.0, 0),
    ]
    assert lake.run(referrals.referrer_statement) == [
        *expected_for_p,
        ("q", "m", date(2022, 9, 1), 3, 3.0, 3),
    ]
    assert lake.run(referrals.referrer_statement, referrers=["p"]) == expected_for_p
