"""Random feed generators and sequential reference implementations for testing the distributed operators."""

import random
from collections import defaultdict
from itertools import groupby
from typing import NamedTuple

from tests.builders import at, make_delta, feed, flat, nested


class BookMessage(NamedTuple):
    seq: int
    symbol: str
    seconds: int
    snapshot: bool
    bids: list[tuple[int, int]]
    asks: list[tuple[int, int]]


def random_book_messages(seed: int, count: int) -> list[BookMessage]:
    """Generate messages for a few small, often empty books, with late events, duplicates and repeated price levels.

    The data is skewed: one hot symbol receives half of the messages and never gets a snapshot.
    """
    rng = random.Random(seed)

    def random_levels() -> list[tuple[int, int]]:
        return [
            (rng.randint(1, 3), rng.choice([0, 0, 0, rng.randint(1, 900)]))
            for _ in range(rng.randint(0, 3))
        ]

    messages, seq = [], -500
    for index in range(count):
        seq += rng.choice([1, 1, 7, 10**12])
        symbol = rng.choice(["HOT"] * 5 + ["A", "B", "C", "D", f"RARE{index // 150}"])
        seconds = 2 * index + rng.choice([0, 0, 0, 0, -70, -400, 30])
        message = BookMessage(
            seq,
            symbol,
            seconds,
            symbol != "HOT" and rng.random() < 0.05,
            random_levels(),
            random_levels(),
        )
        if rng.random() < 0.02:
            message.bids.append(
                (rng.randint(4, 5), 1) if symbol in ("A", "B") else (1, 0)
            )
        messages.append(
            rng.choice(messages)._replace(seq=seq)
            if messages and rng.random() < 0.05
            else message
        )
    return messages


def to_feed_rows(messages: list[BookMessage], **columns) -> list[dict]:
    """Convert messages to raw feed rows, using a mix of the flat and nested payload formats."""
    return [
        feed(
            [
                (flat, nested)[m.seq % 2](
                    m.seconds, m.bids, m.asks, m.snapshot, m.symbol
                )
            ],
            m.seq,
            **columns,
        )[0]
        for m in messages
    ]


def replay_books(messages: list[BookMessage]) -> tuple[list[tuple], list[tuple]]:
    """Replay messages in order and return the final book levels and the per-minute sampled levels.

    Final levels are (venue, symbol, side, price, size). Sampled levels also have seq and ts after the symbol.
    """
    books = defaultdict(dict)
    sampled_minutes = set()
    samples = []
    for message in messages:
        book = books[message.symbol]
        if message.snapshot:
            book.clear()
        for side, levels in (("bids", message.bids), ("asks", message.asks)):
            for price, size in levels:
                book[side, price] = size
                if size == 0:
                    del book[side, price]
        minute_key = (message.symbol, message.seconds // 60)
        if book and minute_key not in sampled_minutes:
            sampled_minutes.add(minute_key)
            sample_key = (
                "home_perps",
                message.symbol,
                message.seq,
                at(message.seconds),
            )
            samples += [(*sample_key, *level, size) for level, size in book.items()]
    final_levels = [
        ("home_perps", symbol, *level, size)
        for symbol, book in books.items()
        for level, size in book.items()
    ]
    return final_levels, samples


def random_deltas(seed: int, count: int) -> list[dict]:
    """Generate out-of-order deltas spanning midnight, with tied timestamps, snapshots, nulls and zero amounts."""
    rng = random.Random(seed)
    midnight_offset = 14 * 3600
    return [
        make_delta(
            delta_id,
            midnight_offset + rng.randrange(-600, 400, 3),
            rng.choice(["a", "a", "a", "b", "c", None, f"rare{rng.randrange(40)}"]),
            price=rng.choice([0, 0, "0.00000007", "12.5", "9999.99999999"]),
            amount=rng.choice([None, 0, "0.000003", 2, "700.1"]),
            symbol=rng.choice(["X", "X", "X", "Y"]),
            side=rng.choice(["bids", "asks"]),
            order_id=str(rng.randrange(2)),
            is_snapshot=rng.random() < 0.015,
            slot=rng.choice([None, delta_id]),
        )
        for delta_id in range(count)
    ]


def replay_deltas(deltas: list[dict]) -> tuple[dict, list[tuple]]:
    """Return the depth history (ts, bids, asks) per (symbol, day, account) and each day's closing resting orders."""
    depth_history = defaultdict(list)
    resting_orders = []
    sorted_deltas = sorted(
        deltas, key=lambda row: (row["symbol"], row["ts"], row["delta_id"])
    )
    for (symbol, day), rows in groupby(
        sorted_deltas, key=lambda row: (row["symbol"], row["ts"].date())
    ):
        rows, orders = list(rows), {}
        accounts = {row["account"] for row in rows} - {None}
        for ts, message_rows in groupby(rows, key=lambda row: row["ts"]):
            message_rows = list(message_rows)
            if any(row["is_snapshot"] for row in message_rows):
                orders.clear()
            for row in message_rows:
                orders[row["account"], row["side"], row["order_id"]] = (
                    row["price"],
                    row["amount"],
                    ts,
                )
            orders = {
                order_key: state for order_key, state in orders.items() if state[0] != 0
            }
            depth = defaultdict(int)
            for (account, side, _), (price, amount, _) in orders.items():
                depth[account, side] += price * (amount or 0)
            for account in accounts:
                depth_history[symbol, day, account].append(
                    (ts, float(depth[account, "bids"]), float(depth[account, "asks"]))
                )
        resting_orders += [
            (symbol, day, *order_key, *state)
            for order_key, state in orders.items()
            if order_key[0] is not None
        ]
    return depth_history, resting_orders
