"""Check market maker depth against a message-by-message reference replay."""

from collections import Counter
from itertools import groupby
from statistics import fmean

import pytest

from tests.builders import START_TIME, make_delta
from tests.replays import random_deltas, replay_deltas
from tests.support import LARGE_INPUT_CONF, assert_rows_equal, settings, shuffled_rows
from tidebook.jobs import makers

DELTAS = random_deltas(seed=1, count=1500)
READINGS, RESTING = replay_deltas(DELTAS)


@pytest.fixture
def replayed(spark, lake):
    lake.land("order_deltas", DELTAS)
    with settings(spark, LARGE_INPUT_CONF):
        yield lake


def test_resting_orders(replayed):
    assert_rows_equal(replayed.run(makers.resting_orders), RESTING)


def test_depth_by_minute(replayed):
    expected = []
    for (symbol, _, account), samples in READINGS.items():
        for minute, group in groupby(
            samples, key=lambda sample: sample[0].replace(second=0)
        ):
            _, bids, asks = zip(*group)
            expected.append((symbol, account, minute, fmean(bids), fmean(asks)))
    assert_rows_equal(replayed.run(makers.maker_depth_by_minute), expected)


def test_top_maker_depth(replayed):
    delta_counts = Counter(
        (row["symbol"], row["ts"].date(), row["account"])
        for row in DELTAS
        if row["account"]
    )
    top_makers = {
        maker[:2]: maker
        for maker in sorted(
            delta_counts, key=lambda maker: (-delta_counts[maker], maker), reverse=True
        )
    }
    expected = [
        (maker[0], ts, maker[2], *depth)
        for maker in top_makers.values()
        for ts, *depth in READINGS[maker]
    ]
    assert_rows_equal(
        replayed.run(makers.top_maker_depth, "symbol", "ts", "account", "bids", "asks"),
        expected,
    )


def test_maker_league(replayed):
    means, total_depth = {}, Counter()
    for maker, samples in READINGS.items():
        _, bids, asks = zip(*samples)
        means[maker] = (
            fmean(bids),
            fmean(asks),
            fmean(bid > 0 and ask > 0 for bid, ask in zip(bids, asks)),
        )
        total_depth[maker[:2]] += sum(means[maker][:2])
    expected = [
        (*maker, *mean, sum(mean[:2]) / total_depth[maker[:2]])
        for maker, mean in means.items()
    ]
    assert_rows_equal(replayed.run(makers.maker_league), expected)


def test_account_filter_still_counts_messages_from_other_accounts(lake):
    rows = [
        make_delta(1, 0, "a", 10, 2),
        make_delta(2, 1, "b", 11, side="asks"),
        make_delta(3, 2, None, 5, is_snapshot=True),
    ]
    lake.land(
        "order_deltas",
        [
            *rows,
            make_delta(4, 0, "a", 1, symbol="OTHER"),
            make_delta(5, 86_400, "a", 1),
        ],
    )
    depth = lake.run(
        makers.maker_depth_by_minute,
        symbols=["A-PERP"],
        accounts=["a"],
        day=START_TIME.date(),
    )
    assert_rows_equal(depth, [("A-PERP", "a", START_TIME, 40 / 3, 0.0)])


def test_depth_share_is_null_when_daily_depth_is_zero(lake):
    lake.land(
        "order_deltas", [make_delta(1, 0, "b", 0), make_delta(2, 1, "a", 10, None)]
    )
    assert lake.run(
        makers.maker_league, "account", "mean_bids", "two_sided_share", "depth_share"
    ) == [
        ("a", 0, 0, None),
        ("b", 0, 0, None),
    ]


def test_maker_league_shuffles_orders_twice_and_carries_depth_across_long_blocks(
    spark, lake
):
    count = 9000
    rows = [
        make_delta(n, 5 * n, "a", 10, n, order_id="bid") for n in range(1, count + 1)
    ]
    lake.land(
        "order_deltas",
        [*rows, make_delta(0, 5 * 4001, "a", 20, side="asks", order_id="ask")],
    )
    with settings(spark, LARGE_INPUT_CONF), shuffled_rows(spark) as shuffles:
        result = lake.run(
            makers.maker_league, "mean_bids", "mean_asks", "two_sided_share"
        )
    assert sum("order_id" in columns for columns, _ in shuffles) == 2
    assert (
        max(row_count for columns, row_count in shuffles if "bids_after" in columns)
        <= 3
    )
    assert_rows_equal(result, [(10 * (count + 1) / 2, 20 * 5000 / count, 5000 / count)])


def test_maker_league_handles_duplicate_and_incomplete_rows(spark, lake):
    duplicates = [make_delta(1, 0, "a", 10, 2)] * 2
    overwritten = [
        make_delta(3, 60, "a", 7, side="asks"),
        make_delta(2, 60, "a", 99, side="asks"),
    ]
    null_order_id = [
        make_delta(4, 61, "b", 5, order_id=None),
        make_delta(5, 120, "b", 0, order_id=None),
    ]
    no_depth = [
        make_delta(6, 61, "c", 5, side=None),
        make_delta(None, 61, "c", 5),
        make_delta(7, 121, None, 5, is_snapshot=True),
    ]
    null_symbol_or_ts = [
        make_delta(8, 0, "d", 5, symbol=None),
        make_delta(9, 0, "d", 5, ts=None),
    ]
    lake.land(
        "order_deltas",
        duplicates + overwritten + null_order_id + no_depth + null_symbol_or_ts,
    )
    with settings(spark, LARGE_INPUT_CONF):
        result = lake.run(
            makers.maker_league, "account", "mean_bids", "mean_asks", "two_sided_share"
        )
        assert_rows_equal(
            result, [("a", 80 / 5, 21 / 5, 3 / 5), ("b", 5 / 5, 0, 0), ("c", 0, 0, 0)]
        )
        assert lake.run(makers.maker_league, symbols=["ABSENT"]) == []
