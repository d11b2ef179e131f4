"""Tests for trades, liquidations, volumes and rates, using small hand-verifiable datasets."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import MARKETS, account, fill, make_market_stats, make_liquidation
from tests.support import LARGE_INPUT_CONF, assert_rows_equal, settings, utc
from tidebook.jobs import markets, volumes
from tidebook.sources.tables import Table

AUGUST_START = date(2022, 8, 1)


@pytest.fixture(autouse=True)
def listed_markets(lake):
    lake.land("markets", MARKETS)


def test_volume_columns_are_rounded_independently(lake):
    fills = [
        fill(1, "2022-08-23", "10.5", maker="a", taker=None),
        fill(2, "2022-09-01", "20.5", maker=None, taker="a"),
    ]
    fills += [
        fill(3, "2022-09-07", maker="a"),
        fill(4, "2022-09-01", None, maker="b", taker="b"),
    ]
    lake.land(
        "perp_fills", [*fills, fill(5, "2022-09-01", "0.5", -1, maker="c", taker="c")]
    )
    assert [row[1:] for row in lake.run(volumes.volume_by_account)] == [
        (None, 2, 21, 11, 31),
        ("a", 2, 11, 21, 31),
        ("b", 2, 0, 0, 0),
        ("c", 2, -1, -1, -1),
    ]


def test_referrer_volumes_are_summed_before_rounding(lake):
    referred_accounts = [account(name, referrer="r") for name in "ab"]
    lake.land(
        "margin_accounts", [*referred_accounts, account("r", referrer_ids="one,two")]
    )
    lake.land(
        "perp_fills",
        [
            fill(1, "2022-09-01", "0.3", maker="a", taker="r"),
            fill(2, "2022-09-01", "0.3", maker="b"),
        ],
    )
    by_referrer = lake.run(volumes.volume_by_referrer)
    assert by_referrer == [
        ("A-PERP", None, 2, 0, 1, 1, None),
        ("A-PERP", "r", 2, 1, 0, 1, "one,two"),
    ]


def test_self_trades_require_matching_non_null_account_or_owner(spark, lake):
    lake.land(
        "margin_accounts",
        [account("a", owner="w"), account("b", owner="w"), account("c")],
    )
    pairs = [
        ("a", "a"),
        ("ghost", "ghost"),
        ("a", "b"),
        ("a", "c"),
        (None, None),
        ("ghost", "spook"),
    ]
    lake.land(
        "perp_fills",
        [fill(n, "2022-08-05", 10**n, 1, *pair) for n, pair in enumerate(pairs)],
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows_equal(
            lake.run(markets.self_trade_volume),
            [("A-PERP", AUGUST_START, 111_111.0, 11.0, 100.0, 111 / 111_111)],
        )


def test_candles_deduplicate_fills_keeping_earliest_complete_record(lake):
    duplicate_fills = [
        fill(1, "2022-08-05 09:00", None),
        fill(1, "2022-08-05 10:30", 7),
        fill(1, "2022-08-05 11:00", 8),
    ]
    lake.land(
        "perp_fills",
        [
            *duplicate_fills,
            fill(3, "2022-08-05 10:30", 5),
            fill(2, "2022-08-05 10:30", 9, 2),
        ],
    )
    assert lake.run(markets.hourly_candles) == [
        ("A-PERP", utc("2022-08-05 10:00"), 7, 9, 5, 5, 3, 4, 30)
    ]


def test_daily_overview_includes_days_with_any_activity(lake):
    fees = {"maker_fee": Decimal("-0.0003"), "taker_fee": Decimal("0.0005")}
    lake.land(
        "perp_fills",
        [
            fill(1, "2022-08-01", 100, 2, "a", "a", **fees),
            fill(2, "2022-08-01", 1, 1, None, "b"),
        ],
    )
    lake.land("liquidation_events", [make_liquidation(1, "2022-08-02", 10, -3)])
    lake.land(
        "perp_stats",
        [
            make_market_stats("2022-08-03", 1, 1),
            make_market_stats("2022-08-04", 1, 1, market="GONE-PERP"),
        ],
    )
    assert_rows_equal(
        [(row[1].day, *row[2:]) for row in lake.run(markets.market_daily_overview)],
        [
            (1, 2, 2, 201.0, 0.04, 0, 0.0, None),
            (2, 0, 0, 0.0, 0.0, 1, 30.0, None),
            (3, 0, 0, 0.0, 0.0, 0, 0.0, 3.0),
        ],
    )


def test_liquidators_are_ranked_by_exact_notional(lake):
    large_events = [
        make_liquidation(n, "2022-08-01", 10**9, -(10**6), name)
        for n, name in enumerate("aab")
    ]
    lake.land(
        "liquidation_events",
        [
            large_events[0],
            large_events[0],
            large_events[2],
            make_liquidation(9, "2022-08-01", "1e-8", "1e-6", "b"),
        ],
    )
    assert lake.run(
        markets.liquidator_ranking, "place", "liquidator", "liquidations"
    ) == [(1, "b", 2), (2, "a", 1)]
