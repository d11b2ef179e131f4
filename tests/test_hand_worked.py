"""Check reports, catalogues, exports and charts on a small dataset against hand-computed results."""

import csv
from datetime import date

import pytest

from tests.builders import (
    MARKETS,
    QUOTE,
    A,
    account,
    at,
    make_delta,
    exact,
    feed,
    fill,
    flat,
    make_market_stats,
    make_liquidation,
    market,
    make_quote,
    make_referral,
    make_transfer,
)
from tests.support import Lake, assert_rows_equal, utc
from tidebook.cli import find_jobs
from tidebook.functions.labels import PLACEHOLDER_KEY

JOBS = find_jobs()
AUGUST = date(2022, 8, 1)
SEPTEMBER = date(2022, 9, 1)


def to_epoch_millis(ts) -> int:
    return int(ts.timestamp() * 1000)


def make_lending_stats(
    ts: str, deposit_rate, total_deposits, group: str = "main.1"
) -> dict:
    amounts = {
        "deposit_rate": exact(deposit_rate),
        "total_deposits": exact(total_deposits),
    }
    return {"asset": "A", "group_id": group, "ts": utc(ts), **amounts}


@pytest.fixture(scope="module")
def exchange(spark, tmp_path_factory) -> Lake:
    lake = Lake(spark, tmp_path_factory.mktemp("exchange"))
    spot_rows = [
        ("A/Q", "spot-A", False),
        ("A/Q", "old-A", True),
        ("A/X", PLACEHOLDER_KEY, False),
    ]
    spot_markets = [
        dict(zip(("spot_name", "address", "deprecated"), row)) for row in spot_rows
    ]
    lake.land(
        "markets",
        [
            market("A", A, 20, lot_size=1_000_000, spot_markets=spot_markets),
            *MARKETS[1:],
        ],
    )
    lake.land(
        "feed_messages",
        feed(
            [
                flat(0, [(100, 5), (50, 10)], [(125, 8)]),
                flat(30, [(50, 20)]),
                flat(60, asks=[(125, 0)]),
            ]
        )
        + feed(
            [flat(5, [(80, 100)], [(120, 100)], market="A/Q")], 10, venue="home_spot"
        ),
    )
    lake.land(
        "perp_fills",
        [
            fill(1, "2022-08-31 23:59:59", 10, 2, "long", "short"),
            fill(2, "2022-09-01", "2.5", 1, "closed", "long"),
            fill(2, "2022-09-06", None, 1, "closed", "long"),
            fill(3, "2022-09-02", 7, 1, address="unknown"),
            fill(4, "2022-09-08", 1, 1, "long", "long"),
        ],
    )
    liquidations = [make_liquidation(1, "2022-09-01", quantity=-2)] * 2 + [
        make_liquidation(2, "2022-09-07 23:59:59")
    ]
    liquidations += [
        make_liquidation(3, "2022-09-08"),
        make_liquidation(4, "2022-09-01", address="unknown"),
    ]
    lake.land("liquidation_events", liquidations)
    perp_stats = [
        make_market_stats("2022-09-08 00:00", 0, 0),
        make_market_stats("2022-09-08 00:59", 40, 60),
        make_market_stats("2022-09-08 01:00", 9, 9),
    ]
    lake.land("perp_stats", [make_market_stats("2022-09-07 05:00", 1, 1), *perp_stats])
    lending_stats = [
        make_lending_stats("2022-09-01 01:00", "0.01", 10),
        make_lending_stats("2022-09-01 23:59", "0.03", None),
    ]
    lake.land(
        "lending_stats",
        [*lending_stats, make_lending_stats("2022-09-01 02:00", 9, 9, group="trial")],
    )
    lake.land(
        "margin_accounts",
        [
            account(
                "long", borrows={QUOTE: 27}, lots={A: 3}, delegate="bot", referrer="p"
            ),
            account("short", deposits={QUOTE: 44}, lots={A: -1}),
        ],
    )
    lake.land(
        "referral_events",
        [
            make_referral("p", "long"),
            make_referral("p", "short"),
            make_referral("q", "long"),
        ],
    )
    lake.land(
        "transfers",
        [
            make_transfer("long", "2022-08-07 23:00"),
            make_transfer("short", "2022-07-24"),
        ],
    )
    lake.land(
        "order_deltas",
        [
            make_delta(1, 0, "m", 10, 2),
            make_delta(2, 30, "m", 0),
            make_delta(3, 60, None, 5),
        ],
    )
    lake.land(
        "quote_log",
        [
            make_quote(0, 1000, 9),
            make_quote(0, 10_000, 10),
            make_quote(30, 1000, 7),
            make_quote(30, 10_000, 10),
        ],
    )
    return lake


RISK_CSV_HEADER = "equity,assets,liabilities,leverage,init_health_ratio,maint_health_ratio,move_to_liquidation_pct"


def test_stress_scenarios_at_zero_health_boundary(exchange):
    scenarios = exchange.run(JOBS["margin_stress_test"], shocks=[-60, -50, 100, 110])
    expected_impacts = [(-60, 1, 1, 27.0, 1, 3.0), (110, 1, 1, 42.0, 0, 0.0)]
    assert len(scenarios) == 16
    assert_rows_equal(
        [row for row in scenarios if any(row[2:])],
        [(asset, *row) for asset in "*A" for row in expected_impacts],
    )
