"""Tests for funding statements, markouts and the asset overview, using hand-computed expected values."""

from datetime import date

import pytest

from tests.builders import MARKETS, QUOTE, A, account, exact, fill, market
from tests.support import assert_rows_equal, utc
from tidebook.jobs import assets, catalog, makers

AUGUST = date(2022, 8, 1)
SEPTEMBER = date(2022, 9, 1)


def test_markout_uses_latest_fill_at_or_before_horizon(lake):
    lake.land("markets", MARKETS)
    trades = [
        fill(1, "2022-08-31 23:59", 10, 2, taker_side="buy"),
        fill(3, "2022-09-01 00:00", 12, 1, maker=None, taker_side="buy"),
        fill(2, "2022-09-01 00:00", 11, 1, taker_side="sell"),
        fill(2, "2022-09-01 00:05", 99, 1, taker_side="sell"),
        fill(4, "2022-09-01 00:06", 0, 1, taker_side="sell"),
        fill(5, "2022-09-01 00:09", 7, 1, taker_side="buy"),
    ]
    lake.land("perp_fills", trades)
    expected = [(AUGUST, 1, 1, 20.0, -4.0, -20.0), (AUGUST, 10, 1, 20.0, 6.0, 30.0)]
    expected += [(SEPTEMBER, 1, 1, 11.0, 1.0, 100 / 11)]
    assert_rows_equal(
        lake.run(makers.maker_markouts), [("m", "A-PERP", *row) for row in expected]
    )


def test_spot_and_quote_assets_are_listed_with_or_without_balances(
    spark, lake, tmp_path
):
    active, deprecated = (
        {"spot_name": "X/Q", "deprecated": flag} for flag in (False, True)
    )
    spot_markets = {"A": [deprecated, active], "B": [deprecated], "C": [active]}
    base_markets = [
        market(asset, n, 1, spot_markets=spot_markets[asset])
        for n, asset in enumerate("ABC")
    ]
    lake.land("markets", [*base_markets, MARKETS[-1]])
    lake.land(
        "margin_accounts",
        [account("x", {A: 6}, {A: 1, QUOTE: 3}), account("y", {A: 2})],
    )
    rates = [
        ("12:00", "0.01", "0.05"),
        ("12:00", "0.03", "0.07"),
        ("12:00", 9, None),
        ("11:00", 9, 9),
        ("12:01", 9, 9),
    ]
    rate_records = [
        {
            "ts": utc(f"2022-09-08 {t}"),
            "deposit_rate": exact(d),
            "borrow_rate": exact(b),
        }
        for t, d, b in rates
    ]
    lake.land(
        "lending_stats",
        [{"asset": "A", "group_id": "main.1", **record} for record in rate_records],
    )

    assert lake.run(catalog.spot_assets) == [("A", False), ("C", False), ("Q", True)]
    expected = [
        ("A", False, 2, 1, 8, 1, 12.5, utc("2022-09-08 12:00"), 2.0, 6.0),
        ("C", False, 0, 0, *[None] * 6),
        ("Q", True, 0, 1, 0, 3, *[None] * 4),
    ]
    assert_rows_equal(
        assets.asset_overview(spark, lake.folder, f"{tmp_path}/out"), expected
    )
    assert_rows_equal(
        assets.asset_report(spark, lake.folder, f"{tmp_path}/out", assets=["C"]),
        expected[1:2],
    )
