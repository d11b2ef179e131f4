"""Tests for balances, positions and margin, using small hand-verifiable accounts."""

from decimal import Decimal

import pytest

from tests.builders import MARKETS, QUOTE, RETIRED, A, B, C, account
from tests.support import assert_rows_equal, collect_sorted_rows, utc
from tidebook.jobs import risk
from tidebook.sources.publications import Publication


@pytest.fixture(autouse=True)
def listed_markets(lake):
    lake.land("markets", MARKETS)


def test_balances_count_unsettled_funds_only_for_quote_asset(lake):
    orders = {A: (10**6, 3 * 10**6, 20 * 10**6, 50 * 10**6, 10**6), B: (1, 1, 0, 0, 0)}
    orders |= {RETIRED: (9,) * 5, QUOTE: (9,) * 5}
    lake.land(
        "margin_accounts",
        [account("a", {A: 5, QUOTE: 100, RETIRED: 7}, {A: 1}, orders=orders)],
    )
    balances = lake.run(risk.balances_snapshot, "asset", "unsettled", "net", "value")
    assert balances == [("A", 1, 6, 120), ("Q", 21, 151, 151)]
    assert lake.run(risk.open_order_funds) == [
        ("a", "A", 2, 1, 30, 21),
        ("a", "B", 0, Decimal("1e-9"), 0, 0),
    ]


def test_risk_metrics_for_leveraged_long(lake):
    lake.land(
        "margin_accounts",
        [
            account(
                "a", {QUOTE: 110}, lots={A: 10, C: 5, RETIRED: 5}, perp_quote={A: -200}
            )
        ],
    )
    assert_rows_equal(
        lake.run(risk.positions_snapshot),
        [
            (
                "a",
                "A-PERP",
                10,
                200.0,
                110.0,
                200.0,
                90.0,
                9 / 11,
                700 / 9,
                100.0,
                -50.0,
                10.0,
                utc("2022-09-08 12:00"),
            )
        ],
    )


def test_leverage_and_health_are_exact_at_solvency_boundaries(lake):
    lake.land(
        "margin_accounts",
        [
            account("empty"),
            account("no equity", {B: 3}, {QUOTE: "0.3"}),
            account("on the line", {B: 3}, {QUOTE: "0.27"}),
            account("over the line", {B: 3}, {QUOTE: "0.27", C: "1e-9"}),
            account("speck", {C: "1e-9"}),
        ],
    )
    assert_rows_equal(
        lake.run(risk.account_valuation, "account", "leverage"),
        [
            ("empty", None),
            ("no equity", None),
            ("on the line", 9.0),
            ("over the line", 9.0),
            ("speck", 0.0),
        ],
    )
    health = lake.run(
        risk.account_health, "account", "maint_health_ratio", "liquidatable"
    )
    assert [row[2] for row in health] == [False, True, False, True, False]
    assert [row[1] for row in health][::2] == [None, 0, None]


def test_dust_threshold_applies_at_account_level(lake):
    holders = [
        account("a", {A: 1, QUOTE: 30}),
        account("b", {A: 1, B: 300}),
        account("c", {QUOTE: 90}, {A: 1}),
    ]
    lake.land(
        "margin_accounts", [*holders, account("dust", {A: 2, QUOTE: "9.999999999"})]
    )
    ranking = lake.run(risk.balance_ranking, "asset", "place", "account")
    assert [row[1:] for row in ranking if row[0] == "A"] == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert lake.run(risk.balance_totals, "asset", "total_deposits", "total_borrows")[
        0
    ] == ("A", 4, 1)


def test_open_interest_shares_sum_to_one_per_side(lake):
    lake.land(
        "margin_accounts",
        [account(name, lots={A: lots}) for name, lots in zip("abcd", (4, 6, -10, 0))],
    )
    assert lake.run(risk.open_interest, "open_interest", "longs", "shorts") == [
        (10, 2, 1)
    ]
    assert lake.run(risk.position_ranking, "side", "place", "account", "oi_share") == [
        ("long", 1, "b", 0.6),
        ("long", 2, "a", 0.4),
        ("short", 1, "c", 1),
    ]


def test_liquidation_prices_at_band_boundaries(lake):
    debts = {
        "at -30": "12.6",
        "just below -30": "12.599999999",
        "at 0": 18,
        "far above": 900,
        "safe": 0,
    }
    longs = [
        account(name, borrows={QUOTE: debt}, lots={A: 1})
        for name, debt in debts.items()
    ]
    hedged = account("hedged", {A: 1}, lots={A: -1})
    lake.land(
        "margin_accounts",
        [*longs, hedged, account("at 15", {QUOTE: "25.3"}, lots={A: -1})],
    )
    assert lake.run(risk.liquidation_levels, "side", "band_pct", "positions") == [
        *[("long", band, 1) for band in (-35, -30, 0, 100)],
        ("short", 15, 1),
    ]


def test_median_excludes_accounts_without_liquidation_price(lake):
    longs = [
        account(f"long {debt}", borrows={QUOTE: debt}, lots={A: 1})
        for debt in (0, 9, 18, 90)
    ]
    lake.land(
        "margin_accounts",
        [
            *longs,
            account("flat", None, {A: 1}, {A: 1}),
            account("hedged", {A: 1}, lots={A: -1}),
        ],
    )
    assert_rows_equal(
        lake.run(risk.median_move_to_liquidation),
        [("A-PERP", "long", 5, -25.0), ("A-PERP", "short", 1, None)],
    )


def test_new_snapshot_overwrites_table_and_csv_export(spark, lake, tmp_path):
    lake.land("margin_accounts", [account("a", lots={A: 1})])
    for hour in (10, 11):
        risk.positions_snapshot(
            spark, lake.folder, str(tmp_path), utc(f"2022-09-08 {hour}:00")
        )
    for layout in (risk.POSITIONS, risk.get_csv_layout(risk.POSITIONS)):
        published_df = Publication.within(spark, str(tmp_path), layout).read()
        assert collect_sorted_rows(published_df.select("account", "ts")) == [
            ("a", utc("2022-09-08 11:00"))
        ]
