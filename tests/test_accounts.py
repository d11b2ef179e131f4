"""Tests for the account directory, linked accounts and PnL jobs."""

from tests.builders import account, exact, make_transfer
from tests.support import utc
from tidebook.functions.labels import PLACEHOLDER_KEY
from tidebook.jobs import accounts


def make_valuation(account_id: str, hour: str, spot_value, transfer_balance=0) -> dict:
    amounts = {
        "spot_value": spot_value,
        "perp_value": 0,
        "open_orders_value": 0,
        "transfer_balance": transfer_balance,
    }
    return {
        "account": account_id,
        "date_hour": utc(hour),
        **{column: exact(amount) for column, amount in amounts.items()},
    }


def test_directory_preserves_special_characters_in_names(lake):
    names = [
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "dos\r\nlines",
        "mac\rlines",
        "\n",
    ]
    names += ["  padded ", " ", "\t", "null", "NULL", "\\N", "#1", "x" * 70_000]
    names += ["réserve", "réserve", "﻿mark", "\U0001f680"]
    rows = [
        account(f"#{n:02d}", account_name=name)
        for n, name in enumerate([*names, "", None])
    ]
    lake.land("margin_accounts", rows)
    assert [
        name
        for _, name in lake.run(accounts.account_directory, "account", "account_name")
    ] == [*names, None, None]


def test_accounts_for_owners_requires_deposit_in_live_group(lake):
    lake.land(
        "margin_accounts",
        [
            account("a", owner="w"),
            account("b", owner="w"),
            account("c", delegate="w"),
            account("d"),
        ],
    )
    deposits = [make_transfer("elsewhere", "2022-08-01", owner="w")] * 2 + [
        make_transfer("a", "2022-08-01", owner=None)
    ]
    lake.land(
        "transfers",
        [
            *deposits,
            make_transfer("c", "2022-08-01", "Withdraw"),
            make_transfer("d", "2022-08-01", group_id="x"),
        ],
    )
    assert lake.run(accounts.accounts_for_owners) == [("w", "a"), ("w", "b")]


def test_links_accounts_by_owner_or_delegate_ignoring_placeholder_key(lake):
    linked = [
        account("z", owner="1", delegate="2"),
        account("é", owner="2"),
        account("Z", owner="3", delegate="2"),
    ]
    ownerless = [account(account_id, owner=PLACEHOLDER_KEY) for account_id in "ab"]
    ownerless.append(account("c", owner=PLACEHOLDER_KEY, delegate="3"))
    lake.land(
        "margin_accounts", [*linked, *ownerless, account("d", owner="4", delegate="4")]
    )
    assert lake.run(accounts.linked_account_groups) == [
        ("Z", "Z", 4),
        ("a", "a", 1),
        ("b", "b", 1),
        ("c", "Z", 4),
        ("d", "d", 1),
        ("z", "Z", 4),
        ("é", "Z", 4),
    ]


def test_pnl_uses_global_start_and_end_hours(lake):
    baseline = [
        make_valuation("a", "2022-08-09", value) for value in (100, 90, None)
    ] + [make_valuation("gone", "2022-08-09", 1)]
    latest = [
        make_valuation("a", "2022-09-08", 50, 10),
        make_valuation("c", "2022-09-08", None),
    ]
    missing_baseline = [
        make_valuation("b", *row)
        for row in [("2022-08-08", 500), ("2022-08-10", 7), ("2022-09-08", -10)]
    ]
    lake.land("account_performance", baseline + latest + missing_baseline)
    lake.land(
        "transfers",
        [
            make_transfer("a", "2022-07-01", owner=None),
            make_transfer("a", "2022-07-02"),
        ],
    )
    assert lake.run(accounts.period_pnl) == [
        ("a", 40, 100, -60),
        ("b", -10, 0, -10),
        ("c", None, 0, None),
    ]
    assert lake.run(accounts.period_pnl, "account", "pnl", start=utc("2020-01-01"))[
        0
    ] == ("a", 40)
    assert lake.run(accounts.worst_performers) == [
        (1, "a", -60, "wallet-a"),
        (2, "b", -10, None),
        (3, "c", None, None),
    ]
