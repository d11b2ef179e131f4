"""Tests for the referral reports, using small hand-verifiable datasets."""

from datetime import date
from decimal import Decimal

from tests.builders import account, fill, make_referral, make_transfer
from tests.support import utc
from tidebook.jobs import referrals


def test_referral_uses_earliest_timestamp_across_event_types(lake):
    events = [
        make_referral("p", "x", "2022-08-03", fee=5),
        make_referral("p", "x", "2022-08-02", "fee"),
        make_referral("q", "x"),
    ]
    lake.land(
        "referral_events",
        [*events, *[make_referral("q", "q", "2022-08-04", "fee", "0.25")] * 2],
    )
    assert lake.run(referrals.export_referrals_csv) == [
        ("q", "q", utc("2022-08-04")),
        ("x", "p", utc("2022-08-02")),
        ("x", "q", utc("2022-08-01")),
    ]
    assert lake.run(referrals.referral_summary) == [("p", 1, None), ("q", 2, 0.5)]


def test_weekly_activity_zero_fills_seven_weeks_and_counts_first_deposits(lake):
    fees = [
        make_referral("p", "new", "2022-09-11 23:59:59", "fee", "0.005"),
        make_referral("p", "old", "2022-09-05", "fee"),
    ]
    lake.land(
        "referral_events",
        [*fees, make_referral("idle", "old", "2022-07-24 23:59:59", "fee", 1)],
    )
    deposits = [
        make_transfer("new", "2022-07-25"),
        make_transfer("old", "2022-07-24"),
        make_transfer("old", "2022-08-01"),
    ]
    lake.land(
        "transfers",
        [
            *deposits,
            make_transfer("new", "2022-07-01", "Withdraw"),
            make_transfer("new", "2022-07-01", group_id="x"),
        ],
    )
    weeks = lake.run(referrals.weekly_referral_activity)
    assert len(weeks) == 14
    assert [week for week in weeks if week[2:] != (0, 0, 0)] == [
        ("p", date(2022, 7, 25), 0, 0, 1),
        ("p", date(2022, 9, 5), Decimal("0.01"), 2, 0),
    ]


def test_retention_counts_referees_with_accounts_from_cohort_week_onward(lake):
    lake.land(
        "referral_events",
        [
            make_referral("p", "x"),
            make_referral("p", "x"),
            make_referral("p", "closed"),
            make_referral("q", "y"),
        ],
    )
    lake.land(
        "transfers",
        [make_transfer("x", "2022-08-03"), make_transfer("closed", "2022-08-03")],
    )
    lake.land("margin_accounts", [account("x")])
    days = ["2022-07-26", "2022-08-01", "2022-08-02", "2022-08-15"]
    lake.land(
        "perp_fills",
        [
            fill(n, day, maker="closed", taker="x", address="anywhere")
            for n, day in enumerate(days)
        ],
    )
    retention_rows = lake.run(referrals.cohort_retention)
    assert len(retention_rows) == 56
    assert [row for row in retention_rows if row[-1]] == [
        ("p", date(2022, 8, 1), 1, 0, 1),
        ("p", date(2022, 8, 1), 1, 2, 1),
    ]


def test_referrer_is_excluded_from_own_downline(lake):
    lake.land(
        "referral_events",
        [
            make_referral(*pair)
            for pair in ("aa", "ab", "ab", "bc", "ca", "ad", "cd", "ce", "zz")
        ],
    )
    assert lake.run(referrals.referral_downlines) == [
        *[("a", 1, 2), ("a", 2, 1), ("a", 3, 1)],
        *[("b", 1, 1), ("b", 2, 3)],
        *[("c", 1, 3), ("c", 2, 1)],
    ]
