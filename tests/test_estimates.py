"""Check approximate aggregates against exact results, and models against held-out outcomes."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    MARKETS,
    at,
    feed,
    fill,
    flat,
    make_liquidation,
    make_referral,
)
from tests.support import assert_rows_equal, run_duckdb_query, collect_sorted_rows, utc
from tidebook.definitions import load_definition_sql
from tidebook.jobs import liquidity, markets, traders
from tidebook.sources.publications import Publication

CUTOFF = utc("2022-08-25")


def date_from_cutoff(offset_days: int) -> str:
    return str((CUTOFF + timedelta(offset_days)).date())


@pytest.fixture(params=["whole tables", "built rows"])
def tables(request, data_dir, lake) -> str:
    """Return the path of the full dataset, or of edge-case data large enough that the sketches are no longer exact."""
    if request.param == "whole tables":
        return data_dir
    rng = random.Random(1)
    high_cardinality_fills = [
        fill(
            n,
            date_from_cutoff(-rng.choice([0, 6, 7, 29, 30])),
            n % 9973,
            rng.choice([None, -1, 3, 3]),
            "hot",
            f"t{n % 20_011}",
        )
        for n in range(50_000)
    ]
    blank_account_fills = [
        fill(n, date_from_cutoff(n), None, 1, name, name, address="at-B")
        for n, name in enumerate([None, "", " "])
    ]
    snapshots = [
        flat(60 * n, [(99 - n % 7, 200)], [(101, 20 * n)], True) for n in range(100)
    ]
    lake.land("markets", MARKETS)
    lake.land("perp_fills", high_cardinality_fills + blank_account_fills)
    lake.land(
        "feed_messages",
        feed([*snapshots, flat(0, [(1, 1)], market="ONE-SIDED"), "", snapshots[0]]),
    )
    return lake.folder


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    return run_duckdb_query(data_dir, load_definition_sql(name)).to_pylist()


def assert_percentiles(rows: list[tuple], values_by_key: dict[tuple, list]) -> None:
    """Assert that each estimate lies between the exact percentiles one point below and one point above its target."""
    assert {row[:-4] for row in rows} == values_by_key.keys()
    for row in rows:
        values = sorted(
            float(value) for value in values_by_key[row[:-4]] if value is not None
        )
        assert row[-4] == len(values)
        for percentile, estimate in zip((50, 90, 99), row[-3:]):
            if not values:
                assert estimate is None
                continue
            low, high = (
                values[math.ceil(p * len(values) / 100) - 1]
                for p in (percentile - 1, percentile + 1)
            )
            assert low - 1e-9 <= estimate <= high + 1e-9


def get_accounts_in_period(
    data_dir: str, table: str, columns: list[str], start_day: int, end_day: int
) -> set[str]:
    """Return the distinct non-null accounts in a table during [start_day, end_day), as day offsets from the cutoff."""
    start = CUTOFF + timedelta(start_day)
    end = CUTOFF + timedelta(end_day)
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[*columns, "ts"]
    ).to_pylist()
    return {
        row[column] for row in rows if start <= row["ts"] < end for column in columns
    } - {None}


def assert_forecasts(
    spark,
    report_dir: str,
    forecasts: list[tuple],
    population: set[str],
    positives: set[str],
) -> None:
    assert [account for account, _ in forecasts] == sorted(population)
    scores = np.array([probability for _, probability in forecasts])
    labels = np.array([account in positives for account, _ in forecasts])
    auc = (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
    assert ((scores >= 0) & (scores <= 1)).all()
    assert auc >= 0.75 and abs(scores.mean() - labels.mean()) <= 0.05
    ((cutoff, *metrics),) = collect_sorted_rows(
        Publication(spark, report_dir, traders.QUALITY_REPORT).read()
    )
    assert cutoff == CUTOFF and metrics == pytest.approx(
        [len(scores), labels.mean(), scores.mean(), auc], abs=1e-3
    )


def test_approx_active_traders_within_tolerance_of_exact_counts(spark, tables):
    accounts_by_market_day = defaultdict(list)
    for row in run_sql_definition(tables, "market_fills"):
        accounts_by_market_day[row["market"], row["ts"].date()] += [
            row["maker"],
            row["taker"],
        ]
    rows = collect_sorted_rows(markets.approx_active_traders(spark, tables))
    assert {row[:2]: 2 * row[2] for row in rows} == {
        key: len(accounts) for key, accounts in accounts_by_market_day.items()
    }
    for market, day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates):
            exact = len(
                {
                    a
                    for lag in range(window_days)
                    for a in accounts_by_market_day.get(
                        (market, day - timedelta(lag)), []
                    )
                }
                - {None}
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_trade_size_percentiles(spark, tables):
    values = defaultdict(list)
    for row in run_sql_definition(tables, "market_fills"):
        if row["notional"] is not None:
            values[row["market"], row["ts"].date().replace(day=1)].append(
                row["notional"]
            )
    assert_percentiles(
        collect_sorted_rows(markets.approx_trade_size_percentiles(spark, tables)),
        values,
    )


def test_spread_percentiles(spark, tables):
    values = defaultdict(list)
    for row in run_sql_definition(tables, "sampled_quotes"):
        values[row["venue"], row["symbol"], row["order_size"]].append(row["spread_pct"])
    assert_percentiles(
        collect_sorted_rows(liquidity.approx_spread_percentiles(spark, tables)), values
    )


def test_liquidation_forecast_quality_on_two_week_holdout(
    spark, large_data_dir, tmp_path
):
    forecasts = collect_sorted_rows(
        traders.liquidation_risk_model(spark, large_data_dir, str(tmp_path))
    )
    active = get_accounts_in_period(
        large_data_dir, "perp_fills", ["maker", "taker"], -28, 0
    )
    liquidated = get_accounts_in_period(
        large_data_dir, "liquidation_events", ["liquidatee"], 0, 14
    )
    assert_forecasts(spark, str(tmp_path), forecasts, active, liquidated)


def test_churn_forecast_quality_on_two_week_holdout(spark, large_data_dir, tmp_path):
    forecasts = collect_sorted_rows(
        traders.referee_churn_model(spark, large_data_dir, str(tmp_path))
    )
    referred = get_accounts_in_period(
        large_data_dir, "referral_events", ["referee"], -10_000, 0
    )
    active_before, active_after = (
        get_accounts_in_period(
            large_data_dir, "perp_fills", ["maker", "taker"], *period
        )
        for period in ((-28, 0), (0, 14))
    )
    assert_forecasts(
        spark,
        str(tmp_path),
        forecasts,
        referred & active_before,
        active_before - active_after,
    )


@pytest.mark.parametrize(
    "job", [traders.liquidation_risk_model, traders.referee_churn_model]
)
def test_rows_at_or_after_cutoff_do_not_leak_into_forecasts(spark, data_dir, lake, job):
    for table in ("perp_fills", "liquidation_events", "referral_events"):
        lake.land(
            table,
            pq.read_table(f"{data_dir}/{table}.parquet").filter(
                pc.field("ts") < CUTOFF
            ),
        )
    assert_rows_equal(lake.run(job), collect_sorted_rows(job(spark, data_dir)))


def test_models_learn_simple_pattern_from_dirty_data(lake):
    """Recurring traders trade weekly and visitors only once. Recurring traders with large fills are liquidated weekly."""
    weekly_offsets = range(-53, 0, 7)
    recurring_traders = [
        (f"{cohort} {n}", size)
        for cohort, size in (("whale", -1000), ("minnow", None))
        for n in range(15)
    ]
    trades = [
        (name, size, day) for name, size in recurring_traders for day in weekly_offsets
    ]
    trades += [
        (f"visitor {day} {n}", 1, day) for day in weekly_offsets for n in range(5)
    ]
    lake.land(
        "perp_fills",
        [
            fill(n, date_from_cutoff(day), 10, size, None, name)
            for n, (name, size, day) in enumerate(trades)
        ],
    )
    liquidations = [
        make_liquidation(1, date_from_cutoff(day), liquidatee=name)
        for name, size, day in trades
        if size == -1000
    ]
    lake.land(
        "liquidation_events",
        [
            *liquidations,
            *liquidations[:9],
            make_liquidation(2, date_from_cutoff(-1), liquidatee=None),
        ],
    )
    lake.land(
        "referral_events",
        [make_referral(name, name, date_from_cutoff(-60)) for name, _, _ in trades],
    )
    for job, cohort in [
        (traders.liquidation_risk_model, "whale"),
        (traders.referee_churn_model, "visitor"),
    ]:
        forecasts = lake.run(job)
        assert len(forecasts) == 50
        assert all(
            (probability > 0.5) == name.startswith(cohort)
            for name, probability in forecasts
        )


def test_forecast_defaults_to_50_percent_without_training_data(lake):
    lake.land(
        "perp_fills",
        [
            fill(1, "2022-08-24", None, maker=None),
            fill(2, "2022-08-25", maker="too late"),
        ],
    )
    lake.land("liquidation_events", [])
    assert lake.run(traders.liquidation_risk_model) == [("t", 0.5)]


def test_segments_are_compact_and_assign_traders_to_nearest_centroid(spark, data_dir):
    profiles_sql = """
        SELECT account, count(*), coalesce(sum(abs(price::DOUBLE * quantity)), 0), avg(made), count(DISTINCT ts::DATE)
        FROM (SELECT *, unnest([maker, taker]) AS account, unnest([1, 0]) AS made FROM perp_fills)
        WHERE account IS NOT NULL GROUP BY account
    """
    rows = collect_sorted_rows(traders.trader_segments(spark, data_dir))
    assert_rows_equal(
        [row[:-1] for row in rows],
        collect_sorted_rows(run_duckdb_query(data_dir, profiles_sql)),
    )

    features = np.array(
        [
            (math.log(legs), math.log1p(volume), share, days)
            for _, legs, volume, share, days, _ in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[-1] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize(("kinds", "segments"), [(0, 0), (1, 1), (5, 5)])
def test_segments_with_few_distinct_trader_profiles(lake, kinds, segments):
    prices = [1] * 300 * bool(kinds) + [1000, "1000.01", "1000.02", 10**9][
        : max(kinds - 1, 0)
    ]
    lake.land(
        "perp_fills",
        [
            fill(n, "2022-08-01", price, maker=f"m{n}", taker=None)
            for n, price in enumerate(prices)
        ],
    )
    assert set(lake.run(traders.trader_segments, "segment")) == {
        (segment,) for segment in range(segments)
    }


def test_anomaly_detection_flags_only_injected_liquidity_drops(lake):
    rng = random.Random(1)

    def make_snapshot(
        minute: int, market: str, size: float, gap: float = 1, asks: bool = True
    ) -> str:
        size = round(size * rng.uniform(0.7, 1.4), 3)
        gap = round(gap * rng.uniform(0.8, 1.3), 3)
        return flat(
            60 * minute,
            [(100, size)],
            [(round(100 + gap, 3), size)] if asks else [],
            True,
            market,
        )

    injected = {
        20: {"size": 30},
        40: {"gap": 9},
        50: {"size": 30, "gap": 9},
        60: {"asks": False},
        70: {"size": 10**6},
    }
    liquid_books = [
        make_snapshot(minute, "DEEP", **{"size": 1000, **injected.get(minute, {})})
        for minute in range(90)
    ]
    illiquid_books = [make_snapshot(minute, "POOR", 1, gap=20) for minute in range(90)]
    bid_only_books = [
        make_snapshot(minute, "BIDS-ONLY", 1, asks=False) for minute in range(90)
    ]
    lake.land(
        "feed_messages",
        feed(
            [
                *liquid_books,
                *illiquid_books,
                *bid_only_books,
                make_snapshot(0, "NEW", 5),
            ]
        ),
    )
    scored = lake.run(
        liquidity.liquidity_anomalies, "symbol", "minute", "reason", "samples", "score"
    )
    assert len(scored) == 271 and ("NEW", at(0), None, 1, 0.0) in scored
    assert [row[:3] for row in scored if row[2]] == [
        ("DEEP", at(60 * minute), reason)
        for minute, reason in [
            (20, "thin"),
            (40, "wide"),
            (50, "thin_and_wide"),
            (60, "one_sided"),
        ]
    ]


def test_price_impact_fit_includes_tiny_spreads_and_excludes_zero_spreads(lake):
    tiny_spread = flat(0, [("1000000", 1)], [("1000000.00000001", 1)], market="TINY")
    crossed_zero_spread = flat(
        0, [("0.3", 1000), ("0.1", 10**7)], [("0.16", 6250), ("0.17", 0)], market="ZERO"
    )
    locked = flat(0, [("0.7", 10**7)], [("0.7", 10**7)], market="LOCKED")
    lake.land("feed_messages", feed([tiny_spread, crossed_zero_spread, locked]))
    ((symbol, points, spread),) = lake.run(
        liquidity.price_impact_fit, "symbol", "points", "spread_at_10k_pct"
    )
    assert (symbol, points) == ("TINY", 5) and spread == pytest.approx(
        1e-12, rel=1e-9, abs=0
    )
