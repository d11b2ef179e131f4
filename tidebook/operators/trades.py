"""Perpetual trades and liquidations: the published history and the market statistics derived from it.

`fills` are raw events. `trades` and `liquidations` are events enriched with a market name by `catalog.with_market`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.decimals import safe_divide, total
from tidebook.functions.times import (
    to_utc_date,
    in_time_range,
    truncate_to_hour,
    utc_midnight,
    truncate_to_month,
)
from tidebook.operators.catalog import get_perp_markets, with_market
from tidebook.plans.joins import broadcast_if_small, lookup_join
from tidebook.plans.ranking import rank_within_group, top_n_per_group

# Trailing periods, in days, over which active traders are estimated.
ACTIVITY_PERIOD_DAYS = (1, 7, 30)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def notional() -> Column:
    """Return a fill's exact notional value: price times quantity."""
    return F.col("price") * F.col("quantity")


def legs(fills: DataFrame) -> DataFrame:
    """Explode each fill into a maker and a taker leg, with `account`, `is_maker` and the notional as `volume`."""
    leg_structs = F.expr(
        "array(struct(true AS is_maker, maker AS account), struct(false AS is_maker, taker AS account))"
    )
    return fills.withColumn("volume", notional()).select("*", F.inline(leg_structs))


def filter_publishable_events(
    events: DataFrame, markets: DataFrame, as_of: datetime
) -> DataFrame:
    """Keep the fills or liquidations of known markets from UTC days that were complete at `as_of`."""
    return with_market(
        events.filter(in_time_range("ts", end=utc_midnight(as_of))), markets
    )


def compute_monthly_volume(fills: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum the traded notional by UTC month and any additional `keys`."""
    return fills.groupBy(*keys, truncate_to_month("ts").alias("month")).agg(
        F.sum(notional()).cast("double").alias("volume")
    )


def get_latest_trades(trades: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` trades per market, with their rank as `place`."""
    return _get_latest_per_market(trades, limit, tie_breakers=())


def get_latest_liquidations(liquidations: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` liquidations per market, ranked by `place`. With no unique key, all columns break ties."""
    return _get_latest_per_market(
        liquidations,
        limit,
        ("price", "quantity", "liquidatee", "liquidator", "liquidation_fee"),
    )


def _get_latest_per_market(
    events: DataFrame, limit: int, tie_breakers: Sequence[str]
) -> DataFrame:
    order_by = [
        F.desc("ts"),
        F.desc("id"),
        *(F.asc_nulls_last(column) for column in tie_breakers),
    ]
    other_cols = [column for column in events.columns if column not in ("market", "id")]
    return top_n_per_group(events, ["market"], order_by, limit).select(
        "market", "place", *other_cols
    )


def deduplicate_keep_last(trades: DataFrame) -> DataFrame:
    """Deduplicate by market and id, keeping the latest record and the earliest `first_ts`.

    The result can replace its input in a later call, so merging is idempotent and order-independent.
    """
    value_cols = [
        column
        for column in trades.columns
        if column not in ("market", "id", "first_ts")
    ]
    latest = trades.groupBy("id", "market").agg(
        F.max_by(F.struct(*value_cols), "ts").alias("terms"),
        F.min("first_ts").alias("first_ts"),
    )
    return latest.select("market", "id", "first_ts", "terms.*")


def deduplicate_keep_first(trades: DataFrame, *value_cols: str) -> DataFrame:
    """Deduplicate by market and id, keeping `ts` and `value_cols` from the earliest record."""
    earliest = trades.groupBy("id", "market").agg(
        F.min("ts").alias("ts"), F.min_by(F.struct(*value_cols), "ts").alias("terms")
    )
    return earliest.select("market", "id", "ts", "terms.*")


def build_hourly_candles(trades: DataFrame) -> DataFrame:
    """Build OHLCV candles per market and hour. Duplicate events are resolved to their earliest record."""
    deduplicated = (
        trades.filter(F.col("price").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("market", "id")
        .agg(
            F.min("ts").alias("ts"),
            *(F.min_by(column, "ts").alias(column) for column in ("price", "quantity")),
        )
    )
    candles = deduplicated.groupBy(truncate_to_hour("ts").alias("hour"), "market").agg(
        F.min_by("price", F.struct("ts", "id")).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", F.struct("ts", "id")).alias("close"),
        F.count("*").alias("trades"),
        F.sum("quantity").alias("base_volume"),
        F.sum(notional()).cast("double").alias("quote_volume"),
    )
    return candles.select(
        "market", *(column for column in candles.columns if column != "market")
    )


def build_market_daily_overview(
    trades: DataFrame, liquidations: DataFrame, gauges: DataFrame, markets: DataFrame
) -> DataFrame:
    """Aggregate trades, traders, volume, net fees, liquidations and mean open interest per perpetual market and day."""
    day = to_utc_date("ts").alias("day")
    trade_stats = trades.groupBy("market", day).agg(
        F.count("*").alias("trades"),
        F.sum(notional()).cast("double").alias("volume"),
        _sum_fees(notional(), F.col("maker_fee") + F.col("taker_fee")).alias(
            "net_fees"
        ),
    )
    trader_counts = (
        legs(trades)
        .groupBy("market", day)
        .agg(F.count_distinct("account").alias("traders"))
    )
    liquidation_stats = liquidations.groupBy("market", day).agg(
        F.count("*").alias("liquidations"),
        F.sum(_liquidated_notional()).cast("double").alias("liquidated_notional"),
    )
    open_interest = gauges.groupBy("market", day).agg(
        F.avg("open_interest").alias("lots")
    )

    daily_stats = trade_stats
    for stats in (trader_counts, liquidation_stats, open_interest):
        daily_stats = daily_stats.unionByName(stats, allowMissingColumns=True)
    sum_cols = [
        "trades",
        "traders",
        "volume",
        "net_fees",
        "liquidations",
        "liquidated_notional",
    ]
    return (
        daily_stats.groupBy("market", "day")
        .agg(
            *(total(column).alias(column) for column in sum_cols),
            F.max("lots").alias("lots"),
        )
        .join(
            broadcast_if_small(
                get_perp_markets(markets).select("market", "oi_divisor")
            ),
            "market",
        )
        .select(
            "market",
            "day",
            *sum_cols,
            (safe_divide(F.col("lots"), F.col("oi_divisor")) / 2).alias(
                "avg_open_interest"
            ),
        )
    )


def active_traders(trades: DataFrame) -> DataFrame:
    """Return exact `fills` and approximate distinct traders over trailing periods, per market and day with a fill.

    Each task aggregates its fills into one HyperLogLog sketch per market and day. Longer periods are unions of
    the daily sketches, so individual accounts are never shuffled.
    """
    sketch = F.hll_sketch_agg(
        F.when(F.col("account").isNotNull(), F.xxhash64("account")), SKETCH_BITS
    )
    daily_sketches = (
        legs(trades)
        .groupBy("market", to_utc_date("ts").alias("day"))
        .agg(F.count_if("is_maker").alias("fills"), sketch.alias("sketch"))
    )
    market_window = Window.partitionBy("market").orderBy(F.unix_date("day"))
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(market_window.rangeBetween(1 - n, 0))
        ).alias(f"traders_{n}d")
        for n in ACTIVITY_PERIOD_DAYS
    ]
    return daily_sketches.select("market", "day", "fills", *estimates)


def compute_self_trade_volume(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return total volume and self-trade volume (same account or same wallet) per market and month."""
    fills = trades.select("market", "ts", "maker", "taker", "price", "quantity")
    for role in ("maker", "taker"):
        owners = accounts.select(
            F.col("account").alias(role), F.col("owner").alias(f"{role}_owner")
        )
        fills = lookup_join(fills, owners, [role], key_source=trades)
    same_account = F.col("maker") == F.col("taker")
    same_owner = ~same_account & (F.col("maker_owner") == F.col("taker_owner"))
    monthly_volumes = fills.groupBy(
        "market", truncate_to_month("ts").alias("month")
    ).agg(
        total(notional()).cast("double").alias("volume"),
        total(F.when(same_account, notional()))
        .cast("double")
        .alias("same_account_volume"),
        total(F.when(same_owner, notional())).cast("double").alias("same_owner_volume"),
    )
    share = safe_divide(
        F.col("same_account_volume") + F.col("same_owner_volume"), F.col("volume")
    )
    return monthly_volumes.withColumn("self_trade_share", share)


def rank_liquidators(liquidations: DataFrame) -> DataFrame:
    """Rank each month's liquidators by liquidated notional, ignoring duplicate rows."""
    totals = (
        liquidations.filter(F.col("liquidator").isNotNull())
        .distinct()
        .groupBy(truncate_to_month("ts").alias("month"), "liquidator")
        .agg(
            F.count("*").alias("liquidations"),
            F.count_distinct("liquidatee").alias("liquidatees"),
            total(_liquidated_notional()).alias("notional"),
            _sum_fees(_liquidated_notional(), F.col("liquidation_fee")).alias(
                "fee_income"
            ),
        )
    )
    return rank_within_group(
        totals, ["month"], [F.desc("notional"), "liquidator"]
    ).select(
        "month",
        "place",
        "liquidator",
        "liquidations",
        "liquidatees",
        F.col("notional").cast("double"),
        "fee_income",
    )


def _liquidated_notional() -> Column:
    return F.col("price") * F.abs("quantity")


def _sum_fees(amount: Column, rate: Column) -> Column:
    """Sum `amount` times `rate` as doubles, because a decimal product would keep only six decimal places."""
    return total(amount.cast("double") * rate.cast("double"))
