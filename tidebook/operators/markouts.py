"""Maker markouts: how far prices move for or against makers after their fills.

Finding the last price at each mark time (fill time plus horizon) is an as-of join. Mark times and prices are unioned
into one timeline per market and searched in one-minute blocks. Only each minute's last price is carried across blocks,
so a busy market is spread over all tasks instead of causing skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import (
    PRICE_SCALE,
    SIZE_SCALE,
    from_unscaled,
    safe_percent,
    to_unscaled,
)
from tidebook.functions.times import SECONDS_PER_MINUTE, truncate_to_month
from tidebook.operators.trades import deduplicate_keep_first
from tidebook.plans.blocks import with_previous_value
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize

_MINUTE_MICROS = SECONDS_PER_MINUTE * 10**6


def compute_maker_markouts(trades: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute marked `fills`, `volume` and `markout` per maker, instrument, month and horizon in minutes.

    A fill is marked at the price of its market's last fill at or before the fill time plus the horizon. It is excluded
    until the market has a fill at or after that mark time. Fees are not included, and all sums are exact.
    """
    if min(horizons, default=0) < 0:
        raise ValueError("A horizon cannot be negative")
    valid_trades = trades.filter(
        "price > 0 AND quantity > 0 AND taker_side IN ('buy', 'sell')"
    )
    fills = materialize(
        deduplicate_keep_first(valid_trades, "price", "quantity", "maker", "taker_side")
    )
    prices = fills.groupBy("market", F.unix_micros("ts").alias("micros")).agg(
        F.max_by("price", "id").alias("price")
    )

    # A mark time sorts immediately after a price with the same timestamp.
    sort_keys = {
        "minute": F.expr(f"micros div {_MINUTE_MICROS}"),
        "place": F.expr("2 * micros + int(price IS NULL)"),
    }
    timeline = (
        _expand_fills_by_horizon(fills, horizons)
        .unionByName(prices, allowMissingColumns=True)
        .withColumns(sort_keys)
    )
    marked = with_previous_value(
        timeline.drop("micros"), ["market"], "minute", "place", "price", "mark"
    )

    pnl = F.col("proceeds") - to_unscaled(F.col("mark"), PRICE_SCALE) * F.col("sold")
    volume, markout = F.sum("volume"), F.sum(pnl)
    return (
        marked.filter("price IS NULL")
        .groupBy(
            "maker", F.col("market").alias("instrument"), "month", "horizon_minutes"
        )
        .agg(
            F.sum("fills").alias("fills"),
            from_unscaled(volume, PRICE_SCALE + SIZE_SCALE).alias("volume"),
            from_unscaled(markout, PRICE_SCALE + SIZE_SCALE).alias("markout"),
            safe_percent(markout, volume).alias("markout_pct"),
        )
    )


def _expand_fills_by_horizon(fills: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Sum each maker's fills per market and timestamp in unscaled units, and emit one row per elapsed horizon."""
    quantity = to_unscaled(F.col("quantity"), SIZE_SCALE)
    price = to_unscaled(F.col("price"), PRICE_SCALE)
    sold_quantity = F.when(F.col("taker_side") == "buy", quantity).otherwise(-quantity)
    measures = {
        "fills": F.lit(1),
        "volume": price * quantity,
        "sold": sold_quantity,
        "proceeds": price * sold_quantity,
    }
    grouped = fills.filter("maker IS NOT NULL").groupBy("market", "ts", "maker")
    fill_totals = grouped.agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    last_fill_times = fills.groupBy("market").agg(
        F.unix_micros(F.max("ts")).alias("reached")
    )
    return (
        lookup_join(fill_totals, last_fill_times, ["market"], "inner", key_source=fills)
        .withColumn(
            "horizon_minutes",
            F.explode(F.lit(sorted(set(horizons))).cast("array<int>")),
        )
        .withColumn(
            "micros",
            F.expr(f"unix_micros(ts) + bigint(horizon_minutes) * {_MINUTE_MICROS}"),
        )
        .filter("micros <= reached")
        .select(
            "market",
            "micros",
            "maker",
            truncate_to_month("ts").alias("month"),
            "horizon_minutes",
            *measures,
        )
    )
