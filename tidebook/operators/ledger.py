"""Daily FIFO profit and loss (PnL) and positions from fills, computed without matching individual legs.

Under FIFO, the n-th unit bought is closed against the n-th unit sold, whichever came first. At the end of a day, the
open units are therefore the most recent ones on the larger side, and cumulative realized PnL is the value sold minus
the value bought, excluding those units. Running sums locate the day, and then the leg, in which the open units begin.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.decimals import (
    AMOUNT_SCALE,
    PRICE_SCALE,
    SIZE_SCALE,
    from_unscaled,
    coalesce_zero,
    to_unscaled,
    total,
)
from tidebook.functions.times import to_utc_date, truncate_to_hour
from tidebook.operators.trades import deduplicate_keep_last, legs
from tidebook.plans.blocks import so_far, with_running_sums
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize

POSITION_KEY = ["account", "instrument"]

_VALUE_SCALE = PRICE_SCALE + SIZE_SCALE


def build_daily_ledger(trades: DataFrame) -> DataFrame:
    """Return realized_pnl, fees, closing position and entry_price per account, instrument and day with activity.

    Duplicate events count once, with their latest values and earliest timestamp. The two legs of a
    self-trade only incur fees.
    """
    account_legs = materialize(_extract_legs(trades))
    daily_totals = materialize(_compute_daily_running_totals(account_legs))
    position = F.col("bought") - F.col("sold")
    open_value = coalesce_zero(
        F.expr("if(bought > sold, bought_value, sold_value) - closed_value")
    )
    cumulative_pnl = (
        F.col("sold_value")
        - F.col("bought_value")
        + F.when(position > 0, open_value).otherwise(-open_value)
    )
    previous_cumulative_pnl = coalesce_zero(
        F.lag(cumulative_pnl).over(Window.partitionBy(*POSITION_KEY).orderBy("day"))
    )
    return daily_totals.join(
        _compute_closed_values(account_legs, daily_totals),
        [*POSITION_KEY, "day"],
        "left",
    ).select(
        *POSITION_KEY,
        "day",
        from_unscaled(cumulative_pnl - previous_cumulative_pnl, _VALUE_SCALE).alias(
            "realized_pnl"
        ),
        from_unscaled(F.col("fees"), _VALUE_SCALE + AMOUNT_SCALE).alias("fees"),
        position.cast("decimal(28,6)").alias("position"),
        F.try_divide(from_unscaled(open_value, _VALUE_SCALE), F.abs(position)).alias(
            "entry_price"
        ),
    )


def _value(quantity: Column) -> Column:
    return to_unscaled(F.col("price"), PRICE_SCALE) * to_unscaled(quantity, SIZE_SCALE)


def _extract_legs(trades: DataFrame) -> DataFrame:
    fill_columns = (
        "price",
        "quantity",
        "maker",
        "taker",
        "maker_fee",
        "taker_fee",
        "taker_side",
    )
    fills = deduplicate_keep_last(
        trades.select(
            "market", "id", "ts", F.col("ts").alias("first_ts"), *fill_columns
        )
    )
    valid_fills = fills.filter(
        "price IS NOT NULL AND quantity > 0 AND taker_side IN ('buy', 'sell')"
    )
    traded_quantity = F.expr("if(maker = taker, 0, quantity)")
    fee_rate = to_unscaled(F.expr("if(is_maker, maker_fee, taker_fee)"), AMOUNT_SCALE)
    return (
        legs(valid_fills)
        .filter("account IS NOT NULL")
        .select(
            "account",
            F.col("market").alias("instrument"),
            to_utc_date("first_ts").alias("day"),
            truncate_to_hour("first_ts").alias("hour"),
            F.struct("first_ts", "id").alias("place"),
            F.expr("(taker_side = 'buy') != is_maker AS is_buy"),
            "price",
            traded_quantity.alias("quantity"),
            _value(traded_quantity).alias("value"),
            (_value(F.col("quantity")) * fee_rate).alias("fee"),
        )
    )


def _compute_daily_running_totals(account_legs: DataFrame) -> DataFrame:
    """Return daily `fees` and the cumulative quantity and value `bought` and `sold` per position and day."""
    aggregates = {
        f"{name}{suffix}": total(F.when(F.col("is_buy") == is_buy, F.col(column)))
        for name, is_buy in (("bought", True), ("sold", False))
        for suffix, column in (("", "quantity"), ("_value", "value"))
    }
    daily_sums = account_legs.groupBy(*POSITION_KEY, "day").agg(
        total("fee").alias("fees"),
        *(aggregates[name].alias(name) for name in aggregates),
    )
    cumulative_window = so_far(Window.partitionBy(*POSITION_KEY).orderBy("day"))
    return daily_sums.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in aggregates}
    )


def _compute_closed_values(
    account_legs: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    """Return `closed_value`, the value of the closed units on the larger side, for each day with an open position."""
    side_key = [*POSITION_KEY, "is_buy"]
    day_window = Window.partitionBy(*POSITION_KEY).orderBy("day")

    def build_opening_totals(is_buy: bool, quantity_column: str) -> Column:
        units, value = (
            coalesce_zero(F.lag(column).over(day_window))
            for column in (quantity_column, f"{quantity_column}_value")
        )
        opening = F.struct("day", units.alias("units"), value.alias("value"))
        return F.struct(
            F.lit(is_buy).alias("is_buy"),
            F.when(F.col(quantity_column) > units, opening).alias("opening"),
        )

    opening_totals = daily_totals.select(
        *POSITION_KEY,
        F.array(
            build_opening_totals(True, "bought"), build_opening_totals(False, "sold")
        ).alias("sides"),
    )
    opening_totals = (
        opening_totals.select(*POSITION_KEY, F.inline("sides"))
        .dropna()
        .withColumn("units", F.col("opening.units"))
    )
    closed_units = daily_totals.filter("bought != sold").selectExpr(
        *POSITION_KEY,
        "bought > sold AS is_buy",
        "least(bought, sold) AS units",
        "day AS closing_day",
    )
    units_window = so_far(
        Window.partitionBy(*side_key).orderBy("units", F.asc_nulls_first("closing_day"))
    )
    boundary_days = opening_totals.unionByName(closed_units, True).withColumn(
        "opening", F.last("opening", True).over(units_window)
    )
    boundary_days = boundary_days.filter("closing_day IS NOT NULL").selectExpr(
        *side_key,
        "closing_day",
        "opening.day",
        "opening.value AS before",
        "units - opening.units AS into_day",
    )

    running_sum_columns = {"units_after": "quantity", "value_after": "value"}
    intraday_totals = with_running_sums(
        account_legs.drop("fee"),
        [*side_key, "day"],
        "hour",
        "place",
        running_sum_columns,
    )
    open_quantity = F.col("units_after") - F.col("into_day")
    candidate_legs = lookup_join(
        intraday_totals,
        boundary_days,
        [*side_key, "day"],
        "inner",
        key_source=account_legs,
    )
    return candidate_legs.filter(
        (open_quantity > 0) & (open_quantity <= F.col("quantity"))
    ).select(
        *POSITION_KEY,
        F.col("closing_day").alias("day"),
        (F.col("before") + F.col("value_after") - _value(open_quantity)).alias(
            "closed_value"
        ),
    )
