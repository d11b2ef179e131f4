"""Profit and loss from cached hourly account values."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.decimals import AMOUNT, coalesce_zero
from tidebook.functions.times import to_utc_datetime
from tidebook.plans.joins import broadcast_if_small


def compute_period_pnl(performance: DataFrame, start: datetime) -> DataFrame:
    """Compute each account's change in value, net of transfers, from the baseline hour to the latest cached hour.

    The baseline is the last cached hour at or before `start`. Both hours are determined across the whole table.
    Accounts with no row at the latest hour are excluded, and a missing baseline value defaults to 0. The two hours
    are collected first so that the second scan can skip all others.
    """
    hour = F.col("date_hour")
    latest_hour, baseline_hour = (
        F.timestamp_micros(F.lit(micros).cast("long"))
        for micros in performance.agg(
            F.unix_micros(F.max(hour)),
            F.unix_micros(F.max(F.when(hour <= F.lit(to_utc_datetime(start)), hour))),
        ).first()
    )
    net_value = (
        F.col("spot_value")
        + F.col("perp_value")
        + F.col("open_orders_value")
        - F.col("transfer_balance")
    )

    def net_value_at(target_hour: Column) -> Column:
        return F.max(F.when(hour == target_hour, net_value)).cast(AMOUNT)

    return (
        performance.filter((hour == latest_hour) | (hour == baseline_hour))
        .groupBy("account")
        .agg(
            F.bool_or(hour == latest_hour).alias("is_current"),
            net_value_at(latest_hour).alias("latest_level"),
            coalesce_zero(net_value_at(baseline_hour)).alias("baseline_level"),
        )
        .filter("is_current")
        .drop("is_current")
        .withColumn(
            "pnl", (F.col("latest_level") - F.col("baseline_level")).cast(AMOUNT)
        )
    )


def find_worst_performers(
    pnl: DataFrame, transfers: DataFrame, limit: int
) -> DataFrame:
    """Return the accounts with the lowest PnL, each with its rank and the first wallet to sign a transfer for it."""
    sort_order = [F.asc_nulls_last("pnl"), F.asc("account")]
    worst_accounts = pnl.select("account", "pnl").orderBy(*sort_order).limit(limit)
    wallets = (
        transfers.filter(F.col("owner").isNotNull())
        .join(
            broadcast_if_small(worst_accounts.select("account")), "account", "left_semi"
        )
        .groupBy("account")
        .agg(F.min_by("owner", F.struct("ts", "owner")).alias("wallet"))
    )
    ranked = worst_accounts.withColumn(
        "place", F.row_number().over(Window.orderBy(*sort_order))
    )
    return ranked.join(wallets, "account", "left").select(
        "place", "account", "pnl", "wallet"
    )
