"""Maker and taker trade legs, and trading volume by account, wallet, delegate and referrer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import coalesce_zero
from tidebook.functions.labels import null_if_placeholder
from tidebook.operators.trades import legs
from tidebook.plans.joins import lookup_join

_VOLUME_COLUMNS = ("maker_volume", "taker_volume", "total_volume")


def _select_account_relations(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "account",
        "owner",
        null_if_placeholder("delegate").alias("delegate"),
        "referrer",
    )


def sides(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Return both legs of each trade with instrument, liquidity_type, account, exact volume and `extra_cols`."""
    liquidity_type = "if(is_maker, 'maker', 'taker') AS liquidity_type"
    return legs(trades).selectExpr(
        "market AS instrument", *extra_cols, liquidity_type, "account", "volume"
    )


def trade_legs(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return both legs of each trade with the account's owner, delegate and referrer (null for unknown accounts)."""
    return lookup_join(
        sides(trades, "id", "ts"), _select_account_relations(accounts), ["account"]
    )


def aggregate_volume_by_account(trade_sides: DataFrame, *keys: str) -> DataFrame:
    """Return the leg count (`trades_count`) and exact maker, taker and total volume per instrument, account and `keys`."""
    return (
        trade_sides.withColumn("is_maker", F.col("liquidity_type") == "maker")
        .groupBy(*keys, "instrument", "account")
        .agg(
            F.count("*").alias("trades_count"),
            F.sum(F.when(F.col("is_maker"), F.col("volume"))).alias("maker_volume"),
            F.sum(F.when(~F.col("is_maker"), F.col("volume"))).alias("taker_volume"),
            F.sum("volume").alias("total_volume"),
        )
    )


def volume_by_account(trade_sides: DataFrame) -> DataFrame:
    """Return leg counts and volumes rounded to integers, per instrument and account."""
    return _round_volumes(aggregate_volume_by_account(trade_sides))


def aggregate_volume_by_relation(
    trade_sides: DataFrame, accounts: DataFrame, relation: str
) -> DataFrame:
    """Return leg counts and rounded volumes per instrument and `relation`: `owner`, `delegate` or `referrer`.

    Legs with a null relation form their own group. Legs are pre-aggregated by account to avoid skew in the
    accounts join: even the busiest maker contributes one row per instrument.
    """
    account_volumes = aggregate_volume_by_account(trade_sides).join(
        _select_account_relations(accounts), "account", "left"
    )
    totals = [
        F.sum(column).alias(column) for column in ("trades_count", *_VOLUME_COLUMNS)
    ]
    return _round_volumes(account_volumes.groupBy("instrument", relation).agg(*totals))


def aggregate_volume_by_referrer(
    trade_sides: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return volumes per instrument and referrer, with the referrer's own referral codes."""
    volumes = aggregate_volume_by_relation(trade_sides, accounts, "referrer")
    referral_codes = accounts.filter(F.col("referrer_ids").isNotNull()).select(
        F.col("account").alias("referrer"), "referrer_ids"
    )
    return volumes.join(referral_codes, "referrer", "left").select(
        *volumes.columns, "referrer_ids"
    )


def _round_volumes(volumes: DataFrame) -> DataFrame:
    """Round each volume independently, half away from zero, so maker plus taker may differ from the total by 1."""
    return volumes.withColumns(
        {
            column: F.round(coalesce_zero(column)).cast("long")
            for column in _VOLUME_COLUMNS
        }
    )
