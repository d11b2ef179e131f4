"""Market statistics: volumes, candles, activity, liquidators and lending rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.defaults import LIVE_GROUP
from tidebook.functions.times import truncate_to_month
from tidebook.operators import rates, trades
from tidebook.operators.catalog import with_market
from tidebook.operators.distributions import compute_percentiles
from tidebook.sources.raw import read_exchange_group, read_raw


def _read_with_market(
    spark: SparkSession, data_dir: str, table_name: str = "perp_fills"
) -> DataFrame:
    return with_market(
        read_raw(spark, data_dir, table_name), read_raw(spark, data_dir, "markets")
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exchange-wide monthly perpetual volume, including fills with an unknown market address."""
    return trades.compute_monthly_volume(read_raw(spark, data_dir, "perp_fills"))


def monthly_volume_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume for each perpetual market."""
    return trades.compute_monthly_volume(_read_with_market(spark, data_dir), ["market"])


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into hourly OHLCV candles."""
    return trades.build_hourly_candles(_read_with_market(spark, data_dir))


def market_daily_overview(
    spark: SparkSession, data_dir: str, group: str = LIVE_GROUP
) -> DataFrame:
    """Summarise daily trades, traders, volume, fees, liquidations and open interest for each perpetual market."""
    return trades.build_market_daily_overview(
        _read_with_market(spark, data_dir),
        _read_with_market(spark, data_dir, "liquidation_events"),
        read_exchange_group(spark, data_dir, "perp_stats", group),
        read_raw(spark, data_dir, "markets"),
    )


def approx_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily, 7-day and 30-day active trader counts per market."""
    return trades.active_traders(_read_with_market(spark, data_dir))


def approx_trade_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of trade notional per market and month."""
    trades_df = _read_with_market(spark, data_dir).withColumns(
        {"month": truncate_to_month("ts"), "value": trades.notional().cast("double")}
    )
    return compute_percentiles(
        trades_df.filter(F.col("value").isNotNull()),
        ["market", "month"],
        "value",
        count="trades",
    )


def self_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's monthly self-trade volume, where both sides have the same account or wallet."""
    return trades.compute_self_trade_volume(
        _read_with_market(spark, data_dir), read_raw(spark, data_dir, "margin_accounts")
    )


def liquidator_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's liquidators by liquidated notional, with their fee income."""
    return trades.rank_liquidators(
        _read_with_market(spark, data_dir, "liquidation_events")
    )


def daily_lending_rates(
    spark: SparkSession, data_dir: str, group: str = LIVE_GROUP
) -> DataFrame:
    """Compute each asset's daily mean deposit and borrow rates and pool sizes."""
    return rates.daily_lending_rates(
        read_exchange_group(spark, data_dir, "lending_stats", group)
    )
