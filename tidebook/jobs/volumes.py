"""Trading volume by participant.

A report covers `start` (inclusive) to `end` (exclusive), by default the fifteen full days before yesterday.
If `published` is set, it reads the trade legs in `<published>/trade_legs` instead of the raw fills.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from tidebook.defaults import AS_OF
from tidebook.functions.labels import optional_isin
from tidebook.functions.times import in_time_range, utc_midnight, truncate_to_month
from tidebook.operators import volumes
from tidebook.operators.catalog import with_market
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication
from tidebook.sources.raw import read_raw

TRADE_LEGS = Layout(
    "trade_legs",
    """
    instrument string, id bigint, ts timestamp, liquidity_type string, account string, owner string,
    delegate string, referrer string, volume decimal(37,14), month date
    """,
    partition_by=("instrument", "month"),
    sort_by=("ts",),
)


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_market(
        read_raw(spark, data_dir, "perp_fills"), read_raw(spark, data_dir, "markets")
    )


def _load_trade_legs(
    spark: SparkSession,
    data_dir: str,
    period_filter: Column,
    instruments: Sequence[str] | None,
    published: str | None,
) -> DataFrame:
    if published:
        legs = Publication.within(spark, published, TRADE_LEGS).read()
    else:
        legs = volumes.sides(_read_trades(spark, data_dir), "ts")
    return legs.filter(period_filter & optional_isin("instrument", instruments))


def _period_filter(start: date | None, end: date | None, as_of: datetime) -> Column:
    return in_time_range(
        "ts", start or utc_midnight(as_of, 16), end or utc_midnight(as_of, 1)
    )


def trade_legs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per side of each trade, with the account's owner, delegate and referrer."""
    legs = volumes.trade_legs(
        _read_trades(spark, data_dir), read_raw(spark, data_dir, "margin_accounts")
    )
    published_df = Publication(spark, output, TRADE_LEGS).replace(
        legs.withColumn("month", truncate_to_month("ts"))
    )
    return published_df.drop("month").withColumn(
        "volume", published_df["volume"].cast("double")
    )


def volume_by_account(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    as_of: datetime = AS_OF,
    instruments: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Report maker, taker and total volume per instrument and account."""
    legs = _load_trade_legs(
        spark, data_dir, _period_filter(start, end, as_of), instruments, published
    )
    return volumes.volume_by_account(legs)


def volume_by_owner(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    as_of: datetime = AS_OF,
    instruments: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Report maker, taker and total volume per instrument and signing wallet."""
    legs = _load_trade_legs(
        spark, data_dir, _period_filter(start, end, as_of), instruments, published
    )
    return volumes.aggregate_volume_by_relation(
        legs, read_raw(spark, data_dir, "margin_accounts"), "owner"
    )


def volume_by_delegate(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    as_of: datetime = AS_OF,
    instruments: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Report maker, taker and total volume per instrument and delegate."""
    legs = _load_trade_legs(
        spark, data_dir, _period_filter(start, end, as_of), instruments, published
    )
    return volumes.aggregate_volume_by_relation(
        legs, read_raw(spark, data_dir, "margin_accounts"), "delegate"
    )


def volume_by_referrer(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    as_of: datetime = AS_OF,
    instruments: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Report referred accounts' volume per instrument and referrer, with the referrer's codes."""
    legs = _load_trade_legs(
        spark, data_dir, _period_filter(start, end, as_of), instruments, published
    )
    return volumes.aggregate_volume_by_referrer(
        legs, read_raw(spark, data_dir, "margin_accounts")
    )
