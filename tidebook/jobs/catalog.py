"""Catalogues of tradable markets, instruments and assets."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import catalog
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication
from tidebook.sources.raw import read_raw

MARKET_CATALOG = Layout(
    "market_catalog",
    """
    market string, address string, base_symbol string, base_decimals int, quote_decimals int, market_index bigint,
    bids_key string, asks_key string, events_key string, base_lot_size bigint, quote_lot_size bigint
    """,
    format="json",
    sort_by=("market_index",),
)


def market_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the perpetual markets with their keys, decimals and lot sizes as JSON."""
    markets = catalog.market_catalog(read_raw(spark, data_dir, "markets"))
    return Publication(spark, output, MARKET_CATALOG).replace(markets)


def instrument_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all tradable perpetual and spot instruments with their base assets."""
    return catalog.build_instrument_catalog(read_raw(spark, data_dir, "markets"))


def spot_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assets with an active spot market, plus the quote asset."""
    return catalog.get_spot_assets(read_raw(spark, data_dir, "markets"))
