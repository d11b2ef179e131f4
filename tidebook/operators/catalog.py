"""Exchange reference data: markets, instruments and assets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.labels import PLACEHOLDER_KEY, base_asset
from tidebook.plans.joins import broadcast_if_small


def get_perp_markets(markets: DataFrame) -> DataFrame:
    """Return the assets that have a perpetual market, with `perp_name` renamed to `market`."""
    return markets.filter(F.col("perp_name").isNotNull()).withColumnRenamed(
        "perp_name", "market"
    )


def with_market(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Replace each event's `address` with its perpetual `market` name. Events with no matching market are dropped."""
    return events.join(
        broadcast_if_small(get_perp_markets(markets).select("address", "market")),
        "address",
    ).drop("address")


def quote_decimals(markets: DataFrame) -> Column:
    """Return the quote asset's decimals as a scalar subquery, which fails if there are multiple quote assets."""
    return markets.filter("is_quote").select("decimals").scalar()


def market_catalog(markets: DataFrame) -> DataFrame:
    """Return each perpetual market with its keys, decimals and lot sizes."""
    return get_perp_markets(markets).select(
        "market",
        "address",
        F.col("asset").alias("base_symbol"),
        F.col("decimals").alias("base_decimals"),
        quote_decimals(markets).alias("quote_decimals"),
        "market_index",
        "bids_key",
        "asks_key",
        "events_key",
        "base_lot_size",
        "quote_lot_size",
    )


def build_instrument_catalog(markets: DataFrame) -> DataFrame:
    """Return all tradable perpetual and spot instruments, excluding deprecated spot markets and placeholders."""
    perps = get_perp_markets(markets).select(
        F.col("market").alias("instrument"), F.lit("perp").alias("kind"), "address"
    )
    spots = (
        markets.select(F.inline("spot_markets"))
        .filter(~F.col("deprecated").eqNullSafe(True))
        .select(
            F.col("spot_name").alias("instrument"),
            F.lit("spot").alias("kind"),
            "address",
        )
    )
    instruments = perps.unionByName(spots).filter(F.col("address") != PLACEHOLDER_KEY)
    return instruments.select(
        "instrument", "kind", base_asset("instrument").alias("base_asset"), "address"
    )


def get_spot_assets(markets: DataFrame) -> DataFrame:
    """Return the assets that can be deposited and borrowed: the quote asset and those with an active spot market."""
    has_active_spot_market = F.exists(
        "spot_markets", lambda spot: ~spot["deprecated"].eqNullSafe(True)
    )
    return markets.filter(F.col("is_quote") | has_active_spot_market).select(
        "asset", "is_quote"
    )
