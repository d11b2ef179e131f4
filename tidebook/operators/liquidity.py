"""Liquidity analytics on minute samples: venue comparison, perp-spot basis, effective spread and price impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.defaults import HOME_PERPS, HOME_SPOT
from tidebook.functions.decimals import safe_percent
from tidebook.functions.labels import base_asset
from tidebook.functions.times import to_utc_date, truncate_to_minute
from tidebook.operators.books import BOOK_KEY
from tidebook.plans.blocks import with_previous_value
from tidebook.plans.joins import lookup_join

# The order size at which the fitted power law is anchored.
REFERENCE_ORDER_SIZE = 10_000


def find_cheapest_venue(spreads: DataFrame) -> DataFrame:
    """Return the lowest-spread book per base asset, minute and order size, and how many `books` could fill the order.

    Spreads are compared at six decimal places, so ties are broken by venue and symbol rather than by rounding error.
    """
    cheapest_book = F.min_by(
        F.struct(*BOOK_KEY, "spread_pct"), F.struct(F.round("spread_pct", 6), *BOOK_KEY)
    )
    return (
        spreads.filter(F.col("spread_pct").isNotNull())
        .groupBy("minute", base_asset("symbol").alias("base_asset"), "order_size")
        .agg(F.count("*").alias("books"), cheapest_book.alias("lowest"))
        .select("base_asset", "minute", "order_size", "books", "lowest.*")
    )


def compute_perp_spot_basis(
    mids: DataFrame, perp_venue: str = HOME_PERPS, spot_venue: str = HOME_SPOT
) -> DataFrame:
    """Compute each perpetual's premium over the spot markets of its asset, for minutes when both have a mid price."""

    def select_venue_mids(venue: str, prefix: str) -> DataFrame:
        return mids.filter((F.col("venue") == venue) & F.col("mid").isNotNull()).select(
            base_asset("symbol").alias("base_asset"),
            "minute",
            F.col("symbol").alias(f"{prefix}_symbol"),
            F.col("mid").alias(f"{prefix}_mid"),
        )

    pairs = select_venue_mids(perp_venue, "perp").join(
        select_venue_mids(spot_venue, "spot"), ["minute", "base_asset"]
    )
    basis = safe_percent(F.col("perp_mid") - F.col("spot_mid"), F.col("spot_mid"))
    return pairs.select(
        "perp_symbol",
        "spot_symbol",
        "minute",
        "perp_mid",
        "spot_mid",
        basis.alias("basis_pct"),
    )


def compute_effective_spread(trades: DataFrame, mids: DataFrame) -> DataFrame:
    """Compute each trade's effective spread using an as-of join to its book's latest sampled mid, however stale.

    A book has at most one sample per minute, so the match is either the sample in the trade's own minute or
    the last one before that minute. Both are looked up by minute, which avoids sorting the trades. `trades` is
    scanned more than once, so it should come from a stored table.
    """
    join_keys = ["venue", "market", "minute"]
    trades = trades.withColumn("minute", truncate_to_minute("ts"))
    samples = mids.select(
        "venue",
        F.col("symbol").alias("market"),
        "minute",
        F.struct("ts", "mid").alias("own"),
    )
    samples_by_minute = (
        samples.unionByName(trades.select(*join_keys), allowMissingColumns=True)
        .groupBy("minute", "venue", "market")
        .agg(F.max("own").alias("own"))
        .withColumn("day", to_utc_date("minute"))
    )
    samples_by_minute = with_previous_value(
        samples_by_minute, ["venue", "market"], "day", "minute", "own", "previous"
    )

    asof_sample = F.when(F.col("own.ts") <= F.col("ts"), F.col("own")).otherwise(
        F.col("previous")
    )
    trades_with_mid = lookup_join(trades, samples_by_minute, join_keys).withColumns(
        {"sample_ts": asof_sample["ts"], "mid": asof_sample["mid"]}
    )
    effective_spread = F.expr(
        "if(side = 'buy', 200, -200) * (price - mid) / mid AS effective_spread_pct"
    )
    return trades_with_mid.select(
        "venue",
        "market",
        "trade_id",
        "ts",
        "side",
        "price",
        "sample_ts",
        "mid",
        effective_spread,
    )


def fit_price_impact(spreads: DataFrame) -> DataFrame:
    """Fit each book's spread as `spread_at_10k_pct * (order_size / 10000) ** exponent`, using log-log least squares."""
    log_spread = F.log("spread_pct")
    log_size = F.log(F.col("order_size") / REFERENCE_ORDER_SIZE)
    return (
        spreads.filter(F.col("spread_pct") > 0)
        .groupBy(*BOOK_KEY)
        .agg(
            F.count("*").alias("points"),
            F.regr_slope(log_spread, log_size).alias("exponent"),
            F.exp(F.regr_intercept(log_spread, log_size)).alias("spread_at_10k_pct"),
            (F.min("order_size") < F.max("order_size")).alias("several_sizes"),
        )
        .filter("several_sizes")
        .drop("several_sizes")
    )
