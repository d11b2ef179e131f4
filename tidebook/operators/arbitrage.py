"""Cross-venue arbitrage opportunities between crossed order books.

Matching the lowest asks with the highest bids does not require iterating over both books. A unit bought at `a` and sold
at `b` earns every price interval between the two. The quantity that earns the interval just above a given price is the
smaller of the cumulative ask size at or below it and the cumulative bid size above it. The matched quantity is the
maximum of that value, and the profit is its sum over all intervals, weighted by interval width.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.decimals import (
    PRICE_SCALE,
    SIZE_SCALE,
    from_unscaled,
    coalesce_zero,
    to_unscaled,
)
from tidebook.functions.labels import base_asset
from tidebook.operators.books import BOOK_KEY
from tidebook.operators.feeds import ASKS, BIDS
from tidebook.operators.quotes import top_of_book
from tidebook.plans.blocks import so_far
from tidebook.plans.staging import materialize

PAIR_KEY = ("minute", "buy_venue", "buy_symbol", "sell_venue", "sell_symbol")

_SAMPLE_KEY = ("minute", *BOOK_KEY)


def arbitrage(
    samples: DataFrame, previous_samples: DataFrame | None = None
) -> DataFrame:
    """Return best_ask, best_bid and the matched `quantity` and `profit` per minute and ordered pair of crossed books.

    `samples` holds price levels (venue, symbol, minute, side, price, size). Books are paired if they have the same base
    asset on different venues. Each pair is matched independently, without consuming liquidity from other pairs.
    `previous_samples` have already been paired with each other, so they are only paired with the new samples.
    """
    levels = samples.select(
        *_SAMPLE_KEY, "side", "price", "size", F.lit(True).alias("is_new")
    )
    if previous_samples is not None:
        levels = levels.union(
            previous_samples.withColumn("is_new", F.lit(False)).select(*levels.columns)
        )
    levels = materialize(_filter_crossing_levels(levels))

    def build_side_key(prefix: str, side: str) -> Column:
        return F.struct(
            *(F.col(f"{prefix}_{name}").alias(name) for name in BOOK_KEY),
            F.lit(side).alias("side"),
        )

    pair_sides = _find_crossed_pairs(levels).select(
        "*",
        F.inline(F.array(build_side_key("buy", ASKS), build_side_key("sell", BIDS))),
    )
    return _match_levels(
        pair_sides.join(levels, [*_SAMPLE_KEY, "side"]).filter(_is_crossing_level())
    )


def _is_crossing_level() -> Column:
    """Return a predicate that matches asks below `best_bid` and bids above `best_ask`."""
    return F.expr(
        f"(side = '{ASKS}' AND price < best_bid) OR (side = '{BIDS}' AND price > best_ask)"
    )


def _filter_crossing_levels(levels: DataFrame) -> DataFrame:
    """Keep the levels that cross the best opposite price among all books for the same asset and minute.

    No other level can be matched. A book in a crossed pair always retains its best level on the crossing side.
    """
    asset_window = Window.partitionBy("minute", base_asset("symbol"))
    best_prices = {
        "best_bid": F.max(F.when(F.col("side") == BIDS, F.col("price"))).over(
            asset_window
        ),
        "best_ask": F.min(F.when(F.col("side") == ASKS, F.col("price"))).over(
            asset_window
        ),
    }
    return (
        levels.withColumns(best_prices).filter(_is_crossing_level()).drop(*best_prices)
    )


def _prefix_book_columns(books: DataFrame, prefix: str) -> DataFrame:
    return books.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in (*BOOK_KEY, "is_new")}
    )


def _find_crossed_pairs(levels: DataFrame) -> DataFrame:
    """Find crossed pairs with a self-join on minute and asset, using only one top-of-book row per book."""
    keys = [*_SAMPLE_KEY, "is_new"]
    best_quotes = materialize(
        top_of_book(levels, keys).select(
            *keys, "best_bid", "best_ask", base_asset("symbol").alias("asset")
        )
    )
    buy_books = _prefix_book_columns(
        best_quotes.select("asset", *_SAMPLE_KEY, "is_new", "best_ask"), "buy"
    )
    sell_books = _prefix_book_columns(
        best_quotes.select("asset", *_SAMPLE_KEY, "is_new", "best_bid"), "sell"
    )
    is_crossed = "buy_venue != sell_venue AND best_ask < best_bid AND (buy_is_new OR sell_is_new)"
    return (
        buy_books.join(sell_books, ["minute", "asset"])
        .filter(is_crossed)
        .select(*PAIR_KEY, "best_ask", "best_bid")
    )


def _match_levels(levels: DataFrame) -> DataFrame:
    def sum_size(side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("size")))

    pair_window = Window.partitionBy(*PAIR_KEY)
    price_window = pair_window.orderBy("price", "side")
    ask_depth = coalesce_zero(sum_size(ASKS).over(so_far(price_window)))
    bid_depth = sum_size(BIDS).over(pair_window) - coalesce_zero(
        sum_size(BIDS).over(so_far(price_window))
    )
    price_step = F.lead("price").over(price_window) - F.col("price")
    intervals = levels.withColumns(
        {"units": F.least(ask_depth, bid_depth), "step": price_step}
    ).filter("step > 0")
    unscaled_profit = F.sum(
        to_unscaled(F.col("step"), PRICE_SCALE)
        * to_unscaled(F.col("units"), SIZE_SCALE)
    )
    return intervals.groupBy(*PAIR_KEY, "best_ask", "best_bid").agg(
        F.max("units").cast("decimal(28,6)").alias("quantity"),
        from_unscaled(unscaled_profit, PRICE_SCALE + SIZE_SCALE).alias("profit"),
    )
