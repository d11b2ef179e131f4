"""Execution prices, spreads and slippage for trading against an order book.

The input has one row per price level (side, price, size) of each book. `keys` are the columns that identify a
book, so the same code handles both current books and historical samples.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tidebook.defaults import ORDER_SIZES, VENUE_ORDER
from tidebook.functions.decimals import (
    PRICE_SCALE,
    SIZE_SCALE,
    coalesce_zero,
    safe_percent,
    to_unscaled,
)
from tidebook.functions.labels import base_asset
from tidebook.operators.books import BOOK_KEY
from tidebook.operators.feeds import ASKS, BIDS
from tidebook.plans.blocks import earlier, so_far

# Precision is high enough for any order size, but low enough that subtraction keeps a notional's 14 decimal places.
_ORDER_NOTIONAL_TYPE = "decimal(34,14)"

# Aggregate expressions over each book's bid and ask rows from `_aggregate_by_side`.
_TOP_OF_BOOK_EXPRS = (
    "max(highest) FILTER (WHERE side = 'bids') AS best_bid",
    "min(lowest) FILTER (WHERE side = 'asks') AS best_ask",
    "double(max(highest) FILTER (WHERE side = 'bids') + min(lowest) FILTER (WHERE side = 'asks')) / 2 AS mid",
    "double(max(depth) FILTER (WHERE side = 'bids')) AS bids",
    "double(max(depth) FILTER (WHERE side = 'asks')) AS asks",
)


def _notional() -> Column:
    return F.col("price") * F.col("size")


def _price_priority_window(keys: Sequence[str]) -> WindowSpec:
    signed_price = F.when(F.col("side") == BIDS, -F.col("price")).otherwise(
        F.col("price")
    )
    return Window.partitionBy(*keys, "side").orderBy(signed_price)


def _aggregate_by_side(
    book: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> GroupedData:
    """Aggregate each side to its price range, exact `depth` and `extra_aggs`, then group the sides by book."""
    measures = (
        "min(price) AS lowest",
        "max(price) AS highest",
        "sum(price * size) AS depth",
        *extra_aggs,
    )
    return book.groupBy(*keys, "side").agg(*map(F.expr, measures)).groupBy(*keys)


def top_of_book(book: DataFrame, keys: Sequence[str] = BOOK_KEY) -> DataFrame:
    """Return `best_bid`, `best_ask`, `mid` and resting notional (`bids`, `asks`) per book. An empty side is null."""
    return _aggregate_by_side(book, keys).agg(*map(F.expr, _TOP_OF_BOOK_EXPRS))


def build_cumulative_ladder(
    book: DataFrame, keys: Sequence[str] = BOOK_KEY
) -> DataFrame:
    """Return each level with its rank from the best price (`place`), its notional and the cumulative notional."""
    price_window = _price_priority_window(keys)
    return book.select(
        *keys,
        "side",
        F.row_number().over(price_window).alias("place"),
        "price",
        "size",
        _notional().cast("double").alias("notional"),
        F.sum(_notional())
        .over(so_far(price_window))
        .cast("double")
        .alias("cumulative_notional"),
    )


def walk_book(
    book: DataFrame, keys: Sequence[str] = BOOK_KEY, sizes: Sequence[int] = ORDER_SIZES
) -> DataFrame:
    """Return the notional filled at each level for each order size, filling from the best price first."""
    return _simulate_fills(book, keys, sizes).withColumn(
        "fill", F.col("fill").cast("double")
    )


def exact_spreads(
    book: DataFrame, keys: Sequence[str] = BOOK_KEY, sizes: Sequence[int] = ORDER_SIZES
) -> DataFrame:
    """Compute `spread_pct` per book and order size, like `with_spread` but from an exact difference.

    This keeps rounding error from affecting the sign. The calculation falls back to doubles only when price times
    order size reaches 10^16 and overflows a decimal.
    """
    fill_units = to_unscaled(F.col("fill"), PRICE_SCALE + SIZE_SCALE)
    side_costs = (
        _simulate_fills(book, keys, sizes)
        .groupBy(*keys, "order_size", "side")
        .agg(
            (F.sum("fill") == F.col("order_size")).alias("is_filled"),
            F.try_sum(
                F.try_multiply(to_unscaled(F.col("price"), PRICE_SCALE), fill_units)
            ).alias("exact"),
            F.expr("sum(double(price) * double(fill)) AS rough"),
        )
    )

    def spread_pct(cost_column: str) -> Column:
        buy, sell = (
            F.expr(f"max({cost_column}) FILTER (WHERE is_filled AND side = '{side}')")
            for side in (ASKS, BIDS)
        )
        return safe_percent(buy - sell, buy)

    return side_costs.groupBy(*keys, "order_size").agg(
        F.coalesce(spread_pct("exact"), spread_pct("rough")).alias("spread_pct")
    )


def _simulate_fills(
    book: DataFrame, keys: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    unfilled = F.col("order_size") - F.col("before").cast(_ORDER_NOTIONAL_TYPE)
    return (
        book.withColumn(
            "before",
            coalesce_zero(
                F.sum(_notional()).over(earlier(_price_priority_window(keys)))
            ),
        )
        .withColumn("order_size", F.explode(F.lit(list(sizes)).cast("array<bigint>")))
        .filter(F.col("before") < F.col("order_size"))
        .select(
            *keys,
            "order_size",
            "side",
            "price",
            F.least(_notional(), unfilled).alias("fill"),
        )
    )


def quote_ladder(
    book: DataFrame, keys: Sequence[str] = BOOK_KEY, sizes: Sequence[int] = ORDER_SIZES
) -> DataFrame:
    """Return the `buy` and `sell` price per book and order size, along with the `top_of_book` columns.

    Each price is the average of the level prices, weighted by the notional filled at each level, and is null if
    the side's depth is less than the order size. The depth check is exact; the weights are doubles. All sizes are
    priced in a single pass over the levels.
    """
    price_exprs = [
        f"sum(double(price) * (least(notional, greatest({size:d} - before, 0)) / {size})) AS price_{size}"
        for size in sizes
    ]
    quote_exprs = [f"""struct(
            bigint({size}) AS order_size,
            max(price_{size}) FILTER (WHERE side = 'asks' AND depth >= {size}) AS buy,
            max(price_{size}) FILTER (WHERE side = 'bids' AND depth >= {size}) AS sell
        )""" for size in sizes]
    levels = book.withColumn("notional", F.expr("double(price) * double(size)"))
    ladder = levels.withColumn(
        "before",
        coalesce_zero(F.sum("notional").over(earlier(_price_priority_window(keys)))),
    )
    book_quotes = _aggregate_by_side(ladder, keys, *price_exprs).agg(
        *map(F.expr, _TOP_OF_BOOK_EXPRS),
        F.array(*map(F.expr, quote_exprs)).alias("quotes"),
    )
    return book_quotes.select("*", F.inline("quotes")).drop("quotes")


def with_spread(quotes: DataFrame) -> DataFrame:
    """Add `spread_pct`: the round-trip cost of buying and selling the order, as a percentage of the buy price."""
    return quotes.withColumn(
        "spread_pct", safe_percent(F.col("buy") - F.col("sell"), F.col("buy"))
    )


def slippage_matrix(quotes: DataFrame, keys: Sequence[str] = BOOK_KEY) -> DataFrame:
    """Compute each order's slippage from the mid, as a percentage of the buy price for buys and the mid for sells."""
    buy_slippage = safe_percent(F.col("buy") - F.col("mid"), F.col("buy"))
    sell_slippage = safe_percent(F.col("mid") - F.col("sell"), F.col("mid"))
    return quotes.select(
        *keys,
        "order_size",
        buy_slippage.alias("buy_slippage_pct"),
        sell_slippage.alias("sell_slippage_pct"),
        (buy_slippage + sell_slippage).alias("total_slippage_pct"),
    )


def build_slippage_report(
    slippage: DataFrame,
    sizes: Sequence[int] = ORDER_SIZES,
    venue_order: Sequence[str] = VENUE_ORDER,
) -> DataFrame:
    """Pivot total slippage to one row per book and one column per size (e.g. `pct_25k`), with the venue's sort rank."""
    pivoted = (
        slippage.groupBy(*BOOK_KEY)
        .pivot("order_size", list(sizes))
        .agg(F.max("total_slippage_pct"))
    )
    venue_rank = F.nullif(
        F.array_position(F.lit(list(venue_order)), F.col("venue")), F.lit(0)
    )
    size_columns = [
        F.col(str(size)).alias(f"pct_{size}" if size % 1000 else f"pct_{size // 1000}k")
        for size in sizes
    ]
    return pivoted.select(
        venue_rank.cast("int").alias("venue_place"),
        *BOOK_KEY,
        base_asset("symbol").alias("base_asset"),
        *size_columns,
    )
