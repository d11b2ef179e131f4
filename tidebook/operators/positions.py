"""Open perpetual positions: open interest, rankings and the distribution of liquidation levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import floor_divide, safe_divide
from tidebook.plans.ranking import rank_within_group

# Liquidation prices are bucketed into bands of this width, in percent of the current price. The last is open-ended.
BAND_WIDTH_PCT = 5
MAX_BAND_PCT = 100


def positions(holdings: DataFrame) -> DataFrame:
    """Return the holdings that have a perpetual position, with their `instrument` and signed `notional`."""
    open_positions = holdings.filter("position_size != 0").withColumnRenamed(
        "perp_name", "instrument"
    )
    return open_positions.withColumn(
        "notional", F.expr("double(position_size) * double(price)")
    )


def _with_side(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("side", F.expr("if(position_size > 0, 'long', 'short')"))


def _open_interest() -> Column:
    return (F.sum(F.abs("position_size")).cast("double") / 2).alias("open_interest")


def open_interest(snapshot: DataFrame) -> DataFrame:
    """Return open interest (half the total absolute size), long and short counts, and snapshot time per instrument."""
    size = F.col("position_size")
    return snapshot.groupBy("instrument").agg(
        _open_interest(),
        F.count_if(size > 0).alias("longs"),
        F.count_if(size < 0).alias("shorts"),
        F.max("ts").alias("last_updated"),
    )


def with_oi_share(snapshot: DataFrame) -> DataFrame:
    """Add each position's share of its instrument's open interest. Long and short shares together sum to 2.

    The input is scanned twice, so it should come from a stored table.
    """
    # Safe to broadcast: there is one row per perpetual market, and an account's arrays hold at most 16 markets.
    oi_by_instrument = F.broadcast(snapshot.groupBy("instrument").agg(_open_interest()))
    share = safe_divide(F.abs("position_size"), F.col("open_interest"))
    return (
        snapshot.join(oi_by_instrument, "instrument")
        .withColumn("oi_share", share)
        .drop("open_interest")
    )


def position_ranking(snapshot: DataFrame) -> DataFrame:
    """Add each position's `side`, `oi_share` and rank (`place`) by absolute size within its instrument and side."""
    with_magnitude = _with_side(snapshot).withColumn(
        "magnitude", F.abs("position_size")
    )
    ranked = rank_within_group(
        with_magnitude, ["instrument", "side"], [F.desc("magnitude"), "account"]
    )
    return with_oi_share(ranked.drop("magnitude", "group_rows"))


def compute_median_move_to_liquidation(snapshot: DataFrame) -> DataFrame:
    """Compute the position count and the exact median account move to liquidation per instrument and side.

    The median rows are selected from a distributed ranking, so no single task has to hold an entire side.
    """
    moves = _with_side(snapshot).selectExpr(
        "instrument", "side", "account", "move_to_liquidation_pct AS move"
    )
    moves = moves.withColumn("known", F.isnotnull("move"))
    ranked = rank_within_group(
        moves, ["instrument", "side", "known"], ["move", "account"]
    )
    is_median_row = F.abs(2 * F.col("place") - F.col("group_rows") - 1) <= 1
    return ranked.groupBy("instrument", "side").agg(
        F.count("*").alias("positions"),
        F.avg(F.when(is_median_row, F.col("move"))).alias("median_move_pct"),
    )


def compute_liquidation_levels(snapshot: DataFrame) -> DataFrame:
    """Compute the position count and notional per instrument, side and band of distance to the liquidation price.

    The distance is -health / maint. Bucketing uses integer arithmetic, so boundary values land in the correct band.
    """
    band_index = floor_divide(
        -F.col("health") * (100 // BAND_WIDTH_PCT), F.col("maint")
    )
    band_pct = (
        F.least(band_index, F.lit(MAX_BAND_PCT // BAND_WIDTH_PCT)).cast("int")
        * BAND_WIDTH_PCT
    ).alias("band_pct")
    return (
        _with_side(snapshot)
        .filter(F.col("liquidation_price").isNotNull())
        .groupBy("instrument", "side", band_pct)
        .agg(
            F.count("*").alias("positions"), F.sum(F.abs("notional")).alias("notional")
        )
    )
