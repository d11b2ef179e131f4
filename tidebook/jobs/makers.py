"""Market maker jobs: resting liquidity derived from order-level deltas, and post-fill markouts.

If `delta_log` is set, a job reads the output of `order_deltas_from_archive` instead of the raw `order_deltas` table.
That log covers multiple venues, so the result then has a leading `venue` column.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.defaults import MARKOUT_MINUTES
from tidebook.functions.labels import optional_isin
from tidebook.functions.times import in_time_range
from tidebook.operators import makers, markouts, orders
from tidebook.operators.catalog import with_market
from tidebook.plans.staging import new_staging_path
from tidebook.sources.raw import read_raw
from tidebook.streaming.archives import stream_archive_book_messages
from tidebook.streaming.deltas import DeltaLog


def _apply_to_deltas(
    operator: Callable[[DataFrame], DataFrame],
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None,
    day: date | None,
    delta_log: str | None,
) -> DataFrame:
    if delta_log is None:
        day_filter = in_time_range("ts", day, day and day + timedelta(days=1))
        return operator(
            read_raw(spark, data_dir, "order_deltas").filter(
                optional_isin("symbol", symbols) & day_filter
            )
        )
    deltas = DeltaLog(spark, delta_log).deltas(day, symbols)
    # The operators accept any key that uniquely identifies a book. A string key lets Spark use hash aggregation.
    book_key = F.to_json(F.struct("venue", "symbol"))
    result = operator(
        deltas.withColumns({"symbol": book_key, "slot": F.lit(None).cast("long")})
    )
    decoded_df = result.withColumn(
        "book", F.from_json("symbol", "venue string, symbol string")
    )
    return decoded_df.select("book.*", *result.drop("symbol").columns)


def resting_orders(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    day: date | None = None,
    delta_log: str | None = None,
) -> DataFrame:
    """List the resting orders in each book at the end of each recorded day."""
    return _apply_to_deltas(
        orders.resting_orders, spark, data_dir, symbols, day, delta_log
    )


def maker_depth_by_minute(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    day: date | None = None,
    delta_log: str | None = None,
) -> DataFrame:
    """Compute each maker's per-minute resting notional on each side of each book."""
    return _apply_to_deltas(
        partial(makers.depth_by_minute, accounts=accounts),
        spark,
        data_dir,
        symbols,
        day,
        delta_log,
    )


def maker_depth_from_archive(
    spark: SparkSession,
    data_dir: str,
    archive: str | None = None,
    delta_log: str | None = None,
    progress: str | None = None,
    symbols: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    day: date | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Archive the landed order-level messages, append them to the delta log, and compute maker depth from the log.

    Each step reads only the previous step's output. Reruns with the same paths archive and parse only new messages.
    The filters apply to the last step, which reads only the partitions for the given day and symbols.
    """
    archive = archive or new_staging_path(spark, "archive")
    log = DeltaLog(spark, delta_log)
    stream_archive_book_messages(spark, data_dir, archive, progress, sources=sources)
    log.follow(archive, progress)
    return maker_depth_by_minute(spark, data_dir, symbols, accounts, day, log.location)


def top_maker_depth(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    day: date | None = None,
    delta_log: str | None = None,
) -> DataFrame:
    """Compute per-message depth for the most active maker of each book and day."""

    def compute_top_maker_depth(deltas: DataFrame) -> DataFrame:
        return makers.compute_depth_by_message(
            deltas, makers.find_most_active_makers(deltas)
        )

    return _apply_to_deltas(
        compute_top_maker_depth, spark, data_dir, symbols, day, delta_log
    )


def maker_league(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    day: date | None = None,
    delta_log: str | None = None,
) -> DataFrame:
    """Compare makers per book and day by mean depth, liquidity share and two-sided quoting uptime."""
    return _apply_to_deltas(
        makers.maker_league, spark, data_dir, symbols, day, delta_log
    )


def maker_markouts(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = MARKOUT_MINUTES,
    instruments: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each maker's markouts (favourable or adverse price moves after its fills) by instrument and month."""
    trades = with_market(
        read_raw(spark, data_dir, "perp_fills"), read_raw(spark, data_dir, "markets")
    )
    return markouts.compute_maker_markouts(
        trades.filter(optional_isin("market", instruments)), horizons
    )
