"""Level-2 feed normalisation and order book reconstruction jobs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.defaults import ORDER_SIZES
from tidebook.functions.decimals import PRICE, SIZE
from tidebook.functions.labels import optional_isin
from tidebook.functions.times import to_utc_date, in_time_range
from tidebook.operators import books, feeds, quotes, ticks
from tidebook.plans.blocks import compute_block_bounds
from tidebook.plans.scans import spread
from tidebook.plans.staging import materialize, staging_scope
from tidebook.sources.landings import resolve_sources, read_sources
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication
from tidebook.sources.raw import read_feed
from tidebook.sources.tables import Table

CLOSING_BOOKS = Layout(
    "closing_books",
    f"day date, venue string, symbol string, side string, price {PRICE}, size {SIZE}",
    partition_by=("day",),
    sort_by=books.LEVEL_KEY,
)
TICKS = Layout(
    "ticks",
    f"""
    seq bigint, venue string, symbol string not null, ts timestamp,
    best_bid {PRICE}, bid_size {SIZE}, best_ask {PRICE}, ask_size {SIZE}, day date
    """,
    partition_by=("symbol", "day"),
    sort_by=("venue", "seq"),
)


def normalize_l2_feeds(
    spark: SparkSession,
    data_dir: str,
    venues: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Normalise raw level-2 messages into one schema across venues, source directories and both message formats."""
    raw_df = read_sources(spark, resolve_sources(data_dir, sources)).filter(
        optional_isin("venue", venues)
    )
    return feeds.book_messages(spread(raw_df, "seq"), symbols)


def l2_level_log(
    spark: SparkSession,
    data_dir: str,
    venues: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per price level update, with its sequence number and position within the message."""
    levels = feeds.explode_levels(normalize_l2_feeds(spark, data_dir, venues, symbols))
    return levels.select(
        "seq", "pos", "venue", "symbol", "is_snapshot", "side", "price", "size", "ts"
    )


def current_books(
    spark: SparkSession,
    data_dir: str,
    venues: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild the current state of each order book from the full message history."""
    return books.build_current_books(
        normalize_l2_feeds(spark, data_dir, venues, symbols)
    )


def current_depth(
    spark: SparkSession,
    data_dir: str,
    venues: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each current book's best bid and ask, mid price and resting notional per side."""
    return quotes.top_of_book(current_books(spark, data_dir, venues, symbols))


def cumulative_ladder(
    spark: SparkSession,
    data_dir: str,
    venues: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Build a price ladder with cumulative resting notional for each current book."""
    return quotes.build_cumulative_ladder(
        current_books(spark, data_dir, venues, symbols)
    )


def walk_book(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = ORDER_SIZES,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Simulate the fills per price level for an order of each size against the current books."""
    return quotes.walk_book(
        current_books(spark, data_dir, symbols=symbols), sizes=sizes
    )


def quote_ladder(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = ORDER_SIZES,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Compute buy and sell quotes for each order size on each current book."""
    ladder = quotes.quote_ladder(
        current_books(spark, data_dir, symbols=symbols), sizes=sizes
    )
    return ladder.select(
        "venue", "symbol", "order_size", "best_bid", "best_ask", "mid", "buy", "sell"
    )


def slippage_matrix(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = ORDER_SIZES,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Compute slippage relative to the mid price for each order size on each current book."""
    return quotes.slippage_matrix(quote_ladder(spark, data_dir, sizes, symbols))


def slippage_report(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = ORDER_SIZES,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot current total slippage into one row per book and one column per order size."""
    return quotes.build_slippage_report(
        slippage_matrix(spark, data_dir, sizes, symbols), sizes
    )


def top_of_book_ticks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a tick for each message that changes the best bid or ask, partitioned by symbol and event date."""
    bounds = compute_block_bounds(read_feed(spark, data_dir), "seq")
    with staging_scope():
        ticks_df = ticks.compute_top_of_book_ticks(
            normalize_l2_feeds(spark, data_dir), bounds
        )
        return (
            Publication(spark, output, TICKS)
            .replace(ticks_df.withColumn("day", to_utc_date("ts")))
            .drop("day")
        )


def backfill_closing_books(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill end-of-day book snapshots by ingestion date, building each day from the previous snapshot.

    Each run resumes from the latest stored day, which may have been incomplete, and skips earlier messages.
    """
    table = Table(spark, output, CLOSING_BOOKS)
    raw_df = read_feed(spark, data_dir)
    pending_df = raw_df.filter(
        in_time_range("received_at", max(_list_stored_days(table), default=None))
    )
    for (day,) in sorted(
        pending_df.select(to_utc_date("received_at")).distinct().collect()
    ):
        _write_closing_books(raw_df, table, day)
    return table.read()


def redo_closing_books(
    spark: SparkSession, data_dir: str, output: str, day: date
) -> DataFrame:
    """Recompute one day's closing books from the previous stored day, overwriting only that day's partition."""
    table = Table(spark, output, CLOSING_BOOKS)
    _write_closing_books(read_feed(spark, data_dir), table, day)
    return table.read([(day,)])


def _list_stored_days(table: Table) -> list[date]:
    return [date.fromisoformat(day) for (day,) in table.partitions()]


def _write_closing_books(raw_df: DataFrame, table: Table, day: date) -> None:
    messages_df = raw_df.filter(
        in_time_range("received_at", day, day + timedelta(days=1))
    )
    previous_partition = [
        (stored_day,) for stored_day in _list_stored_days(table) if stored_day < day
    ][-1:]
    with staging_scope():
        changes_df = materialize(
            books.compute_net_changes(feeds.book_messages(spread(messages_df, "seq")))
        )
        if not changes_df.isEmpty():
            closing_df = books.apply_book_changes(
                table.read(previous_partition), changes_df
            )
            table.replace_partitions(closing_df.withColumn("day", F.lit(day)), [(day,)])
