"""Streaming detection of crossed order books across venues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidebook.defaults import VENUE_ORDER
from tidebook.functions.decimals import PRICE, SIZE
from tidebook.functions.times import to_utc_date, truncate_to_minute
from tidebook.operators.arbitrage import PAIR_KEY, arbitrage
from tidebook.operators.books import BOOK_KEY
from tidebook.operators.samples import sample_books
from tidebook.plans.staging import materialize
from tidebook.sources.landings import build_venue_sources
from tidebook.sources.layouts import Layout
from tidebook.sources.tables import Batch
from tidebook.streaming.runner import AVAILABLE_NOW, Pace, StreamRun
from tidebook.streaming.state import (
    BookStateStore,
    Stretch,
    get_messages_to_sample,
    books_layout,
)

ARBITRAGE_BOOKS = books_layout("arbitrage_books")
MINUTE_BOOKS = Layout(
    "minute_books",
    f"venue string, symbol string, minute timestamp, side string, price {PRICE}, size {SIZE}, day date",
    partition_by=("day",),
    sort_by=("minute", *BOOK_KEY),
)
ARBITRAGE = Layout(
    "arbitrage",
    f"""
    minute timestamp, buy_venue string, buy_symbol string, sell_venue string, sell_symbol string,
    best_ask {PRICE}, best_bid {PRICE}, quantity decimal(28,6), profit double, day date
    """,
    partition_by=("day",),
    sort_by=PAIR_KEY,
)


def stream_cross_venue_arbitrage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Write per-minute cross-venue arbitrage opportunities to `<output>/arbitrage`.

    Each venue is a separate stream, read from the raw table by default. Every book's minute samples are stored in
    `<output>/minute_books`, and a pair is emitted by the micro-batch that delivers the later of its two samples, so a
    lagging venue never blocks the others.
    """
    run = StreamRun(
        spark,
        data_dir,
        output,
        progress,
        pace,
        sources or build_venue_sources(data_dir, VENUE_ORDER),
    )
    book_store = BookStateStore(run.table(ARBITRAGE_BOOKS))
    arbitrage_table = run.table(ARBITRAGE)
    samples_table = run.table(MINUTE_BOOKS)

    def write_batch(messages_df: DataFrame, batch: Batch) -> None:
        if (
            pending_df := get_messages_to_sample(
                samples_table, messages_df, "minute", truncate_to_minute("ts")
            )
        ) is None:
            return
        minute_range = Stretch.of(
            pending_df.select(truncate_to_minute("ts").alias("minute")), "minute"
        )
        new_samples_df = materialize(
            minute_range.not_in(
                samples_table,
                sample_books(pending_df, opening=book_store.opening(pending_df)),
            )
        )
        existing_samples_df = minute_range.within(samples_table).join(
            new_samples_df.select("minute").distinct(), "minute", "left_semi"
        )
        # Commit the samples after their pairs, so a retried batch identifies the same samples as new.
        arbitrage_table.append(
            arbitrage(new_samples_df, existing_samples_df).withColumn(
                "day", to_utc_date("minute")
            ),
            batch,
        )
        samples_table.append(
            new_samples_df.withColumn("day", to_utc_date("minute")), batch
        )

    book_store.follow(run, ARBITRAGE.name, record=write_batch)
    return arbitrage_table.read().drop("day")
