"""Live order books and their minute samples. These streams fail if a book's messages arrive out of `seq` order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.defaults import HOME_VENUES, ORDER_SIZES
from tidebook.functions.times import to_utc_date, truncate_to_minute
from tidebook.operators.books import BOOK_KEY
from tidebook.operators.quotes import quote_ladder
from tidebook.operators.samples import sample_books
from tidebook.plans.staging import materialize
from tidebook.sources.layouts import Layout
from tidebook.sources.tables import Batch
from tidebook.streaming.runner import AVAILABLE_NOW, Pace, StreamRun
from tidebook.streaming.state import (
    BookStateStore,
    Stretch,
    get_messages_to_sample,
    books_layout,
)

_SAMPLE_COLUMNS = (
    "venue string, symbol string, day date, minute timestamp, ts timestamp"
)

LIVE_BOOKS = books_layout("live_books")
SAMPLER_BOOKS = books_layout("sampler_books")
QUOTES = Layout(
    "quotes",
    f"{_SAMPLE_COLUMNS}, order_size bigint, mid double, buy double, sell double",
    partition_by=("day",),
    sort_by=(*BOOK_KEY, "ts"),
)
DEPTH = Layout(
    "depth",
    f"{_SAMPLE_COLUMNS}, bids double, asks double",
    partition_by=("day",),
    sort_by=(*BOOK_KEY, "ts"),
)


def stream_live_books(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Maintain the current order book for each venue and symbol in `<output>/live_books`.

    Each micro-batch contains complete messages and commits atomically, so readers never see a partially applied
    message. It reads no stored price levels and writes only those that change.
    """
    run = StreamRun(spark, data_dir, output, progress, pace, sources)
    book_store = BookStateStore(run.table(LIVE_BOOKS))
    book_store.follow(run, LIVE_BOOKS.name)
    return book_store.levels()


def stream_liquidity_sampler(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    venues: Sequence[str] = HOME_VENUES,
    sizes: Sequence[int] = ORDER_SIZES,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Sample the books of `venues` every minute, writing execution prices to `<output>/quotes` and depth to `depth`.

    Returns the join of the two tables. A book's stored levels are read only when a batch starts a new minute.
    """
    run = StreamRun(spark, data_dir, output, progress, pace, sources)
    book_store = BookStateStore(run.table(SAMPLER_BOOKS))
    quotes_table = run.table(QUOTES)
    depth_table = run.table(DEPTH)

    def write_batch(messages_df: DataFrame, batch: Batch) -> None:
        if (
            pending_df := get_messages_to_sample(
                depth_table, messages_df, "minute", truncate_to_minute("ts")
            )
        ) is None:
            return
        ladders_df = sample_books(
            pending_df,
            partial(quote_ladder, sizes=sizes),
            opening=book_store.opening(pending_df),
        )
        samples_df = materialize(ladders_df.withColumn("day", to_utc_date("ts")))
        minute_range = Stretch.of(samples_df, "minute")
        quotes_table.append(
            minute_range.not_in(quotes_table, QUOTES.conform(samples_df)), batch
        )
        depth_table.append(
            minute_range.not_in(depth_table, DEPTH.conform(samples_df).distinct()),
            batch,
        )

    book_store.follow(run, "liquidity_sampler", venues, write_batch)
    joined_df = quotes_table.read().join(
        depth_table.read(), [*BOOK_KEY, "day", "minute", "ts"]
    )
    return joined_df.select(
        *BOOK_KEY, "ts", "order_size", "mid", "buy", "sell", "bids", "asks"
    )
