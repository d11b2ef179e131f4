"""An index over the level-2 feed that makes the cost of replaying a period depend only on its length."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.decimals import PRICE, SIZE
from tidebook.functions.labels import optional_isin
from tidebook.functions.times import in_time_range, truncate_to_hour, to_utc_datetime
from tidebook.operators.books import BOOK_KEY
from tidebook.operators.feeds import book_messages
from tidebook.operators.keyframes import (
    BOOK_HOUR_KEY,
    combined_minute_ends,
    keyframes,
    minute_ends,
    sample_from_keyframes,
)
from tidebook.operators.samples import Measure
from tidebook.plans.scans import spread
from tidebook.plans.staging import materialize
from tidebook.sources.layouts import Layout
from tidebook.sources.periods import read_day_partitions
from tidebook.sources.tables import Batch, Table
from tidebook.streaming.runner import AVAILABLE_NOW, Pace, StreamRun
from tidebook.streaming.state import (
    BookStateStore,
    Stretch,
    get_messages_to_sample,
    books_layout,
)

_BOOK_HOUR_COLUMNS = "venue string, symbol string, day date, hour timestamp"

INDEXED_BOOKS = books_layout("indexed_books")
KEYFRAMES = Layout(
    "keyframes",
    f"{_BOOK_HOUR_COLUMNS}, seq bigint, side string, price {PRICE}, size {SIZE}",
    partition_by=("day",),
    sort_by=("hour", *BOOK_KEY),
)
MINUTE_ENDS = Layout(
    "minute_ends",
    f"{_BOOK_HOUR_COLUMNS}, minute timestamp, settled_seq bigint, last_seq bigint",
    partition_by=("day",),
    fold=combined_minute_ends,
)


def stream_book_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Store an hourly snapshot (keyframe) of each book, so history jobs can replay a period without earlier data.

    Returns one row per keyframe with its number of levels, its `seq`, and the last `seq` of its hour.
    """
    run = StreamRun(spark, data_dir, output, progress, pace, sources)
    book_store = BookStateStore(run.table(INDEXED_BOOKS))
    keyframes_table = run.table(KEYFRAMES)
    minute_ends_table = run.table(MINUTE_ENDS)

    def write_batch(messages_df: DataFrame, batch: Batch) -> None:
        if (
            pending_df := get_messages_to_sample(
                keyframes_table, messages_df, "hour", truncate_to_hour("ts")
            )
        ) is not None:
            hour_range = Stretch.of(
                pending_df.select(truncate_to_hour("ts").alias("hour")), "hour"
            )
            keyframes_table.append(
                hour_range.not_in(
                    keyframes_table,
                    keyframes(pending_df, book_store.opening(pending_df)),
                ),
                batch,
            )
        minute_ends_table.append(minute_ends(messages_df), batch)

    book_store.follow(run, "book_index", record=write_batch)
    keyframe_stats_df = (
        keyframes_table.read()
        .groupBy(*BOOK_HOUR_KEY)
        .agg(F.count("*").alias("levels"), F.min("seq").alias("first_seq"))
    )
    last_seq_df = (
        minute_ends_table.read()
        .groupBy(*BOOK_HOUR_KEY)
        .agg(F.max("last_seq").alias("last_seq"))
    )
    return keyframe_stats_df.join(last_seq_df, list(BOOK_HOUR_KEY)).drop("day")


class BookIndex:
    """Reader for the index written by `stream_book_index`, which may still be running or lag behind the feed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._books = BookStateStore(
            Table.within(spark, folder, INDEXED_BOOKS).required()
        )
        self._frames, self._ends = (
            Table.within(spark, folder, layout) for layout in (KEYFRAMES, MINUTE_ENDS)
        )

    def sample_period(
        self,
        raw_df: DataFrame,
        start: datetime | None,
        end: datetime | None,
        measure: Measure | None = None,
        venues: Sequence[str] | None = None,
        symbols: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the `sample_feed` rows of the indexed feed from `start` up to `end`.

        Messages that are not yet indexed are included, provided that each venue's messages arrive in `seq` order.
        """
        high_water_marks_df, levels_df = self._books.marks_and_levels()
        keyframes_df, minute_ends_df = (
            read_day_partitions(table, start, end)
            for table in (self._frames, self._ends)
        )
        unindexed_df = materialize(
            book_messages(
                spread(
                    _filter_unindexed_messages(raw_df, high_water_marks_df, venues),
                    "seq",
                ),
                symbols,
            )
        )
        if not unindexed_df.isEmpty():
            keyframes_df = keyframes_df.unionByName(
                materialize(keyframes(unindexed_df, levels_df))
            )
            minute_ends_df = minute_ends_df.unionByName(minute_ends(unindexed_df))

        first_hour = start and to_utc_datetime(start).replace(
            minute=0, second=0, microsecond=0
        )
        predicate = (
            in_time_range("hour", first_hour, end)
            & optional_isin("venue", venues)
            & optional_isin("symbol", symbols)
        )
        keyframes_df = keyframes_df.filter(predicate)
        minute_ends_df = minute_ends_df.filter(
            predicate & in_time_range("minute", end=end)
        )
        return sample_from_keyframes(
            raw_df, keyframes_df, minute_ends_df, measure, symbols
        ).filter(in_time_range("ts", start, end))


def _filter_unindexed_messages(
    raw_df: DataFrame, high_water_marks_df: DataFrame, venues: Sequence[str] | None
) -> DataFrame:
    """Return each venue's messages after its last indexed `seq`, using a predicate that is pushed down to the scan."""
    last_seq_by_venue = dict(high_water_marks_df.groupBy("venue").max("mark").collect())
    if venues is None:
        venues = [venue for (venue,) in raw_df.select("venue").distinct().collect()]
    venue_predicates = (
        (F.col("venue") == venue) & (F.col("seq") > last_seq_by_venue[venue])
        for venue in venues
        if venue in last_seq_by_venue
    )
    return raw_df.filter(
        reduce(
            or_,
            venue_predicates,
            optional_isin(
                "venue", [venue for venue in venues if venue not in last_seq_by_venue]
            ),
        )
    )
