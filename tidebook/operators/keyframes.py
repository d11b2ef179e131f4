"""Replay a time range of the feed from hourly keyframes, without reading the preceding history.

A book's *keyframe* for an event-time hour is its full state after the first message of that hour, in arrival order,
that leaves it non-empty. Every minute sample in the hour is also taken at such a message, so no sample precedes the
keyframe, even with out-of-order event times or a book that never receives a snapshot. A minute's *end* is the last
message that could produce its sample. A stale message that arrives days later therefore does not extend a replay.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.times import to_utc_date, truncate_to_hour, truncate_to_minute
from tidebook.operators.books import BOOK_KEY, LEVEL_KEY
from tidebook.operators.feeds import book_messages
from tidebook.operators.samples import Measure, sample_books, guarantees_nonempty_book
from tidebook.plans.blocks import compute_block_bounds
from tidebook.plans.joins import lookup_join
from tidebook.plans.scans import spread
from tidebook.plans.staging import materialize

BOOK_HOUR_KEY = (*BOOK_KEY, "day", "hour")


def keyframes(messages: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Return the levels (side, price, size) of each keyframe (venue, symbol, day, hour, seq)."""
    hourly_samples = sample_books(
        messages.withColumn("ts", truncate_to_hour("ts")), opening=opening
    )
    return hourly_samples.select(
        *BOOK_KEY,
        to_utc_date("ts").alias("day"),
        F.col("ts").alias("hour"),
        "seq",
        "side",
        "price",
        "size"
    )


def minute_ends(messages: DataFrame) -> DataFrame:
    """Return `last_seq` and `settled_seq` per book and event-time minute.

    `settled_seq` is the first message, if any, that guarantees a non-empty book, so no later one can be the sample.
    """
    time_columns = (
        to_utc_date("ts").alias("day"),
        truncate_to_hour("ts").alias("hour"),
        truncate_to_minute("ts").alias("minute"),
    )
    seq_columns = (
        F.when(guarantees_nonempty_book(), F.col("seq")).alias("settled_seq"),
        F.col("seq").alias("last_seq"),
    )
    return combined_minute_ends(messages.select(*BOOK_KEY, *time_columns, *seq_columns))


def combined_minute_ends(ends: DataFrame) -> DataFrame:
    """Merge partial `minute_ends` results into one row per book and minute."""
    seq_aggregates = (
        F.min("settled_seq").alias("settled_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    return ends.groupBy(*BOOK_HOUR_KEY, "minute").agg(*seq_aggregates)


def sample_from_keyframes(
    raw_messages: DataFrame,
    keyframe_levels: DataFrame,
    ends: DataFrame,
    measure: Measure | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the equivalent of `sample_feed` for the minutes in `ends`, given the keyframes of their hours.

    Output rows for any other minute are not valid samples. Each book is replayed from its earliest keyframe, and
    reapplying that keyframe's own message is idempotent. The scan is pruned by `seq` range per venue rather than
    per book, because a message's symbol is only known after decoding.
    """
    lower_bounds = keyframe_levels.groupBy(*BOOK_KEY).agg(
        F.min("seq").alias("first_seq")
    )
    upper_bounds = ends.groupBy(*BOOK_KEY).agg(
        F.max(F.coalesce("settled_seq", "last_seq")).alias("last_seq")
    )
    book_ranges = materialize(lower_bounds.join(upper_bounds, list(BOOK_KEY)))
    venue_ranges = (
        book_ranges.groupBy("venue")
        .agg(F.min("first_seq"), F.max("last_seq"))
        .collect()
    )
    range_predicates = (
        (F.col("venue") == venue) & F.col("seq").between(first_seq, last_seq)
        for venue, first_seq, last_seq in venue_ranges
    )
    raw_in_range = raw_messages.filter(reduce(or_, range_predicates, F.lit(False)))

    decoded = lookup_join(
        book_messages(spread(raw_in_range, "seq"), symbols),
        book_ranges,
        BOOK_KEY,
        "inner",
    )
    messages = decoded.filter("seq BETWEEN first_seq AND last_seq").drop(
        "first_seq", "last_seq"
    )
    opening = (
        lookup_join(keyframe_levels, book_ranges, BOOK_KEY, "inner")
        .filter("seq = first_seq")
        .select(*LEVEL_KEY, "size")
        .distinct()
    )
    return sample_books(
        messages,
        measure,
        compute_block_bounds(raw_in_range, "seq"),
        materialize(opening),
    )
