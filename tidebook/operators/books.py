"""Reconstruct level-2 order book state from a sequence of messages.

Messages apply in `seq` order and their entries in list order. A snapshot clears both sides, size 0 deletes
a level, and any other size replaces it. Updates to a level are last-write-wins, so a replay is an
aggregation: each task pre-aggregates its messages to one row per price before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.operators.feeds import explode_levels

BOOK_KEY = ("venue", "symbol")
LEVEL_KEY = (*BOOK_KEY, "side", "price")


def last_size() -> Column:
    """Return an aggregate expression for the latest `size`, ordered by seq and then pos.

    The two are packed into one number because ordering by a struct would rule out hash aggregation.
    """
    return F.expr(f"max_by(size, cast(seq AS decimal(19)) * {2**31} + pos) AS size")


def compute_net_changes(messages: DataFrame) -> DataFrame:
    """Return one row per updated level with its latest size, first and last seq, and last snapshot seq."""
    seq_aggregates = (
        "min(seq) AS first_seq",
        "max(seq) AS seq",
        "max(seq) FILTER (WHERE is_snapshot) AS snapshot_seq",
    )
    return (
        explode_levels(messages)
        .groupBy(*LEVEL_KEY)
        .agg(last_size(), *map(F.expr, seq_aggregates))
    )


def build_current_books(messages: DataFrame) -> DataFrame:
    """Replay messages onto empty books and return the resulting levels (venue, symbol, side, price, size)."""
    return _filter_resting_levels(compute_net_changes(messages))


def apply_book_changes(initial_books: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the `compute_net_changes` output of later messages to `initial_books` and return the resulting levels."""
    unchanged_levels = initial_books.select(*LEVEL_KEY, "size").join(
        changes, list(LEVEL_KEY), "left_anti"
    )
    return _filter_resting_levels(
        changes.unionByName(unchanged_levels, allowMissingColumns=True)
    )


def build_change_log(changes: DataFrame, books: DataFrame) -> DataFrame:
    """Convert `compute_net_changes` output to change log rows (venue, symbol, side, price, size, seq).

    `books` provides each book's `cleared_at` seq. A row with a null side marks the book as cleared at that row's seq,
    and a row with size 0 is a tombstone for a deleted level.
    """
    levels = _drop_cleared_entries(
        changes.filter("side IS NOT NULL").join(
            books.select(*BOOK_KEY, "cleared_at"), list(BOOK_KEY)
        )
    )
    clear_markers = books.filter("cleared_at IS NOT NULL").select(
        *BOOK_KEY, F.col("cleared_at").alias("seq")
    )
    return levels.select(*LEVEL_KEY, "size", "seq").unionByName(
        clear_markers, allowMissingColumns=True
    )


def fold_change_log(log: DataFrame, book: Sequence[str] = BOOK_KEY) -> DataFrame:
    """Compact a full log from `build_change_log`, or its most recent segment, into the smallest equivalent log."""
    latest_entries = log.groupBy(*book, "side", "price").agg(
        F.max_by("size", "seq").alias("size"), F.max("seq").alias("seq")
    )
    latest_clears = (
        log.filter("side IS NULL").groupBy(*book).agg(F.max("seq").alias("cleared_at"))
    )
    return _drop_cleared_entries(latest_entries.join(latest_clears, list(book), "left"))


def _drop_cleared_entries(log: DataFrame) -> DataFrame:
    """Drop a cleared book's entries from before `cleared_at`, and its tombstones, which have no older rows to mask."""
    return log.filter(
        "side IS NULL OR cleared_at IS NULL OR (seq >= cleared_at AND size > 0)"
    ).drop("cleared_at")


def _filter_resting_levels(levels: DataFrame) -> DataFrame:
    """Drop levels that were deleted or cleared by a later snapshot. Expects one row per price level.

    Deleted levels accumulate as prices drift, so they are collapsed into one row per book before the per-book window.
    """
    masked_keys = {
        name: F.when(F.col("size") > 0, F.col(name)) for name in ("side", "price")
    }
    return (
        levels.withColumns(masked_keys)
        .groupBy(*LEVEL_KEY)
        .agg(*(F.max(name).alias(name) for name in ("size", "seq", "snapshot_seq")))
        .withColumn(
            "cleared_at", F.max("snapshot_seq").over(Window.partitionBy(*BOOK_KEY))
        )
        .filter("size > 0 AND (cleared_at IS NULL OR seq >= cleared_at)")
        .select(*LEVEL_KEY, "size")
    )
