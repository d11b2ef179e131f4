"""Streaming order book state, stored as a change log so that a micro-batch's cost depends only on its own size.

Level sizes are absolute, so a batch appends the levels it updates without reading existing ones. A snapshot adds one
extra row that supersedes all earlier rows of its book. The table periodically compacts its most recent changes.

The same commit stores each book's high-water mark (`mark`), the highest `seq` applied to it. A message at or below that
mark is late or a duplicate. It could overwrite newer updates and change published samples, so it fails the stream.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import PRICE, SIZE
from tidebook.functions.labels import optional_isin
from tidebook.functions.times import to_utc_date
from tidebook.operators.books import (
    BOOK_KEY,
    LEVEL_KEY,
    build_change_log,
    fold_change_log,
    compute_net_changes,
)
from tidebook.operators.feeds import book_messages
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize
from tidebook.sources.layouts import Layout
from tidebook.sources.tables import Batch, Table
from tidebook.streaming.runner import StreamRun

# Writes output derived from a batch's messages. Called before the batch is applied to the stored book state.
BatchWriter = Callable[[DataFrame, Batch], None]

# Maximum number of books for which a symbol filter is pushed down to the levels scan. Does not affect the result.
MAX_PUSHDOWN_BOOKS = 1000

_CHANGES, _MARKS = "changes", "marks"


class OutOfOrderError(ValueError):
    """Raised when a message's `seq` is at or below its book's high-water mark."""


def books_layout(name: str) -> Layout:
    """Return the table layout used by `BookStateStore`."""
    return Layout(
        name,
        f"kind string, venue string, symbol string, side string, price {PRICE}, size {SIZE}, seq bigint",
        partition_by=("kind",),
        sort_by=LEVEL_KEY,
        fold=partial(fold_change_log, book=("kind", *BOOK_KEY)),
    )


class BookStateStore:
    """Order book state backed by a table that uses `books_layout`."""

    def __init__(self, table: Table):
        self._table = table

    def levels(self) -> DataFrame:
        """Return the resting price levels (venue, symbol, side, price, size)."""
        return (
            self._table.read([(_CHANGES,)])
            .filter("size > 0")
            .select(*LEVEL_KEY, "size")
        )

    def opening(self, messages: DataFrame) -> DataFrame:
        """Return the resting price levels of only the books that appear in `messages`."""
        if not self._table.partitions():
            return self.levels()
        book_keys = messages.select(*BOOK_KEY).distinct()
        symbols = [book.symbol for book in book_keys.take(MAX_PUSHDOWN_BOOKS + 1)]
        levels = self.levels().filter(
            optional_isin(
                "symbol", symbols if len(symbols) <= MAX_PUSHDOWN_BOOKS else None
            )
        )
        return materialize(levels.join(book_keys, list(BOOK_KEY), "left_semi"))

    def marks(self) -> DataFrame:
        """Return the high-water mark (venue, symbol, mark) of each book that has received a message."""
        return self._table.read([(_MARKS,)]).select(
            *BOOK_KEY, F.col("seq").alias("mark")
        )

    def marks_and_levels(self) -> tuple[DataFrame, DataFrame]:
        """Return the high-water marks and levels as of the same batch, retrying if the stream commits during the read."""
        while True:
            batch = self._table.last_batch()
            state = (self.marks(), self.levels())
            if self._table.last_batch() == batch:
                return state

    def follow(
        self,
        run: StreamRun,
        query_name: str,
        venues: Sequence[str] | None = None,
        record: BatchWriter | None = None,
    ) -> None:
        """Apply the run's feed to the book state, first passing each micro-batch to `record` if it is given.

        Message order is validated before anything is written. The book state is committed last, so a partially
        failed batch is retried from the same state.
        """

        def process_batch(messages: DataFrame, batch: Batch) -> None:
            if self._table.has_applied(batch):
                return
            messages = materialize(messages) if record else messages
            changes = materialize(compute_net_changes(messages))
            seq_ranges = self._checked_spans(changes)
            if record:
                record(messages, batch)
            change_log = build_change_log(changes, seq_ranges).withColumn(
                "kind", F.lit(_CHANGES)
            )
            marks = seq_ranges.select(
                *BOOK_KEY, F.col("last_seq").alias("seq"), F.lit(_MARKS).alias("kind")
            )
            self._table.append(
                change_log.unionByName(marks, allowMissingColumns=True), batch
            )

        run.for_each_batch(
            query_name,
            book_messages(run.spread_feed().filter(optional_isin("venue", venues))),
            process_batch,
        )

    def _checked_spans(self, changes: DataFrame) -> DataFrame:
        """Validate message order and return each book's sequence range, including `last_seq` and `cleared_at`.

        A new book starts empty, as if it had been reset by a snapshot.
        """
        agg_exprs = (
            "min(first_seq) AS first_seq",
            "max(seq) AS last_seq",
            "max(snapshot_seq) AS snapshot_seq",
        )
        seq_ranges = (
            changes.groupBy(*BOOK_KEY)
            .agg(*map(F.expr, agg_exprs))
            .join(self.marks(), list(BOOK_KEY), "left")
        )
        if self._table.partitions():
            seq_ranges = materialize(seq_ranges)
            if late := seq_ranges.filter("first_seq <= mark").first():
                raise OutOfOrderError(
                    f"Message {late.first_seq} of {late.symbol} at {late.venue} has landed after message {late.mark}. "
                    "Nothing of its batch was stored. Run the stream into a new output to take it in."
                )
        return seq_ranges.withColumn(
            "cleared_at",
            F.expr("coalesce(snapshot_seq, if(mark IS NULL, first_seq, NULL))"),
        )


@dataclass(frozen=True)
class Stretch:
    """The UTC dates and min/max bounds of a DataFrame's timestamp column, used to prune table scans."""

    column: str
    days: Sequence[date]
    first_micros: int
    last_micros: int

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> "Stretch":
        daily_bounds = (
            df.groupBy(to_utc_date(time_column))
            .agg(F.unix_micros(F.min(time_column)), F.unix_micros(F.max(time_column)))
            .collect()
        )
        micros = [bound for _, *bounds in daily_bounds for bound in bounds]
        return cls(
            time_column,
            [day for day, *_ in daily_bounds],
            min(micros, default=0),
            max(micros, default=0),
        )

    def within(self, table: Table) -> DataFrame:
        """Read the rows of a day-partitioned table in this time range, skipping other days and out-of-range files."""
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (self.first_micros, self.last_micros)
        )
        return table.read(zip(self.days)).filter(F.col(self.column).between(*bounds))

    def not_in(self, table: Table, samples: DataFrame) -> DataFrame:
        """Return the samples whose book and timestamp are not yet in the table."""
        return samples.join(self.within(table), [self.column, *BOOK_KEY], "left_anti")


def get_messages_to_sample(
    table: Table, messages: DataFrame, time_column: str, period: Column
) -> DataFrame | None:
    """Return all messages of the books that have a message in a period not yet sampled, or None if no book does.

    A period's sample is final once written, so the other books need neither a state lookup nor a replay.
    """
    if not table.partitions():
        return messages
    periods = messages.select(*BOOK_KEY, period.alias(time_column)).distinct()
    unsampled_books = materialize(
        Stretch.of(periods, time_column)
        .not_in(table, periods)
        .select(*BOOK_KEY)
        .distinct()
    )
    return (
        None
        if unsampled_books.isEmpty()
        else lookup_join(messages, unsampled_books, BOOK_KEY, "inner")
    )
