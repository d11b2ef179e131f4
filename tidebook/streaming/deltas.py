"""A typed log of order deltas, built incrementally from the archive of order-level messages."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.decimals import PRICE, SIZE
from tidebook.functions.times import to_utc_date
from tidebook.operators.archive import (
    find_malformed_order_messages,
    order_deltas,
    order_messages,
)
from tidebook.plans.scans import spread
from tidebook.plans.staging import new_staging_path, materialize, staging_scope
from tidebook.sources.layouts import Layout
from tidebook.sources.raw import stream_archive
from tidebook.sources.tables import Batch, Table
from tidebook.streaming.archives import BOOK_ARCHIVE
from tidebook.streaming.runner import AVAILABLE_NOW, Pace, StreamRun

# Sorting by `delta_id` is equivalent to sorting by (`seq`, `pos`).
DELTAS = Layout(
    "deltas",
    f"""
    seq bigint, pos int, venue string, symbol string not null, is_snapshot boolean, side string, order_id string,
    account string, price {PRICE}, amount {SIZE}, ts timestamp, delta_id decimal(30), day date
    """,
    partition_by=("day", "symbol"),
    sort_by=("seq", "pos"),
)

MALFORMED = Layout(
    "malformed",
    "seq bigint, venue string, problem string, payload string, received_at timestamp",
    sort_by=("seq",),
)

# Sentinel batch that stops a stream from appending to a rebuilt table, which would duplicate messages.
_FULL_REBUILD_BATCH = Batch("a full rebuild", 0)


class DeltaLog:
    """The tables `<location>/deltas`, partitioned by event date and symbol, and `<location>/malformed`.

    Messages are decoded independently, so they can be processed in any batches and the results unioned. A late
    message only adds a file to the partition for its event date.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self._spark = spark
        self.location = location or new_staging_path(spark, "delta_log")
        self._deltas, self._malformed = (
            Table.within(spark, self.location, layout) for layout in (DELTAS, MALFORMED)
        )

    def deltas(
        self, day: date | None = None, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the deltas, optionally filtered by day and symbols. Only matching partitions are read."""
        partitions = [
            values
            for values in self._deltas.required().partitions()
            if day is None or values[0] == str(day)
        ]
        return self._deltas.read(
            partitions
            if symbols is None
            else product({day for day, _ in partitions}, symbols)
        )

    def malformed(self) -> DataFrame:
        """Return the messages that could not be decoded into deltas, each with the reason."""
        return self._malformed.required().read()

    def follow(
        self, archive: str, progress: str | None = None, pace: Pace = AVAILABLE_NOW
    ) -> None:
        """Ingest the messages that `stream_archive_book_messages` has written to `archive` since the last call."""

        def process_batch(raw_df: DataFrame, batch: Batch) -> None:
            if not self._deltas.has_applied(batch):
                for table, df in self._decoded(raw_df):
                    table.append(df, batch)

        messages_df = stream_archive(
            self._spark, f"{archive}/{BOOK_ARCHIVE}", pace.files_per_batch
        )
        StreamRun(self._spark, archive, self.location, progress, pace).for_each_batch(
            DELTAS.name, messages_df, process_batch
        )
        if self._deltas.last_batch() is None:
            # Commit empty tables for an empty archive, so readers can distinguish an empty log from a missing one.
            for table in (self._malformed, self._deltas):
                table.append(table.read())

    def rebuild(self, raw_df: DataFrame) -> None:
        """Overwrite the log from `raw_df`. Afterwards it can be rebuilt again, but not updated with `follow`."""
        with staging_scope():
            for table, df in self._decoded(raw_df):
                table.replace(df, _FULL_REBUILD_BATCH)

    def _decoded(self, raw_df: DataFrame) -> list[tuple[Table, DataFrame]]:
        """Parse the payloads once and return (table, rows) pairs. Deltas are last, so their commit ends the batch."""
        messages_df = materialize(order_messages(spread(raw_df, "seq")).drop("digest"))
        key_cols = {
            "delta_id": F.col("seq").cast("decimal(19)") * 2**31 + F.col("pos"),
            "day": to_utc_date("ts"),
        }
        deltas_df = order_deltas(messages_df).withColumns(key_cols)
        return [
            (self._malformed, find_malformed_order_messages(messages_df)),
            (self._deltas, deltas_df),
        ]
