"""Append-only logs of the socket feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.archive import ORDER_CHANNEL, TRADE_CHANNEL, with_archive_status
from tidebook.operators.feeds import book_messages
from tidebook.sources.raw import read_archive
from tidebook.streaming.runner import AVAILABLE_NOW, Pace, StreamRun

BOOK_ARCHIVE = "book_messages"
TRADE_ARCHIVE = "trade_messages"


def stream_archive_book_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Archive order-level messages verbatim in `<output>/book_messages`.

    They are written to the `status=archived` partition, and the channel's other messages to `status=skipped`.
    """
    return _run_archive_stream(
        spark,
        StreamRun(spark, data_dir, output, progress, pace, sources),
        ORDER_CHANNEL,
        BOOK_ARCHIVE,
    )


def stream_archive_trade_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Archive trade messages verbatim in `<output>/trade_messages`.

    They are written to the `status=archived` partition, and the channel's other messages to `status=skipped`.
    """
    return _run_archive_stream(
        spark,
        StreamRun(spark, data_dir, output, progress, pace, sources),
        TRADE_CHANNEL,
        TRADE_ARCHIVE,
    )


def stream_normalize_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Normalize the level-2 messages of all venues to a common schema and append them to `<output>/l2_messages`."""
    run = StreamRun(spark, data_dir, output, progress, pace, sources)
    messages_df = book_messages(run.spread_feed())
    return (
        spark.read.schema(messages_df.schema)
        .parquet(run.append_log("l2_messages", messages_df))
        .drop("day")
    )


def _run_archive_stream(
    spark: SparkSession, run: StreamRun, channel: str, archive_name: str
) -> DataFrame:
    location = run.append_log(
        archive_name, with_archive_status(run.feed(), channel), "status"
    )
    return read_archive(spark, location).select(
        "seq", "venue", "market", "payload", "received_at"
    )
