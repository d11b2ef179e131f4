"""Typed logs and audits built from raw messages.

If `archive` is set, a job reads the archiving stream's output in that directory instead of the landing data.
"""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import lifecycles
from tidebook.operators.archive import order_messages, build_trade_tape
from tidebook.operators.feed_health import build_hourly_audit
from tidebook.plans.scans import spread
from tidebook.sources.raw import read_archive, read_feed
from tidebook.streaming.archives import BOOK_ARCHIVE, TRADE_ARCHIVE
from tidebook.streaming.deltas import DeltaLog
from tidebook.streaming.runner import AVAILABLE_NOW, Pace


def _read_messages(
    spark: SparkSession, data_dir: str, archive: str | None, table_name: str
) -> DataFrame:
    return spread(
        (
            read_feed(spark, data_dir)
            if archive is None
            else read_archive(spark, f"{archive}/{table_name}")
        ),
        "seq",
    )


def order_deltas_from_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: str | None = None,
    progress: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Parse order-level messages into a typed delta log at `<output>/deltas`, partitioned by day and symbol.

    Malformed messages are written to `<output>/malformed` with the failure reason. If `archive` is set, it is read as
    a stream, so each run parses only newly archived messages. Otherwise the log is rebuilt from all landing data.
    """
    log = DeltaLog(spark, output)
    if archive is None:
        log.rebuild(read_feed(spark, data_dir))
    else:
        log.follow(archive, progress, pace)
    return log.deltas().drop("delta_id", "day")


def order_lifecycles(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Build each order's lifecycle from open to close: resting time, close reason and filled amount."""
    raw_df = _read_messages(spark, data_dir, archive, BOOK_ARCHIVE)
    return lifecycles.build_order_lifecycles(
        order_messages(raw_df, lifecycles.LIFECYCLE_TYPES)
    )


def trade_tape_from_archive(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Build a deduplicated trade tape from live trades and the overlapping recent-trade lists sent on reconnect."""
    return build_trade_tape(_read_messages(spark, data_dir, archive, TRADE_ARCHIVE))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each subscription per hour for malformed payloads, duplicates, reconnects and gaps between messages."""
    return build_hourly_audit(read_feed(spark, data_dir))
