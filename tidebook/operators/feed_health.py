"""Hourly health metrics per subscription: malformed payloads, duplicates, reconnects and gaps between messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.times import truncate_to_hour, truncate_to_minute
from tidebook.operators.feeds import decode_messages
from tidebook.plans.scans import spread

# The message types that a venue sends first on a new connection.
RECONNECT_TYPES = ("l2snapshot", "partial", "l3snapshot", "recent_trades")


def build_hourly_audit(raw_messages: DataFrame) -> DataFrame:
    """Return `messages`, `unreadable`, `repeats`, `snapshots` and `longest_gap_us` per topic and arrival hour."""
    return _count_messages(raw_messages).join(
        _compute_longest_gaps(raw_messages), ["topic", "hour"]
    )


def _count_messages(raw_messages: DataFrame) -> DataFrame:
    """Count messages per topic and hour. Duplicates are detected by SHA-256 digest to avoid shuffling payloads."""
    messages = decode_messages(spread(raw_messages, "seq")).select(
        "topic",
        truncate_to_hour("received_at").alias("hour"),
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        "type",
    )
    return messages.groupBy("topic", "hour").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("type").isNull()).alias("unreadable"),
        (F.count("*") - F.count_distinct("digest")).alias("repeats"),
        F.count_if(F.col("type").isin(*RECONNECT_TYPES)).alias("snapshots"),
    )


def _compute_longest_gaps(raw_messages: DataFrame) -> DataFrame:
    """Find the longest gap per topic and hour, rolling up by minute first so no task sorts a topic's full history."""
    arrival_micros = F.unix_micros("received_at")
    arrival_counts = raw_messages.groupBy("received_at", "topic").count()
    arrival_spans = arrival_counts.select(
        "topic",
        truncate_to_hour("received_at").alias("hour"),
        truncate_to_minute("received_at").alias("minute"),
        arrival_micros.alias("first"),
        arrival_micros.alias("last"),
        F.when(F.col("count") > 1, 0).cast("long").alias("gap"),
    )
    hourly_spans = _merge_spans(
        _merge_spans(arrival_spans, ["minute", "hour", "topic"]), ["hour", "topic"]
    )
    return _with_preceding_gap(hourly_spans, ["topic"]).select(
        "topic", "hour", F.col("gap").alias("longest_gap_us")
    )


def _with_preceding_gap(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set each span's `gap` to the greater of its current value and the time since the previous span ended."""
    preceding_gap = F.col("first") - F.lag("last").over(
        Window.partitionBy(*keys).orderBy("first")
    )
    return spans.withColumn("gap", F.greatest("gap", preceding_gap))


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    grouped = _with_preceding_gap(spans, keys).groupBy(*keys)
    return grouped.agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("gap").alias("gap"),
    )
