"""Reconstruct resting orders from a sequence of order deltas.

Rows that share a symbol and `ts` form one message, and messages are applied in `ts` order. A message with a
snapshot row first clears the orders of all accounts. Its rows are then applied in `delta_id` order: price 0
deletes an order and any other price upserts it. Only an order's latest row matters, so this is an aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.times import to_utc_date
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize

BOOK_DAY_KEY = ("symbol", "day")
ORDER_KEY = ("order_id", "account", "side")


def resting_orders(deltas: DataFrame) -> DataFrame:
    """Return the end-of-day resting orders of known accounts. Each symbol's book starts the day empty."""
    dated_deltas = with_snapshot_time(deltas).withColumn("day", to_utc_date("ts"))
    orders = drop_cleared_orders(
        get_latest_order_rows(dated_deltas, BOOK_DAY_KEY), BOOK_DAY_KEY
    ).filter(is_resting())
    return orders.selectExpr(
        *BOOK_DAY_KEY,
        "account",
        "side",
        "order_id",
        "price",
        "amount",
        "ts AS updated_at"
    )


def with_snapshot_time(deltas: DataFrame) -> DataFrame:
    """Add `snapshot_ts`: the row's timestamp if it is part of a snapshot, otherwise null."""
    return deltas.withColumn("snapshot_ts", F.when(F.col("is_snapshot"), F.col("ts")))


def get_latest_order_rows(deltas: DataFrame, book: Sequence[str]) -> DataFrame:
    """Return each order's latest row and latest `snapshot_ts`.

    The result can replace its input in a later incremental call, regardless of the order in which rows arrive.
    """
    latest_row = F.max(F.struct("ts", "delta_id", "price", "amount"))
    grouped = deltas.groupBy(*ORDER_KEY, *book).agg(
        latest_row.alias("last"), F.max("snapshot_ts").alias("snapshot_ts")
    )
    return grouped.select(*book, *ORDER_KEY, "last.*", "snapshot_ts")


def drop_cleared_orders(orders: DataFrame, book: Sequence[str]) -> DataFrame:
    """Drop `get_latest_order_rows` rows that predate their book's latest snapshot. Other tombstones are kept."""
    orders = materialize(orders)
    latest_snapshots = (
        orders.filter("snapshot_ts IS NOT NULL")
        .groupBy(*book)
        .agg(F.max("snapshot_ts").alias("cleared_at"))
    )
    return (
        lookup_join(orders, latest_snapshots, book)
        .filter("cleared_at IS NULL OR ts >= cleared_at")
        .drop("cleared_at")
    )


def is_resting() -> Column:
    """Return whether an uncleared row is an open order of a known account."""
    return F.expr("price != 0 AND account IS NOT NULL")
