"""Market makers' resting orders, maintained incrementally from the order-level feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.decimals import PRICE, SIZE, total
from tidebook.functions.labels import optional_isin
from tidebook.operators.feeds import SIDES
from tidebook.operators.orders import (
    ORDER_KEY,
    is_resting,
    get_latest_order_rows,
    with_snapshot_time,
)
from tidebook.plans.joins import broadcast_if_small
from tidebook.plans.staging import materialize
from tidebook.sources.layouts import Layout, make_sum_reducer
from tidebook.sources.tables import Batch, Table
from tidebook.streaming.runner import AVAILABLE_NOW, Pace, StreamRun

_BOOK_KEY = ("symbol",)
_ORDER_KEY = [*ORDER_KEY, *_BOOK_KEY]
_ORDER_SCHEMA = f"""
    symbol string not null, order_id string, account string, side string, ts timestamp, delta_id bigint,
    price {PRICE}, amount {SIZE}
"""

# The latest row of each resting order, stored as a changelog: `orders` is 1 for an insert and -1 for a retraction.
ORDERS = Layout(
    "maker_orders",
    f"{_ORDER_SCHEMA}, orders bigint",
    partition_by=_BOOK_KEY,
    sort_by=("order_id",),
    fold=make_sum_reducer("orders"),
)

# Tombstones since each symbol's last snapshot, so a late row cannot restore a removed order, and that snapshot's time.
REMOVALS = Layout(
    "maker_removals", _ORDER_SCHEMA, partition_by=_BOOK_KEY, sort_by=("ts",)
)
SNAPSHOTS = Layout("maker_snapshots", "symbol string, micros bigint")

# Maximum number of order ids per batch to push down to the scans for page skipping. More ids would match most pages
# anyway. This does not affect the result.
MAX_PUSHDOWN_ORDERS = 1024

MAKER_DEPTH = Layout(
    "maker_depth",
    "symbol string not null, account string, orders bigint, bids decimal(38,14), asks decimal(38,14)",
    partition_by=_BOOK_KEY,
    sort_by=("account",),
    fold=make_sum_reducer("orders", *SIDES),
)


def stream_maker_depth(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each maker's order count and quoted notional in `<output>/maker_depth`.

    Rows may arrive out of order, and orders carry over between days. A micro-batch writes only the orders and accounts
    that change. It looks up orders by id, and reads a symbol's full partition only if it contains a snapshot for it.
    """
    run = StreamRun(spark, data_dir, output, progress, pace)
    orders_table, removals_table, snapshots_table, depth_table = map(
        run.table, (ORDERS, REMOVALS, SNAPSHOTS, MAKER_DEPTH)
    )

    def process_batch(deltas_df: DataFrame, batch: Batch) -> None:
        # The orders table is committed last, so a retry after a partial failure computes the same changes.
        if orders_table.has_applied(batch):
            return
        updates_df = materialize(
            get_latest_order_rows(with_snapshot_time(deltas_df), _BOOK_KEY)
        )
        symbol_stats = (
            updates_df.groupBy("symbol")
            .agg(F.unix_micros(F.min("ts")), F.count("snapshot_ts"))
            .collect()
        )
        min_ts_by_symbol = {symbol: micros for symbol, micros, _ in symbol_stats}
        snapshot_symbols = [
            symbol
            for symbol, _, snapshot_row_count in symbol_stats
            if snapshot_row_count
        ]
        if snapshot_symbols:
            _update_snapshot_times(snapshots_table, updates_df)

        filter_to_batch_orders = _make_order_filter(updates_df)
        min_ts = F.timestamp_micros(F.lit(min(min_ts_by_symbol.values(), default=0)))
        matched_df = filter_to_batch_orders(
            orders_table.read(zip(min_ts_by_symbol.keys() - snapshot_symbols))
        )
        before_df = matched_df.unionByName(
            orders_table.read(zip(snapshot_symbols))
        ).drop("orders")
        removed_df = filter_to_batch_orders(
            removals_table.read(zip(min_ts_by_symbol)).filter(F.col("ts") >= min_ts)
        )
        combined_df = updates_df.unionByName(
            before_df.unionByName(removed_df), allowMissingColumns=True
        )
        after_df = _drop_rows_before_snapshot(
            get_latest_order_rows(combined_df, _BOOK_KEY)
            .drop("snapshot_ts")
            .filter(is_resting()),
            snapshots_table,
        )
        signed_df = after_df.withColumn("orders", F.lit(1)).unionByName(
            before_df.withColumn("orders", F.lit(-1))
        )
        changes_df = materialize(ORDERS.fold(signed_df))

        depth_table.append(_aggregate_depth_changes(changes_df), batch)
        tombstones_df = (
            updates_df.filter("price = 0")
            .drop("snapshot_ts")
            .unionByName(removals_table.read(zip(snapshot_symbols)))
        )
        removals_table.append(
            _drop_rows_before_snapshot(tombstones_df, snapshots_table),
            batch,
            replacing=zip(snapshot_symbols),
        )
        orders_table.append(changes_df, batch)

    run.for_each_batch(MAKER_DEPTH.name, run.source("order_deltas"), process_batch)
    return depth_table.read().withColumns(
        {side: F.col(side).cast("double") for side in SIDES}
    )


def _update_snapshot_times(snapshots_table: Table, updates_df: DataFrame) -> None:
    snapshot_times_df = updates_df.select(
        "symbol", F.unix_micros("snapshot_ts").alias("micros")
    ).union(snapshots_table.read())
    snapshots_table.replace(
        snapshot_times_df.dropna()
        .groupBy("symbol")
        .agg(F.max("micros").alias("micros"))
    )


def _drop_rows_before_snapshot(df: DataFrame, snapshots_table: Table) -> DataFrame:
    """Drop rows older than their symbol's latest snapshot."""
    joined_df = df.join(broadcast_if_small(snapshots_table.read()), "symbol", "left")
    return joined_df.filter("micros IS NULL OR unix_micros(ts) >= micros").drop(
        "micros"
    )


def _make_order_filter(updates_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters stored rows to the orders in `updates_df`."""
    order_ids = [
        order_id
        for (order_id,) in updates_df.select("order_id").take(MAX_PUSHDOWN_ORDERS + 1)
    ]
    pushdown_predicate = optional_isin(
        "order_id", order_ids if len(order_ids) <= MAX_PUSHDOWN_ORDERS else None
    )
    keys_df = broadcast_if_small(updates_df.select(*_ORDER_KEY))
    return lambda df: df.filter(pushdown_predicate).join(
        keys_df, _ORDER_KEY, "left_semi"
    )


def _aggregate_depth_changes(changes_df: DataFrame) -> DataFrame:
    """Aggregate signed order rows into the net change in `orders`, `bids` and `asks` per symbol and account."""
    notional = F.col("price") * F.when(F.col("orders") > 0, F.col("amount")).otherwise(
        -F.col("amount")
    )
    side_totals = [
        total(F.when(F.col("side") == side, notional)).alias(side) for side in SIDES
    ]
    return changes_df.groupBy("symbol", "account").agg(
        F.sum("orders").alias("orders"), *side_totals
    )
