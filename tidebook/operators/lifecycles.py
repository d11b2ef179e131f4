"""Order lifecycles, from an order's first `open` to its `done` or to the first snapshot that no longer contains it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.decimals import coalesce_zero
from tidebook.functions.times import truncate_to_hour
from tidebook.operators.books import BOOK_KEY
from tidebook.plans.blocks import with_running_sums
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize

LIFECYCLE_TYPES = ("open", "fill", "done", "l3snapshot")

_ORDER_KEY = [*BOOK_KEY, "order_id"]


def build_order_lifecycles(messages: DataFrame) -> DataFrame:
    """Return one row per opened order, given the `archive.order_messages` output for `LIFECYCLE_TYPES`.

    `outcome` is 'done' or 'vanished', whichever happened first, and otherwise 'resting'. `filled` sums all of the
    order's fills, regardless of timing. Identical payloads from a venue are deduplicated, keeping the first to arrive.
    """
    grouped_by_digest = messages.filter("problem IS NULL").groupBy(
        "digest", *BOOK_KEY, "type", "ts"
    )
    messages = materialize(
        grouped_by_digest.agg(
            F.min("seq").alias("seq"), F.first("orders").alias("orders")
        ).drop("digest")
    )

    def explode_orders(message_type: str) -> DataFrame:
        return messages.filter(F.col("type") == message_type).select(
            *BOOK_KEY, "ts", "seq", F.inline("orders")
        )

    first_open = F.min(
        F.struct("ts", "seq", "account", "side", "price", "amount")
    ).alias("open")
    opens = (
        explode_orders("open")
        .groupBy(*_ORDER_KEY)
        .agg(first_open)
        .withColumn("ts", F.col("open.ts"))
    )
    opens, snapshots = _count_snapshots(opens, messages.filter("type = 'l3snapshot'"))

    done_events = (
        explode_orders("done")
        .join(opens, _ORDER_KEY)
        .filter("ts > open.ts OR (ts = open.ts AND seq > open.seq)")
    )
    orders = (
        opens.join(
            done_events.groupBy(*_ORDER_KEY).agg(F.min("ts").alias("done_at")),
            _ORDER_KEY,
            "left",
        )
        .join(
            explode_orders("fill")
            .groupBy(*_ORDER_KEY)
            .agg(F.sum("amount").alias("filled")),
            _ORDER_KEY,
            "left",
        )
        .join(
            _count_snapshots_survived(opens, explode_orders("l3snapshot"), snapshots),
            _ORDER_KEY,
            "left",
        )
    )
    orders = materialize(
        orders.withColumn(
            "number", F.col("snapshots_before") + coalesce_zero("survived") + 1
        )
    )
    closed_at = F.least("done_at", "ts")
    outcome = (
        F.when(closed_at.isNull(), "resting")
        .when(closed_at == F.col("done_at"), "done")
        .otherwise("vanished")
    )
    return lookup_join(orders, snapshots, [*BOOK_KEY, "number"]).select(
        *(*_ORDER_KEY, "open.account", "open.side", "open.price"),
        F.col("open.amount").alias("size"),
        F.col("open.ts").alias("opened_at"),
        closed_at.alias("closed_at"),
        outcome.alias("outcome"),
        coalesce_zero("filled").alias("filled"),
    )


def _count_snapshots(
    opens: DataFrame, snapshots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the opens with `snapshots_before`, and each book's distinct snapshot times with a 1-based `number`.

    `snapshots_before` counts the snapshot times at or before the open.
    """
    snapshot_times = snapshots.select(
        *BOOK_KEY, "ts", F.lit(1).alias("snapshots")
    ).distinct()
    events = snapshot_times.unionByName(opens, allowMissingColumns=True)
    events = events.withColumns(
        {
            "hour": truncate_to_hour("ts"),
            "place": F.struct("ts", F.isnull("snapshots").alias("is_open")),
        }
    )
    numbered_events = materialize(
        with_running_sums(events, BOOK_KEY, "hour", "place", {"number": "snapshots"})
    )
    return (
        numbered_events.filter("snapshots IS NULL").select(
            *_ORDER_KEY, "open", F.col("number").alias("snapshots_before")
        ),
        numbered_events.filter("snapshots IS NOT NULL").select(
            *BOOK_KEY, "ts", "number"
        ),
    )


def _count_snapshots_survived(
    opens: DataFrame, snapshot_orders: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count the consecutive snapshot times at which each order appears, starting from the first after its open."""
    appearances = (
        lookup_join(snapshot_orders, snapshots, [*BOOK_KEY, "ts"], "inner")
        .select(*_ORDER_KEY, "number")
        .distinct()
    )
    appearances_after_open = appearances.join(opens, _ORDER_KEY).filter(
        "number > snapshots_before"
    )
    row_number = F.row_number().over(Window.partitionBy(*_ORDER_KEY).orderBy("number"))
    consecutive_appearances = appearances_after_open.withColumn(
        "place", row_number
    ).filter("number = snapshots_before + place")
    return consecutive_appearances.groupBy(*_ORDER_KEY).agg(
        F.count("*").alias("survived")
    )
