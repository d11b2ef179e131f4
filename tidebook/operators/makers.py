"""Market maker depth, computed from the order deltas described in `orders`.

An account's depth on a side is the total notional of its orders on that side. It is sampled after every message
for the symbol, regardless of sender, and each symbol's book starts empty on each UTC day.

The book is never replayed. Messages get a sequence number within the day, and each row adds its order's notional
at its own number and subtracts it at the order's next row or the next snapshot, whichever comes first. Depth is
then a running sum of exact changes, and its mean over any range of messages can be derived from the changes alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.decimals import (
    PRICE_SCALE,
    SIZE_SCALE,
    from_unscaled,
    coalesce_zero,
    safe_divide,
    to_unscaled,
)
from tidebook.functions.labels import optional_isin
from tidebook.functions.times import to_utc_date, truncate_to_minute
from tidebook.operators.feeds import ASKS, BIDS, SIDES
from tidebook.operators.orders import BOOK_DAY_KEY, ORDER_KEY
from tidebook.plans.blocks import earlier, with_next_value, with_running_sums
from tidebook.plans.joins import broadcast_if_small, lookup_join
from tidebook.plans.scans import get_shuffle_partitions, choose_num_tasks
from tidebook.plans.staging import materialize

MAKER_DAY_KEY = (*BOOK_DAY_KEY, "account")

# Block size, in messages, for computing running sums. It does not affect the result.
MESSAGES_PER_BLOCK = 4096


def find_most_active_makers(deltas: DataFrame) -> DataFrame:
    """Return the account with the most rows per symbol and day, breaking ties by lowest account ID."""
    counts = _filter_known_accounts(deltas).groupBy(*MAKER_DAY_KEY).count()
    return counts.groupBy(*BOOK_DAY_KEY).agg(
        F.min_by("account", F.struct(-F.col("count"), "account")).alias("account")
    )


def compute_depth_by_message(deltas: DataFrame, makers: DataFrame) -> DataFrame:
    """Return the bid and ask depth of `makers` (symbol, day, account) after each message, with the message's slot."""
    makers = materialize(makers)
    messages = _number_messages(deltas)
    changes = _compute_depth_changes(
        lookup_join(_filter_known_accounts(deltas), makers, MAKER_DAY_KEY, "inner"),
        messages,
    )
    samples = lookup_join(messages, makers, BOOK_DAY_KEY, "inner").select(
        *MAKER_DAY_KEY, "minute", "number", "ts", "slot"
    )
    net_changes = (
        samples.unionByName(changes, allowMissingColumns=True)
        .groupBy(*MAKER_DAY_KEY, "minute", "number")
        .agg(
            F.max("ts").alias("ts"),
            F.max("slot").alias("slot"),
            *_sum_aggregates(SIDES),
        )
    )
    depths = [_units_to_notional(F.col(f"{side}_after")).alias(side) for side in SIDES]
    return _with_running_depth(net_changes).select(
        "symbol", "ts", "account", *depths, "slot"
    )


def depth_by_minute(
    deltas: DataFrame, accounts: Sequence[str] | None = None
) -> DataFrame:
    """Return mean bid and ask depth over each minute's messages, for every account with a row for that symbol and day.

    `accounts` selects which accounts to report. Messages from other accounts still count toward the mean and their
    snapshots still clear the book, so `deltas` must not be pre-filtered by account.

    A day has at most 1,440 minutes, so a symbol's minutes and a maker's changes each fit in one row. They are
    exploded after the last shuffle, because the output can be far larger than the input.
    """
    maker_deltas = _filter_known_accounts(deltas).filter(
        optional_isin("account", accounts)
    )
    messages = _number_messages(deltas)
    minutes_by_day = (
        messages.groupBy(*BOOK_DAY_KEY, "minute")
        .agg(F.count("*").alias("messages"), F.max("number").alias("last"))
        .groupBy(*BOOK_DAY_KEY)
        .agg(F.collect_list(F.struct("minute", "messages", "last")).alias("minutes"))
    )
    changes_by_maker = (
        _with_idle_makers(_compute_depth_changes(maker_deltas, messages), maker_deltas)
        .groupBy(*MAKER_DAY_KEY, "minute")
        .agg(F.struct(*_sum_and_moment_aggregates(SIDES)).alias("change"))
        .repartition(choose_num_tasks(deltas), *MAKER_DAY_KEY)
        .groupBy(*MAKER_DAY_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list(if(minute IS NULL, NULL, struct(minute, change)))) AS changes"
            )
        )
    )
    preceding_window = earlier(
        Window.partitionBy("account", *BOOK_DAY_KEY).orderBy("minute")
    )

    def mean_depth(side: str) -> Column:
        opening_depth = coalesce_zero(F.sum(side).over(preceding_window))
        return _units_to_notional(
            opening_depth * F.col("messages") + _sum_over_messages(side)
        ) / F.col("messages")

    return (
        lookup_join(
            changes_by_maker,
            minutes_by_day,
            BOOK_DAY_KEY,
            "inner",
            key_source=maker_deltas,
        )
        .selectExpr(*MAKER_DAY_KEY, "changes", "inline(minutes)")
        .withColumn("change", F.expr("changes[minute]"))
        .select(*MAKER_DAY_KEY, "minute", "messages", "last", "change.*")
        .select(
            "symbol",
            "account",
            "minute",
            *(mean_depth(side).alias(side) for side in SIDES),
        )
    )


def maker_league(deltas: DataFrame) -> DataFrame:
    """Return mean depth, two-sided quoting rate and share of total depth per symbol, day and account."""
    maker_deltas = _filter_known_accounts(deltas)
    messages = _number_messages(deltas)
    net_changes = (
        _compute_depth_changes(maker_deltas, messages)
        .groupBy(*MAKER_DAY_KEY, "number")
        .agg(*_sum_aggregates(SIDES))
    )
    # Like depth, two-sided quoting is delta-encoded: 1 when it starts and -1 when it ends.
    two_sided_change = F.expr(
        "int(bids_after > 0 AND asks_after > 0) - int(bids_after - bids > 0 AND asks_after - asks > 0)"
    )
    maker_sums = (
        _with_idle_makers(
            _with_running_depth(net_changes).withColumn("two_sided", two_sided_change),
            maker_deltas,
        )
        .groupBy(*MAKER_DAY_KEY)
        .agg(*_sum_and_moment_aggregates([*SIDES, "two_sided"]))
    )
    message_counts = messages.groupBy(*BOOK_DAY_KEY).agg(F.count("*").alias("last"))
    means = materialize(
        lookup_join(
            maker_sums, message_counts, BOOK_DAY_KEY, "inner", key_source=maker_deltas
        ).select(
            *MAKER_DAY_KEY,
            *(
                (_units_to_notional(_sum_over_messages(side)) / F.col("last")).alias(
                    f"mean_{side}"
                )
                for side in SIDES
            ),
            (_sum_over_messages("two_sided") / F.col("last")).alias("two_sided_share"),
            (_sum_over_messages(BIDS) + _sum_over_messages(ASKS)).alias("depth"),
        )
    )
    totals = means.groupBy(*BOOK_DAY_KEY).agg(F.sum("depth").alias("all_depth"))
    share = safe_divide(F.col("depth"), F.col("all_depth"))
    return (
        lookup_join(means, totals, BOOK_DAY_KEY, "inner")
        .withColumn("depth_share", share)
        .drop("depth", "all_depth")
    )


def _filter_known_accounts(deltas: DataFrame) -> DataFrame:
    return deltas.filter(F.col("account").isNotNull()).withColumn(
        "day", to_utc_date("ts")
    )


def _units_to_notional(units: Column) -> Column:
    return from_unscaled(units, PRICE_SCALE + SIZE_SCALE)


def _with_idle_makers(changes: DataFrame, maker_deltas: DataFrame) -> DataFrame:
    """Append a null change row per maker and day, so accounts whose depth never changes are still reported."""
    return changes.unionByName(
        maker_deltas.select(*MAKER_DAY_KEY).distinct(), allowMissingColumns=True
    )


def _with_running_depth(net_changes: DataFrame) -> DataFrame:
    """Add the depth after each change. Blocks are sized by message count, as quiet minutes aggregate too few rows."""
    blocks = net_changes.withColumn("block", F.expr(f"number DIV {MESSAGES_PER_BLOCK}"))
    return with_running_sums(
        blocks,
        MAKER_DAY_KEY,
        "block",
        "number",
        {f"{side}_after": side for side in SIDES},
    )


def _sum_aggregates(columns: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _sum_and_moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the sum and first-moment aggregates that `_sum_over_messages` requires."""
    return _sum_aggregates(columns) + [
        F.expr(f"sum({column} * number) AS {column}_moment") for column in columns
    ]


def _sum_over_messages(column: str) -> Column:
    """Sum the changes' contribution to all samples up to message `last`. A change at n counts last + 1 - n times."""
    return coalesce_zero(
        F.col(column) * (F.col("last") + 1) - F.col(f"{column}_moment")
    )


def _number_messages(deltas: DataFrame) -> DataFrame:
    """Return each message with its 1-based `number` per symbol and day, and its `next_snapshot` (number, minute).

    Messages are numbered within each minute, then joined to a per-minute table of offsets and later snapshots.
    """
    minute_window = Window.partitionBy("minute", "symbol")
    snapshot_row_number = F.when(F.col("clears"), F.col("place"))
    messages = materialize(
        deltas.groupBy("ts", "symbol")
        .agg(F.max("is_snapshot").alias("clears"), F.max("slot").alias("slot"))
        .withColumns({"day": to_utc_date("ts"), "minute": truncate_to_minute("ts")})
        .withColumn("place", F.row_number().over(minute_window.orderBy("ts")))
        .withColumn(
            "next_place",
            F.min(snapshot_row_number).over(
                earlier(minute_window.orderBy(F.desc("ts")))
            ),
        )
    )

    def position_in_day(column: str) -> Column:
        return F.when(
            F.col(column).isNotNull(),
            F.struct((F.col("offset") + F.col(column)).alias("number"), "minute"),
        )

    day_window = Window.partitionBy(*BOOK_DAY_KEY)
    minute_offsets = (
        messages.groupBy(*BOOK_DAY_KEY, "minute")
        .agg(
            F.count("*").alias("messages"),
            F.min(snapshot_row_number).alias("first_place"),
        )
        .withColumn(
            "offset",
            coalesce_zero(
                F.sum("messages").over(earlier(day_window.orderBy("minute")))
            ),
        )
        .withColumn(
            "later_snapshot",
            F.min(position_in_day("first_place")).over(
                earlier(day_window.orderBy(F.desc("minute")))
            ),
        )
    )
    numbered = messages.join(
        broadcast_if_small(minute_offsets), ["minute", *BOOK_DAY_KEY]
    ).withColumns(
        {
            "number": F.col("offset") + F.col("place"),
            "next_snapshot": F.coalesce(
                position_in_day("next_place"), "later_snapshot"
            ),
        }
    )
    return numbered.select(
        *BOOK_DAY_KEY, "minute", "ts", "slot", "number", "next_snapshot"
    )


def _get_last_order_writes(maker_deltas: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each order's last row per message, with that message's `number` and `next_snapshot`.

    Deltas and messages are unioned and partitioned by symbol and minute, whereas a join would partition by `ts`.
    This co-locates an order's rows within a minute, so finding the next row needs no extra shuffle. Rows with a
    null `delta_id` get a null amount.
    """
    message_key = ("minute", *BOOK_DAY_KEY, "ts")
    latest_first = Window.partitionBy(*message_key, *ORDER_KEY).orderBy(
        F.desc("delta_id")
    )
    message_window = Window.partitionBy(*message_key)
    # Each task sorts twice, by message and then by order, so use partitions of half the usual size.
    num_partitions = 2 * get_shuffle_partitions(maker_deltas)
    return (
        maker_deltas.withColumn("minute", truncate_to_minute("ts"))
        .select(*message_key, *ORDER_KEY, "delta_id", "price", "amount")
        .unionByName(
            messages.select(*message_key, "number", "next_snapshot"),
            allowMissingColumns=True,
        )
        .repartition(num_partitions, "minute", "symbol")
        .withColumn("place", F.row_number().over(latest_first))
        .filter("place = 1")
        .withColumns(
            {
                name: F.first(name, ignorenulls=True).over(message_window)
                for name in ("number", "next_snapshot")
            }
        )
        .filter("account IS NOT NULL AND number IS NOT NULL")
        .withColumn("amount", F.when(F.col("delta_id").isNotNull(), F.col("amount")))
    )


def _compute_depth_changes(maker_deltas: DataFrame, messages: DataFrame) -> DataFrame:
    """Return signed changes to each account's bid and ask depth, in unscaled units, by message (number, minute)."""
    notional = coalesce_zero(
        to_unscaled(F.col("price"), PRICE_SCALE)
        * to_unscaled(F.col("amount"), SIZE_SCALE)
    )
    writes = _get_last_order_writes(maker_deltas, messages).withColumn(
        "start", F.struct("number", "minute")
    )
    intervals = with_next_value(
        writes, [*ORDER_KEY, *BOOK_DAY_KEY], "minute", "start", "next_write"
    ).withColumn("value", notional)
    endpoints = F.array(
        F.struct(F.col("start").alias("at"), F.col("value").alias("change")),
        F.struct(
            F.least("next_write", "next_snapshot").alias("at"),
            (-F.col("value")).alias("change"),
        ),
    )
    changes = intervals.filter(F.col("value") != 0).select(
        *BOOK_DAY_KEY, "account", "side", F.inline(endpoints)
    )
    side_columns = [
        F.when(F.col("side") == side, F.col("change")).otherwise(0).alias(side)
        for side in SIDES
    ]
    return changes.filter(F.col("at").isNotNull()).select(
        *BOOK_DAY_KEY, "account", "at.minute", "at.number", *side_columns
    )
