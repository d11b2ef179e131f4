"""Full-depth order book samples at one-minute intervals.

A book's sample for an event-time minute is its state after the first message of that minute, in arrival
order, that leaves it non-empty. A late message is applied on arrival and is sampled if its own minute has
no sample yet.

The feed may be heavily skewed towards one book that never receives a snapshot, so no step processes a
book's full history in one task:

1. Split the feed by `seq` into blocks of roughly equal size.
2. Within each block, mark the few messages that could be their minute's sample as *checkpoints* (numbered
   by the `cut` column), and keep only the last update per level between checkpoints. A minute usually has
   one or two checkpoints, so later steps scale with the number of minutes rather than messages.
3. Carry each block's closing levels forward to give every block its opening book.
4. Within each block, forward-fill each level across the checkpoints at which it is resting, and measure
   each checkpoint's book in the same partition to avoid shuffling the exploded levels.
5. Take each minute's earliest checkpoint that has rows as its sample, since an empty book has no rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.times import truncate_to_minute
from tidebook.operators.books import BOOK_KEY, LEVEL_KEY, last_size
from tidebook.operators.feeds import ASKS, BIDS, book_messages, explode_levels
from tidebook.plans.blocks import compute_block_bounds, earlier, so_far, with_block
from tidebook.plans.joins import broadcast_if_small
from tidebook.plans.scans import get_shuffle_partitions, spread
from tidebook.plans.staging import materialize

# Takes levels (side, price, size) and the key columns of their book, and returns rows that retain those keys.
Measure = Callable[[DataFrame, Sequence[str]], DataFrame]

_BLOCK_KEY = ("block", *BOOK_KEY)
_CHECKPOINT_KEY = ("cut", *_BLOCK_KEY)


def sample_feed(
    raw: DataFrame, measure: Measure | None = None, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Run `sample_books` on raw messages, decoding them only once and only for the requested symbols."""
    return sample_books(
        book_messages(spread(raw, "seq"), symbols),
        measure,
        compute_block_bounds(raw, "seq"),
    )


def sample_books(
    messages: DataFrame,
    measure: Measure | None = None,
    bounds: Sequence[float] | None = None,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Return each sample (venue, symbol, minute, seq, ts) with its levels, or with the output of `measure`.

    `bounds` are the `seq` values at which blocks start; they affect only load balancing.
    `opening` holds the levels resting before the first message, if the books do not start empty.
    """
    if bounds is None:
        bounds = compute_block_bounds(messages, "seq")
    # The per-block steps explode rows, so set an explicit partition count to stop AQE from coalescing their shuffles.
    num_partitions = min(len(bounds) + 1, get_shuffle_partitions(messages))
    blocks = with_block(messages, "seq", bounds).repartition(
        num_partitions, *_BLOCK_KEY
    )
    changes = materialize(_aggregate_changes_by_checkpoint(_mark_checkpoints(blocks)))
    changes_with_opening = changes.unionByName(
        _compute_opening_levels(changes.drop("seq", "ts"), opening),
        allowMissingColumns=True,
    )
    levels = _forward_fill_levels(
        changes_with_opening.repartition(num_partitions, *_BLOCK_KEY)
    )
    measured = measure(levels, _CHECKPOINT_KEY) if measure else levels
    checkpoints = changes.filter("seq IS NOT NULL").select(
        *_CHECKPOINT_KEY, "seq", "ts"
    )
    samples = keep_first_per_minute(
        measured.join(broadcast_if_small(checkpoints), list(_CHECKPOINT_KEY)), BOOK_KEY
    )
    return samples.select(
        *BOOK_KEY, "minute", "seq", "ts", *measured.drop(*_CHECKPOINT_KEY).columns
    )


def keep_first_per_minute(
    df: DataFrame, keys: Sequence[str], ts_col: str = "ts", order_col: str = "seq"
) -> DataFrame:
    """Add the event-time `minute` and keep the rows that rank first by `order_col` per key and minute."""
    arrival_rank = F.rank().over(Window.partitionBy("minute", *keys).orderBy(order_col))
    return (
        df.withColumn("minute", truncate_to_minute(ts_col))
        .withColumn("arrival", arrival_rank)
        .filter("arrival = 1")
        .drop("arrival")
    )


def guarantees_nonempty_book() -> Column:
    """Check whether a message leaves its book non-empty from any prior state, ruling out later samples in its minute."""
    return F.expr(f"{_has_resting_level_sql(BIDS)} OR {_has_resting_level_sql(ASKS)}")


def _has_resting_level_sql(side: str) -> str:
    """Build a SQL predicate that is true if the message's last update to any price on `side` has a positive size."""
    last_update = (
        f"element_at({side}, -int(array_position(reverse({side}.price), level.price)))"
    )
    return f"exists({side}, level -> level.size > 0 AND {last_update}.size > 0)"


def _mark_checkpoints(messages: DataFrame) -> DataFrame:
    """Add `is_cut` (checkpoint flag), `cut` (index of the block's first checkpoint at or after the message) and `epoch`.

    Once a message leaves a resting level (`settles`), no later message in its minute can be the sample. Nor can
    a delete-only message that directly follows another from the same minute. All other messages are checkpoints.
    Each snapshot starts a new epoch within the block.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("seq")
    minute_window = Window.partitionBy("minute", *_BLOCK_KEY).orderBy("seq")
    return (
        messages.withColumn("minute", truncate_to_minute("ts"))
        .withColumn("settles", guarantees_nonempty_book())
        .withColumn(
            "settled_before", F.count_if("settles").over(earlier(minute_window))
        )
        .withColumn("previous_minute", F.lag("minute").over(block_window))
        .withColumn(
            "is_cut",
            F.expr(
                "settled_before = 0 AND (settles OR previous_minute IS DISTINCT FROM minute)"
            ),
        )
        .withColumn("cut", F.count_if("is_cut").over(earlier(block_window)))
        .withColumn("epoch", F.count_if("is_snapshot").over(so_far(block_window)))
    )


def _aggregate_changes_by_checkpoint(messages: DataFrame) -> DataFrame:
    """Return the last size per level and checkpoint. Exactly one row per checkpoint carries its `seq` and `ts`."""
    checkpoint_aggs = [
        F.expr(f"max({name}) FILTER (WHERE is_cut AND pos = 0) AS {name}")
        for name in ("seq", "ts")
    ]
    return (
        explode_levels(messages)
        .groupBy(*_BLOCK_KEY, "epoch", "cut", "side", "price")
        .agg(last_size(), *checkpoint_aggs)
    )


def _compute_opening_levels(changes: DataFrame, opening: DataFrame | None) -> DataFrame:
    """Return the levels resting at the start of each block, as changes that precede its first checkpoint.

    A block's closing level is carried into every later block, up to and including the next one that updates
    it or contains a snapshot.
    """
    opening_exprs = ("0 AS epoch", "-1 AS cut")
    if opening is not None:
        changes = changes.unionByName(
            opening.selectExpr(*LEVEL_KEY, "size", "-1 AS block", *opening_exprs)
        )

    later_blocks_window = earlier(
        Window.partitionBy(*BOOK_KEY).orderBy(F.desc("block"))
    )
    next_snapshot_block = F.expr("min(if(epoch > 0, block, NULL))").over(
        later_blocks_window
    )
    last_epochs = (
        changes.groupBy(*_BLOCK_KEY)
        .agg(F.max("epoch").alias("epoch"))
        .withColumn(
            "horizon",
            F.coalesce(next_snapshot_block, F.max("block").over(later_blocks_window)),
        )
    )
    next_update_block = F.lead("block").over(
        Window.partitionBy(*LEVEL_KEY).orderBy("block")
    )
    return (
        changes.join(broadcast_if_small(last_epochs), [*_BLOCK_KEY, "epoch"])
        .groupBy(*LEVEL_KEY, "block", "horizon")
        .agg(F.max_by("size", "cut").alias("size"))
        .withColumn("last_block", F.least(next_update_block, "horizon"))
        .filter("size > 0 AND last_block IS NOT NULL")
        .selectExpr(
            *LEVEL_KEY,
            "size",
            "explode(sequence(block + 1, last_block)) AS block",
            *opening_exprs,
        )
    )


def _forward_fill_levels(changes: DataFrame) -> DataFrame:
    """Forward-fill each level across checkpoints until its next change or the end of its epoch."""
    level_window = Window.partitionBy(*_BLOCK_KEY, "epoch", "side", "price").orderBy(
        "cut"
    )
    epoch_window = Window.partitionBy(*_BLOCK_KEY, "epoch")
    return (
        changes.withColumn("next_change", F.lead("cut").over(level_window))
        .withColumn(
            "epoch_end", F.expr("max(if(seq IS NULL, -1, cut))").over(epoch_window)
        )
        .selectExpr(
            "*",
            "greatest(cut, 0) AS first_cut",
            "least(next_change - 1, epoch_end) AS last_cut",
        )
        .filter("size > 0 AND first_cut <= last_cut")
        .selectExpr(
            *_BLOCK_KEY,
            "explode(sequence(first_cut, last_cut)) AS cut",
            "side",
            "price",
            "size",
        )
    )
