"""Top of book after every message, computed without replaying a whole book in a single task.

A book's messages are numbered and split into blocks. Only each block's last update per level is shared across blocks,
to compute their opening books. Each block is then processed independently, with no further shuffle.

Each level update is valid over a range of message numbers in its block. The range is decomposed into aligned (dyadic)
spans of 1, 2, 4, ... messages, as in a segment tree. Only the best level of each span is kept, so each message is
compared with one level per span length, regardless of book depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.decimals import coalesce_zero
from tidebook.operators.books import BOOK_KEY, LEVEL_KEY, last_size
from tidebook.operators.feeds import SIDES, explode_levels
from tidebook.plans.blocks import earlier, with_block, with_next_value
from tidebook.plans.joins import broadcast_if_small
from tidebook.plans.scans import get_shuffle_partitions
from tidebook.plans.staging import materialize

# A block holds 2 ** BLOCK_BITS messages, which is also the maximum span length.
BLOCK_BITS = 10

_BLOCK_KEY = ("block", *BOOK_KEY)


def compute_top_of_book_ticks(
    messages: DataFrame, bounds: Sequence[float], block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return the messages that change a book's best bid or ask, with the resulting prices and sizes.

    `bounds` are `seq` values that split the feed into evenly sized parts; they affect only load balancing.
    """
    numbered = _number_messages(messages, bounds).withColumn(
        "block", F.shiftright("number", block_bits)
    )
    blocks = (
        numbered.select(*_BLOCK_KEY, "number", "cleared_at", *SIDES, "seq", "ts")
        .unionByName(
            _compute_opening_levels(numbered, block_bits), allowMissingColumns=True
        )
        .repartition(get_shuffle_partitions(numbered), *_BLOCK_KEY)
    )
    span_aggs = [
        F.max("bid").alias("bid"),
        F.min("ask").alias("ask"),
        F.max("message").alias("message"),
    ]
    top_of_book = _compute_top_of_book(
        _split_into_dyadic_spans(blocks, block_bits)
        .groupBy(*_BLOCK_KEY, "first", "bits")
        .agg(*span_aggs),
        block_bits,
    )
    # Spans that start at the same message share a top of book, so only one of them can differ from the previous row.
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("first")
    is_unchanged = [
        F.col(side).eqNullSafe(F.lag(side).over(block_window))
        for side in ("bid", "ask")
    ]
    flagged = top_of_book.withColumn("is_tick", ~(is_unchanged[0] & is_unchanged[1]))
    return flagged.filter(
        f"is_tick AND shiftright(first, {block_bits}) = block"
    ).selectExpr(
        *("message.seq", *BOOK_KEY, "message.ts"),
        *(
            "bid.price AS best_bid",
            "bid.size AS bid_size",
            "ask.price AS best_ask",
            "ask.size AS ask_size",
        ),
    )


def _number_messages(messages: DataFrame, bounds: Sequence[float]) -> DataFrame:
    """Add each message's `number` in its book and `cleared_at`, the next snapshot's number or the last number plus one.

    Row numbers are assigned within each part of the feed, then shifted by per-part offsets from a summary table.
    """
    part_window = Window.partitionBy("part", *BOOK_KEY)
    book_window = Window.partitionBy(*BOOK_KEY)
    snapshot_position = F.when(F.col("is_snapshot"), F.col("place"))
    locally_numbered = materialize(
        with_block(messages.drop("received_at"), "seq", bounds)
        .withColumnRenamed("block", "part")
        .withColumn("place", F.row_number().over(part_window.orderBy("seq")))
        .withColumn(
            "next_place",
            F.min(snapshot_position).over(earlier(part_window.orderBy(F.desc("seq")))),
        )
    )
    next_snapshot_number = F.expr("min(offset + first_place)").over(
        earlier(book_window.orderBy(F.desc("part")))
    )
    part_offsets = (
        locally_numbered.groupBy("part", *BOOK_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.min(snapshot_position).alias("first_place"),
        )
        .withColumn(
            "offset",
            coalesce_zero(F.sum("messages").over(earlier(book_window.orderBy("part")))),
        )
        .withColumn(
            "horizon",
            F.coalesce(next_snapshot_number, F.sum("messages").over(book_window) + 1),
        )
    )
    return locally_numbered.join(
        broadcast_if_small(part_offsets), ["part", *BOOK_KEY]
    ).selectExpr(
        "*",
        "offset + place AS number",
        "coalesce(offset + next_place, horizon) AS cleared_at",
    )


def _compute_opening_levels(numbered: DataFrame, block_bits: int) -> DataFrame:
    """Return the levels resting at the start of each block, as single-level messages numbered just before the block.

    A block's closing level is carried into every later block, up to and including the next one that updates or clears
    it. Updates are ordered by `number`, as they are within a block, because it has no ties.
    """
    closing_levels = (
        explode_levels(numbered.withColumn("seq", F.col("number")))
        .groupBy(*LEVEL_KEY, "block")
        .agg(
            last_size(),
            F.max("cleared_at").alias("cleared_at"),
            F.max("part").alias("part"),
        )
    )
    side_exprs = (
        f"if(side = '{side}', array(struct(price, size)), array()) AS {side}"
        for side in SIDES
    )
    return (
        with_next_value(closing_levels, LEVEL_KEY, "part", "block", "next_block")
        .withColumn(
            "last_block", F.least("next_block", F.shiftright("cleared_at", block_bits))
        )
        .filter("size > 0 AND block < last_block")
        .withColumn("block", F.expr("explode(sequence(block + 1, last_block))"))
        .selectExpr(
            *_BLOCK_KEY,
            f"shiftleft(block, {block_bits}) - 1 AS number",
            "cleared_at",
            *side_exprs,
        )
    )


def _split_into_dyadic_spans(blocks: DataFrame, block_bits: int) -> DataFrame:
    """Split each update's validity range in its block into the fewest aligned spans of 2 ** `bits` messages.

    Each span holds the level as `bid` or `ask`, and an update's first span also identifies its `message`. A deletion
    or an empty message has neither bid nor ask and is valid for one message, so every message starts a span.
    """
    level_window = Window.partitionBy("block", *LEVEL_KEY).orderBy("number", "pos")
    max_end = F.expr(f"if(size > 0, shiftleft(block + 1, {block_bits}), number + 1)")
    # Among a range's spans of one length, only the first and last can lack a sibling to merge with into a longer span.
    boundary_spans = (
        "array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))"
    )
    max_bits = f"least(length(bin(ended_at - number)) - 1, {block_bits})"
    return (
        explode_levels(blocks)
        .withColumn(
            "ended_at",
            F.least(F.lead("number").over(level_window), "cleared_at", max_end),
        )
        .withColumn("bits", F.expr(f"explode(sequence(0, {max_bits}))"))
        .withColumn("low", F.expr("shiftright(number - 1, bits) + 1"))
        .withColumn("high", F.expr("shiftright(ended_at, bits)"))
        .filter("low < high")
        .withColumn(
            "span",
            F.explode(
                F.expr(
                    f"if(bits = {block_bits}, sequence(low, high - 1), {boundary_spans})"
                )
            ),
        )
        .filter("span IS NOT NULL")
        .selectExpr(
            *(*_BLOCK_KEY, "bits", "shiftleft(span, bits) AS first"),
            "if(side = 'bids' AND size > 0, struct(price, size), NULL) AS bid",
            "if(side = 'asks' AND size > 0, struct(price, size), NULL) AS ask",
            "if(shiftleft(span, bits) = number, struct(seq, ts), NULL) AS message",
        )
    )


def _compute_top_of_book(spans: DataFrame, block_bits: int) -> DataFrame:
    """Return each span's starting `message` and the book's best `bid` and `ask` after that message.

    For each span length, only the most recently started span can cover the message.
    """
    span_bits = range(block_bits + 1)
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("first")

    def forward_fill(expr: str) -> Column:
        return F.last(F.expr(expr), ignorenulls=True).over(block_window)

    def get_covering_levels(side: str) -> Column:
        level_exprs = (
            f"if(first < span_{bits}.first + {2**bits}, span_{bits}.{side}, NULL)"
            for bits in span_bits
        )
        return F.array(*map(F.expr, level_exprs))

    latest_spans = {
        f"span_{bits}": forward_fill(
            f"if(bits = {bits}, struct(first, bid, ask), NULL)"
        )
        for bits in span_bits
    }
    return spans.withColumns(
        {**latest_spans, "message": forward_fill("message")}
    ).select(
        *(*_BLOCK_KEY, "first", "message"),
        F.array_max(get_covering_levels("bid")).alias("bid"),
        F.array_min(get_covering_levels("ask")).alias("ask"),
    )
