"""Archiving rules for order-level and trade messages, and the typed logs built from the archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import PRICE, SIZE
from tidebook.functions.documents import (
    as_decimal,
    as_id,
    as_timestamp,
    as_json_string,
    parse_json_object,
)
from tidebook.operators.feeds import (
    ASKS,
    BIDS,
    SIDES,
    parse_price,
    parse_size,
    decode_messages,
    decode_messages_of_type,
)
from tidebook.plans.scans import with_columns_once

ORDER_CHANNEL = "level3"
TRADE_CHANNEL = "trades"

# The message types that are archived, by channel.
ARCHIVED_TYPES = {
    ORDER_CHANNEL: ("l3snapshot", "open", "fill", "change", "done"),
    TRADE_CHANNEL: ("recent_trades", "trade"),
}

# Order-level message types that modify a resting order. Fills are excluded because a change or done follows each one.
DELTA_TYPES = ("l3snapshot", "open", "change", "done")

TRADE_KEY = ("venue", "market", "trade_id")

# Order and trade schemas. Array elements are parsed individually so that a malformed one does not affect the rest.
_ORDER_FIELDS = (
    "orderId variant, account variant, side string, price string, size string"
)
_TRADE_FIELDS = "id variant, timestamp string, side string, price string, size string"


def with_archive_status(raw: DataFrame, channel: str) -> DataFrame:
    """Return a channel's messages with their type, market and `status` ('archived' or 'skipped'). Supports streaming.

    A message is archived if it has a market and an archived type. No other fields are validated, so the
    archive can be reprocessed when the decoder improves.
    """
    messages = decode_messages(raw.filter(F.col("channel") == channel)).drop("document")
    should_archive = (
        F.col("type").isin(*ARCHIVED_TYPES[channel]) & F.col("market").isNotNull()
    )
    return messages.withColumn(
        "status", F.when(should_archive, "archived").otherwise("skipped")
    )


def order_messages(raw: DataFrame, types: Sequence[str] = DELTA_TYPES) -> DataFrame:
    """Decode order-channel messages of the given types, each with an `orders` array and a payload `digest`.

    Messages that cannot be fully parsed are flagged in `problem`, and only they retain their `payload`. Payloads
    without a type are flagged too, because they may have been deltas.
    """
    is_snapshot = F.col("type") == "l3snapshot"
    is_done = F.col("type") == "done"
    snapshot_orders = _parse_json_elements(
        F.concat(*(F.col("document")[side] for side in SIDES)), _ORDER_FIELDS
    )
    fields = (
        f"timestamp string, bids array<string>, asks array<string>, {_ORDER_FIELDS}"
    )
    decoded = decode_messages(raw.filter(F.col("channel") == ORDER_CHANNEL), fields)
    raw_orders = F.when(is_snapshot, snapshot_orders).otherwise(
        F.array(_project_document_fields(_ORDER_FIELDS))
    )
    messages = with_columns_once(
        decoded.filter(F.col("type").isNull() | F.col("type").isin(*types)),
        ts=as_timestamp(F.col("document.timestamp")),
        orders=F.transform(
            raw_orders, lambda order: _build_order_struct(order, is_done)
        ),
    )

    def is_incomplete(order: Column) -> Column:
        return (
            order["side"].isNull()
            | order["order_id"].isNull()
            | order["price"].isNull()
            | order["amount"].isNull()
        )

    error_reason = (
        F.when(F.col("type").isNull(), "no type")
        .when(F.col("market").isNull(), "no market")
        .when(F.col("ts").isNull(), "unreadable timestamp")
        .when(F.col("orders").isNull(), "missing list")
        .when(F.exists("orders", is_incomplete), "unreadable order")
    )
    return messages.withColumn("problem", error_reason).select(
        "seq",
        "venue",
        F.col("market").alias("symbol"),
        "type",
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        is_snapshot.alias("is_snapshot"),
        "orders",
        "ts",
        "received_at",
        "problem",
        F.when(F.col("problem").isNotNull(), F.col("payload")).alias("payload"),
    )


def _parse_json_elements(json_strings: Column, fields: str) -> Column:
    return F.transform(
        json_strings, lambda element: parse_json_object(element, f"struct<{fields}>")
    )


def _project_document_fields(fields: str) -> Column:
    return F.struct(*(f"document.{field.split()[0]}" for field in fields.split(",")))


def _build_order_struct(order: Column, is_done: Column) -> Column:
    return F.struct(
        F.when(order["side"] == "buy", BIDS)
        .when(order["side"] == "sell", ASKS)
        .alias("side"),
        as_id(order["orderId"]).alias("order_id"),
        as_id(order["account"]).alias("account"),
        F.when(is_done, F.lit(0).cast(PRICE))
        .otherwise(parse_price(order["price"]))
        .alias("price"),
        F.when(is_done, F.lit(0).cast(SIZE))
        .otherwise(parse_size(order["size"]))
        .alias("amount"),
    )


def order_deltas(messages: DataFrame) -> DataFrame:
    """Explode valid `order_messages` into one row per order. An empty snapshot yields one row with null order fields."""
    return (
        messages.filter(F.col("problem").isNull())
        .select(
            "seq",
            "venue",
            "symbol",
            "is_snapshot",
            "ts",
            F.posexplode_outer("orders").alias("pos", "order"),
        )
        .select(
            "seq",
            F.coalesce("pos", F.lit(0)).alias("pos"),
            "venue",
            "symbol",
            "is_snapshot",
            "order.*",
            "ts",
        )
    )


def find_malformed_order_messages(messages: DataFrame) -> DataFrame:
    """Return the `order_messages` that failed validation and produced no deltas, with their problem and payload."""
    return messages.filter(F.col("problem").isNotNull()).select(
        "seq", "venue", "problem", "payload", "received_at"
    )


def _extract_valid_trades(df: DataFrame, trade: Column) -> DataFrame:
    """Extract typed columns from the `trade` struct, keeping rows with a valid market, id, timestamp, side and price."""
    trades = with_columns_once(
        df.drop("market"),
        market=as_json_string(trade["market"]),
        trade_id=as_id(trade["id"]),
        ts=as_timestamp(trade["timestamp"]),
        side=trade["side"],
        price=as_decimal(trade["price"], PRICE),
        size=as_decimal(trade["size"], SIZE),
    )
    return trades.dropna(subset=["market", "trade_id", "ts", "price"]).filter(
        F.col("side").isin("buy", "sell")
    )


def extract_live_trades(raw: DataFrame) -> DataFrame:
    """Return the key, ts, side and price of each trade sent as a live message, keeping the first to arrive."""
    trades = _extract_valid_trades(
        decode_messages_of_type(raw, ["trade"], _TRADE_FIELDS), F.col("document")
    )
    first_record = F.min_by(F.struct("ts", "side", "price"), "seq")
    return (
        trades.groupBy(*TRADE_KEY)
        .agg(first_record.alias("first"))
        .select(*TRADE_KEY, "first.*")
    )


def build_trade_tape(raw: DataFrame) -> DataFrame:
    """Combine and deduplicate trades from live messages and from the backfill lists sent after a reconnect.

    Values come from the first valid occurrence. `recovered` marks trades that never arrived live.
    """
    is_live = F.col("type") == "trade"
    fields = f"market variant, {_TRADE_FIELDS}"
    types = ARCHIVED_TYPES[TRADE_CHANNEL]
    backfill_trades = _parse_json_elements(F.col("document.trades"), fields)
    trade_array = F.when(is_live, F.array(_project_document_fields(fields))).otherwise(
        backfill_trades
    )
    messages = decode_messages_of_type(
        raw.filter(F.col("channel") == TRADE_CHANNEL),
        types,
        f"{_TRADE_FIELDS}, trades array<string>",
    )
    exploded = messages.select(
        "seq",
        "venue",
        is_live.alias("is_live"),
        F.posexplode(trade_array).alias("pos", "trade"),
    )
    return (
        _extract_valid_trades(exploded, F.col("trade"))
        .filter(F.col("size").isNotNull())
        .groupBy(*TRADE_KEY)
        .agg(
            F.min_by(
                F.struct("ts", "side", "price", "size"), F.struct("seq", "pos")
            ).alias("first"),
            F.count("*").alias("sightings"),
            (~F.bool_or("is_live")).alias("recovered"),
        )
        .select(*TRADE_KEY, "first.*", "sightings", "recovered")
    )
