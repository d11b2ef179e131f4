"""Decode raw socket messages, including the flat and nested formats of level-2 book messages."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import PRICE, SIZE
from tidebook.functions.documents import (
    as_decimal,
    as_timestamp,
    as_json_string,
    bind,
    parse_json_object,
    quote_numbers,
)
from tidebook.functions.labels import optional_isin
from tidebook.plans.scans import with_columns_once, expand_struct_once

# Message types of the flat format and of the nested format, whose body is under `data`.
FLAT_TYPES = ("l2update", "l2snapshot")
NESTED_TYPES = ("update", "partial")
SNAPSHOT_TYPES = ("l2snapshot", "partial")

BIDS = "bids"
ASKS = "asks"
SIDES = (BIDS, ASKS)

_LEVEL_LIST_FIELDS = "bids array<array<string>>, asks array<array<string>>"
_BOOK_MESSAGE_SCHEMA = f"struct<type string, market variant, timestamp string, {_LEVEL_LIST_FIELDS}, data struct<time string, {_LEVEL_LIST_FIELDS}>>"

_IS_VALID_SQL = """
    symbol IS NOT NULL AND ts IS NOT NULL
    AND forall(bids, level -> level.price IS NOT NULL AND level.size IS NOT NULL)
    AND forall(asks, level -> level.price IS NOT NULL AND level.size IS NOT NULL)
"""


def parse_price(text: Column) -> Column:
    """Parse a price, returning null unless it is positive and fits the `PRICE` type exactly."""
    return bind(as_decimal(text, PRICE), lambda price: F.when(price > 0, price))


def parse_size(text: Column) -> Column:
    """Parse a size, returning null unless it is non-negative and fits the `SIZE` type exactly."""
    return bind(as_decimal(text, SIZE), lambda size: F.when(size >= 0, size))


def decode_messages(raw: DataFrame, fields: str | None = None) -> DataFrame:
    """Add each payload's `type` and `market`, and any extra `fields` as `document`. All are null for malformed JSON."""

    def extract_header(document: Column) -> Column:
        header_columns = (
            as_json_string(document[name]).alias(name) for name in ("type", "market")
        )
        return F.struct(document.alias("document"), *header_columns)

    if fields is None:
        parsed = parse_json_object("payload", "struct<type variant, market variant>")
    else:
        parsed = parse_json_object(
            quote_numbers("payload"), f"struct<type variant, market variant, {fields}>"
        )
    return expand_struct_once(raw.drop("type", "market"), bind(parsed, extract_header))


def payload_may_contain(substrings: Sequence[str] | None) -> Column:
    """Return a pre-filter for payloads that may contain any substring, even escaped, so the rest can skip parsing."""
    return (
        F.lit(True)
        if substrings is None
        else reduce(
            or_,
            (F.col("payload").contains(substring) for substring in (*substrings, "\\")),
        )
    )


def decode_messages_of_type(
    raw: DataFrame, types: Sequence[str], fields: str
) -> DataFrame:
    """Decode only the messages of the given types."""
    return decode_messages(raw.filter(payload_may_contain(types)), fields).filter(
        F.col("type").isin(*types)
    )


def book_messages(raw: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Normalize level-2 messages from any venue and either format to one schema, optionally filtered by `symbols`.

    Columns: seq, venue, symbol, is_snapshot, bids, asks, ts (event time), received_at. A message with a missing or
    invalid market, timestamp, level list or number is dropped entirely. Other fields are ignored. Supports streaming.
    """
    candidates = raw.filter(
        payload_may_contain(NESTED_TYPES + FLAT_TYPES) & payload_may_contain(symbols)
    )
    decoded = with_columns_once(candidates, message=_parse_book_message())
    side_exprs = ("message.sides[0] AS bids", "message.sides[1] AS asks")
    messages = decoded.selectExpr(
        "seq",
        "venue",
        "message.symbol",
        "message.is_snapshot",
        *side_exprs,
        "message.ts",
        "received_at",
    )
    return messages.filter(F.expr(_IS_VALID_SQL) & optional_isin("symbol", symbols))


@cache
def _parse_book_message() -> Column:
    """Parse `payload` into a typed message. The expression is cached because building it takes many JVM calls."""
    return bind(
        parse_json_object(quote_numbers("payload"), _BOOK_MESSAGE_SCHEMA),
        _to_typed_message,
    )


def _to_typed_message(record: Column) -> Column:
    def select_by_format(flat: Column, nested: Column) -> Column:
        return F.when(record["type"].isin(*FLAT_TYPES), flat).when(
            record["type"].isin(*NESTED_TYPES), nested
        )

    epoch_seconds = as_decimal(
        record["data"]["time"], "decimal(17,6)", rounded_places=30
    )
    raw_sides = F.array(
        *(select_by_format(record[side], record["data"][side]) for side in SIDES)
    )
    return F.struct(
        as_json_string(record["market"]).alias("symbol"),
        record["type"].isin(*SNAPSHOT_TYPES).alias("is_snapshot"),
        F.transform(raw_sides, lambda pairs: F.transform(pairs, _parse_level)).alias(
            "sides"
        ),
        select_by_format(
            as_timestamp(record["timestamp"]), F.timestamp_seconds(epoch_seconds)
        ).alias("ts"),
    )


def _parse_level(pair: Column) -> Column:
    level = F.struct(
        parse_price(F.get(pair, 0)).alias("price"),
        parse_size(F.get(pair, 1)).alias("size"),
    )
    return F.when(F.size(pair) == 2, level)


def explode_levels(messages: DataFrame) -> DataFrame:
    """Explode the `bids` and `asks` arrays into one row per entry, with pos, side, price and size.

    `pos` indexes the bids followed by the asks. A message without entries yields one row with a null
    side, because an empty snapshot still clears its book.
    """
    passthrough_columns = [column for column in messages.columns if column not in SIDES]
    concatenated = messages.selectExpr(
        *passthrough_columns, "size(bids) AS bid_count", "concat(bids, asks) AS levels"
    )
    return concatenated.selectExpr(
        *passthrough_columns, "bid_count", "posexplode_outer(levels) AS (pos, level)"
    ).selectExpr(
        *passthrough_columns,
        "coalesce(pos, 0) AS pos",
        "CASE WHEN pos < bid_count THEN 'bids' WHEN pos >= bid_count THEN 'asks' END AS side",
        "level.price",
        "level.size",
    )
