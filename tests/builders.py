"""Builders for raw test rows. All accounts, markets and payloads are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import utc
from tidebook.functions.labels import PLACEHOLDER_KEY

START_TIME = utc("2022-09-07 10:00:00")


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def to_iso_string(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def exact(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def flat(
    seconds: float,
    bids: Sequence = (),
    asks: Sequence = (),
    snapshot: bool = False,
    market: str = "A-PERP",
) -> str:
    """Build a level-2 payload in the flat format, with numbers encoded as strings."""
    sides = {
        side: [[str(n) for n in level] for level in levels]
        for side, levels in (("bids", bids), ("asks", asks))
    }
    message_type = "l2snapshot" if snapshot else "l2update"
    return json.dumps(
        {
            "type": message_type,
            "market": market,
            "timestamp": to_iso_string(at(seconds)),
            **sides,
        }
    )


def nested(
    seconds: float,
    bids: Sequence = (),
    asks: Sequence = (),
    snapshot: bool = False,
    market: str = "A-PERP",
) -> str:
    """Build a level-2 payload in the nested format, with unquoted JSON numbers."""
    body = {"time": at(seconds).timestamp(), "bids": bids, "asks": asks}
    return json.dumps(
        {"type": "partial" if snapshot else "update", "market": market, "data": body}
    )


def order(kind: str = "open", **fields) -> dict:
    """Build an order-level payload, omitting fields that are None."""
    defaults = {
        "orderId": "7",
        "side": "buy",
        "account": "acc",
        "price": "1.5",
        "size": "2",
    }
    message = {
        "type": kind,
        "market": "M/Q",
        "timestamp": to_iso_string(START_TIME),
        **defaults,
        **fields,
    }
    return {name: value for name, value in message.items() if value is not None}


def feed(payloads: Iterable[str | dict], first_seq: int = 1, **columns) -> list[dict]:
    """Build raw feed rows from payloads, with sequence numbers in the given order."""
    defaults = {
        "venue": "home_perps",
        "channel": "level2",
        "topic": "topic",
        "received_at": START_TIME,
    }
    return [
        {
            **defaults,
            **columns,
            "seq": seq,
            "payload": payload if isinstance(payload, str) else json.dumps(payload),
        }
        for seq, payload in enumerate(payloads, first_seq)
    ]


def market(
    asset: str,
    index: int,
    price,
    decimals: int = 6,
    lot_size: int | None = None,
    **columns,
) -> dict:
    """Build a market row with maintenance weights 0.9 and 1.1. `lot_size` adds a perpetual at address `at-<asset>`."""
    perp_fields = {
        "perp_name": f"{asset}-PERP",
        "address": f"at-{asset}",
        "funding_divisor": 100,
        "oi_divisor": 100,
    }
    weights = (
        ("1", "1", "1", "1")
        if columns.get("is_quote")
        else ("0.8", "1.2", "0.9", "1.1")
    )
    weight_columns = (
        "init_asset_weight",
        "init_liab_weight",
        "maint_asset_weight",
        "maint_liab_weight",
    )
    return {
        "asset": asset,
        "market_index": index,
        "decimals": decimals,
        "is_quote": False,
        "price": exact(price),
        "address": PLACEHOLDER_KEY,
        "base_lot_size": lot_size,
        "spot_markets": [],
        **dict(zip(weight_columns, map(Decimal, weights))),
        **(perp_fields if lot_size else {}),
        **columns,
    }


# Two perpetuals with lot sizes of 1 and 0.01 tokens, a spot-only asset, and the quote asset.
A, B, C, RETIRED, QUOTE = 0, 1, 2, 3, 15
MARKETS = [
    market("A", A, 20, lot_size=1_000_000),
    market(
        "B",
        B,
        "0.1",
        decimals=9,
        lot_size=10_000_000,
        funding_divisor=None,
        oi_divisor=None,
    ),
    market("C", C, "0.00000003", decimals=0),
    market("Q", QUOTE, 1, is_quote=True),
]


def account(
    name: str,
    deposits: Mapping | None = None,
    borrows: Mapping | None = None,
    lots: Mapping | None = None,
    perp_quote: Mapping | None = None,
    orders: Mapping | None = None,
    **columns,
) -> dict:
    """Build an account row from mappings keyed by array index. `orders` holds five native amounts in schema order."""

    def to_dense_amounts(values: Mapping | None) -> list[Decimal]:
        return [exact((values or {}).get(slot, 0)) for slot in range(16)]

    order_fields = (
        "base_free",
        "base_total",
        "quote_free",
        "quote_total",
        "referrer_rebates",
    )
    orders_by_slot = {
        slot: dict(zip(order_fields, map(Decimal, amounts)))
        for slot, amounts in (orders or {}).items()
    }
    return {
        "account": name,
        "owner": f"wallet-{name}",
        "delegate": PLACEHOLDER_KEY,
        "deposits": to_dense_amounts(deposits),
        "borrows": to_dense_amounts(borrows),
        "perp_lots": [int(count) for count in to_dense_amounts(lots)],
        "perp_quote": to_dense_amounts(perp_quote),
        "open_orders": [orders_by_slot.get(slot) for slot in range(16)],
        **columns,
    }


def fill(
    number: int,
    ts: str,
    price=10,
    quantity=1,
    maker: str | None = "m",
    taker: str | None = "t",
    **columns,
) -> dict:
    fields = {
        "price": exact(price),
        "quantity": exact(quantity),
        "maker": maker,
        "taker": taker,
    }
    return {"id": number, "address": "at-A", "ts": utc(ts), **fields, **columns}


def make_liquidation(
    number: int, ts: str, price=10, quantity=1, liquidator: str | None = "l", **columns
) -> dict:
    fields = {
        "price": exact(price),
        "quantity": exact(quantity),
        "liquidator": liquidator,
        "liquidatee": "x",
    }
    return {"id": number, "address": "at-A", "ts": utc(ts), **fields, **columns}


def make_market_stats(
    ts: str, long_funding, short_funding, price=25, lots=600, **columns
) -> dict:
    stat_columns = ("long_funding", "short_funding", "oracle_price", "open_interest")
    stats = dict(
        zip(stat_columns, map(exact, (long_funding, short_funding, price, lots)))
    )
    return {"market": "A-PERP", "group_id": "main.1", "ts": utc(ts), **stats, **columns}


def make_transfer(name: str, ts: str, side: str = "Deposit", **columns) -> dict:
    return {
        "account": name,
        "owner": f"wallet-{name}",
        "group_id": "main.1",
        "side": side,
        "ts": utc(ts),
        **columns,
    }


def make_referral(
    referrer: str, referee: str, ts: str = "2022-08-01", kind: str = "link", fee=None
) -> dict:
    return {
        "referrer": referrer,
        "referee": referee,
        "kind": kind,
        "fee": exact(fee),
        "ts": utc(ts),
    }


def make_quote(seconds: float, size: int, price, **columns) -> dict:
    """Build a swap router response row for asset A."""
    url = f"https://quotes.example/price?id=A&vsAmount={size}"
    response = json.dumps({"data": {"price": price}})
    return {
        "url": url,
        "status": 200,
        "response": response,
        "polled_at": at(seconds),
        **columns,
    }


def make_delta(
    number: int, seconds: float, owner: str | None, price, amount=1, **columns
) -> dict:
    fields = {
        "symbol": "A-PERP",
        "is_snapshot": False,
        "side": "bids",
        "order_id": "1",
        "account": owner,
    }
    return {
        "delta_id": number,
        "ts": at(seconds),
        **fields,
        "price": exact(price),
        "amount": exact(amount),
        **columns,
    }
