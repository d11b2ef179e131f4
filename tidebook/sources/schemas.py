"""Explicit schemas for the raw tables. Columns are resolved by name, and types are never inferred."""

from tidebook.functions.decimals import AMOUNT, NATIVE_AMOUNT, PRICE, SIZE, WEIGHT

MARKETS = f"""
    asset string not null, market_index bigint not null, decimals int not null, is_quote boolean not null,
    price {PRICE} not null,
    init_asset_weight {WEIGHT} not null, init_liab_weight {WEIGHT} not null,
    maint_asset_weight {WEIGHT} not null, maint_liab_weight {WEIGHT} not null,
    perp_name string, address string not null, bids_key string, asks_key string, events_key string,
    base_lot_size bigint, quote_lot_size bigint, funding_divisor bigint, oi_divisor bigint,
    spot_markets array<struct<spot_name string, address string, program_id string, deprecated boolean>> not null
"""

FEED_MESSAGES = """
    seq bigint not null, venue string not null, channel string not null, topic string not null,
    payload string not null, received_at timestamp not null
"""

ORDER_DELTAS = f"""
    delta_id bigint not null, symbol string not null, is_snapshot boolean not null, side string not null,
    order_id string not null, account string, price {PRICE} not null, amount {SIZE}, slot bigint,
    ts timestamp not null
"""

QUOTE_LOG = "url string not null, status int not null, response string not null, polled_at timestamp not null"

# Trade columns of a fill, excluding its market, id and timestamp.
TRADE_FIELDS = f"""
    price {PRICE}, quantity {SIZE},
    maker string, maker_order_id string, maker_client_order_id string,
    taker string, taker_order_id string, taker_client_order_id string,
    maker_fee {AMOUNT}, taker_fee {AMOUNT}, taker_side string
"""

PERP_FILLS = f"id bigint not null, address string not null, {TRADE_FIELDS}, ts timestamp not null"

# Columns of a liquidation event, excluding its market, id and timestamp.
LIQUIDATION_FIELDS = f"price {PRICE}, quantity {SIZE}, liquidatee string, liquidator string, liquidation_fee {AMOUNT}"

LIQUIDATION_EVENTS = f"id bigint not null, address string not null, {LIQUIDATION_FIELDS}, ts timestamp not null"

PERP_STATS = f"""
    market string not null, group_id string not null, long_funding {AMOUNT}, short_funding {AMOUNT},
    oracle_price {PRICE}, open_interest {AMOUNT}, ts timestamp not null
"""

LENDING_STATS = f"""
    asset string not null, group_id string not null, deposit_rate {AMOUNT}, borrow_rate {AMOUNT},
    total_deposits {AMOUNT}, total_borrows {AMOUNT}, ts timestamp not null
"""

MARGIN_ACCOUNTS = f"""
    account string not null, owner string not null, delegate string not null, referrer string,
    referrer_ids string, advanced_orders string, account_name string,
    deposits array<{AMOUNT}> not null, borrows array<{AMOUNT}> not null,
    perp_lots array<bigint> not null, perp_quote array<{AMOUNT}> not null,
    open_orders array<struct<
        base_free {NATIVE_AMOUNT}, base_total {NATIVE_AMOUNT}, quote_free {NATIVE_AMOUNT}, quote_total {NATIVE_AMOUNT}, referrer_rebates {NATIVE_AMOUNT}
    >> not null
"""

ACCOUNT_PERFORMANCE = f"""
    account string not null, date_hour timestamp not null, spot_value {AMOUNT}, perp_value {AMOUNT},
    open_orders_value {AMOUNT}, transfer_balance {AMOUNT}
"""

TRANSFERS = """
    account string not null, owner string, group_id string not null, side string not null, ts timestamp not null
"""

REFERRAL_EVENTS = f"""
    referrer string not null, referee string not null, kind string not null, fee {AMOUNT}, ts timestamp not null
"""

RAW_SCHEMAS = {
    "markets": MARKETS,
    "feed_messages": FEED_MESSAGES,
    "order_deltas": ORDER_DELTAS,
    "quote_log": QUOTE_LOG,
    "perp_fills": PERP_FILLS,
    "liquidation_events": LIQUIDATION_EVENTS,
    "perp_stats": PERP_STATS,
    "lending_stats": LENDING_STATS,
    "margin_accounts": MARGIN_ACCOUNTS,
    "account_performance": ACCOUNT_PERFORMANCE,
    "transfers": TRANSFERS,
    "referral_events": REFERRAL_EVENTS,
}
