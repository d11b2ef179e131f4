"""Account holdings and liquidation risk under weighted cross margin.

An account's exposure to an asset is its net quantity times the price. Margin weights discount positive
exposures and inflate negative ones, and the account can be liquidated once the maintenance-weighted sum,
its *health*, is negative. These are the usual definitions of weighted margin; an exchange's own risk engine
may differ, for example in how it values open orders.

Exposures are exact unscaled integers, so offsetting exposures sum to exactly zero. An account's arrays hold at most
16 assets, so market data is attached to every account as a single array. All sums are then computed within the
account's row, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.decimals import (
    AMOUNT,
    AMOUNT_SCALE,
    PRICE_SCALE,
    WEIGHT_SCALE,
    to_unscaled,
    total,
)
from tidebook.operators.catalog import quote_decimals

RISK_COLUMNS = (
    "equity",
    "assets",
    "liabilities",
    "leverage",
    "init_health_ratio",
    "maint_health_ratio",
    "move_to_liquidation_pct",
)

# Label for the stress test scenario that shocks all base assets together.
WHOLE_MARKET = "*"

_WEIGHT_COLUMNS = (
    "init_asset_weight",
    "init_liab_weight",
    "maint_asset_weight",
    "maint_liab_weight",
)

# Unscaled exposure units per unit of quote currency, as a SQL double literal.
_VALUE_SCALE_FACTOR = f"1e{AMOUNT_SCALE + PRICE_SCALE}"


def compute_open_order_funds(accounts: DataFrame, markets: DataFrame) -> DataFrame:
    """Return locked and unsettled funds for each account and each spot market it has used."""
    slots = (
        _with_slots(accounts, markets)
        .select("account", F.inline("slots"))
        .filter("has_orders AND NOT m.is_quote")
    )
    return slots.select(
        "account",
        "m.asset",
        "base_locked",
        "base_unsettled",
        "quote_locked",
        "quote_unsettled",
    )


def build_portfolios(accounts: DataFrame, markets: DataFrame) -> DataFrame:
    """Build each account's `holdings` array: one entry per asset it has used, and always one for the quote asset.

    Each holding contains the asset's market `m` and the following fields, in token units:

    - `deposits` and `borrows`;
    - `position_size`, the signed perpetual position;
    - `unsettled`, the funds awaiting settlement from spot markets;
    - `net`, the token balance. It includes funds locked in orders, and unsettled funds only for the quote asset;
    - `quantity`, the net amount exposed to the asset's price.
    """
    # Quote balances are spread across the base asset markets, but they belong to the quote asset's holding.
    quote_totals = {
        name: _array_sum("slots", f"if(s.m.is_quote, 0, s.{name})", AMOUNT)
        for name in ("quote_locked", "quote_unsettled", "perp_quote")
    }
    net_sql = "s.deposits - s.borrows + if(s.m.is_quote, quote_locked + quote_unsettled, s.base_locked)"
    holding_sql = f"""struct(
        s.m AS m, s.deposits AS deposits, s.borrows AS borrows, s.position_size AS position_size,
        if(s.m.is_quote, quote_unsettled, s.base_unsettled) AS unsettled,
        cast({net_sql} AS {AMOUNT}) AS net,
        cast({net_sql} + if(s.m.is_quote, perp_quote, s.base_unsettled + s.position_size) AS {AMOUNT}) AS quantity
    )"""
    slots = _with_slots(accounts, markets).withColumns(quote_totals)
    return slots.selectExpr(
        "account", f"transform(slots, s -> {holding_sql}) AS holdings"
    )


def with_risk_metrics(portfolios: DataFrame) -> DataFrame:
    """Add each account's `RISK_COLUMNS` and `liquidatable` flag, and each holding's exact exposures as `values`.

    `move_to_liquidation_pct` is the uniform price change across all base assets that brings health to zero. The exact
    sums `held`, `owed`, `health` and `base_health` are also retained.
    """
    exposure_sql = (
        f"cast(s.quantity * {10**AMOUNT_SCALE} AS decimal(38, 0)) * s.m.price_units"
    )
    weighted_exprs = (
        f"{exposure_sql} * if(s.quantity > 0, s.m.{margin}_asset_weight, s.m.{margin}_liab_weight) AS {margin}"
        for margin in ("init", "maint")
    )
    values = F.expr(
        f"transform(holdings, s -> struct(s.m.is_quote, {exposure_sql} AS exposure, {', '.join(weighted_exprs)}))"
    )
    sums = {
        "held": _array_sum("values", "greatest(s.exposure, 0)"),
        "owed": _array_sum("values", "greatest(-s.exposure, 0)"),
        "init_health": _array_sum("values", "s.init"),
        "init_owed": _array_sum("values", "greatest(-s.init, 0)"),
        "health": _array_sum("values", "s.maint"),
        "maint_owed": _array_sum("values", "greatest(-s.maint, 0)"),
        "base_health": _array_sum("values", "if(s.is_quote, 0, s.maint)"),
    }
    account_totals = portfolios.withColumn("values", values).withColumns(sums)
    return account_totals.selectExpr(
        "*",
        f"(held - owed) / {_VALUE_SCALE_FACTOR} AS equity",
        f"held / {_VALUE_SCALE_FACTOR} AS assets",
        f"owed / {_VALUE_SCALE_FACTOR} AS liabilities",
        "if(held > owed, try_divide(owed, double(held - owed)), NULL) AS leverage",
        "100 * try_divide(init_health, double(init_owed)) AS init_health_ratio",
        "100 * try_divide(health, double(maint_owed)) AS maint_health_ratio",
        "100 * try_divide(-health, double(base_health)) AS move_to_liquidation_pct",
        "health < 0 AS liquidatable",
    )


def holdings(portfolios: DataFrame) -> DataFrame:
    """Explode portfolios to one row per holding, with market columns and account risk metrics.

    The `with_risk_metrics` columns are computed only if selected. `liquidation_price` is the asset price at which
    health is zero with all other prices fixed, and `maint` is the holding's contribution to that health.
    """
    account_risk = with_risk_metrics(portfolios).withColumnsRenamed(
        {"holdings": "holding", "values": "value"}
    )
    exploded = account_risk.select(
        "account", "health", *RISK_COLUMNS, F.inline(F.arrays_zip("holding", "value"))
    )
    return exploded.selectExpr(
        "*", "holding.*", "holding.m.*", "value.maint"
    ).selectExpr(
        *(
            "account",
            "asset",
            "perp_name",
            "is_quote",
            "price",
            *RISK_COLUMNS,
            "health",
            "maint",
        ),
        *("deposits", "borrows", "position_size", "unsettled", "net", "quantity"),
        "nullif(greatest(price * try_divide(maint - health, double(maint)), 0), 0) AS liquidation_price",
    )


def liquidation_distance(account_holdings: DataFrame) -> DataFrame:
    """Return the liquidation price and market-wide move to liquidation for each nonzero base asset exposure."""
    exposed = account_holdings.filter("NOT is_quote AND quantity != 0")
    return exposed.select(
        "account", "asset", "quantity", "liquidation_price", "move_to_liquidation_pct"
    )


def run_stress_test(
    portfolios: DataFrame, markets: DataFrame, shocks: Sequence[int]
) -> DataFrame:
    """Compute liquidations and bad debt per base asset (or `WHOLE_MARKET`) and percentage price shock.

    A shock affects only the accounts that hold the asset. Each account is therefore evaluated at current prices as a
    baseline and under shocks to its own holdings, and each scenario adds those differences to the baseline totals.
    """
    if min(shocks, default=0) < -100:
        raise ValueError("A price cannot fall by more than 100 percent")

    def build_risk_factor(
        name: Column, exposure: Column, debt: Column, maint: Column
    ) -> Column:
        return F.struct(
            name.alias("shocked"),
            exposure.alias("exposure"),
            debt.alias("debt"),
            maint.alias("maint"),
        )

    def evaluate_shock(shock: str) -> dict[str, Column]:
        health = F.expr(f"100 * health + {shock} * maint")
        equity = F.expr(f"100 * (held - owed) + {shock} * exposure")
        return {
            "liquidatable": (health < 0).cast("long"),
            "newly_liquidatable": ((health < 0) & (F.col("health") >= 0)).cast("long"),
            "liabilities_at_risk": F.when(
                health < 0, F.expr(f"100 * owed + {shock} * debt")
            ).otherwise(0),
            "insolvent": (equity < 0).cast("long"),
            "bad_debt": F.greatest(-equity, F.lit(0)),
        }

    zero = F.lit(0).cast("decimal(38, 0)")
    asset_factors = F.zip_with(
        "holdings",
        "values",
        lambda h, v: build_risk_factor(
            h.m.asset, v.exposure, F.greatest(-v.exposure, zero), v.maint
        ),
    )
    base_sums = (
        _array_sum("values", f"if(s.is_quote, 0, {term})")
        for term in ("s.exposure", "greatest(-s.exposure, 0)")
    )
    market_and_baseline = F.array(
        build_risk_factor(F.lit(WHOLE_MARKET), *base_sums, F.col("base_health")),
        build_risk_factor(F.lit(None), zero, zero, zero),
    )
    shock_pct = F.explode(F.lit(sorted(set(shocks))).cast("array<int>"))
    account_factors = with_risk_metrics(portfolios).select(
        "held", "owed", "health", F.inline(F.concat(asset_factors, market_and_baseline))
    )

    is_baseline = F.col("shocked").isNull()
    baseline = evaluate_shock("0")
    changes = [
        (shocked - F.when(is_baseline, 0).otherwise(baseline[name])).alias(name)
        for name, shocked in evaluate_shock("shock_pct").items()
    ]
    scenarios = markets.select(
        F.when(F.col("is_quote"), WHOLE_MARKET)
        .otherwise(F.col("asset"))
        .alias("shocked")
    )
    scenario_sums = (
        account_factors.withColumn("shock_pct", shock_pct)
        .select("shocked", "shock_pct", *changes)
        .unionByName(
            scenarios.select(
                "*", shock_pct.alias("shock_pct"), F.lit(True).alias("is_scenario")
            ),
            True,
        )
        .groupBy("shocked", "shock_pct")
        .agg(
            F.max("is_scenario").alias("is_scenario"),
            *(total(name).alias(name) for name in baseline),
        )
    )
    shock_window = Window.partitionBy("shock_pct")
    totals = {
        name: F.col(name)
        + F.sum(F.col(name) * is_baseline.cast("int")).over(shock_window)
        for name in baseline
    }
    quote_amounts = {
        name: F.expr(f"{name} / {_VALUE_SCALE_FACTOR} / 100")
        for name in ("liabilities_at_risk", "bad_debt")
    }
    return (
        scenario_sums.withColumns(totals)
        .filter("is_scenario")
        .drop("is_scenario")
        .withColumns(quote_amounts)
    )


def _array_sum(
    array_column: str, element_sql: str, data_type: str = "decimal(38, 0)"
) -> Column:
    """Sum a SQL expression over each element `s` of an array column, skipping nulls."""
    merge_sql = f"(sum, s) -> cast(sum + coalesce({element_sql}, 0) AS {data_type})"
    return F.expr(f"aggregate(`{array_column}`, cast(0 AS {data_type}), {merge_sql})")


def _native_unit(decimals: Column) -> Column:
    """Return 10^-decimals as an exact decimal."""
    return F.concat(F.lit("1e-"), decimals.cast("string")).cast(
        f"decimal(10,{AMOUNT_SCALE})"
    )


def _with_slots(accounts: DataFrame, markets: DataFrame) -> DataFrame:
    """Build `slots`: the in-use entries of each account's arrays, in token units, each with its market `m`."""
    market = F.struct(
        *("asset", "perp_name", "is_quote", "price"),
        F.col("market_index").cast("int").alias("index"),
        to_unscaled(F.col("price"), PRICE_SCALE).alias("price_units"),
        *(
            to_unscaled(F.col(weight), WEIGHT_SCALE).alias(weight)
            for weight in _WEIGHT_COLUMNS
        ),
        _native_unit(F.col("decimals")).alias("unit"),
        _native_unit(quote_decimals(markets)).alias("quote_unit"),
        F.expr("if(perp_name IS NULL, 0, coalesce(base_lot_size, 0)) AS lot_size"),
    )
    markets_array = markets.select(market.alias("m")).agg(F.collect_list("m")).scalar()

    array_columns = ("deposits", "borrows", "perp_lots", "perp_quote", "open_orders")
    deposits, borrows, lots, perp_quote, orders = (
        f"get({name}, m.index)" for name in array_columns
    )
    native_fields = (
        "base_free",
        "base_total",
        "quote_free",
        "quote_total",
        "referrer_rebates",
    )
    base_free, base_total, quote_free, quote_total, rebates = (
        f"coalesce({orders}.{name}, 0)" for name in native_fields
    )
    has_balance = " OR ".join(
        f"{amount} != 0" for amount in (deposits, borrows, lots, perp_quote)
    )
    slot_sql = f"""struct(
        m AS m, {deposits} AS deposits, {borrows} AS borrows, {perp_quote} AS perp_quote,
        {orders} IS NOT NULL AS has_orders,
        cast(cast(cast({lots} AS decimal(19)) * m.lot_size AS decimal(27)) * m.unit AS {AMOUNT}) AS position_size,
        cast(({base_total} - {base_free}) * m.unit AS {AMOUNT}) AS base_locked,
        cast({base_free} * m.unit AS {AMOUNT}) AS base_unsettled,
        cast(({quote_total} - {quote_free}) * m.quote_unit AS {AMOUNT}) AS quote_locked,
        cast(({quote_free} + {rebates}) * m.quote_unit AS {AMOUNT}) AS quote_unsettled
    )"""
    active_markets = (
        f"filter(markets, m -> m.is_quote OR {has_balance} OR {orders} IS NOT NULL)"
    )
    return accounts.withColumn("markets", markets_array).selectExpr(
        "account", f"transform({active_markets}, m -> {slot_sql}) AS slots"
    )
