"""Position, balance and margin risk jobs, computed from the current state of all accounts.

If `published` is set, a report reads the snapshot published in that directory instead of the raw accounts. If
`table` is set, a snapshot is published under that name in the Spark catalog.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.defaults import AS_OF, MIN_ASSETS, SHOCKS_PCT
from tidebook.functions.decimals import AMOUNT
from tidebook.functions.labels import optional_isin
from tidebook.functions.times import to_utc_datetime
from tidebook.operators import balances, margin, positions
from tidebook.operators.margin import RISK_COLUMNS
from tidebook.plans.staging import new_staging_path, materialize
from tidebook.sources.exports import export_csv, export_layout
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication
from tidebook.sources.raw import read_raw

_RISK_COLUMNS_DDL = ", ".join(f"{column} double" for column in RISK_COLUMNS)

POSITIONS = Layout(
    "positions",
    f"""
    account string, instrument string, position_size {AMOUNT}, notional double, {_RISK_COLUMNS_DDL},
    liquidation_price double, ts timestamp
    """,
    sort_by=("instrument", "account"),
)
BALANCES = Layout(
    "balances",
    f"""
    asset string, account string, deposits {AMOUNT}, borrows {AMOUNT}, unsettled {AMOUNT}, net {AMOUNT},
    value double, {_RISK_COLUMNS_DDL}, ts timestamp
    """,
    sort_by=("asset", "account"),
)
POSITION_EXPORTS = export_layout(
    "position_exports",
    f"instrument string, account string, position_size {AMOUNT}, oi_share double, notional double, {_RISK_COLUMNS_DDL}",
    sort_by=["oi_share", "account"],
    descending=["oi_share"],
)
BALANCE_EXPORTS = export_layout(
    "balance_exports",
    f"asset string, account string, net {AMOUNT}, value double, deposits {AMOUNT}, borrows {AMOUNT}, {_RISK_COLUMNS_DDL}",
    sort_by=["value", "account"],
    descending=["value"],
)


def get_csv_layout(layout: Layout) -> Layout:
    """Return the layout of the CSV copy published alongside a snapshot table."""
    return replace(layout, name=f"{layout.name}_csv", format="csv")


def _load_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return margin.build_portfolios(
        read_raw(spark, data_dir, "margin_accounts"),
        read_raw(spark, data_dir, "markets"),
    )


def _load_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return margin.holdings(_load_portfolios(spark, data_dir))


def _positions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    instruments: Sequence[str] | None,
    published: str | None,
) -> DataFrame:
    if published:
        snapshot = Publication.within(spark, published, POSITIONS).read()
    else:
        snapshot = positions.positions(_load_holdings(spark, data_dir)).withColumn(
            "ts", _timestamp_literal(as_of)
        )
    return snapshot.filter(optional_isin("instrument", instruments))


def _load_balances(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    assets: Sequence[str] | None,
    published: str | None,
) -> DataFrame:
    if published:
        snapshot = Publication.within(spark, published, BALANCES).read()
    else:
        snapshot = balances.balances(_load_holdings(spark, data_dir)).withColumn(
            "ts", _timestamp_literal(as_of)
        )
    return snapshot.filter(optional_isin("asset", assets))


def _select_position_report(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "instrument", "account", "position_size", "notional", *RISK_COLUMNS
    )


def _select_balance_report(snapshot: DataFrame, min_assets: float) -> DataFrame:
    non_dust_df = balances.drop_dust_accounts(snapshot, min_assets)
    return non_dust_df.select(
        "asset", "account", "net", "value", "deposits", "borrows", *RISK_COLUMNS
    )


def _timestamp_literal(as_of: datetime) -> Column:
    return F.lit(to_utc_datetime(as_of))


def _build_export_name(key_column: str, report_type: str, as_of: datetime) -> Column:
    return F.concat(
        key_column, F.lit(f"_{report_type}_{to_utc_datetime(as_of):%Y%m%dT%H%M%SZ}")
    )


def _publish_snapshot(
    df: DataFrame,
    output: str | None,
    layout: Layout,
    as_of: datetime,
    table: str | None,
) -> DataFrame:
    """Overwrite the snapshot table in `output`, then overwrite the CSV copy alongside it."""
    spark = df.sparkSession
    output = output or new_staging_path(spark, layout.name)
    published_df = Publication.within(spark, output, layout, table).replace(
        df.withColumn("ts", _timestamp_literal(as_of))
    )
    Publication.within(spark, output, get_csv_layout(layout)).replace(published_df)
    return published_df


def positions_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    table: str | None = None,
) -> DataFrame:
    """Publish all open positions with account risk metrics, as `<output>/positions` and `positions_csv`."""
    return _publish_snapshot(
        positions.positions(_load_holdings(spark, data_dir)),
        output,
        POSITIONS,
        as_of,
        table,
    )


def balances_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    table: str | None = None,
) -> DataFrame:
    """Publish all token balances with account risk metrics, as `<output>/balances` and `balances_csv`."""
    return _publish_snapshot(
        balances.balances(_load_holdings(spark, data_dir)),
        output,
        BALANCES,
        as_of,
        table,
    )


def open_order_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report locked and unsettled funds per account and spot market."""
    return margin.compute_open_order_funds(
        read_raw(spark, data_dir, "margin_accounts"),
        read_raw(spark, data_dir, "markets"),
    )


def account_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's assets, liabilities, equity and leverage at current prices."""
    risk_df = margin.with_risk_metrics(_load_portfolios(spark, data_dir))
    return risk_df.select("account", "assets", "liabilities", "equity", "leverage")


def account_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's initial and maintenance health ratios, and flag liquidatable accounts."""
    risk_df = margin.with_risk_metrics(_load_portfolios(spark, data_dir))
    return risk_df.select(
        "account", "init_health_ratio", "maint_health_ratio", "liquidatable"
    )


def liquidation_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price of each asset, and the market-wide move, at which an account would be liquidated."""
    return margin.liquidation_distance(_load_holdings(spark, data_dir))


def margin_stress_test(
    spark: SparkSession, data_dir: str, shocks: Sequence[int] = SHOCKS_PCT
) -> DataFrame:
    """Report liquidations and bad debt under percentage price shocks, applied per asset and market-wide."""
    return margin.run_stress_test(
        _load_portfolios(spark, data_dir), read_raw(spark, data_dir, "markets"), shocks
    )


def liquidation_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much perpetual exposure would be liquidated at each distance from the current price."""
    return positions.compute_liquidation_levels(
        positions.positions(_load_holdings(spark, data_dir))
    )


def median_move_to_liquidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median market move to liquidation for each market's longs and shorts."""
    return positions.compute_median_move_to_liquidation(
        positions.positions(_load_holdings(spark, data_dir))
    )


def open_interest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    instruments: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Report each perpetual market's open interest and its long and short position counts."""
    return positions.open_interest(
        _positions(spark, data_dir, as_of, instruments, published)
    )


def position_ranking(
    spark: SparkSession,
    data_dir: str,
    instruments: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Rank each market's longs and shorts by their share of open interest."""
    ranked = positions.position_ranking(
        _select_position_report(
            _positions(spark, data_dir, AS_OF, instruments, published)
        )
    )
    return ranked.select(
        "instrument",
        "side",
        "place",
        "account",
        "position_size",
        "oi_share",
        "notional",
        *RISK_COLUMNS,
    )


def export_positions_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    instruments: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Export each market's positions as CSV, largest share of open interest first."""
    export_name = _build_export_name("instrument", "positions", as_of)
    positions_df = materialize(
        _select_position_report(
            _positions(spark, data_dir, as_of, instruments, published)
        )
    )
    return export_csv(
        positions.with_oi_share(positions_df), output, POSITION_EXPORTS, export_name
    )


def balance_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    assets: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Report the total deposits and borrows of each asset."""
    return balances.balance_totals(
        _load_balances(spark, data_dir, as_of, assets, published)
    )


def balance_ranking(
    spark: SparkSession,
    data_dir: str,
    min_assets: float = MIN_ASSETS,
    assets: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Rank each asset's holders and borrowers by balance value, excluding dust accounts."""
    snapshot = _load_balances(spark, data_dir, AS_OF, assets, published)
    ranked = balances.rank_balances(_select_balance_report(snapshot, min_assets))
    return ranked.select(
        "asset",
        "place",
        "account",
        "net",
        "value",
        "deposits",
        "borrows",
        *RISK_COLUMNS,
    )


def export_balances_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    min_assets: float = MIN_ASSETS,
    assets: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Export each asset's balances as CSV, largest first, excluding dust accounts."""
    export_name = _build_export_name("asset", "balances", as_of)
    snapshot = _load_balances(spark, data_dir, as_of, assets, published)
    return export_csv(
        _select_balance_report(snapshot, min_assets),
        output,
        BALANCE_EXPORTS,
        export_name,
    )
