"""Account jobs: account directory, wallet ownership and profit and loss (PnL)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidebook.defaults import AS_OF, LIVE_GROUP
from tidebook.functions.times import utc_midnight
from tidebook.operators import accounts, ledger, pnl
from tidebook.operators.catalog import with_market
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication
from tidebook.sources.raw import read_exchange_group, read_raw

ACCOUNT_DIRECTORY = Layout(
    "account_directory",
    "account string, signer string, delegate string, advanced_orders string, account_name string",
    format="csv",
    sort_by=("account",),
)

# Default PnL lookback from the reporting date, used when no start is given.
PNL_LOOKBACK_DAYS = 30


def account_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all accounts with their signer, delegate and name as CSV."""
    directory = accounts.account_directory(read_raw(spark, data_dir, "margin_accounts"))
    return Publication(spark, output, ACCOUNT_DIRECTORY).replace(directory)


def accounts_for_owners(
    spark: SparkSession, data_dir: str, group: str = LIVE_GROUP
) -> DataFrame:
    """Find the open accounts of all wallets that have signed a deposit."""
    depositors = accounts.deposits(
        read_exchange_group(spark, data_dir, "transfers", group)
    )
    return accounts.filter_accounts_by_owner(
        read_raw(spark, data_dir, "margin_accounts"), depositors
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared owner or delegate wallet, which may indicate common control."""
    return accounts.find_linked_account_groups(
        read_raw(spark, data_dir, "margin_accounts")
    )


def period_pnl(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute each account's PnL since `start`, net of deposits and withdrawals."""
    return pnl.compute_period_pnl(
        read_raw(spark, data_dir, "account_performance"),
        start or utc_midnight(as_of, PNL_LOOKBACK_DAYS),
    )


def worst_performers(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    as_of: datetime = AS_OF,
    group: str = LIVE_GROUP,
    rows: int = 20,
) -> DataFrame:
    """List the accounts with the lowest PnL since `start`, with their wallets."""
    transfers = read_exchange_group(spark, data_dir, "transfers", group)
    return pnl.find_worst_performers(
        period_pnl(spark, data_dir, start, as_of), transfers, rows
    )


def trading_pnl_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each account's perpetual positions from its fills, with daily realised PnL, fees and entry price."""
    trades = with_market(
        read_raw(spark, data_dir, "perp_fills"), read_raw(spark, data_dir, "markets")
    )
    return ledger.build_daily_ledger(trades)
