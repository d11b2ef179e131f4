"""Token balance snapshots, totals and rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import safe_percent
from tidebook.plans.ranking import rank_within_group


def balances(holdings: DataFrame) -> DataFrame:
    """Return holdings with non-zero deposits or borrows, adding the `value` of the net balance."""
    net_value = F.col("net").cast("double") * F.col("price").cast("double")
    nonzero_holdings = holdings.filter(
        (F.col("deposits") != 0) | (F.col("borrows") != 0)
    )
    return nonzero_holdings.withColumn("value", net_value)


def balance_totals(snapshot: DataFrame) -> DataFrame:
    """Return gross deposits and borrows per asset across all accounts, with the snapshot timestamp."""
    return snapshot.groupBy("asset").agg(
        *_total_aggregates(), F.max("ts").alias("last_updated")
    )


def compute_pool_utilization(snapshot: DataFrame) -> DataFrame:
    """Return depositor and borrower counts, totals and utilization (borrows as a percentage of deposits) per asset."""
    user_counts = (
        F.expr("count_if(deposits != 0) AS depositors"),
        F.expr("count_if(borrows != 0) AS borrowers"),
    )
    pools = snapshot.groupBy("asset").agg(*user_counts, *_total_aggregates())
    return pools.withColumn(
        "utilization_pct", safe_percent(F.col("total_borrows"), F.col("total_deposits"))
    )


def _total_aggregates() -> list[Column]:
    return [
        F.sum(F.abs(column)).alias(f"total_{column}")
        for column in ("deposits", "borrows")
    ]


def drop_dust_accounts(snapshot: DataFrame, min_assets: float) -> DataFrame:
    """Keep all balances, however small, of accounts whose total assets are at least `min_assets`."""
    return snapshot.filter(F.col("assets") >= min_assets)


def rank_balances(snapshot: DataFrame) -> DataFrame:
    """Add each balance's rank per asset as `place`. An asset has one price, so the exact `net` also orders by value."""
    return rank_within_group(snapshot, ["asset"], [F.desc("net"), "account"]).drop(
        "group_rows"
    )
