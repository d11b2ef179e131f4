"""Per-asset lending pool overview, built from the published balances."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidebook.defaults import AS_OF, LIVE_GROUP
from tidebook.functions.labels import optional_isin
from tidebook.jobs import catalog, risk
from tidebook.operators.balances import compute_pool_utilization
from tidebook.operators.rates import current_lending_rates
from tidebook.plans.staging import new_staging_path
from tidebook.sources.publications import Publication
from tidebook.sources.raw import read_exchange_group


def asset_overview(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    group: str = LIVE_GROUP,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the balances snapshot to `output`, then use it to report on each spot asset and the quote asset."""
    output = output or new_staging_path(spark, "published")
    risk.balances_snapshot(spark, data_dir, output, as_of)
    return asset_report(spark, data_dir, output, as_of, group, assets)


def asset_report(
    spark: SparkSession,
    data_dir: str,
    published: str,
    as_of: datetime = AS_OF,
    group: str = LIVE_GROUP,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Report each pool's user counts, totals and utilisation from the published balances, with its latest rates.

    Raw account records are not read. Assets with no balances or rates are still included.
    """
    utilization_df = compute_pool_utilization(
        Publication.within(spark, published, risk.BALANCES).read()
    )
    rates_df = current_lending_rates(
        read_exchange_group(spark, data_dir, "lending_stats", group), as_of
    )
    assets_df = catalog.spot_assets(spark, data_dir).filter(
        optional_isin("asset", assets)
    )
    return (
        assets_df.join(utilization_df, "asset", "left")
        .join(rates_df, "asset", "left")
        .fillna(0, ["depositors", "borrowers"])
    )
