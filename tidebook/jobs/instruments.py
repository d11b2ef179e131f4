"""Overview of each perpetual market, built from published tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.defaults import AS_OF, HOME_PERPS
from tidebook.functions.decimals import total
from tidebook.functions.labels import optional_isin
from tidebook.jobs import history, risk
from tidebook.operators.catalog import get_perp_markets
from tidebook.operators.positions import open_interest
from tidebook.operators.trades import notional
from tidebook.plans.staging import new_staging_path
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication
from tidebook.sources.raw import read_raw
from tidebook.sources.tables import Table
from tidebook.streaming.books import DEPTH, QUOTES, stream_liquidity_sampler


def instrument_overview(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    instruments: Sequence[str] | None = None,
) -> DataFrame:
    """Publish trades, liquidations, positions, quotes and depth to `output`, then build the report from them."""
    output = output or new_staging_path(spark, "published")
    history.refresh_trades(spark, data_dir, f"{output}/{history.TRADES.name}", as_of)
    history.refresh_liquidations(
        spark, data_dir, f"{output}/{history.LIQUIDATIONS.name}", as_of
    )
    risk.positions_snapshot(spark, data_dir, output, as_of)
    stream_liquidity_sampler(spark, data_dir, output)
    return instrument_report(spark, data_dir, output, instruments)


def instrument_report(
    spark: SparkSession,
    data_dir: str,
    published: str,
    instruments: Sequence[str] | None = None,
) -> DataFrame:
    """Report each perpetual market's trades, liquidations, positions and mean liquidity from published tables.

    The only raw table read is `markets`. Fails if a required table has not been published.
    """

    def filter_instruments(df: DataFrame, instrument_col: str) -> DataFrame:
        return df.filter(optional_isin(instrument_col, instruments)).withColumnRenamed(
            instrument_col, "instrument"
        )

    def read_published(layout: Layout, instrument_col: str) -> DataFrame:
        return filter_instruments(
            Publication.within(spark, published, layout).read(), instrument_col
        )

    def read_samples(layout: Layout) -> DataFrame:
        samples = Table.within(spark, published, layout).required().read()
        return filter_instruments(
            samples.filter(F.col("venue") == HOME_PERPS), "symbol"
        )

    volume = F.sum(notional()).cast("double").alias("volume")
    depth = read_samples(DEPTH)
    mids = read_samples(QUOTES).select("instrument", "minute", "mid").distinct()
    metric_dfs = (
        read_published(history.TRADES, "market")
        .groupBy("instrument")
        .agg(F.count("*").alias("trades"), volume),
        read_published(history.LIQUIDATIONS, "market")
        .groupBy("instrument")
        .agg(F.count("*").alias("liquidations")),
        open_interest(read_published(risk.POSITIONS, "instrument")).withColumn(
            "positions", F.expr("longs + shorts")
        ),
        depth.groupBy("instrument").agg(
            F.count("*").alias("samples"),
            F.avg("bids").alias("mean_bids"),
            F.avg("asks").alias("mean_asks"),
        ),
        mids.groupBy("instrument").agg(F.avg("mid").alias("mean_mid")),
    )
    combined_df = filter_instruments(
        get_perp_markets(read_raw(spark, data_dir, "markets")), "market"
    ).select("instrument", "address")
    for metric_df in metric_dfs:
        combined_df = combined_df.unionByName(metric_df, allowMissingColumns=True)
    sum_cols = (
        "trades",
        "volume",
        "liquidations",
        "positions",
        "open_interest",
        "samples",
    )
    report = combined_df.groupBy("instrument").agg(
        *(total(name).alias(name) for name in sum_cols),
        *(
            F.max(name).alias(name)
            for name in ("mean_bids", "mean_asks", "mean_mid", "address")
        ),
    )
    return report.filter("address IS NOT NULL").drop("address")
