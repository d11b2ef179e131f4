"""Chart data jobs. Each series is published as a JSON document with `name` and `data`, a list of [epoch_ms, value].

The jobs read the published documents back and return `name` as `label` and `data` as typed `points`.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.labels import format_order_size
from tidebook.functions.times import to_utc_date, date_to_utc_timestamp
from tidebook.jobs import liquidity, makers, markets
from tidebook.operators.feeds import SIDES
from tidebook.operators.series import to_series, parse_series_points
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication


def spread_chart_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    symbols: Sequence[str] | None = None,
    published: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Publish spread history, optionally for a time range, as one series per home-venue book and order size."""
    spreads = liquidity.spread_history(
        spark,
        data_dir,
        symbols=symbols,
        start=start,
        end=end,
        published=published,
        index=index,
    )
    points = spreads.withColumn("name", format_order_size(F.col("order_size")))
    return _publish(points, ["venue", "symbol", "order_size"], "spread_pct", output)


def depth_chart_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    symbols: Sequence[str] | None = None,
    published: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Publish depth history as separate bid and ask series per home-venue book and day."""
    depth = liquidity.depth_history(
        spark,
        data_dir,
        symbols=symbols,
        start=start,
        end=end,
        published=published,
        index=index,
    )
    return _publish_depth_series(depth, ["venue", "symbol"], output)


def maker_chart_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    symbols: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    day: date | None = None,
) -> DataFrame:
    """Publish each maker's per-minute depth as separate bid and ask series per book and day."""
    depth = makers.maker_depth_by_minute(spark, data_dir, symbols, accounts, day)
    return _publish_depth_series(
        depth.withColumnRenamed("minute", "ts"), ["symbol", "account"], output
    )


def cost_chart_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the swap router's mean cost per minute as one series per asset, order size and day."""
    by_minute = liquidity.cost_of_trade(spark, data_dir).groupBy(
        "symbol", "order_size", F.col("minute").alias("ts")
    )
    costs = by_minute.agg(F.avg("cost_pct").alias("cost_pct"))
    points = costs.withColumns(
        {"name": format_order_size(F.col("order_size")), "day": to_utc_date("ts")}
    )
    return _publish(points, ["symbol", "order_size", "day"], "cost_pct", output)


def volume_chart_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish monthly volume as one series per perpetual market, plus an exchange-wide total."""
    by_market = markets.monthly_volume_by_market(spark, data_dir).withColumnRenamed(
        "market", "name"
    )
    volumes = by_market.unionByName(
        markets.monthly_volume(spark, data_dir).withColumn("name", F.lit("Total"))
    )
    return _publish(
        volumes.withColumn("ts", date_to_utc_timestamp("month")), [], "volume", output
    )


def lending_chart_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each asset's daily lending rates and pool sizes as four series."""
    metrics = markets.daily_lending_rates(spark, data_dir).unpivot(
        ["asset", "day"], None, "name", "value"
    )
    return _publish(
        metrics.withColumn("ts", date_to_utc_timestamp("day")),
        ["asset"],
        "value",
        output,
    )


def _publish_depth_series(
    depth: DataFrame, keys: Sequence[str], output: str | None
) -> DataFrame:
    depth_by_side = depth.unpivot([*keys, "ts"], list(SIDES), "side", "depth")
    points = depth_by_side.withColumns(
        {"name": F.initcap("side"), "day": to_utc_date("ts")}
    )
    return _publish(points, [*keys, "day"], "depth", output)


def _publish(
    points: DataFrame, keys: Sequence[str], value_col: str, output: str | None
) -> DataFrame:
    series = to_series(points, [*keys, "name"], value_col)
    layout = Layout(
        "chart_series", series.schema.toDDL(), format="json", sort_by=(*keys, "name")
    )
    published_df = Publication(points.sparkSession, output, layout).replace(series)
    return published_df.select(
        *keys, F.col("name").alias("label"), parse_series_points(value_col)
    )
